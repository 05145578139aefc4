"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. What surrounds a block, how long it is and how much of it is
links say what labelling it as content or boilerplate costs; these costs are its capacities to the
two terminals. Edges to the block before it, and to the last block under the same parent, cost
something when the labels differ. The minimum cut of this graph is the cheapest labelling.

An element whose class, id or role sounds like boilerplate is a node too, tied to the blocks in it. It
costs something once to call it content, so enough text in it outweighs its name: a layout is often
named for a sidebar that stands elsewhere.

Scripts, styles, comments and form controls are no text at all. Null, empty and text-free pages give
an empty text. Broken markup is read as far as it goes: an element that never closes ends with its parent.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesboard.llm.words import small_batches

#: A comment, a declaration, an element whose inside is no markup, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|textarea|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",  # a quote opens a value only after "="
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code em font i img input ins kbd label mark q s small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose inside is markup but no text of the page.
SKIPPED = frozenset("button noscript select svg template".split())
#: Elements that cannot stand in a drawing, so one that is still open ends there.
NOT_DRAWN = frozenset("article blockquote div h1 h2 h3 h4 h5 h6 li main ol p section table ul".split())
#: Elements that the next of their kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
CONTENT_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer header masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that wrappers of a whole page carry as well; an article or main part within starts content again.
LAYOUT_NAMES = frozenset("banner footer form header masthead menu nav navbar navigation sidebar toolbar".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Cost of a label against what a block's surroundings say, and of parting from a neighbour or a sibling.
SURROUNDINGS, NEIGHBOUR, SIBLING = 6.0, 0.5, 0.5
#: Cost of calling an element content against its name, and of parting a block from it.
NAMED = 2.5
#: Zone of an element that only its name calls content.
LIKELY = 0.25


@dataclass(frozen=True)
class Zone:
    """What the elements around a block say of it."""

    value: float = 0  # 1 within content, -1 within boilerplate, 0 unknown
    named: int = 0  # number of the element that sounds like boilerplate, if any
    layout: bool = False  # whether that name may be a layout's


@dataclass
class Block:
    text: str
    zone: Zone
    parent: int
    linked: int  # characters within links


def _zone(tag: str, attributes: str, outer: Zone, number: int) -> Zone:
    """What an element says of its inside; a header within an article belongs to it."""
    if outer.value < 0 or tag in BOILERPLATE_TAGS or tag == "header" and outer.value <= 0:
        return Zone(-1)
    names = set()
    if attributes and tag not in ("html", "body"):
        names = {x for value in NAMES.findall(attributes) for x in re.split(r"[^a-z]+", value.lower())}
    telling = names & BOILERPLATE_NAMES
    if outer.value > 0 or names & CONTENT_NAMES:
        telling.discard("header")
    if tag == "form":
        telling.add(tag)
    if telling:
        return Zone(0, number, telling <= LAYOUT_NAMES and (outer.layout or not outer.named))
    if tag in CONTENT_TAGS and (outer.layout or not outer.named):
        return Zone(1)
    return Zone(LIKELY) if outer == Zone() and names & CONTENT_NAMES else outer


def blocks_of(page: str) -> list[Block]:
    """The text between block-level tags, in order, white space run together."""
    blocks, parts, linked, in_link, count, at = [], [], 0, 0, 0, 0
    open_tags = [("", Zone(), 0)]  # tag, zone, number of the element
    skipped = []  # the tags open within an element of SKIPPED, its own first

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(Block(text, open_tags[-1][1], open_tags[-2][2] if len(open_tags) > 1 else 0, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not skipped:
            parts.append(text)
            linked += len(text) if in_link else 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at, tag = found.end(), (found[3] or "").lower()
        if not tag:
            continue
        if skipped and not found[2] and skipped[0] == "svg" and tag in NOT_DRAWN and "foreignobject" not in skipped:
            skipped.clear()
        if skipped or tag in SKIPPED and not found[2]:
            if not found[2]:
                if tag not in EMPTY and not (found[4].endswith("/") and "svg" in (tag, *skipped)):
                    skipped.append(tag)
                continue
            if tag in skipped:
                while skipped.pop() != tag:
                    pass
                continue
            if tag not in INLINE and all(name != tag for name, _, _ in open_tags):
                continue
            skipped.clear()  # the parent closes
        if tag in SKIPPED:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = 0 if found[2] else 1
            continue
        end_block()
        if found[2]:
            if any(name == tag for name, _, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in EMPTY:
            if tag in SELF_CLOSING and open_tags[-1][0] == tag:
                open_tags.pop()
            count += 1
            open_tags.append((tag, _zone(tag, found[4], open_tags[-1][1], count), count))
    add(page[at:])
    end_block()
    return blocks


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stand on the source's side of a minimum cut.

    gains[i] is node i's capacity from the source, or to the sink if negative; edges hold both ways.
    """
    rest, near, closed = list(gains), [{} for _ in gains], set()  # closed nodes reach no sink any more
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    for start in range(len(rest)):
        while rest[start] > 1e-9 and start not in closed:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in near[node].items():
                    if capacity > 1e-9 and other not in came and other not in closed:
                        came[other] = node
                        if rest[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                closed.update(came)
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(rest[start], -rest[end], *(near[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                near[b][a] -= flow
                near[a][b] += flow
            rest[start] -= flow
            rest[end] += flow
    inside = [gain > 1e-9 for gain in rest]
    queue = deque(i for i, yes in enumerate(inside) if yes)
    while queue:
        for other, capacity in near[queue.popleft()].items():
            if capacity > 1e-9 and not inside[other]:
                inside[other] = True
                queue.append(other)
    return inside


def main_text(page: str | None) -> str:
    """The content blocks of a page, with an empty line between them."""
    blocks, gains, edges, last = blocks_of(page or ""), [], [], {}
    named = {number: len(blocks) + i for i, number in enumerate(dict.fromkeys(b.zone.named for b in blocks if b.zone.named))}
    for i, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        looks = (0.6 + words / 50 if words >= 12 else -0.3) - 2.0 * min(1.0, block.linked / len(block.text))
        gains.append(SURROUNDINGS * block.zone.value + looks)
        if i:
            edges.append((i - 1, i, NEIGHBOUR))
        if block.parent in last and last[block.parent] != i - 1:
            edges.append((last[block.parent], i, SIBLING))
        if block.zone.named:
            edges.append((i, named[block.zone.named], NAMED))
        last[block.parent] = i
    gains += [-NAMED] * len(named)
    return "\n\n".join(block.text for block, kept in zip(blocks, minimum_cut(gains, edges)) if kept)


def extract_text(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """Replace the column `source` by `into`, the main text of each page."""
    rest = [c for c in pages.columns if c not in (source, into)]
    chosen = pages.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{source}`").cast("string").alias(into))
    schema = StructType([*chosen.schema.fields[:-1], StructField(into, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, into):
            texts = pa.array([main_text(page) for page in batch.column(into).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return chosen.mapInArrow(run, schema)
