"""Compress vectors to a few bytes: each part of a vector is replaced by the number of the nearest codebook entry.

Codebooks are learnt by exact k-means over all vectors, with metric trees instead of comparing every part with every entry:

1. Vectors are dealt into shards, and each shard gets a tree of balls for each part position. It grows from the middle
   out: about the square root of the points become anchors, each new one the point farthest from its own anchor; the
   anchors' balls are merged pairwise up to the root, and each is split down to small leaves in the same way. A ball
   caches the sum and the count of its points.
2. A round walks down all trees. A ball inherits the entries that can be nearest to a point of the ball above, and drops
   those that are farther than another one from all its own points. With one entry left it belongs to it as a whole, and
   its cached sum is added without a look at its points. Only leaves that entries share are compared point by point.

Components become integers, floor(SCALE * x), so sums, ties and errors are exact in any order. They are held within
+-LIMIT. Vectors are left out if they are null, hold a null or a non-finite component, cannot be cut into PARTS equal
parts, or are of another length than the first by vec_id. Rows that repeat a vec_id are vectors of their own. Without any
vector the result is empty.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesboard.llm.components import cut, stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Largest size of an integer component; squared distances of 64 components then fit into 64 bits.
LIMIT = 1 << 27
#: Vectors that share a tree, and points of a ball that is not split any more.
SHARD, LEAF = 4096, 32
#: Points that are compared with their entries at once.
TOGETHER = 1 << 16


@dataclass
class Trees:
    """The balls of a shard, those of all part positions together; the first PARTS are the roots.

    parent is -1 for a root. Ball b's own points are points[first[b] : first[b + 1]]; only leaves have any. place tells
    which vector and part a point is: vector * PARTS + part.
    """

    parent: np.ndarray
    count: np.ndarray
    total: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    points: np.ndarray
    place: np.ndarray


def _squares(gaps: np.ndarray) -> np.ndarray:
    """Squared length of each gap."""
    return np.einsum("...i,...i", gaps, gaps)


def _farthest(distance: np.ndarray, group: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The position of each group's largest distance; groups stand together and begin there."""
    hits = np.flatnonzero(distance == np.maximum.reduceat(distance, begin)[group])[::-1]
    at = np.empty(len(begin), np.int64)
    at[group[hits]] = hits
    return at


def _anchors(points: np.ndarray, group: np.ndarray, begin: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The anchor of each point, by number within its group."""
    owner, points = np.zeros(len(points), np.int64), points.astype(np.float32)
    distance = _squares(points - points[begin][group])
    for number in range(1, int(wanted.max())):
        new = _farthest(distance, group, begin)
        closer = _squares(points - points[new][group])
        taken = (closer < distance) & (wanted > number)[group]
        owner[taken], distance[taken] = number, closer[taken]
    return owner


def _balls(points: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, sum and radius around the mean of points that stand together."""
    count, total = np.diff(np.append(begin, len(points))), np.add.reduceat(points, begin)
    away = points - np.repeat(total / count[:, None], count, axis=0)
    return count, total, np.sqrt(np.maximum.reduceat(_squares(away), begin))


def _merge(count: np.ndarray, total: np.ndarray, radius: np.ndarray, group: np.ndarray, roots: np.ndarray, size: int) -> tuple[np.ndarray, list]:
    """Join the balls of each group pairwise, always the two that fit into the smallest ball, until its root is left.

    Returns each ball's parent, and (parent, count, total, radius) of the balls between; their numbers begin at size.
    """
    held = np.bincount(group)
    slot = np.arange(len(group)) - np.repeat(np.cumsum(held) - held, held)
    shape = (len(held), int(held.max()))
    number, n, r = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    s = np.zeros((*shape, total.shape[1]))
    number[group, slot], n[group, slot], r[group, slot], s[group, slot] = np.arange(len(group)), count, radius, total
    centre = s / np.maximum(n, 1)[..., None]
    span = np.sqrt(_squares(centre[:, :, None] - centre[:, None])) + r[:, :, None] + r[:, None]
    span[(number < 0)[:, :, None] | (number < 0)[:, None] | np.eye(shape[1], dtype=bool)] = np.inf
    parent, between = np.full(len(group), -1), []
    ups = {}  # parents of the balls between
    for left in range(shape[1], 1, -1):
        g = np.flatnonzero(held >= left)
        a, b = np.divmod(span[g].reshape(len(g), -1).argmin(axis=1), shape[1])
        last = left == 2
        new = roots[g] if last else size + len(between) + np.arange(len(g))
        for x in (a, b):
            old = number[g, x]
            known = old < len(group)
            parent[old[known]] = new[known]
            ups.update(zip((old[~known] - len(group)).tolist(), new[~known].tolist()))
        if last:
            break
        s[g, a] += s[g, b]
        n[g, a] += n[g, b]
        joint = s[g, a] / n[g, a][:, None]
        r[g, a] = np.maximum(*(np.sqrt(_squares(joint - centre[g, x])) + r[g, x] for x in (a, b)))
        centre[g, a], number[g, a] = joint, len(group) + len(between) + np.arange(len(g))
        between += zip(n[g, a].tolist(), s[g, a].tolist(), r[g, a].tolist())
        span[g, b] = span[g, :, b] = np.inf
        wide = np.sqrt(_squares(centre[g] - joint[:, None])) + r[g] + r[g, a][:, None]
        wide[np.isinf(span[g, a])] = np.inf
        span[g, a] = span[g, :, a] = wide
    return parent, [(ups[i], *ball) for i, ball in enumerate(between)]


def grow_trees(vectors: np.ndarray) -> Trees:
    """Trees over the parts of integer vectors (rows)."""
    rows, width = vectors.shape
    points = vectors.reshape(rows, PARTS, width // PARTS).transpose(1, 0, 2).reshape(rows * PARTS, -1).astype(np.float64)
    place = np.tile(np.arange(rows) * PARTS, PARTS) + np.repeat(np.arange(PARTS), rows)
    begin = np.arange(PARTS) * rows
    count, total, radius = _balls(points, begin)
    balls = [[-1] * PARTS, count.tolist(), total.tolist(), radius.tolist()]
    balls_of, leaves, order = np.arange(PARTS), [], []
    while len(balls_of):
        size = np.diff(np.append(begin, len(points)))
        done = (size <= LEAF) | (np.array([balls[3][b] for b in balls_of.tolist()]) == 0)
        whole = np.repeat(done, size)
        leaves.append(np.repeat(balls_of, size)[whole])
        order.append((points[whole], place[whole]))
        points, place, balls_of, size = points[~whole], place[~whole], balls_of[~done], size[~done]
        if not len(balls_of):
            break
        group, begin = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
        owner = _anchors(points, group, begin, np.ceil(np.sqrt(size)).astype(np.int64))
        together = np.lexsort((owner, group))
        points, place, group, owner = points[together], place[together], group[together], owner[together]
        begin = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (owner[1:] != owner[:-1])))
        count, total, radius = _balls(points, begin)
        parent, between = _merge(count, total, radius, group[begin], balls_of, len(balls[0]) + len(begin))
        balls_of = len(balls[0]) + np.arange(len(begin))
        for column, values in zip(balls, (parent.tolist(), count.tolist(), total.tolist(), radius.tolist())):
            column += values
        for ball in between:
            for column, value in zip(balls, ball):
                column.append(value)
    leaf = np.concatenate(leaves)
    together = np.argsort(leaf, kind="stable")
    parents, counts, totals, radii = (np.array(column) for column in balls)
    first = np.searchsorted(leaf[together], np.arange(len(parents) + 1))
    points, place = (np.concatenate(parts)[together] for parts in zip(*order))
    kind = np.int16 if np.abs(vectors).max() < 1 << 15 else np.int32
    return Trees(parents.astype(np.int32), counts.astype(np.int32), totals.astype(np.int64), radii, first.astype(np.int32), points.astype(kind), place.astype(np.int32))


def nearest_entries(trees: Trees, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(balls or points, the entry that is nearest to each, whether they are balls), every point in one of them.

    entries[part, number] are integer centres. Ties go to the lower number, so equal entries after the first get nothing.
    """
    children = np.argsort(trees.parent, kind="stable")
    under = np.searchsorted(trees.parent[children], np.arange(len(trees.parent) + 1))
    apart = np.sqrt(_squares((entries[:, :, None] - entries[:, None]).astype(np.float64)))
    repeated = ((apart == 0) & np.tri(entries.shape[1], k=-1, dtype=bool)).any(axis=2)
    ball, part, able = np.arange(PARTS), np.arange(PARTS), ~repeated
    while len(ball):
        centre = trees.total[ball] / trees.count[ball][:, None]
        away = _squares(centre[:, None] - entries[part])
        away[~able] = np.inf
        best = away.argmin(axis=1)
        least = away[np.arange(len(ball)), best][:, None]
        # The plane halfway to the best entry must cut the ball; a margin covers rounding.
        able &= away - least <= 2 * trees.radius[ball][:, None] * apart[part, best] * (1 + 1e-9) + 1e-9 * (1 + least)
        owned = able.sum(axis=1) == 1
        yield ball[owned], best[owned], True
        ball, part, able = ball[~owned], part[~owned], able[~owned]
        size = trees.first[ball + 1] - trees.first[ball]
        row = np.repeat(np.arange(len(ball)), size)
        point = np.arange(len(row)) + np.repeat(trees.first[ball] - (np.cumsum(size) - size), size)
        for at in range(0, len(row), TOGETHER):
            own, which = np.nonzero(able[row[at : at + TOGETHER]])
            near, home = point[at : at + TOGETHER], part[row[at : at + TOGETHER]]
            gap = _squares(trees.points[near[own]].astype(np.int64) - entries[home[own], which])
            smallest = np.minimum.reduceat(gap, np.searchsorted(own, np.arange(len(near))))
            hits = np.flatnonzero(gap == smallest[own])[::-1]
            chosen = np.empty(len(near), np.int64)
            chosen[own[hits]] = which[hits]
            yield near, chosen, False
        size = under[ball + 1] - under[ball]
        row = np.repeat(np.arange(len(ball)), size)
        ball = children[np.arange(len(row)) + np.repeat(under[ball] - (np.cumsum(size) - size), size)]
        part, able = part[row], able[row]


def entry_sums(trees: Trees, entries: np.ndarray) -> np.ndarray:
    """For each part and entry, the sum of the points nearest to it and, last, their number."""
    parts, count, width = entries.shape
    sums = np.zeros((parts * count, width + 1), np.int64)
    root = _roots(trees)
    for found, entry, balls in nearest_entries(trees, entries):
        if balls:
            np.add.at(sums, root[found] * count + entry, np.column_stack([trees.total[found], trees.count[found]]))
        else:
            key = trees.place[found] % PARTS * count + entry
            for i in range(width):
                sums[:, i] += np.bincount(key, trees.points[found, i], len(sums)).astype(np.int64)
            sums[:, width] += np.bincount(key, minlength=len(sums))
    return sums.reshape(parts, count, width + 1)


def _roots(trees: Trees) -> np.ndarray:
    """The part position of each ball."""
    top = np.where(trees.parent < 0, np.arange(len(trees.parent)), trees.parent)
    while (top != top[top]).any():
        top = top[top]
    return top


def codes_and_errors(trees: Trees, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the nearest entry of each part, and the sum of the squared distances to them."""
    codes, ball_entry = np.full(len(trees.place), -1), np.full(len(trees.parent), -1)
    for found, entry, balls in nearest_entries(trees, entries):
        (ball_entry if balls else codes)[found] = entry
    up = trees.parent
    while (open_balls := (ball_entry < 0) & (up >= 0)).any():  # what belongs to an entry passes it on to all below
        ball_entry[open_balls] = ball_entry[up[open_balls]]
        up = np.where(open_balls, np.where(up >= 0, trees.parent[up], -1), -1)
    own = np.repeat(ball_entry, np.diff(trees.first))
    codes = np.where(codes < 0, own, codes)
    gap = _squares(trees.points.astype(np.int64) - entries[trees.place % PARTS, codes])
    in_order = np.argsort(trees.place)
    return codes[in_order].reshape(-1, PARTS).astype(np.uint8), gap[in_order].reshape(-1, PARTS).sum(axis=1)


def _integers(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(vectors), -1)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shard: its rows' ids and labels, and its trees."""
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            rows, file = batch.slice(at, SHARD), io.BytesIO()
            np.savez(file, **vars(grow_trees(_integers(rows.column("embedding")))))
            ends = pa.array([0, rows.num_rows], pa.int32())
            columns = [pa.ListArray.from_arrays(ends, rows.column(name)) for name in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([file.getvalue()], pa.binary())], ["ids", "labels", "trees"])


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Trees]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1), Trees(**np.load(io.BytesIO(batch.column("trees")[i].as_py())))


def _next_codebooks(shards: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the points nearest to it, rounded down; unused ones stay."""
    parts, count, width = entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)
        for _, trees in _trees(batches):
            sums += entry_sums(trees, entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    table = shards.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()  # the codebooks' size
    sums = np.zeros(parts * count * (width + 1), np.int64)
    sums[table["place"].to_numpy()] = table["total"].to_numpy()
    sums = sums.reshape(parts, count, width + 1)
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), entries)


def encode_vectors(embeddings: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Encode embeddings (vec_id, embedding, label).

    Returns vec_id, code (two hexadecimal digits for each part), error (squared distance to the decoded vector),
    label_error (errors summed over the rows of a label, those without one together) and codebooks_sha256 (of all
    components of the codebooks by part, entry and position, joined by commas). `entries` is 256 at most.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("embedding"), F.col("label").cast("long"))
    rows = rows.where((F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0) & ~F.exists("embedding", bad))
    in_order = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
    first = in_order.select(F.size("embedding")).head()
    if first is None:
        return rows.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))))
    same_length = F.size("embedding") == first[0]
    head = in_order.where(same_length).select("embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    codebooks = _integers(head).reshape(len(head), PARTS, -1).transpose(1, 0, 2)
    shards = stored(rows.where(same_length).mapInArrow(_plant, "ids array<long>, labels array<long>, trees binary"))
    for _ in range(rounds):
        codebooks = _next_codebooks(shards, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, trees in _trees(batches):
            codes, errors = codes_and_errors(trees, codebooks)
            text = codes.tobytes().hex()
            names = [text[i : i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays([row.column("ids").flatten(), row.column("labels").flatten(), pa.array(names), pa.array(errors)], ["vec_id", "label", "code", "error"])

    encoded = cut(shards.mapInArrow(run, "vec_id long, label long, code string, error long"))
    labels = stored(encoded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return encoded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
