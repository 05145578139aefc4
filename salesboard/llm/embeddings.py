"""Link embeddings of one label whose cosine similarity is high, and join linked ones into groups.

The vectors of a label are dealt into shards, and each shard gets a hierarchical navigable small-world
graph. Every shard's vectors search every shard's graph of their label (once for each two shards). A
search whose whole beam consists of links is repeated with a wider one, and so are all searches of a
pair of shards while an audit against brute force finds too few links. Cosines are then verified in
double precision. Shards return counts of links and just enough of them to connect each group.

Equal vectors of a label are searched once. Vectors that are null, empty or zero, or hold nulls or non-finite numbers, link with nothing, as do those without a label or of another length.
Rows that repeat a vec_id count as vectors of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from salesboard.llm.components import connected_components, cut

SHARD = 8192
#: Links of a node in each layer, and the beams to build with and to begin searching with.
DEGREE, BUILD_BEAM, BEAM = 12, 32, 24
#: Beyond this beam, a search compares its vector with the whole shard instead.
WIDEST = 100
#: Searches that run together; searches that an audit repeats by brute force.
TOGETHER, AUDITED = 1024, 128


def search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nodes (best first, -1 where none) and similarities that best-first searches end with."""
    count, row = len(queries), np.arange(len(queries))
    nodes, alike = np.full((count, beam), -1), np.full((count, beam), -np.inf, np.float32)
    done, seen = np.ones((count, beam), bool), np.zeros((count, len(vectors) + 1), bool)
    nodes[:, 0], alike[:, 0], done[:, 0] = entries, np.einsum("qd,qd->q", queries, vectors[entries]), False
    seen[row, entries] = seen[:, -1] = True
    active = row
    while len(active):
        best = np.where(done[active], -np.inf, alike[active]).argmax(axis=1)
        more = ~done[active, best]
        active, best = active[more], best[more]
        if not len(active):
            break
        done[active, best] = True
        near = links[nodes[active, best]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        close = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
        all_nodes = np.concatenate([nodes[active], np.where(fresh, near, -1)], axis=1)
        all_alike = np.concatenate([alike[active], close], axis=1)
        all_done = np.concatenate([done[active], ~fresh], axis=1)
        order = np.argsort(-all_alike, axis=1, kind="stable")[:, :beam]
        nodes[active], alike[active], done[active] = (np.take_along_axis(x, order, axis=1) for x in (all_nodes, all_alike, all_done))
    return nodes, alike


def _spread(vectors: np.ndarray, node: int, found: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours, best first, that are closer to the node than to those chosen before."""
    found = found[np.argsort(-(vectors[found] @ vectors[node]), kind="stable")]
    to_node, between, chosen = vectors[found] @ vectors[node], vectors[found] @ vectors[found].T, []
    for i in range(len(found)):
        if len(chosen) < DEGREE and (not chosen or between[i, chosen].max() < to_node[i]):
            chosen.append(i)
    rest = [i for i in range(len(found)) if i not in chosen][: DEGREE - len(chosen)]
    return found[chosen + rest]


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of each layer, the lowest first; layer l holds the first len // DEGREE ** l nodes.

    Nodes come in random order, so the first ones are a random choice. Each step doubles the graph:
    its new nodes search what is there, and also look at each other.
    """
    layers, size = [], len(vectors)
    while size > 0 and (not layers or size > 1):
        links, at = np.full((size, 2 * DEGREE), len(vectors)), 1
        while at < size:
            end = min(2 * at, size, at + TOGETHER)
            found, _ = search(vectors, np.where(links == len(vectors), -1, links), vectors[at:end], np.zeros(end - at, int), BUILD_BEAM)
            each_other = vectors[at:end] @ vectors[at:end].T
            np.fill_diagonal(each_other, -np.inf)
            others = np.argsort(-each_other, axis=1)[:, :DEGREE] + at
            back: dict[int, list[int]] = {}
            for node, old, new in zip(range(at, end), found, others):
                near = np.concatenate([old[old >= 0], new[new != node]])
                chosen = _spread(vectors, node, near)
                links[node, : len(chosen)] = chosen
                for other in chosen.tolist():
                    back.setdefault(other, []).append(node)
            for node, new in back.items():
                own = links[node][links[node] < len(vectors)]
                near = np.unique(np.concatenate([own, new]))
                if len(near) > 2 * DEGREE:
                    near = np.concatenate([(kept := _spread(vectors, node, near)), np.setdiff1d(near, kept)[:DEGREE]])
                links[node] = len(vectors)
                links[node, : len(near)] = near
            at = end
        layers.append(np.where(links == len(vectors), -1, links))
        size //= DEGREE
    return layers


def find_links(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) for all pairs found with at least this similarity."""
    entries = np.zeros(len(queries), int)
    for links in layers[:0:-1]:
        for begin in range(0, len(queries), TOGETHER):
            part = slice(begin, begin + TOGETHER)
            entries[part] = search(vectors, links, queries[part], entries[part], 1)[0][:, 0]
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    truth = queries[audited] @ vectors.T >= least
    beam, left, found = BEAM, np.arange(len(queries)), {}
    while len(left):
        full = []
        for begin in range(0, len(left), TOGETHER):
            part = left[begin : begin + TOGETHER]
            if beam > WIDEST or beam >= len(vectors):  # the shard is bounded, so the rest can be compared with all of it
                near = queries[part] @ vectors.T >= least
                found |= {query: np.flatnonzero(row) for query, row in zip(part.tolist(), near)}
                continue
            nodes, alike = search(vectors, layers[0], queries[part], entries[part], beam)
            linked = alike >= least
            found |= {query: row[yes] for query, row, yes in zip(part.tolist(), nodes, linked)}
            full.append(part[linked.all(axis=1)])
        beam *= 2
        left = np.concatenate(full) if full else left[:0]
        if not len(left) and beam <= 2 * WIDEST and sum(len(found[query]) for query in audited.tolist()) < recall * truth.sum():
            left = np.arange(len(queries))
    return np.repeat(np.arange(len(queries)), [len(found[i]) for i in range(len(queries))]), np.concatenate([found[i] for i in range(len(queries))])


def _build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """One row for a shard: its nodes, vectors and the layers of its graph."""
    rows = rows.take(pa.array(np.random.default_rng(0).permutation(len(rows))))
    vectors = np.stack([np.asarray(x, np.float64) for x in rows["embedding"].to_pylist()])
    vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    layers = build_graph(vectors.astype(np.float32))
    return pa.table(
        {
            "label": pa.array([key[0].as_py()], pa.int64()),
            "width": pa.array([key[1].as_py()], pa.int32()),
            "shard": pa.array([key[2].as_py()], pa.int32()),
            "shards": rows["shards"][:1].cast(pa.int32()),
            "nodes": [rows["node"].to_numpy().tobytes()],
            "copies": [rows["copies"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
            "layers": [[x.astype(np.int32).tobytes() for x in layers]],
        }
    )


def _link(least: float, recall: float):
    def run(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        read = lambda rows: (np.frombuffer(rows[c][0].as_py(), kind) for c, kind in (("nodes", np.int64), ("copies", np.int64), ("vectors", np.float64)))
        own, own_copies, queries = read(left)
        other, other_copies, vectors = read(right)
        queries, vectors = queries.reshape(len(own), -1), vectors.reshape(len(other), -1)
        layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE) for x in right["layers"][0].as_py()]
        a, b = find_links(vectors.astype(np.float32), layers, queries.astype(np.float32), least - 1e-5, recall)
        if key[2].as_py() == key[3].as_py():
            a, b = np.minimum(a, b), np.maximum(a, b)
            a, b = np.divmod(np.unique((a * len(other) + b)[a != b]), len(other))
        sure = np.concatenate([np.einsum("ij,ij->i", queries[a[i : i + 65536]], vectors[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536)] or [np.zeros(0, bool)])
        a, b = a[sure], b[sure]
        names = np.concatenate([own, other])
        counts = np.concatenate([np.bincount(a, other_copies[b], len(own)), np.bincount(b, own_copies[a], len(other))]).astype(np.int64)
        root = np.arange(len(names))
        a, b = (a, b) if key[2].as_py() == key[3].as_py() else (a, b + len(own))
        while len(a):  # hang larger roots under smaller ones until both ends of each link agree
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
        seen = (counts > 0) | (root != np.arange(len(names)))
        return pa.table({"node": names[seen], "links": counts[seen], "root": names[root[seen]]})

    return run


def near_vectors(embeddings: DataFrame, least: float = 0.98, recall: float = 0.99) -> DataFrame:
    """For each row of embeddings (vec_id, embedding, label), its links and group.

    Returns vec_id, n_links (other rows linked directly) and component_id (the smallest vec_id
    reachable by links, its own included).
    """
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("label").isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", F.transform("embedding", lambda x: x + 0.0))))
    nodes = rows.where("usable").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_id"))
    nodes = cut(nodes.withColumn("width", F.size("embedding")))
    shards = nodes.groupBy("label", "width").agg(F.ceil(F.count(F.lit(1)) / SHARD).cast("int").alias("shards"))
    dealt = nodes.join(shards, ["label", "width"]).withColumn("shard", F.pmod("node", "shards").cast("int"))
    graphs = cut(
        dealt.select("label", "width", "shard", "shards", "node", "copies", "embedding")
        .groupBy("label", "width", "shard")
        .applyInArrow(_build, "label long, width int, shard int, shards int, nodes binary, copies binary, vectors binary, layers array<binary>")
    )
    left = graphs.withColumn("first", F.col("shard")).withColumn("second", F.explode(F.sequence("shard", F.col("shards") - 1))).drop("layers")
    right = graphs.withColumn("second", F.col("shard")).withColumn("first", F.explode(F.sequence(F.lit(0), "shard")))
    pair = ("label", "width", "first", "second")
    linked = cut(left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(_link(least, recall), "node long, links long, root long"))
    groups = connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    known = (
        nodes.select("node", "copies", "least_id")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    result = known.join(known.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    return rows.select("vec_id", "node").join(result, "node", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
