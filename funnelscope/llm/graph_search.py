"""Nearest neighbours by inner product, with one navigable small-world graph per shard of vectors.

Equal vectors are one node, with the ids of its first rows, so that a vector
that fills a third of the table does not crowd the graph. Each shard's graph has
layers: all nodes at the bottom, and a random sixteenth of each layer in the one
above. A search runs from the top layer down and hands its best finds to the
next layer. The graph of a shard is stored as one row of flat arrays. It is sent once to the
task that searches it, or to several while there are fewer shards than tasks; the queries
stream through behind it. The finds of all shards are merged.

Vectors get one more component that makes them equally long. Among equally long
vectors the largest inner product is the smallest distance, which is what the
links of the graph need; a query has 0 there, so its products don't change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.plans.storage import write_and_read

LINKS = 32  # of a node in each layer
CANDIDATES = 64  # looked at when a node is linked
BEAM = 160  # best finds that a search keeps open
SHARD_ROWS = 16_384
NONE = -1

GRAPH = "dim int, shard int, members array<array<long>>, vectors binary, layers array<int>, links binary"


def usable(vector: Column) -> Column:
    """Neither NULL, empty or zero, nor with a NULL, NaN or infinite component."""
    size = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < size))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _diverse(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, links: int) -> np.ndarray:
    """Of each row's candidates, nearest first, those that are nearer to the row's node than to one already chosen."""
    there = vectors[near]
    between = there @ there.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, dtype=bool)
    for i in range(near.shape[1]):
        hidden = (chosen & (between[:, i] > score[:, i, None])).any(axis=1)
        chosen[:, i] = (near[:, i] != NONE) & ~hidden & (chosen.sum(axis=1) < links)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    out = np.take_along_axis(np.where(chosen, near, NONE), order, axis=1)
    return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=NONE)


def _nearest(score: np.ndarray, n: int) -> np.ndarray:
    """Columns of the `n` largest scores of each row, largest first."""
    n = min(n, score.shape[1])
    top = np.argpartition(-score, n - 1, axis=1)[:, :n]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(score, top, axis=1), axis=1, kind="stable"), axis=1)


def link_layer(vectors: np.ndarray, block: int = 512) -> np.ndarray:
    """Links of each node of a layer.

    Nodes enter in order, a block at a time. Each is linked to diverse near
    nodes among those that are in, so the early ones get long links. Then every
    node chooses anew among its own links and those that point to it.
    """
    n = len(vectors)
    out = np.full((n, LINKS), NONE, dtype=np.int32)
    for start in range(0, n, block):
        end = min(n, start + block)
        score = vectors[start:end] @ vectors[:end].T
        score[np.arange(end)[None, :] >= np.arange(start, end)[:, None]] = -np.inf
        near = _nearest(score, CANDIDATES)
        score = np.take_along_axis(score, near, axis=1)
        out[start:end] = _diverse(vectors, np.where(np.isfinite(score), near, NONE), score, LINKS)
    from_, to = np.repeat(np.arange(n), LINKS), out.ravel()
    from_, to = from_[to != NONE], to[to != NONE]
    a, b = np.concatenate([from_, to]), np.concatenate([to, from_])
    score = np.concatenate([np.einsum("nd,nd->n", vectors[a[i : i + 65536]], vectors[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0, np.float32)])
    order = np.lexsort((-score, a))
    a, b, score = a[order], b[order], score[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    first = place < CANDIDATES
    near, by = np.full((n, CANDIDATES), NONE), np.full((n, CANDIDATES), -np.inf, dtype=np.float32)
    near[a[first], place[first]], by[a[first], place[first]] = b[first], score[first]
    for start in range(0, n, block):
        out[start : start + block] = _diverse(vectors, near[start : start + block], by[start : start + block], LINKS)
    return out


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard as flat arrays; `layers` has the number of nodes of each layer from the bottom."""
    rows = rows.sample(frac=1, random_state=0)
    exact = np.stack(rows["vector"].to_list()).astype("<f8")
    vectors = _equally_long(exact)
    layers = [len(rows)]
    while layers[-1] > 2 * LINKS:
        layers.append(layers[-1] // 16)
    links = np.concatenate([link_layer(vectors[:n]) for n in layers])
    return pd.DataFrame(
        {
            "dim": rows["dim"].iloc[:1].to_numpy(),
            "shard": rows["shard"].iloc[:1].to_numpy(),
            "members": [rows["members"].map(list).to_list()],
            "vectors": [exact.tobytes()],
            "layers": [layers],
            "links": [links.astype("<i4").tobytes()],
        }
    )


def _equally_long(exact: np.ndarray) -> np.ndarray:
    scale = np.abs(exact).max()
    scaled = exact / scale
    square = np.einsum("nd,nd->n", scaled, scaled)
    return np.column_stack([scaled, np.sqrt(np.maximum(0, square.max() - square))]).astype(np.float32)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """Nodes near each query, nearest first, found by following links from `start` ([query, node]); padded with -1.

    All queries advance together: each step opens the four best nodes of every
    query that have not been opened, until none of its best `beam` nodes is left.
    """
    each = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[:, NONE] = True

    def scores(nodes: np.ndarray) -> np.ndarray:
        new = ~seen[each, nodes]
        seen[each, nodes] = True
        return np.where(new, np.einsum("qnd,qd->qn", vectors[nodes], queries), -np.inf)

    nodes, score = start, scores(start)
    opened = np.zeros(nodes.shape, dtype=bool)
    while True:
        best = _nearest(np.where(opened, -np.inf, score), 4)
        open_ = np.isfinite(np.take_along_axis(np.where(opened, -np.inf, score), best, axis=1))
        if not open_.any():
            return np.where(np.isfinite(score), nodes, NONE)
        opened[each, best] = True
        further = np.where(open_[:, :, None], links[np.take_along_axis(nodes, best, axis=1)], NONE).reshape(len(queries), -1)
        further = np.sort(further, axis=1)
        further[:, 1:][further[:, 1:] == further[:, :-1]] = NONE
        nodes, score = np.hstack([nodes, further]), np.hstack([score, scores(further)])
        opened = np.hstack([opened, np.zeros(further.shape, dtype=bool)])
        keep = _nearest(score, beam)
        nodes, score, opened = (np.take_along_axis(x, keep, axis=1) for x in (nodes, score, opened))


class Searcher:
    """One shard's graph, ready for queries."""

    def __init__(self, shard: pd.Series):
        self.members, self.layers = shard["members"], shard["layers"]
        self.exact = np.frombuffer(shard["vectors"], "<f8").reshape(self.layers[0], -1)
        self.links = np.frombuffer(shard["links"], "<i4").reshape(-1, LINKS)
        self.vectors = _equally_long(self.exact)

    def nearest(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """The `k` nearest rows of the shard for each query; of equally near ones those with the smallest vec_id."""
        found = []
        asked = np.stack(queries["vector"].to_list()).astype(np.float64)
        short = (asked / np.abs(asked).max(axis=1, keepdims=True)).astype(np.float32)
        short = np.column_stack([short, np.zeros(len(short), np.float32)])
        ends = np.cumsum(self.layers)
        for first in range(0, len(asked), 256):
            part = short[first : first + 256]
            nodes = np.tile(np.arange(self.layers[-1]), (len(part), 1))
            for end, n in zip(ends[::-1], self.layers[::-1]):
                nodes = beam_search(self.vectors[:n], self.links[end - n : end], part, nodes, max(BEAM, k))
            for query, near, vector in zip(queries["query"].iloc[first:], nodes, asked[first:]):
                near = near[near != NONE]
                score = self.exact[near] @ vector
                least = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                rows = [(-value, row) for node, value in zip(near, score.tolist()) if value >= least for row in self.members[node][:k]]
                found += [(query, int(row), -value) for value, row in sorted(rows)[:k]]
        return pd.DataFrame(found, columns=["query", "vec_id", "score"])


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Finds for queries that follow the graph of their shard; rows with `layers` are graphs."""
    searcher = None
    for batch in batches:
        is_graph = batch["layers"].notna().to_numpy()
        for part in np.split(np.arange(len(batch)), np.flatnonzero(is_graph)):
            rows = batch.iloc[part]
            if len(part) and is_graph[part[0]]:
                searcher, rows = Searcher(rows.iloc[0]), rows.iloc[1:]
            if len(rows):
                yield searcher.nearest(rows, k)


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs of all shards, one row each; `vectors` has vec_id and vector. Answers up to `k` neighbours."""
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = write_and_read(
        vectors.filter(usable(F.col("vector")))
        .withColumn("place", first)
        .filter(F.col("place") <= k)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("members")),
        "distinct_vectors",
    )
    shards = 1 + distinct.count() // shard_rows
    dealt = distinct.withColumns({"dim": F.size("vector"), "shard": F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")})
    return write_and_read(dealt.groupBy("dim", "shard").applyInPandas(_build, GRAPH), "vector_graphs")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` rows of `vectors` with the largest inner product to each query.

    Both tables have vec_id and vector. A row is not its own neighbour: rows
    with the query's vec_id are left out. Rows with unusable vectors neither
    ask nor answer, and queries meet vectors of their own length only. Equal
    scores are ordered by vec_id. With fewer than `k` other rows, all are returned.
    """
    index = build_index(vectors, k + 1, shard_rows)
    asked = write_and_read(
        queries.filter(usable(F.col("vector"))).select("vector").distinct().withColumn("query", F.monotonically_increasing_id()),
        "distinct_queries",
    )
    shards = index.select("dim", "shard")
    copies = max(1, 2 * vectors.sparkSession.sparkContext.defaultParallelism // max(1, shards.count()))
    graphs = index.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    sent = asked.withColumns({"dim": F.size("vector"), "copy": F.pmod(F.xxhash64("query"), F.lit(copies)).cast("int")}).join(shards, "dim")
    keys = ["dim", "shard", "copy"]
    rows = graphs.unionByName(sent, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys, F.col("layers").isNull())
    found = rows.select("members", "vectors", "layers", "links", "query", "vector").mapInPandas(
        lambda batches: _search(batches, k + 1), "query long, vec_id long, score double"
    )
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = (
        found.withColumn("place", order)
        .filter(F.col("place") <= k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        queries.filter(usable(F.col("vector")))
        .withColumnRenamed("vec_id", "query_id")
        .join(asked, "vector")
        .join(best, "query")
        .select("query_id", F.posexplode(others).alias("rank", "near"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score")
    )
