"""Mix sources to target weights: how often each document is drawn, and which output shard each draw goes to.

Sources share the mix by weight, and no source is used more than a set number of
times. A source is taken whole as often as its target allows, and of the rest a
random part. The draws of a source, in random order, form blocks of about equal
size. A splitting tree deals the blocks out: at each node, the blocks of all
sources are divided between the two halves of the shards by one draw from the
multivariate hypergeometric distribution. So every shard gets the same number of
blocks, every block goes to one shard, and the blocks of a shard are a fair
sample of the mix.

The tree works on block counts per source alone, on the driver. Which documents
a block holds follows from a hash of each document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.places import cut_closely
from funnelscope.llm.text import n_words, unit_interval
from funnelscope.plans.storage import write_and_read


@dataclass(frozen=True)
class Mix:
    """Weights of the sources in code-point order (repeating), size of the mix and of its shards, and the seed."""

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most_uses: float = 2.0
    shards: int = 16
    blocks_per_shard: int = 64
    seed: int = 0


def targets(sizes: list[int], weights: list[float], share: float, most_uses: float) -> list[float]:
    """Split `share` of all sizes by weight; what a source cannot take goes to the others by weight."""
    goal = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > most_uses * sizes[i]}
        for i in full or open_:
            goal[i] = float(most_uses * sizes[i]) if full else per_weight * weights[i]
        left -= sum(goal[i] for i in full)
        open_ = open_ - full if full else set()
    return goal


def split_blocks(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Deal out blocks: an array [shard, source] of counts that adds up to `blocks`, with shard totals at most one apart."""
    random = np.random.Generator(np.random.PCG64(seed))
    dealt = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(counts: np.ndarray, first: int, n: int) -> None:
        if n == 1:
            dealt[first] = counts
            return
        half, total = n // 2, int(counts.sum())
        share = total // n * half + min(total % n, half)
        left = random.multivariate_hypergeometric(counts, share, method="marginals")
        split(left, first, half)
        split(counts - left, first + half, n - half)

    if blocks:
        split(np.asarray(blocks, dtype=np.int64), 0, shards)
    return dealt


def draws(docs: DataFrame, mix: Mix = Mix(), source: str = "source", text: str = "text") -> DataFrame:
    """Add _size, _source_size, _target and _shards to every document.

    `_size` is the document's number of words (0 for NULL and blank text),
    `_source_size` and `_target` are its source's, and `_shards` has the output
    shard of each draw of the document; it is empty if the mix leaves it out.
    Documents without a source form one source, the last. The words drawn from
    a source stay below its target by less than its smaller documents hold.
    Rows that agree in doc_id and text are drawn alike. The same input and seed
    give the same draws, in whatever order the rows arrive.
    """
    spark = docs.sparkSession
    sized = docs.withColumns(
        {"_size": n_words(F.col(text)), "_key": F.xxhash64(F.lit(mix.seed), F.col("doc_id"), F.col(text))}
    )
    place: Column = unit_interval(F.col("_key"))
    narrow = write_and_read(
        sized.select(F.col(source).alias("key"), F.col("_size").alias("size"), F.col("_key").alias("id"), place.alias("place")), "mix_sizes"
    )
    totals = {row["key"]: row["size"] for row in narrow.groupBy("key").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    goals = targets(sizes, [mix.weights[i % len(mix.weights)] for i in range(len(names))], mix.share, mix.most_uses)
    whole = [int(goal // size) if size else 0 for goal, size in zip(goals, sizes)]
    cuts = cut_closely(narrow, {n: g - w * s for n, g, w, s in zip(names, goals, whole, sizes)})

    all_blocks = mix.shards * mix.blocks_per_shard
    blocks = [max(1, round(all_blocks * goal / max(1.0, sum(goals)))) if goal else 0 for goal in goals]
    dealt = split_blocks(blocks, mix.shards, mix.seed)
    plan = spark.createDataFrame(
        [
            (n, s, g, w, *cuts[n], np.repeat(np.arange(mix.shards), dealt[:, i]).tolist())
            for i, (n, s, g, w) in enumerate(zip(names, sizes, goals, whole))
        ],
        f"_name {narrow.schema['key'].dataType.simpleString()}, _source_size long, _target double, _whole int, _cut double, "
        "_further array<long>, _block_shards array<int>",
    )
    again = (place < F.col("_cut")) | F.array_contains("_further", F.col("_key"))
    uses = 1 + max([0, *whole])
    drawn = F.when(F.col("_size") > 0, F.col("_whole") + again.cast("int")).otherwise(0)

    def shard(use: Column) -> Column:
        """The draws of a source lie in a row, one pass over its documents after the other, and are cut into its blocks."""
        block = F.floor((use + place) / (F.col("_whole") + F.col("_cut")) * F.size("_block_shards")).cast("int")
        return F.get("_block_shards", F.least(block, F.size("_block_shards") - 1))

    return (
        sized.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_name")))
        .withColumn("_drawn", drawn)
        .withColumn("_shards", F.transform(F.slice(F.array(*map(F.lit, range(uses))), 1, F.col("_drawn")), shard))
        .drop("_name", "_whole", "_cut", "_further", "_block_shards", "_drawn", "_key")
    )


def mixed(docs: DataFrame, mix: Mix = Mix(), source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is drawn, shard by shard and in random order within partitions.

    A shard is spread over several partitions by a hash of its documents, so that all tasks take part. The
    same documents and seed give the same order, but for rows that agree in doc_id and text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.col(source).alias("source"), F.col(text).alias("text"))
    out = draws(rows, mix).select("row", "doc_id", "text", F.posexplode("_shards").alias("use", "shard"))
    parts = 1 + 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // mix.shards
    order = F.xxhash64(F.lit(mix.seed), "doc_id", "text", "use")
    out = out.select("row", "shard", order.alias("order"), F.pmod(F.xxhash64("order"), F.lit(parts)).alias("part"))
    return out.repartition("shard", "part").sortWithinPartitions("shard", "order").select("row.*")
