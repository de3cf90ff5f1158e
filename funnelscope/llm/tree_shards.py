"""Put documents into shards of near equal bytes, with similar metadata together.

The shards are the leaves of a k-d tree. Each node cuts its documents in two
along the metadata dimension in which they lie furthest apart, at the place that
divides their bytes in proportion to the shards on either side. All nodes of a
level are cut at once, by sums over the documents, so no task holds the
documents of a node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.places import cut_closely, numbered
from funnelscope.llm.text import unit_interval, utf8_bytes
from funnelscope.plans.storage import write_and_read

LEVELS = float(1 << 20)  # different values along a dimension; documents of one value are told apart by a hash
STEPS = 4  # of a cut, each by 2^10: two find the value, two more the place among its documents


def _places(dimensions: list[Column], key: Column) -> Column:
    """Each document's place in [0, 1) along every dimension; the hash puts documents of one value in order."""
    return F.array(*[(F.floor(d * LEVELS) + unit_interval(key, F.lit(i))) / LEVELS for i, d in enumerate(dimensions)])


def shard(
    docs: DataFrame,
    shards: int,
    metadata: tuple[str, ...] = ("source", "lang"),
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """One row per document with its `keep` columns, size, text_crc32, shard and slot.

    `size` is the text's UTF-8 bytes plus 8, the cost of storing a document; a
    NULL text has 8 and the checksum of an empty one. Shards are numbered from 0,
    and slots from 0 without gaps in each shard. The dimensions are the size
    and the metadata columns; NULL is a value like any other. Shards differ by
    little more than a document's size, so copies of one text, or documents of
    one source, may be divided between shards. An empty table gives an empty result.
    """
    size = utf8_bytes(F.col(text)) + 8
    key = F.xxhash64("doc_id", F.col(text))
    by_metadata = [unit_interval(F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in metadata]
    rows = write_and_read(
        docs.select(
            *keep,
            size.alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            key.alias("_key"),
            _places([F.log2(size) / 64, *by_metadata], key).alias("_places"),
            F.lit(0).alias("shard"),
        ),
        "shard_level",
    )
    widths = [(F.max(F.get("_places", F.lit(i))) - F.min(F.get("_places", F.lit(i)))).alias(f"w{i}") for i in range(1 + len(metadata))]
    open_ = {0: shards}  # a node is known by its first shard, and has so many
    while any(n > 1 for n in open_.values()):
        nodes = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes"), F.array(*widths).alias("widths")).collect()}
        widest = {first: max(enumerate(r["widths"]), key=lambda x: x[1])[0] for first, r in nodes.items() if open_[first] > 1}
        if not widest:
            break
        chosen = docs.sparkSession.createDataFrame(list(widest.items()), "shard int, _dimension int")
        along = rows.join(F.broadcast(chosen), "shard").select(
            F.col("shard").alias("key"), F.get("_places", "_dimension").alias("place"), "size", F.col("_key").alias("id")
        )
        cuts = cut_closely(along, {first: nodes[first]["bytes"] * (open_[first] // 2) / open_[first] for first in widest}, STEPS)
        halves = docs.sparkSession.createDataFrame(
            [(first, d, *cuts[first], open_[first] // 2) for first, d in widest.items()],
            "shard int, _dimension int, _cut double, _moved array<long>, _half int",
        )
        right = (F.get("_places", "_dimension") >= F.col("_cut")) & ~F.array_contains("_moved", F.col("_key"))
        rows = write_and_read(
            rows.join(F.broadcast(halves), "shard", "left")
            .withColumn("shard", F.col("shard") + F.when(right, F.col("_half")).otherwise(0))
            .drop("_dimension", "_cut", "_moved", "_half"),
            "shard_level",
        )
        open_ = {
            child: m
            for first, n in open_.items()
            for child, m in ([(first, n // 2), (first + n // 2, n - n // 2)] if n > 1 else [(first, n)])
        }
    return numbered(rows, ["shard"], F.col("_key"), "slot").drop("_key", "_places")
