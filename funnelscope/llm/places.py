"""Cut and number rows that are spread over places, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

BINS = 1024


def cut_places(rows: DataFrame, wanted: dict, steps: int = 3) -> dict:
    """For each key, the place below which the sizes of its rows add up to the wanted sum, or just less.

    `rows` has key, place (in [0, 1)) and size. `wanted` has a sum for each key;
    there are as many as output shards or sources, not rows. Returns (cut,
    missing) by key, where `missing` is what the rows below the cut fall short.
    Every step adds up the sizes in 1024 equal parts of the range that holds
    the cut and goes on with one of them, so three steps look at 2^30 places.
    """
    spark = rows.sparkSession
    number = [StructField(name, DoubleType()) for name in ("low", "width", "left")]
    schema = StructType([StructField("key", rows.schema["key"].dataType), *number])
    state = {key: (0.0, 1.0, float(total)) for key, total in wanted.items()}
    for _ in range(steps):
        at = spark.createDataFrame([(key, *value) for key, value in state.items()], schema).withColumnRenamed("key", "at_key")
        part = F.floor((F.col("place") - F.col("low")) / F.col("width") * BINS)
        sums = (
            rows.join(F.broadcast(at), F.col("key").eqNullSafe(F.col("at_key")))
            .filter((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + F.col("width")))
            .groupBy("key", "low", "width", "left", part.alias("part"))
            .agg(F.sum("size").cast("double").alias("size"))
        )
        so_far = F.sum("size").over(Window.partitionBy("key").orderBy("part"))
        crossed = (
            sums.withColumn("so_far", so_far)
            .filter(F.col("so_far") > F.col("left"))
            .groupBy("key")
            .agg(F.min(F.struct("part", "low", "width", (F.col("left") - F.col("so_far") + F.col("size")).alias("left"))).alias("first"))
        )
        found = {row["key"]: row["first"] for row in crossed.collect()}
        state = {
            key: (first["low"] + first["part"] * first["width"] / BINS, first["width"] / BINS, first["left"])
            if (first := found.get(key))
            else (low + width, 0.0, left)  # all of its rows are below the cut
            for key, (low, width, left) in state.items()
        }
    return {key: (low, left) for key, (low, _, left) in state.items()}


def fill(missing: float, documents: list[tuple[int, int]]) -> list[int]:
    """Of a few documents (size, id), from large to small, the ids of those that fit into what is missing."""
    taken = []
    for size, key in sorted(documents, reverse=True):
        if size <= missing:
            taken.append(key)
            missing -= size
    return taken


def cut_closely(rows: DataFrame, wanted: dict, steps: int = 3) -> dict:
    """`cut_places`, then single rows from beyond each cut to fill what is missing: (cut, their ids) by key.

    `rows` also has an id. Of the rows beyond a cut, one of each power of two in
    size is offered, so a key is short of its sum by little more than its
    smallest rows, even where the row at the cut is a large one.
    """
    cuts = cut_places(rows, wanted, steps)
    kind = rows.schema["key"].dataType.simpleString()
    gaps = rows.sparkSession.createDataFrame([(k, *v) for k, v in cuts.items()], f"at_key {kind}, cut double, missing double")
    offers = (
        rows.join(F.broadcast(gaps), F.col("key").eqNullSafe(F.col("at_key")))
        .filter("size > 0 and place >= cut and size <= missing")
        .groupBy("key", F.floor(F.log2("size")).alias("magnitude"))
        .agg(F.min(F.struct("place", "size", "id")).alias("next"))
    )
    beyond: dict = {key: [] for key in cuts}
    for row in offers.collect():
        beyond[row["key"]].append((row["next"]["size"], row["next"]["id"]))
    return {key: (cut, fill(missing, beyond[key])) for key, (cut, missing) in cuts.items()}


def numbered(rows: DataFrame, groups: list[str], order: Column, name: str, part_rows: int = 200_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order that spreads like a hash.

    A group is numbered in parts of about `part_rows` rows: the parts are
    counted first, and each part starts where the one before it ends. So a group
    that holds most rows is not sorted in one task.
    """
    parts = 1 + rows.count() // part_rows
    dealt = rows.withColumn("_part", F.pmod(order, F.lit(parts)))
    counts = dealt.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_n")
    starts = counts.select(*groups, "_part", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(order)) - 1
    return dealt.join(starts, [*groups, "_part"]).withColumn(name, F.col("_start") + place).drop("_part", "_start")
