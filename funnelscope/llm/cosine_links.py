"""Find near copies among vectors: pairs whose cosine reaches a threshold.

Every vector is turned by random signs and fast Hadamard transforms, three times
over, and hashed to the corner of the cross-polytope that is nearest to it: the
largest coordinate and its sign. Corners of several turns make a bucket. A vector
is put into its own bucket and, as a probe, into those of its next-nearest
corners. Vectors of one bucket are then compared exactly.

Large buckets are compared in tiles of bounded size. Pairs are counted where they
are found and never written: a pair that meets in several buckets counts in the
one with the smallest number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.components import connected_components
from funnelscope.plans.storage import write_and_read

NEAREST = 4  # corners considered for each turn
OWN_ROWS, ALL_ROWS = 1024, 4096  # of a tile
PAIRS_AT_ONCE = 1 << 16
NONE = np.iinfo(np.int64).max


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the number of columns is a power of two."""
    n, dims = x.shape
    half = 1
    while half < dims:
        pairs = x.reshape(n, dims // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, dims)
        half *= 2
    return x


def nearest_corners(unit: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest corners of the cross-polytope after one random turn, and how far each reaches towards the vector."""
    signs = np.random.default_rng(seed)
    width = max(2, 1 << (unit.shape[1] - 1).bit_length())
    x = np.zeros((len(unit), width), np.float32)
    x[:, : unit.shape[1]] = unit
    for _ in range(3):
        x = hadamard(x * signs.choice(np.float32([-1, 1]), width)) / np.float32(math.sqrt(width))
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :NEAREST]
    reach = np.take_along_axis(x, axes, 1)
    return 2 * axes + (reach < 0), np.abs(reach)


def buckets(unit: np.ndarray, hashes: int) -> np.ndarray:
    """For each vector and table, the numbers of its own bucket (first) and of those that it probes.

    More hashes make smaller buckets, so that more tables and probes are needed to find as many pairs.
    """
    corners = 2 * max(2, 1 << (unit.shape[1] - 1).bit_length())
    tables, places = 2 * hashes, 2 ** (hashes + 1)
    found = []
    for table in range(tables):
        turns = [nearest_corners(unit, table * hashes + i) for i in range(hashes)]
        choices = list(itertools.product(range(turns[0][0].shape[1]), repeat=hashes))
        numbers = np.stack([sum(c[:, at] * corners**i for i, ((c, _), at) in enumerate(zip(turns, choice))) for choice in choices], 1)
        lost = np.stack([sum((r[:, 0] - r[:, at]) ** 2 for (_, r), at in zip(turns, choice)) for choice in choices], 1)
        best = np.argsort(lost, axis=1, kind="stable")[:, :places]
        found.append(np.take_along_axis(numbers, best, 1) + table * corners**hashes)
    return np.stack(found, 1)


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _placed(nodes: DataFrame, hashes: int) -> DataFrame:
    """One row for each node and each bucket that it is in, with its vector and the numbers of all its buckets."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector"))
            for length in pc.unique(lengths):
                part = batch.filter(pc.equal(lengths, length))
                numbers = buckets(unit_vectors(part.column("vector")), hashes).reshape(part.num_rows, -1)
                ends = np.arange(0, numbers.size + 1, numbers.shape[1], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, numbers.ravel())
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, "numbers"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    hashed = write_and_read(nodes.mapInArrow(place, f"{kinds}, numbers array<long>"), "hashed_vectors")
    own = F.col("at") % (F.size("numbers") / (2 * hashes)).cast("int") == 0
    return hashed.select("*", F.posexplode("numbers").alias("at", "bucket")).select(
        F.size("vector").alias("dims"), "bucket", own.alias("own"), "node", "copies", "vector", "numbers"
    )


def _tiles(placed: DataFrame) -> DataFrame:
    """Deal buckets out to tiles, so that every pair of a bucket's own vectors with any of its vectors meets once."""
    sizes = placed.groupBy("dims", "bucket").agg(F.sum(F.col("own").cast("long")).alias("n_own"), F.count(F.lit(1)).alias("n_all"))
    sizes = sizes.filter("n_own > 0 and n_all > 1").select(
        "dims", "bucket", F.ceil(F.col("n_own") / OWN_ROWS).alias("own_parts"), F.ceil(F.col("n_all") / ALL_ROWS).alias("all_parts")
    )
    part = {
        "own_part": F.pmod(F.xxhash64("node"), F.col("own_parts")),
        "all_part": F.pmod(F.xxhash64("node", F.lit(1)), F.col("all_parts")),
    }
    down = F.transform(F.sequence(F.lit(0), F.col("own_parts") - 1), lambda i: F.struct(i.alias("i"), F.col("all_part").alias("j")))
    along = F.transform(F.sequence(F.lit(0), F.col("all_parts") - 1), lambda j: F.struct(F.col("own_part").alias("i"), j.alias("j")))
    dealt = placed.join(sizes, ["dims", "bucket"]).withColumns(part)
    return dealt.withColumn("tile", F.explode(F.when(F.col("own"), F.array_union(down, along)).otherwise(down))).select(
        "dims", "bucket", "tile", "node", "copies", "vector", "numbers", "own",
        (F.col("own") & (F.col("own_part") == F.col("tile.i"))).alias("left"), (F.col("all_part") == F.col("tile.j")).alias("right"),
    )


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket number in which pairs of vectors meet; both have numbers by table, their own first."""
    of_a = np.where((b == a[:, :, :1]).any(2), a[:, :, 0], NONE)
    of_b = np.where((a == b[:, :, :1]).any(2), b[:, :, 0], NONE)
    return np.minimum(of_a.min(1), of_b.min(1))


def _compare(tables: int, least: float) -> Callable[[pa.Table], pa.Table]:
    """A function that counts the links of each vector in a tile and names the smallest node that they lead to there."""

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks()
        nodes, copies = tile.column("node").chunk(0), tile.column("copies").to_numpy()
        unit = unit_vectors(tile.column("vector").chunk(0))
        numbers = tile.column("numbers").chunk(0).flatten().to_numpy().reshape(tile.num_rows, tables, -1)
        own, left, right = (tile.column(name).to_numpy() for name in ("own", "left", "right"))
        lefts, rights = np.flatnonzero(left), np.flatnonzero(right)
        near = unit[lefts] @ unit[rights].T >= least
        near &= lefts[:, None] != rights[None, :]
        near &= ~own[rights][None, :] | (lefts[:, None] < rights[None, :])  # pairs of own vectors would meet twice
        a, b = np.nonzero(near)
        a, b = lefts[a], rights[b]

        links = np.zeros(tile.num_rows)
        for start in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[start : start + PAIRS_AT_ONCE], b[start : start + PAIRS_AT_ONCE]
            here = _first_shared(numbers[x], numbers[y]) == tile.column("bucket")[0].as_py()
            for one, other in ((x[here], y[here]), (y[here], x[here])):
                links += np.bincount(one, copies[other], len(links))

        root, before = np.arange(tile.num_rows), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, root[a])
        linked = pa.array(np.bincount(np.concatenate([a, b]), minlength=len(root)) > 0)
        found = [nodes, pa.array(links.astype(np.int64)), nodes.take(pa.array(root))]
        return pa.table(found, ["node", "links", "root"]).filter(linked)

    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.9, hashes: int | None = None) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, vector).

    Two vectors link when they are found and their cosine is `cosine` or more;
    none below it link. `component_id` is the smallest vec_id that links lead
    to, the row's own included, and `kept` marks the row that has it. Equal
    vectors always link; they are compared with others as one. Vectors that are
    NULL, empty or zero, or hold a NULL, NaN or infinite component, and rows
    without a vec_id, link with nothing. Only vectors of the same length link.
    Different vectors with one vec_id share their links. `hashes` sets the size
    of buckets; by default it grows with the number of vectors.
    """
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    key = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"), F.size("vector"))
    keyed = vectors.select("vec_id", "vector", F.when(usable, key).alias("key"))
    classes = keyed.filter("key is not null").groupBy("key")
    classes = write_and_read(
        classes.agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vector_classes"
    )
    if hashes is None:
        count, dims = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
        hashes = max(1, int(math.log(max(count, 1) / 1000, 2 * max(dims, 2))))

    tiles = _tiles(_placed(classes.select("node", "copies", "vector"), hashes)).groupBy("dims", "bucket", "tile")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    met = write_and_read(tiles.applyInArrow(_compare(2 * hashes, cosine), f"node {kind}, links long, root {kind}"), "vector_links")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("root", "node", "vec_id")
    return (
        keyed.select("vec_id", "key")
        .join(classes.select("key", "node", "copies"), "key", "left")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
        )
    )
