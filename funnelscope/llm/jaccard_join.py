"""Group documents whose sets of word shingles are nearly equal.

Two documents link when their sets have a Jaccard similarity of at least a
given percentage; groups are the connected components of these links.

Documents with equal sets are one node. Nodes then pass three filters, none of
which loses a link:

1. A set that links with another one shares most of its shingles. So a node in
   which too many shingles occur nowhere else has no partner. Shingles whose hash
   is in a fixed range are counted first, which drops most nodes, and then all
   shingles of the nodes that are left.
2. Two sets that link share a shingle among the first few of each, in any order
   that is the same for all sets. The first such order goes by rarity, so that
   common phrases come last, and proposes pairs.
3. Each further order breaks ties in rarity differently. Pairs must share one of
   the first shingles in those orders, too, before their sets are compared.

In a large group of near copies, most members link with the one that has the
fewest shingles of its own. So all nodes that share a shingle are first compared
with that one, then with another. Only pairs that are still in different
components are compared after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.components import connected_components
from funnelscope.llm.text import hinted, slices
from funnelscope.plans.storage import write_and_read

ORDERS = 3
SHINGLES = "array<long>"
PARITY_WORDS = 16  # of 64 bits each; with fewer, sets of several hundred shingles set about half of all bits


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Distinct 63-bit hashes of a text's shingles of `size` words, in order; of all words if there are fewer.

    A-Z count as a-z. Words are separated by the space and the controls 9 to 13.
    """
    words = text.encode().lower().split()
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words] if words else []
    hashed = xxhash.xxh3_64_intdigest
    return np.unique(np.array([hashed(b" ".join(run)) >> 1 for run in runs], dtype=np.int64))


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each value of a hash of 10 bits, whether an odd number of the shingles has it, as bits of 16 numbers.

    A shingle that only one of two sets has changes one bit. So the sets differ by at
    least as many shingles as their parities differ by bits.
    """
    odd = np.bincount(shingles & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def fewest_shared(n: Column, percent: int) -> Column:
    """How many of its `n` shingles a set shares at least with one that it links with."""
    return F.ceil(n * percent / 100).cast("long")


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a key of its set, and its shingles in the range that is counted first."""
    bound = int(2**63 * min(1.0, 2 * (1 - percent / 100)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_hashes(text.as_py() or "", size) for text in batch.column("text")]
            made = [
                pa.array([len(s) for s in found], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in found], pa.binary()),
                pa.array([s[: np.searchsorted(s, bound)] for s in found], pa.list_(pa.int64())),
            ]
            yield pa.record_batch([batch.column("doc_id"), *made], ["doc_id", "n", "set_key", "low"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    made = docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, n long, set_key binary, low {SHINGLES}")
    return write_and_read(made, "shingle_sets")


def _suspects(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes that have few enough shingles of their own in the range that is counted first."""
    holders = (
        nodes.select("node", F.explode("low").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("node").alias("node"))
    )
    own = holders.filter("holders = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    few = F.coalesce("own", F.lit(0)) <= F.col("n") - fewest_shared(F.col("n"), percent)
    return write_and_read(nodes.select("node", "n").join(own, "node", "left").filter(few).select("node"), "suspects")


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingle_hashes(text.as_py() or "", size) for text in batch.column("text")]
            made = [pa.array(x, pa.list_(pa.int64())) for x in (found, list(map(parities, found)))]
            yield pa.record_batch([batch.column("node"), *made], ["node", "shingles", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.col("doc_id").alias("node"), "text").join(hinted(wanted), "node")
    return write_and_read(rows.mapInArrow(sets, f"node {kind}, shingles {SHINGLES}, parity array<long>"), "whole_sets")


def _first_shingles(whole: DataFrame, percent: int) -> DataFrame:
    """Nodes that may have a partner: node, n, own, parity, and their first shared shingles in each order.

    The `own` shingles that no other node has are the rarest. They come first in
    every order but lead nowhere, so they only take up places.
    """
    each = whole.select("node", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    order = [F.struct("holders", F.xxhash64("shingle", F.lit(i)).alias("by"), "shingle") for i in range(ORDERS)]
    ranked = (
        each.join(shared, "shingle")
        .groupBy("node", "n")
        .agg(F.count(F.lit(1)).alias("with_others"), *[F.sort_array(F.collect_list(by)).alias(f"order{i}") for i, by in enumerate(order)])
        .withColumn("own", F.col("n") - F.col("with_others"))
        .withColumn("room", (F.col("with_others") - fewest_shared(F.col("n"), percent) + 1).cast("int"))
        .filter("room > 0")
    )
    firsts = [F.transform(F.slice(f"order{i}", 1, F.col("room")), lambda x: x["shingle"]).alias(f"first{i}") for i in range(ORDERS)]
    found = ranked.select("node", "n", "own", *firsts).join(whole.select("node", "parity"), "node")
    return write_and_read(found, "first_shingles")


def _entries(first: DataFrame) -> DataFrame:
    """Nodes by the first shingles that they share: shingle, node, crowd (nodes with the shingle) and x, what pairs are judged by.

    Neighbouring shingles of a passage mostly have the same nodes. They would lead to the
    same pairs, so only one of them stays.
    """
    each = first.select("node", F.explode("first0").alias("shingle"))
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"nodes{i}") for i in range(2)]
    crowds = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("crowd"), *same).filter("crowd > 1")
    chosen = crowds.groupBy("crowd", "nodes0", "nodes1").agg(F.min("shingle").alias("shingle")).select("shingle", "crowd")
    about = first.select("node", F.struct("node", "n", "own", "parity").alias("x"))
    return write_and_read(each.join(chosen, "shingle").join(about, "node"), "shingle_entries")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two nodes can link, by their sizes and by the fewest shingles that only one of them can have."""
    n, own = F.col(f"{a}.n") + F.col(f"{b}.n"), F.col(f"{a}.own") + F.col(f"{b}.own")
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")
    bits = [F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i)))) for i in range(PARITY_WORDS)]
    return sizes & ((100 + percent) * F.greatest(own, sum(bits[1:], bits[0])) <= (100 - percent) * n)


def _linked(pairs: DataFrame, first: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs of x.node and y.node that share first shingles in every order, and whose sets are similar enough."""
    pairs = pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    for name in "ab":
        side = first.select(F.col("node").alias(name), *[F.col(f"first{i}").alias(f"first{i}_{name}") for i in range(1, ORDERS)])
        pairs = pairs.join(side, name)
    for i in range(1, ORDERS):
        pairs = pairs.filter(F.arrays_overlap(f"first{i}_a", f"first{i}_b"))
    compared = pairs.select("a", "b")
    for name in "ab":
        compared = compared.join(whole.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}")), name)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return compared.filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after links between nodes: every node of a component has the component's smallest label."""
    of = {name: labels.select(F.col("node").alias(name), F.col("label").alias(f"label_{name}")) for name in "ab"}
    between = links.join(of["a"], "a").join(of["b"], "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    roots = connected_components(between).withColumnRenamed("node", "label")
    return write_and_read(labels.join(roots, "label", "left").select("node", F.coalesce("root", "label").alias("label")), "labels")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    `component_id` is the smallest doc_id that links lead to from the document,
    itself included. NULL, empty and blank texts have no shingles and link
    with nothing. A text with fewer words than a shingle has one shingle, all of
    its words. Rows that repeat a doc_id count as one document with all of their
    texts, and rows without one as documents without links.
    """
    sets = _sets(docs, size, percent)
    nodes = sets.filter("n > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    classes = write_and_read(nodes, "set_classes")
    firsts = sets.join(classes.select("set_key", F.col("node").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    whole = _whole_sets(docs, _suspects(firsts.withColumnRenamed("doc_id", "node"), percent), size)
    first = _first_shingles(whole, percent)

    entries = _entries(first)
    labels = write_and_read(entries.select("node").distinct().withColumn("label", F.col("node")), "labels")

    for turn in range(2):
        # Every node meets one node for each shingle; in a group of copies, it is the same one for most shingles.
        now = entries.join(labels, "node")
        by = F.col("x.own") / F.col("x.n") if turn == 0 else F.xxhash64("node")
        hubs = now.groupBy("shingle").agg(F.min_by(F.struct("label", F.col("x").alias("y")), F.struct(by, "node")).alias("hub"))
        pairs = now.join(hubs.select("shingle", "hub.*").withColumnRenamed("label", "hub_label"), "shingle")
        pairs = pairs.filter((F.col("label") != F.col("hub_label")) & _may_link("x", "y", percent))
        labels = _merge(labels, _linked(pairs, first, whole, percent))

    # All pairs of two have met. Elsewhere, the nodes outside a shingle's largest component meet all others.
    now = write_and_read(entries.filter("crowd > 2").join(labels, "node"), "shingle_entries")
    parts = now.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("nodes"))
    largest = parts.groupBy("shingle").agg(F.max(F.struct("nodes", "label"))["label"].alias("largest"), F.count(F.lit(1)).alias("parts"))
    outside = now.join(largest.filter("parts > 1"), "shingle").filter("label <> largest")
    others = now.select("shingle", F.col("label").alias("other_label"), F.col("x").alias("y"))
    apart = (F.col("label") != F.col("other_label")) & _may_link("x", "y", percent)
    pairs = outside.join(others, (outside["shingle"] == others["shingle"]) & apart)
    labels = _merge(labels, _linked(pairs, first, whole, percent))

    return (
        sets.join(classes, "set_key", "left")
        .join(labels, "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "node", "doc_id").alias("component_id"))
    )
