"""Find every stretch of a text that repeats itself, word for word, at least twice.

A run is a stretch of words with period q (words q apart are equal) that is at
least 2 q long and that no neighbouring word extends. Runs are found in time
proportional to the text, however often and in whatever lengths it repeats:

1. Only stretches in which almost every six words occur again can hold a run of
   twelve words or more. A sort of hashes finds them, and most texts have none.
2. Suffix trees of these stretches and of their reversal, made by Ukkonen's
   algorithm, tell for any two places how far the words after them, and before
   them, are equal: as deep as the lowest tree node above both. Walking around the
   tree lists the leaves and the lowest node between neighbours, so that node is a
   minimum over a range, read from a table in constant time.
3. Every run starts, after fewer than q words, with a Lyndon word of length q: one
   that is smaller than what follows it, in one of two opposite orders of words. It
   reaches from a place to the next one whose suffix is smaller (or greater). Each
   such pair of places is extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.text import slices

SHORTEST = 12  # words of a run
GRAM = SHORTEST // 2
TREE_WORDS = 1 << 15  # stretches of several texts share a tree up to this size
RUNS = "array<struct<start: long, length: long, period: long>>"


def repetitive_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words (start, end) that hold every run of `SHORTEST` words or more.

    At most GRAM - 1 places in a row within a run start a gram that the run has only once.
    """
    if len(hashes) < SHORTEST:
        return []
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    places, stretch = np.arange(len(grams)), np.zeros(len(grams), np.uint64)
    while True:
        values = grams[places] ^ (stretch * np.uint64(0xC2B2AE3D27D4EB4F))
        order = np.argsort(values)
        equal = values[order[1:]] == values[order[:-1]]
        again = np.zeros(len(places), bool)
        again[order[1:]] = equal
        again[order[:-1]] |= equal
        left = places[again]
        if not len(left):
            return []
        first = np.concatenate([[True], np.diff(left) > GRAM])
        starts, ends = left[first], left[np.concatenate([first[1:], [True]])] + GRAM
        if len(left) == len(places):
            return [(int(a), int(b)) for a, b in zip(starts, ends) if b - a >= SHORTEST]
        places, stretch = left, np.cumsum(first).astype(np.uint64)


def suffix_tree(symbols: list[int], width: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """Ukkonen's suffix tree: children by node * width + symbol, and the start, end and suffix of each node's label.

    Symbols are below `width`, and the last one occurs only there. The root is node 0; inner nodes have suffix -1.
    """
    child, starts, ends, suffixes, links = {}, [0], [0], [-1], [0]
    stop = len(symbols)
    node, edge, depth, suffix = 0, 0, 0, 0  # `depth` symbols down the edge that starts with symbols[edge]
    for here, symbol in enumerate(symbols):
        unlinked = 0
        while suffix <= here:
            if not depth:
                edge = here
            way = node * width + symbols[edge]
            below = child.get(way)
            if below is None:
                child[way] = len(starts)
                top = node
            else:
                start = starts[below]
                length = ends[below] - start
                if depth >= length:
                    node, edge, depth = below, edge + length, depth - length
                    continue
                if symbols[start + depth] == symbol:
                    depth += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                top = len(starts)
                starts.append(start)
                ends.append(start + depth)
                suffixes.append(-1)
                links.append(0)
                child[way] = top
                starts[below] = start + depth
                child[top * width + symbols[start + depth]] = below
                child[top * width + symbol] = len(starts)
            starts.append(here)
            ends.append(stop)
            suffixes.append(suffix)
            links.append(0)
            if unlinked:
                links[unlinked] = top
            unlinked = top if below is not None else 0
            suffix += 1
            if node:
                node = links[node]
            elif depth:
                depth -= 1
                edge = suffix
    return child, starts, ends, suffixes


class CommonPrefixes:
    """How many symbols the suffixes at two places have in common, in constant time for each pair of places."""

    def __init__(self, symbols: np.ndarray):
        width = int(symbols.max()) + 1
        child, starts, ends, suffixes = suffix_tree(symbols.tolist(), width)
        ways, below = np.array(list(child), np.int64), np.array(list(child.values()), np.int64)
        order = np.argsort(-ways)  # a stack returns the smallest symbol first
        ways, below = ways[order] // width, below[order].tolist()
        nodes = np.arange(len(starts))
        first, last = np.searchsorted(-ways, -nodes, "left").tolist(), np.searchsorted(-ways, -nodes, "right").tolist()

        depths, stack = [0] * len(starts), [0]
        leaves, shared, lowest = [], [], 0
        while stack:
            node = stack.pop()
            depth = depths[node]
            if lowest is None:
                lowest = depth - ends[node] + starts[node]  # the parent's depth
            if suffixes[node] >= 0:
                leaves.append(suffixes[node])
                shared.append(lowest)
                lowest = None
                continue
            for below_it in below[first[node] : last[node]]:
                depths[below_it] = depth + ends[below_it] - starts[below_it]
                stack.append(below_it)

        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.least = [np.array(shared, np.int32)]
        while 2 ** len(self.least) <= len(shared):
            row, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for i in np.unique(level):
            of = level == i
            found[of] = np.minimum(self.least[i][low[of]], self.least[i][high[of] - 2**i])
        return found


def lyndon_ends(rank: list[int]) -> Iterator[tuple[int, int]]:
    """Each place and the next one with a smaller rank."""
    waiting = []
    for place, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            yield waiting.pop(), place
        waiting.append(place)


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of `SHORTEST` symbols or more, by start and period. Symbols are above 0."""
    size = len(symbols)
    after = CommonPrefixes(np.append(symbols, 0))
    before = CommonPrefixes(np.append(symbols[::-1], 0))
    rank = after.rank[:size]
    pairs = np.array([*lyndon_ends(rank.tolist()), *lyndon_ends((-rank).tolist())], np.int64).reshape(-1, 2)
    a, b = pairs[:, 0], pairs[:, 1]
    start, end = a - before.at(size - a, size - b), b + after.at(a, b)
    long_enough = end - start >= np.maximum(SHORTEST, 2 * (b - a))
    found = np.stack([start, b - a, end - start], 1)[long_enough]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each list of words: rows of start, length and period, by start and period."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    numbers: dict[object, int] = {}
    symbols: list[int] = []
    parts: list[tuple[int, int, int]] = []  # place in `symbols`, text, place in the text

    def search() -> None:
        if parts:
            runs = find_runs(np.array(symbols))
            edges = np.searchsorted(runs[:, 0], [at for at, _, _ in parts] + [len(symbols)])
            for (at, text, start), low, high in zip(parts, edges, edges[1:]):
                found[text].append(runs[low:high] + [start - at, 0, 0])
        for kept in (numbers, symbols, parts):
            kept.clear()

    for text, words in enumerate(texts):
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        for start, end in repetitive_stretches(hashes):
            parts.append((len(symbols), text, start))
            symbols += [numbers.setdefault(word, len(numbers) + 1) for word in words[start:end]]
            symbols.append(numbers.setdefault(len(parts), len(numbers) + 1))  # occurs once, so that no run goes on past it
            if len(symbols) >= TREE_WORDS:
                search()
    search()
    return [np.concatenate([np.empty((0, 3), np.int64), *runs]) for runs in found]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for every row of `docs` (doc_id, text).

    Words are separated by the space and the controls 9 to 13 and numbered from
    0. `runs` has the start, length and period of each run of twelve words or
    more, by start and then period. `collapsed` is the text with each run cut
    down to its first period, and one space between words. NULL, empty and
    blank texts have no runs and collapse to ''. Every row is looked at by
    itself, so repeated rows give repeated results.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            texts = [(text.as_py() or "").encode().split() for text in batch.column("text")]
            runs = runs_of_texts(texts)
            rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
            fields = [pa.array(rows[:, i]) for i in range(3)]
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            collapsed = pa.array([b" ".join(without_repeats(*each)).decode() for each in zip(texts, runs)], pa.string())
            yield pa.record_batch([batch.column("doc_id"), lists, collapsed], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def summary(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, from `periodic_runs`.

    Of several longest runs, the one with the smallest start counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.concat_ws("\n", lines), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["col2"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["col3"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["col3"]).alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
