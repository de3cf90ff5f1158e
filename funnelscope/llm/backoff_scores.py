"""Score documents by a two-word language model of the whole corpus, with stupid backoff.

A word after another scores the share of the first word's occurrences that are
followed by the second. If the corpus has the two words together only once, so
that the document itself may be the only source, the word scores its own share
of all words, times a discount. A document's score is the mean of the logarithms.

Every word counts by itself. The most frequent words, a set number of them, go to
every task as a table with their counts, and a pair of them is one number. All other
words are known by a hash; their counts are joined by a shuffle, for just those
places where a score needs them. So the table's size changes the speed, not the scores.
Pairs are counted per document first. Pairs that a noticeable share of all
documents have, of which there can only be so many, are counted with the words and
scored where the text is read. All others are dealt out by their hash, so that
each is counted and scored in one place, and the scores are summed per document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.text import slices
from funnelscope.plans.storage import write_and_read

FLUSH = 500_000
ID_BITS = 24
COMMON_SHARE = 0.0002  # of the documents; pairs above it are scored without a shuffle
SAMPLE, SAMPLE_TASKS = 40_000, 4  # documents that tell which pairs those are
FILTER_BITS = 22
LONGEST = 64  # bytes; longer words are held as a digest
HASHED = -(1 << 63)  # this bit marks the hash of a rare word, or of a pair with one
MIX = np.int64(0x1E3779B97F4A7C15)


def _words(text: str | None) -> list[bytes]:
    """Words are lower-cased in A-Z and separated by the space and the controls 9 to 13."""
    words = (text or "").encode().lower().split()
    if words and len(max(words, key=len)) > LONGEST:
        return [word if len(word) <= LONGEST else xxhash.xxh3_128_hexdigest(word).encode() for word in words]
    return words


def _common_pairs(docs: DataFrame) -> list[tuple[bytes, bytes]]:
    """Pairs of words that a noticeable share of documents have, as far as a sample of documents shows.

    They are counted apart only to keep them out of the shuffle, so one that the sample misses costs time, not accuracy.
    """
    texts = docs.select("text").filter("text is not null")
    rows = texts.count()
    fraction = min(1.0, SAMPLE / max(1, rows))
    sample = texts.sample(fraction, seed=0).repartition(SAMPLE_TASKS)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[bytes, int] = {}
        found = [np.array([], np.int64)]
        for batch in batches:
            for text in batch.column(0):
                words = np.array([ids.setdefault(word, len(ids)) for word in _words(text.as_py())], np.int64)
                found.append(np.unique(words[:-1] << 32 | words[1:]))
        pairs, holders = np.unique(np.concatenate(found), return_counts=True)
        often = np.flatnonzero(holders >= max(2, COMMON_SHARE / 2 * (len(found) - 1)))
        names = pa.array(list(ids), pa.binary())
        words = [names.take(pa.array(side[often])) for side in (pairs >> 32, pairs & 0xFFFFFFFF)]
        yield pa.record_batch([*words, pa.array(holders[often], pa.int64())], ["first", "second", "n"])

    holders = sample.mapInArrow(held, "first binary, second binary, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
    # A text has so many different pairs, so only so many pairs can be in this share of all texts.
    return [(bytes(r["first"]), bytes(r["second"])) for r in holders.filter(F.col("n") >= COMMON_SHARE * fraction * rows).collect()]


class PairTotals:
    """Counts how often given pairs of words occur in texts."""

    def __init__(self, pairs: list[tuple[bytes, bytes]]):
        self.ids = {word: i for i, word in enumerate(dict.fromkeys(word for pair in pairs for word in pair), 1)}
        numbers = np.array([self.ids[first] << ID_BITS | self.ids[second] for first, second in pairs], np.int64)
        order = np.argsort(numbers)
        self.pairs = numbers[order]
        self.names = [b" %d" % i for i in order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)  # most other pairs miss it, and need no search
        self.maybe[self._place(self.pairs)] = True
        self.totals = np.zeros(len(pairs), np.int64)

    @staticmethod
    def _place(pairs: np.ndarray) -> np.ndarray:
        return (pairs * MIX).view(np.uint64) >> np.uint64(64 - FILTER_BITS)

    def add(self, words: list[bytes]) -> None:
        """Count the pairs of some texts, given as one list with an empty word after each text."""
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int64, len(words))
        pairs = (ids[:-1] << ID_BITS | ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)]
        pairs = pairs[self.maybe[self._place(pairs)]]
        if len(self.pairs) and len(pairs):
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            self.totals += np.bincount(at[self.pairs[at] == pairs], minlength=len(self.pairs))


def _counts(docs: DataFrame, pairs) -> DataFrame:
    """word and n for every word that occurs again, and for the given pairs, which are written as a space and their place in the list.

    An empty word has the number of all words.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        total = 0
        common = PairTotals(pairs.value)

        def out(words, times) -> pa.RecordBatch:
            return pa.record_batch([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "n"])

        for batch in slices(batches, 100):
            flat: list[bytes] = []
            for text in batch.column(0):
                words = _words(text.as_py())
                seen.update(words)
                total += len(words)
                flat += words
                flat.append(b"")
            common.add(flat)
            if len(seen) > FLUSH:
                yield out(seen.keys(), seen.values())
                seen = Counter()
        yield out(seen.keys(), seen.values())
        yield out([*common.names, b""], [*common.totals.tolist(), total])

    found = docs.select("text").mapInArrow(counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return found.filter((F.col("n") > 1) | (F.length("word") == 0))


def _vocabulary(counts: DataFrame, size: int) -> dict[bytes, int]:
    """At most `size` of the most frequent words, with their counts."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).count()  # eight for each power of two
    so_far = F.sum("count").over(Window.orderBy(F.desc("level")))
    least = levels.withColumn("so_far", so_far).filter(F.col("so_far") <= size).agg(F.min("level")).first()[0]
    return {} if least is None else {bytes(r["word"]): r["n"] for r in counts.filter(level >= least).collect()}


class WordPairs:
    """Turns texts into word ids and pairs of them; a pair is one number."""

    def __init__(self, ids: dict[bytes, int]):
        self.find = ids.get

    def words(self, text: str | None) -> np.ndarray:
        """The text's word ids; a rare word has its hash, which is negative."""
        find, hashed = self.find, xxhash.xxh64_intdigest
        return np.array([find(word) or hashed(word, 42) | HASHED for word in _words(text)], dtype=np.int64)

    def frequent(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of frequent words and how often the text has each."""
        first, second = words[:-1], words[1:]
        return np.unique(((first << ID_BITS) | second)[(first > 0) & (second > 0)], return_counts=True)

    def rare(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs with a rare word, how often the text has each, and both words of each."""
        at = np.flatnonzero((words[:-1] < 0) | (words[1:] < 0))
        first, second = words[at], words[at + 1]
        pairs, where, times = np.unique((first * MIX + second) | HASHED, return_index=True, return_counts=True)
        return pairs, times, first[where], second[where]


def score(docs: DataFrame, vocabulary_size: int = 200_000, discount: float = 0.4) -> DataFrame:
    """doc_id, n_words and score: the mean natural logarithm of the words' scores.

    NULL, empty and blank texts have 0 words and a NULL score. The first word of a
    text scores its share of all words. Repeated rows are scored one by one, and
    each adds to the counts. `vocabulary_size` is the number of words that every
    task holds in memory; scores don't depend on it.
    """
    context = docs.sparkSession.sparkContext
    pairs = _common_pairs(docs)
    found = write_and_read(_counts(docs, context.broadcast(pairs)), "word_counts")
    is_pair = F.contains("word", F.lit(b" "))
    counts = found.filter(~is_pair & (F.length("word") > 0))
    total = found.filter(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    known = _vocabulary(counts, vocabulary_size)
    ids = context.broadcast({word: i for i, word in enumerate(known, 1)})
    # Logarithms of word counts by id; 0 stands for rare words, whose counts are joined later.
    logs = context.broadcast(np.log(np.array([1, *known.values()], dtype=np.float64)))
    of_total, cost = math.log(total or 1), math.log(discount)
    # Pairs of which a word is not in the vocabulary are counted like all less common ones.
    named = [(*map(ids.value.get, pairs[int(r["word"])]), r["n"]) for r in found.filter(is_pair).collect()]
    totals = sorted((first << ID_BITS | second, n) for first, second, n in named if first and second)
    common = context.broadcast(tuple(np.array(totals, dtype=np.int64).reshape(-1, 2).T))

    def backed_off(pair: np.ndarray) -> np.ndarray:
        return cost + logs.value[pair & ((1 << ID_BITS) - 1)] - of_total

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's score as if the corpus had its less common pairs once, without pairs that have a rare word; and all those pairs."""
        split, log, (pairs, totals) = WordPairs(ids.value), logs.value, common.value
        for batch in slices(batches):
            rows = []
            for text, row in zip(batch.column("text"), batch.column("row")):
                words = split.words(text.as_py())
                found, times = split.frequent(words)
                sum_ = float(log[words[0]] - of_total) if len(words) and words[0] > 0 else 0.0
                if len(pairs) and len(found):
                    at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
                    hit = pairs[at] == found
                    sum_ += float((times[hit] * (np.log(totals[at[hit]]) - log[found[hit] >> ID_BITS])).sum())
                    found, times = found[~hit], times[~hit]
                sum_ += float((times * backed_off(found)).sum())
                first = second = words[:0]
                if len(words) and words.min() < 0:
                    mixed, often, first, second = split.rare(words)
                    if words[0] < 0:  # scores like the second word of a pair that only this row has
                        sum_ -= cost
                        mixed, often, first, second = (np.append(x, y) for x, y in ((mixed, ~row.as_py()), (often, 1), (first, 0), (second, words[0])))
                    found, times = np.append(mixed, found), np.append(often, times)
                rows.append((len(words), sum_, found, times, first, second))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.int64(), pa.float64(), *[pa.list_(pa.int64())] * 4)
            made = [pa.array(c, k) for c, k in zip(columns, kinds)]
            names = ["doc_id", "row", "n_words", "sum", "pair", "times", "first", "second"]
            yield pa.record_batch([batch.column("doc_id"), batch.column("row"), *made], names)

    @F.pandas_udf("double")
    def gain(pair: pd.Series, n: pd.Series, word: pd.Series) -> pd.Series:
        """What a pair adds to the score if the corpus has it `n` times; `word` is the one whose count it takes, 0 in pairs of frequent words."""
        pair, word, log_n = np.maximum(pair.to_numpy(), 0), word.to_numpy(), np.log(np.maximum(n.to_numpy(), 1))
        log, again = logs.value[np.maximum(word, 0)], n.to_numpy() > 1
        frequent = np.where(again, log_n - logs.value[pair >> ID_BITS] - backed_off(pair), 0.0)
        return pd.Series(np.where(word == 0, frequent, np.where(again, log_n - log, cost + log - of_total)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    started = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        partly, f"doc_id {kind}, row long, n_words long, sum double, pair array<long>, times array<long>, first array<long>, second array<long>"
    )
    # Pairs with a rare word come first, so the shorter lists of words belong to them.
    dealt = started.select("*", F.posexplode_outer(F.arrays_zip("pair", "times", "first", "second")).alias("at", "other"))
    first = F.coalesce(F.col("at") == 0, F.lit(True))  # what holds for the document is sent once
    dealt = dealt.select(
        "row",
        F.coalesce("other.pair", -F.col("row") - 1).alias("pair"),  # not NULL, which would be one key for many documents
        F.coalesce("other.times", F.lit(0)).alias("times"),
        F.col("other.first").alias("first"),
        F.col("other.second").alias("second"),
        *[F.when(first, F.col(c)).alias(c) for c in ("doc_id", "n_words", "sum")],
    )
    n = F.sum("times").over(Window.partitionBy("pair"))
    word = F.coalesce(F.when(F.col("n") > 1, F.col("first")).otherwise(F.col("second")), F.lit(0))
    counted = dealt.withColumn("n", n).withColumn("word", word).filter("n > 1 or n_words is not null or word <> 0")
    more = F.col("times") * gain("pair", "n", "word")
    # Both parts have the same columns, so that the pairs are dealt out once for both.
    columns = ["row", "doc_id", "n_words", "sum"]
    frequent = counted.filter("word >= 0").select(*columns, more.alias("more"))
    word_logs = counts.select(F.xxhash64("word").bitwiseOR(F.lit(HASHED)).alias("word"), F.log("n").alias("log"))
    of_word = F.col("times") * F.coalesce("log", F.lit(0.0)) * F.when(F.col("n") > 1, -1).otherwise(1)
    rare = counted.filter("word < 0").join(word_logs, "word", "left").select(*columns, (more + of_word).alias("more"))
    scored = frequent.unionAll(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), (F.coalesce(F.sum("sum"), F.lit(0.0)) + F.sum("more")).alias("sum")
    )
    return scored.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("sum") / F.col("n_words")).alias("score"))
