"""Remove passages that an earlier document already has.

Texts are cut after sentences and lines, and long sentences also inside, at words
with the smallest hash among their neighbours. So a passage is cut at the same
words wherever it stands. Every run of pieces that just reaches a least number of
words is hashed. A run that occurs more than once in the corpus stays where it
occurs first, by doc_id and position. Everywhere else it is removed, if it and
other repeated runs beside it make up a whole passage and not just a stock phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.text import slices
from funnelscope.plans.storage import write_and_read

WORD_START = r"(?<=[ \t\n\x0B\f\r])(?=[^ \t\n\x0B\f\r])"
SPACES = re.compile(rb"[ \t\n\x0b\f\r]+")
SENTENCE_ENDS = (b".", b"!", b"?")
WINDOW = 12  # of so many words in a row, one at least ends a piece
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _bound(value: Column, then) -> Column:
    """`then(value)` with the value computed once, however often `then` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text with the space after them; put together, they are the text again."""
    return F.split(text, WORD_START)


def _cuts(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places between words where pieces start or end, in order; `ends` marks the last words of sentences and lines."""
    ranks = np.where(ends, hashes >> np.uint64(1), hashes | np.uint64(1 << 63))  # ends of sentences come first
    windows = np.lib.stride_tricks.sliding_window_view(ranks, min(WINDOW, len(ranks)))
    lowest = np.arange(len(windows)) + windows.argmin(axis=1)
    return np.unique(np.concatenate([[0, len(ranks)], np.flatnonzero(ends) + 1, lowest + 1]))


def _runs_of(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and hash of each run of pieces that just reaches `least_words`, forwards or backwards."""
    data = text.lower().encode()
    words, spaces = data.split(), SPACES.findall(data.lstrip())
    if len(words) < least_words:
        return (np.zeros(0, dtype=np.int64),) * 3
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64)
    after = [b"\n" in space or word.endswith(SENTENCE_ENDS) for word, space in zip(words, spaces)]
    cuts = _cuts(hashes, np.array(after + [True] * (len(words) - len(after))))
    ahead, back = np.searchsorted(cuts, cuts + least_words), np.searchsorted(cuts, cuts - least_words, side="right") - 1
    at = np.concatenate([cuts[ahead < len(cuts)], cuts[back[back >= 0]]])
    to = np.concatenate([cuts[ahead[ahead < len(cuts)]], cuts[back >= 0]])
    at, to = np.divmod(np.unique(at * (len(words) + 1) + to), len(words) + 1)
    # Sums of hashes times powers, so that a run's hash is a difference, whatever its length.
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), FACTOR)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:-1])])
    spans = (sums[to] - sums[at]) * powers[::-1][at]
    return at + data[:1].isspace(), to - at, (spans * _unshift(len(words))).view(np.int64)


def _unshift(n: int) -> np.uint64:
    """What undoes a multiplication by the n-th power of FACTOR, so that a run's hash doesn't depend on its text's length."""
    return np.uint64(pow(int(FACTOR), -n, 1 << 64))


def _runs(docs: DataFrame, least_words: int) -> DataFrame:
    """doc_id, text_key, at, length and span: the place and hash of each run, in words."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [_runs_of(text.as_py(), least_words) for text in batch.column("text")]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(at) for at, _, _ in found]), pa.int64())
            at, length, span = (np.concatenate(c) for c in zip(*found))
            keys = [batch.column(c).take(rows) for c in ("doc_id", "text_key")]
            yield pa.record_batch([*keys, pa.array(at, pa.int32()), pa.array(length, pa.int32()), pa.array(span)], ["doc_id", "text_key", "at", "length", "span"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.filter("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInArrow(runs, f"doc_id {kind}, text_key long, at int, length int, span long")


def _without(text: Column, spans: Column) -> Column:
    """The text without the words of the spans: what lies between removed words, put together."""
    gone = F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1)))))

    def rest(x: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), x["gone"], F.array(F.size(x["parts"])))
        between = lambda e: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(e) - 2), lambda i: F.get(e, i + 1) - F.get(e, i) > 1),
            lambda i: F.slice(x["parts"], F.get(e, i) + 2, F.get(e, i + 1) - F.get(e, i) - 1),
        )
        return F.array_join(F.flatten(_bound(edges, between)), "")

    return _bound(F.struct(split_words(text).alias("parts"), gone.alias("gone")), rest)


def _passages(runs: DataFrame, least_passage: int) -> DataFrame:
    """Runs of a document that overlap or follow each other, put together, if they have `least_passage` words or more."""
    runs = runs.groupBy("_doc_id", "_text_key", "at").agg(F.max(F.col("at") + F.col("length")).alias("end"))
    in_order = Window.partitionBy("_doc_id", "_text_key").orderBy("at")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("apart", F.coalesce(F.col("at") > before, F.lit(True)).cast("int"))
    joined = apart.withColumn("passage", F.sum("apart").over(in_order)).groupBy("_doc_id", "_text_key", "passage")
    found = joined.agg(F.min("at").alias("at"), (F.max("end") - F.min("at")).alias("length")).filter(F.col("length") >= least_passage)
    return found.groupBy("_doc_id", "_text_key").agg(F.collect_list(F.struct("at", "length")).alias("_spans"))


def remove_repeated_spans(docs: DataFrame, least_words: int = 12, least_passage: int = 25) -> DataFrame:
    """`docs` with repeated passages removed from all texts but the first, and n_removed.

    `n_removed` is the number of passages that a text lost. Case and the space
    between words don't matter. Every repeat of 50 words or more is found,
    wherever it begins and ends; about a dozen words may stay at either end of it if
    it begins or ends inside a sentence. So passages of which `least_passage` words
    are known to be repeated go, and shorter ones stay, since stock phrases recur in
    texts that have nothing else in common. Repeats within a text are removed, too.
    A text may become empty; its row stays. NULL and empty texts stay as they are.
    Rows that agree in doc_id and text are one document, and keep the same passages.
    A column of `docs` called n_removed is replaced.
    """
    spans = write_and_read(_runs(docs, least_words), "passages")
    place = F.struct("doc_id", "text_key", "at")
    again = spans.groupBy("span").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("span")
    again = write_and_read(again, "repeated_hashes")
    repeated = write_and_read(spans.join(again, "span"), "repeated_passages")
    # Written, so that the joins read plain tables and can divide a passage that very many documents have.
    first = write_and_read(repeated.groupBy("span").agg(F.min(place).alias("first")), "first_places")
    later = repeated.join(first, "span").filter(~place.eqNullSafe(F.col("first")))
    removed = _passages(later.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "at", "length"), least_passage)
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    left = docs.drop("n_removed").join(removed, same, "left")
    changed = F.when(F.col("_spans").isNotNull(), _without(F.col("text"), F.col("_spans")))
    return left.withColumns(
        {"text": F.coalesce(changed, "text"), "n_removed": F.when(F.col("_spans").isNull(), 0).otherwise(F.size("_spans"))}
    ).drop("_doc_id", "_text_key", "_spans")
