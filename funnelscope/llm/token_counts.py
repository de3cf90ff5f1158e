"""Count the tokens of every text without encoding the texts.

A byte-level BPE tokenizer first splits a text into pre-tokens (roughly, words
with the space before them) and encodes each alone. So every distinct pre-token
of the corpus is encoded once, and a text's count is the sum over its
pre-tokens. The most frequent pre-tokens, a set number of them, go to every task
as a table, which sums them up where the text is read. The others are joined by
a shuffle, which so holds rare pre-tokens only and has no hot keys.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.text import slices, tokenizer, utf8_bytes
from funnelscope.plans.storage import write_and_read

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Beyond these characters, libraries can differ in which ones they know as letters.
SETTLED = regex.compile(r"[\x00-ԯ -›]*")
FLUSH = 500_000
LONGEST_COMMON = 64


class PreTokens:
    """Splits texts just as the tokenizer does; a special token inside a text is one pre-token."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer(definition)
        self.special = {token["content"] for token in json.loads(definition)["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.find = regex.compile(PRE_TOKEN).findall

    def __call__(self, text: str) -> list[str]:
        if self.special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return [piece for part in parts if part for piece in ([part] if part in self.special else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self.find(text)
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _vocabulary(docs: DataFrame, text: str, definition) -> DataFrame:
    """Every distinct pre-token with its number of occurrences and of tokens."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = PreTokens(definition.value), Counter()
        for batch in slices(batches):
            for value in batch.column(0):
                seen.update(split(value.as_py()))
                if len(seen) > FLUSH:
                    yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])
                    seen = Counter()
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(definition.value).encode_batch_fast
        for batch in slices(batches):
            found = encode(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(map(len, found), pa.int64())], ["piece", "n", "n_tokens"])

    counts = docs.select(text).filter(F.col(text).isNotNull()).mapInArrow(pieces, "piece string, n long")
    return counts.groupBy("piece").agg(F.sum("n").alias("n")).mapInArrow(encoded, "piece string, n long, n_tokens long")


def _common(vocabulary: DataFrame, most: int) -> dict[str, int]:
    """At most `most` of the most frequent pre-tokens, with their number of tokens."""
    short = vocabulary.filter(F.length("piece") <= LONGEST_COMMON)
    level = F.floor(F.log2("n") * 8)
    levels = short.groupBy(level.alias("level")).count()  # a few hundred at most: eight for each power of two
    so_far = F.sum("count").over(Window.orderBy(F.desc("level")))
    least = levels.withColumn("so_far", so_far).filter(F.col("so_far") <= most).agg(F.min("level")).first()[0]
    return {} if least is None else {row["piece"]: row["n_tokens"] for row in short.filter(level >= least).collect()}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), most_common: int = 300_000
) -> DataFrame:
    """The `keep` columns, n_bytes and n_tokens of every document.

    `tokenizer_file` is a byte-level BPE definition for the tokenizers library,
    read on the driver. Counts are those of its `encode` without added special
    tokens. NULL and empty texts have 0 bytes and 0 tokens. Repeated rows
    are counted one by one. An empty table gives an empty result.
    """
    session = docs.sparkSession.sparkContext
    definition = session.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocabulary = write_and_read(_vocabulary(docs, text, definition), "token_vocabulary")
    common = session.broadcast(_common(vocabulary, most_common))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = PreTokens(definition.value), common.value
        for batch in slices(batches):
            totals, rare = [], []
            for value in batch.column("_text"):
                total, others = 0, []
                for piece, n in Counter(split(value.as_py())).items():
                    if (tokens := known.get(piece)) is not None:
                        total += n * tokens
                    else:
                        others.append({"piece": piece, "n": n})
                totals.append(total)
                rare.append(others)
            rest = [batch.column(name) for name in batch.schema.names if name != "_text"]
            names = [name for name in batch.schema.names if name != "_text"]
            kind = pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())]))
            yield pa.record_batch([*rest, pa.array(totals, pa.int64()), pa.array(rare, kind)], [*names, "_known", "_rare"])

    rows = docs.select(
        *keep, utf8_bytes(F.col(text)).alias("n_bytes"), F.monotonically_increasing_id().alias("_row"), F.coalesce(text, F.lit("")).alias("_text")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema)
    per_piece = (
        rows.mapInArrow(summed, schema + ", _known long, _rare array<struct<piece: string, n: long>>")
        .withColumn("_rare", F.explode_outer("_rare"))
        .withColumn("piece", F.col("_rare.piece"))
        .join(vocabulary.select("piece", "n_tokens"), "piece", "left")
    )
    return (
        per_piece.groupBy("_row")
        .agg(
            *[F.first(c).alias(c) for c in (*keep, "n_bytes")],
            (F.first("_known") + F.coalesce(F.sum(F.col("_rare.n") * F.col("n_tokens")), F.lit(0))).alias("n_tokens"),
        )
        .drop("_row")
    )
