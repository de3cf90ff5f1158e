"""What the text operators share: words, sizes, keys and joins against a side of checked size."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the controls 9 to 13.
SPACE = "[\\x20\\x09-\\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL and for blank text."""
    body = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(F.length(body) == 0, F.array().cast("array<string>")).otherwise(F.split(body, SPACE))


def n_words(text: Column) -> Column:
    """Number of words: the places where a word starts."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def utf8_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def unit_interval(*cols: Column) -> Column:
    """A repeatable, evenly spread number in [0, 1) made from the given values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def hinted(side: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow side of a join for broadcasting if a count shows that it has few rows.

    `side` must be cheap to count (a written table) and hold a few numbers a
    row. A longer side stays unmarked, so that the join shuffles both sides.
    """
    return F.broadcast(side) if side.limit(max_rows + 1).count() <= max_rows else side


@functools.lru_cache(maxsize=2)
def tokenizer(definition: str):
    """The tokenizer of a definition for the tokenizers library, made once per Python process.

    It works on the task's own core; threads of its own would each keep memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that what a task makes of long texts stays small."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))
