"""Pack tokenized documents into as few sequences of a fixed length as possible.

Which pieces share a sequence depends on their lengths alone. So the plan is made
from the number of pieces of each length, a table no longer than a sequence has
tokens. It starts each sequence with the longest piece left and looks for one,
two or three further pieces that fill the gap exactly; if there are none, it
adds the longest piece that fits and looks again. A combination is used as
often as the lengths in it are available, so the plan stays short however many
pieces there are. The pieces then take their places in the plan by their number
among the pieces of the same length.
"""

from __future__ import annotations

import functools
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.places import numbered
from funnelscope.llm.text import hinted, slices, tokenizer
from funnelscope.plans.storage import write_and_read

KEPT_WORDS = 600_000


def _pair(free: np.ndarray, total: int) -> list[int]:
    """Two available lengths with this sum, the longest first; empty if there are none."""
    if total < 2:
        return []
    long = np.arange(total - 1, (total - 1) // 2, -1)
    fits = (free[long] > 0) & (free[total - long] > (long * 2 == total))
    at = int(fits.argmax())
    return [int(long[at]), int(total - long[at])] if fits[at] else []


def _exact(free: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to `gap`; empty if there are none."""
    if free[gap] > 0:
        return [gap]
    if pair := _pair(free, gap):
        return pair
    lengths = np.flatnonzero(free[: gap + 1])
    if not lengths.size:
        return []
    there = np.zeros(2 * len(free))
    there[lengths] = 1
    pair_sums = np.fft.irfft(np.fft.rfft(there) ** 2, len(there)) > 0.5
    for third in lengths[::-1]:
        if pair_sums[gap - third]:
            free[third] -= 1
            pair = _pair(free, gap - int(third))
            free[third] += 1
            if pair:
                return [int(third), *pair]
    return []


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of sequences that have it; together they use up `counts`."""
    free = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        free[length] = n
    plan = []
    while (lengths := np.flatnonzero(free)).size:
        used, gap, left = [int(lengths[-1])], capacity - int(lengths[-1]), free.copy()
        left[used[0]] -= 1
        while gap:
            if exact := _exact(left, gap):
                used += exact
                break
            fitting = np.flatnonzero(left[: gap + 1])
            if not fitting.size:
                break
            used.append(int(fitting[-1]))
            left[fitting[-1]] -= 1
            gap -= int(fitting[-1])
        uses = Counter(used)
        times = min(int(free[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            free[length] -= n * times
        plan.append((used, times))
    return plan


def _words(text: str) -> list[bytes]:
    data = text.encode()
    return (data if b"<|" in data else data.lower()).split()  # case matters in special tokens only


@functools.lru_cache(maxsize=1)
def word_ids(definition: str):
    """A function that gives the ids of all words of some texts, as bytes by word.

    The first words that a Python process meets, the frequent ones among them,
    stay known. A mark at a word's end is encoded apart, as the tokenizer does,
    so that fewer words differ.
    """
    encode, known, passing = tokenizer(definition).encode_batch_fast, {}, []

    def ids_of(texts: list[list[bytes]]) -> dict[bytes, bytes]:
        for word in passing:
            known.pop(word, None)
        passing.clear()
        new = {word for words in texts for word in words if word not in known}
        parts = {word: core for word in new if (core := word.rstrip(b".,;:!?")) != word and core[-1:].isalnum()}
        single = (new - parts.keys()) | set(parts.values()) | {word[len(core) :] for word, core in parts.items()}
        single = [word for word in single if word not in known]
        encoded = encode([word.decode() for word in single], add_special_tokens=False)
        if len(known) >= KEPT_WORDS:
            passing.extend([*single, *parts])
        known.update((word, array("I", e.ids).tobytes()) for word, e in zip(single, encoded))
        known.update((word, known[core] + known[word[len(core) :]]) for word, core in parts.items())
        return known

    return ids_of


def tokenize(
    docs: DataFrame, tokenizer_file: str, end: int, capacity: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",), id_bytes: int = 0
) -> DataFrame:
    """The pieces of every document: `keep` columns, piece, start, length, ids_crc32 and, if wanted, ids.

    `ids` holds the token ids as unsigned little-endian numbers of `id_bytes` bytes
    each: 2 for vocabularies of up to 65,536 tokens, else 4; 0 leaves them out.
    A document's ids are those of its text, then `end`. Documents over `capacity`
    are cut into pieces of that length; the last one may be shorter. The
    tokenizer must drop white space and case and split letters from marks, so that
    words can be encoded one by one.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    last = np.array([end], dtype="<u4").tobytes()

    def stored(part: bytes) -> bytes | None:
        ids = np.frombuffer(part, "<u4")
        if id_bytes == 2 and ids.max() >= 1 << 16:
            raise ValueError("This vocabulary needs 4 bytes for each token id")
        return ids.astype(f"<u{id_bytes}").tobytes() if id_bytes else None

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(definition.value)
        for batch in slices(batches):
            rows, found = [], []
            texts = [_words(value.as_py()) for value in batch.column("_text")]
            known = ids_of(texts)
            for row, words in enumerate(texts):
                ids = b"".join([known[word] for word in words]) + last
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append(row)
                    found.append((piece, start // 4, len(part) // 4, zlib.crc32(part), stored(part)))
            columns = list(zip(*found)) or [[]] * 5
            kept = batch.drop_columns(["_text"]).take(pa.array(rows, pa.int64()))
            made = [pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.record_batch([*kept.columns, *made], [*kept.schema.names, "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(*keep, F.coalesce(text, F.lit("")).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema)
    out = rows.mapInArrow(pieces, schema + ", piece int, start long, length long, ids_crc32 long, ids binary")
    return out if id_bytes else out.drop("ids")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to every piece; `pieces` has a length from 1 to `capacity`.

    Each sequence is filled from offset 0 without gaps. Pieces that are alike in
    every column still get places of their own. An empty table gives an empty result.
    Token ids are read again at the end, so that no sort or numbering moves them.
    """
    whole = pieces = write_and_read(pieces.withColumn("_row", F.monotonically_increasing_id()) if "ids" in pieces.columns else pieces, "pieces")
    pieces = pieces.drop("ids")
    plan = plan_sequences({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    slots, next_free, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, next_free[length], sequence, offset))
            next_free[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    places = pieces.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers, sequences, offsets = places.value.T
        at = np.searchsorted((lengths << 48) + numbers, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + number.to_numpy() - numbers[at], "offset": offsets[at]})

    order = F.xxhash64(*pieces.drop("_row").columns)
    placed = (
        numbered(pieces, ["length"], order, "_number")
        .withColumn("_place", place("length", "_number"))
        .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
        .drop("_number", "_place")
    )
    if "ids" not in whole.columns:
        return placed
    places_of_rows = write_and_read(placed.select("_row", "sequence_id", "offset"), "piece_places")
    return whole.join(hinted(places_of_rows), "_row").drop("_row")
