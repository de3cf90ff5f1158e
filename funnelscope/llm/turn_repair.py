"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation has an optional system turn and then pairs of user and
assistant turns, or no turn at all. Turns may be kept, given another role,
deleted, or inserted without text. Blank and repeated turns must go.

Turns are sorted over the whole table and cut into blocks, so that a long
conversation spreads over many tasks:

1. In each block, costs are worked out from the last turn to the first, for every
   state that the turns before may leave it in. A few numbers for each block then
   tell what the rest of its conversation costs.
2. Edits that cost no more than the best way on are arcs between nodes (turn, state).
   Nodes are ranked by their next edit, then by their next two, four and so on: a
   node's rank and that of the node which its pointer, doubled each time, has
   reached make its next rank. Each edit leads to one node only, so the arc whose
   initial ranks least starts the least path, and the pointers lead along it. Equal
   ranks are equal audits, which are spelled out once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.text import SPACE_CHARS
from funnelscope.plans.storage import write_and_read

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; the last one comes on top for a truncated turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # states: what the repaired conversation ends with so far
NEXT = (USER, USER, ASSISTANT, USER)  # the state after another user or assistant turn
NEVER = 10**15
END_COSTS = [0, 2 * INSERT, INSERT, 0]  # what each state costs at the end of a conversation
LEGAL = [1, 6, 9]  # neighbouring roles, the first one times 4: system and user, user and assistant, assistant and user
FORCED = 8  # added to a turn's kind if it must go; a kind is the role (by initial: s 0, u 1, a 2, others 3), plus 4 if truncated
BLOCK_BITS = 12  # of a turn's number within its partition: 4096 turns a block
NODES_AT_ONCE = 1 << 17
STEPS = "array<struct<place: long, role: string>>"


def state_if_kept(role: int, state: int) -> int | None:
    """The state after a turn that keeps its role, if it may follow."""
    if role == 0:
        return SYSTEM if state == START else None
    if role == 1:
        return USER if state != USER else None
    return ASSISTANT if role == 2 and state == USER else None


class Arcs:
    """The best edit in each state, by kind of turn and by what each state costs after it.

    `edits` holds four (initial, way to the next node) for every case met so far. A node is a
    turn's number times four plus the state.
    """

    LAST, CUT = 1, 2  # places in `edits` for the end of a conversation and of a block before it

    def __init__(self):
        end = ("", 0)
        self.edits = [[("D", 4)] * 4, [end, ("I", 1), ("I", 1), end], [end] * 4]
        self.known: dict[tuple, tuple[int, tuple[int, ...], int]] = {}

    def _before(self, kind: int, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], int]:
        role, extra = kind % 4, TRUNCATED * (kind // 4)
        costs, ways = [], []
        for state in range(4):
            way = {"D": (DELETE + after[state], 4), "R": (REROLE + extra + after[NEXT[state]], 4 + NEXT[state] - state)}
            kept = state_if_kept(role, state)
            if kept is not None:
                way["K"] = (extra + after[kept], 4 + kept - state)
            ways.append(way)
            costs.append(min(cost for cost, _ in way.values()))
        for state in (USER, ASSISTANT, START, SYSTEM):
            ways[state]["I"] = (INSERT + costs[NEXT[state]], NEXT[state] - state)
            costs[state] = min(costs[state], ways[state]["I"][0])
        self.edits.append([min((name, to) for name, (cost, to) in way.items() if cost == least) for way, least in zip(ways, costs)])
        return *relative(costs), len(self.edits) - 1

    def of_block(self, kinds: list[int], copies: list[int], after: list[int]) -> tuple[list[int], list[int]]:
        """What each state costs before the turns, and the place in `edits` of each turn."""
        total, costs = relative(after)
        places = []
        for kind, count in zip(reversed(kinds), reversed(copies)):
            if kind >= FORCED:
                total += DELETE * count
                places.append(0)
                continue
            found = self.known.get((kind, costs))
            if found is None:
                found = self.known[kind, costs] = self._before(kind, costs)
            added, costs, place = found
            total += added
            places.append(place)
        return [min(total + cost, NEVER) for cost in costs], places[::-1]


def relative(costs: list[int]) -> tuple[int, tuple[int, ...]]:
    """The least of the costs, and the others above it."""
    least = min(costs)
    return least, tuple(NEVER if cost >= NEVER // 2 else cost - least for cost in costs)


def apart(kinds: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place in the input, kind and copies of turns; all but the first of equal ones become turns that must go."""
    more = (kinds < FORCED) & (copies > 1)
    at = np.repeat(np.arange(len(kinds)), 1 + more)
    again = np.concatenate([[False], at[1:] == at[:-1]])[: len(at)]
    kind = np.where(again, FORCED, kinds[at])
    return at, kind, np.where(again, copies[at] - 1, np.where(kind < FORCED, 1, copies[at]))


def rank_paths(edits: np.ndarray, ways: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Ranks of the nodes by all their edits, their pointers 1, 2, 4 and more edits on, and how many edits they have."""
    rank, pointer, length = edits, np.arange(len(ways)) + ways, (ways != 0).astype(np.int64)
    pointers = [pointer]
    while ways[pointer].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        pointer = pointer[pointer]
        pointers.append(pointer)
    return rank, pointers, length


def repair_blocks(arcs: Arcs, blocks: list[dict]) -> pa.RecordBatch:
    """The least audits of blocks, one for each state that the turns before may leave; see `_plan`."""
    kinds, copies, places, edits, starts, costs, states = [], [], [], [], [], [], []
    size = 0
    for block in blocks:
        at, kind, count = apart(block["kind"], block["copies"])
        cost, chosen = arcs.of_block(kind.tolist(), count.tolist(), block["after"])
        edits += [*chosen, Arcs.LAST if block["last"] else Arcs.CUT]
        copies += [count, [1]]
        places += [block["place"][at], [-1]]
        for state in range(1 if block["first"] else 4):
            starts.append(4 * size + state)
            costs.append(cost[state])
        size += len(chosen) + 1
    copies, places, starts = np.concatenate(copies).repeat(4), np.concatenate(places).repeat(4), np.array(starts)
    initials = np.array([[ord(name or " ") for name, _ in way] for way in arcs.edits], np.int64)[edits].ravel()
    ways = np.array([[to for _, to in way] for way in arcs.edits], np.int64)[edits].ravel()
    rank, pointers, length = rank_paths(np.unique(initials * (copies.max() + 1) + copies, return_inverse=True)[1], ways)

    ends = np.concatenate([[0], np.cumsum(length[starts])])
    start = np.repeat(np.arange(len(starts)), length[starts])
    step, node = np.arange(ends[-1]) - ends[start], starts[start]
    for i, pointer in enumerate(pointers):
        node = np.where(step >> i & 1, pointer[node], node)

    _, first, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    spelled = [initials[path].astype(np.uint8).repeat(copies[path]).tobytes().decode() for path in (node[ends[i] : ends[i + 1]] for i in first)]
    stays = initials[node] != ord("D")
    node, start = node[stays], start[stays]
    own = initials[node] == ord("K")
    role = np.array(["", "", "user", "assistant"], object)[pointers[0][node] % 4]
    steps = [pa.array(places[node], pa.int64(), mask=initials[node] == ord("I")), pa.array(role, pa.string(), mask=own)]
    bounds = np.searchsorted(start, np.arange(len(starts) + 1)).astype(np.int32)
    return pa.record_batch(
        {
            "entry": pa.array(starts % 4, pa.int32()),
            "leaves": pa.array(pointers[-1][starts] % 4, pa.int32()),
            "cost": pa.array(costs, pa.int64()),
            "audit": pa.array(spelled, pa.string()).take(pa.array(same)),
            "steps": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(steps, ["place", "role"])),
        }
    )


def _sorted(turns: DataFrame) -> DataFrame:
    """Different turns with their number of copies and their place in the order of the whole table."""
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64)).sortWithinPartitions("conv_id", "turn", "role", "text")
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACE_CHARS)), -1, 1)
    return write_and_read(rows.withColumns({"place": F.monotonically_increasing_id(), "key": F.sha2("text", 256), "last": last}), "turns")


def _marked(rows: DataFrame) -> DataFrame:
    """The sorted turns without their texts, with the first fault that each has."""
    earliest = rows.filter("last <> ''").groupBy("conv_id", "role", "key").agg(F.min("place").alias("place"), F.lit(True).alias("new"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    found = rows.join(earliest.select("place", "new"), "place", "left")
    return write_and_read(found.select("conv_id", "turn", "place", "copies", "role", fault.alias("fault")), "marked_turns")


def _blocks(marked: DataFrame) -> DataFrame:
    """The turns of each conversation in blocks, and whether a block is the first or last one of it."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    kind = role + F.when(F.col("fault").isin("blank", "duplicate"), FORCED).when(F.col("fault") == "truncated", 4).otherwise(0)
    unit = F.struct("place", kind.alias("kind"), "copies")
    blocks = marked.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list(unit)).alias("units"))
    by = Window.partitionBy("conv_id").orderBy("block")
    previous = F.lag(F.element_at("units", -1)["kind"] % 4).over(by)
    return blocks.withColumns({"previous": previous, "first": previous.isNull(), "last": F.lead("block").over(by).isNull()})


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[dict]]]:
    """Blocks in groups of bounded size, with their turns as arrays."""
    for batch in batches:
        units = batch.column("units")
        values, ends = units.flatten(), np.concatenate([[0], np.cumsum(units.value_lengths())])
        fields = {name: values.field(name).to_numpy() for name in ("place", "kind", "copies")}
        group = (8 * ends // NODES_AT_ONCE)[:-1]
        for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(group)) + 1):
            part = batch.slice(int(rows[0]), len(rows))
            about = part.drop_columns(["units"]).to_pylist()
            yield part, [{k: v[ends[i] : ends[i + 1]] for k, v in fields.items()} | more for i, more in zip(rows, about)]


def _costs_after(blocks: DataFrame, kind: str) -> DataFrame:
    """For each block of a conversation that has several, what every state after it costs in the rest."""

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arcs = Arcs()
        for part, rows in _block_rows(batches):
            found = []
            for row in rows:
                _, kinds, copies = apart(row["kind"], row["copies"])
                found.append([c for end in range(4) for c in arcs.of_block(kinds.tolist(), copies.tolist(), [0 if s == end else NEVER for s in range(4)])[0]])
            columns = [part.column("conv_id"), part.column("block"), pa.array(found, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["conv_id", "block", "through"])

    def rest(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by([("block", "descending")])
        after, found = END_COSTS, []
        for costs in parts.column("through").to_pylist():
            found.append(after)
            after = [min(NEVER, *(costs[4 * end + state] + after[end] for end in range(4))) for state in range(4)]
        return pa.table([parts.column("conv_id"), parts.column("block"), pa.array(found, pa.list_(pa.int64()))], ["conv_id", "block", "after"])

    several = blocks.filter("not (first and last)").select("conv_id", "block", "units")
    costs = several.mapInArrow(through, f"conv_id {kind}, block long, through array<long>")
    return costs.groupBy("conv_id").applyInArrow(rest, f"conv_id {kind}, block long, after array<long>")


def illegal_neighbours(kinds: np.ndarray, copies: np.ndarray, previous: int | None) -> int:
    """Number of neighbouring turns whose roles may not follow each other; equal turns are such neighbours, too."""
    roles = np.concatenate([[] if previous is None else [previous], kinds % 4]).astype(np.int64)
    return int((copies - 1).sum() + (~np.isin(4 * roles[:-1] + roles[1:], LEGAL)).sum())


def _plan(blocks: DataFrame, kind: str) -> DataFrame:
    """Cost, audit, illegal neighbours and remaining turns of each block, in the least way through its conversation."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arcs = Arcs()
        for part, rows in _block_rows(batches):
            of = np.repeat(np.arange(len(rows)), [1 if row["first"] else 4 for row in rows])
            illegal = np.array([illegal_neighbours(row["kind"], row["copies"], row["previous"]) for row in rows], np.int64)
            about = part.select(["conv_id", "block", "alone"]).take(pa.array(of))
            found = repair_blocks(arcs, rows)
            yield pa.record_batch([*about.columns, pa.array(illegal[of]), *found.columns], [*about.schema.names, "illegal", *found.schema.names])

    def follow(parts: pa.Table) -> pa.Table:
        leaves = {(row["block"], row["entry"]): row["leaves"] for row in parts.select(["block", "entry", "leaves"]).to_pylist()}
        state, taken = START, []
        for block in sorted({block for block, _ in leaves}):
            taken.append((block, state))
            state = leaves[block, state]
        found = [parts.column("conv_id")[: len(taken)], pa.array([b for b, _ in taken], pa.int64()), pa.array([s for _, s in taken], pa.int32())]
        return pa.table(found, ["conv_id", "block", "entry"])

    after = F.coalesce("after", F.array(*map(F.lit, END_COSTS)).cast("array<long>")).alias("after")
    ready = blocks.withColumn("alone", F.expr("first and last")).join(_costs_after(blocks, kind), ["conv_id", "block"], "left")
    ready = ready.select("conv_id", "block", "alone", "units", "previous", "first", "last", after)
    columns = f"conv_id {kind}, block long, alone boolean, illegal long, entry int, leaves int, cost long, audit string, steps {STEPS}"
    found = write_and_read(ready.mapInArrow(repair, columns), "repaired_blocks")
    several = found.filter("not alone")
    taken = several.groupBy("conv_id").applyInArrow(follow, f"conv_id {kind}, block long, entry int")
    return found.filter("alone").unionByName(several.join(taken, ["conv_id", "block", "entry"]).select(*found.columns))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation in `turns` (conv_id, turn, role, text), and its turns after the repair.

    Turns are taken in order of `turn`, NULL first, then of role and text. A
    role is known by its initial (s, u or a). A NULL role or text counts as
    empty. Rows without a conv_id are left out.

    The report has conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbours whose roles may
    not follow each other), cost, and audit: the initials of the cheapest edits
    in order (Keep, Rerole, Delete, Insert), of several such the least one.

    The repaired turns have conv_id, position (ascending, with gaps), role and
    text. A conversation of which nothing is left has none.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = _sorted(turns)
    marked = _marked(rows)
    plan = _plan(write_and_read(_blocks(marked), "turn_blocks"), kind)

    def total(fault: str, count: str) -> Column:
        return F.sum(F.expr(f"if({fault}, {count}, 0)"))

    turn = F.col("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps"),
        total("fault = 'blank'", "copies").alias("blank"),
        (total("fault = 'duplicate'", "copies") + total("fault is null or fault = 'truncated'", "copies - 1")).alias("duplicate"),
        total("fault = 'truncated'", "1").alias("truncated"),
    )
    edits = plan.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.min_by("cost", "block").alias("cost"),
        F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"])).alias("audit"),
    )
    steps = plan.select("conv_id", "block", F.posexplode("steps").alias("step", "turn"))
    steps = steps.select("conv_id", (F.shiftleft("block", 16) + F.col("step")).alias("position"), "turn.*")
    texts = rows.select("place", F.col("role").alias("old_role"), "text")
    kept = steps.join(texts, "place", "left").select(
        "conv_id", "position", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return counts.join(edits, "conv_id"), kept


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's `role:text` lines, in order of `position`.

    The lines of a conversation pass through one task in order, as the digest needs them, and none are kept there.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if conv_id != now:
                    done.append((now, state))
                    now, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame([(key, s.hexdigest()) for key, s in done if s], columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame({"conv_id": [now], "sha256": [state.hexdigest()]})

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return lines.mapInPandas(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def summary(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The report of `repair` and a digest of the repaired turns, for every conv_id of `conversations`.

    One without turns has zeros, an empty audit, and the digest of an empty text.
    """
    report, kept = repair(turns)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select("conv_id").distinct()
    return ids.join(report, "conv_id", "left").join(digests(kept), "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
