"""Finds faults in the structure of conversations and repairs them with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs.  The cheapest edits come from dynamic programming over
the turns.  Its cost vectors, one cost for each role that may come before, are
first computed from the end backwards and kept only at checkpoints, one for each
square root of the number of turns.  The walk forward computes them anew one
block at a time and takes, of all edits that keep the cost, the first in ASCII
order.  A conversation is two characters a turn here; texts stay spread over all
tasks and are joined to the edits afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.frames import small_batches, written

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."

# States are the role before: none yet, system, user, assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

EDIT_ROWS = 10_000  # rows of one Arrow batch, and characters joined at a time
_PARTITION_BITS = 33  # monotonically_increasing_id() numbers the rows of a partition in the lower bits


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(2):  # no repair needs more than two insertions in a row
        costs = [min(cost, COST[INSERT] + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_AT_END = _with_inserts([0, math.inf, math.inf, 0])


def _moves(state: int, initial: str, fault: str) -> Iterator[tuple[str, float, int]]:
    """Edits of one turn in ASCII order, but for insertions: name, cost and the state after it."""
    yield DELETE, COST[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    role = _INITIALS.get(initial)
    if role == _NEXT[state] or role == _SYSTEM and state == _START:
        yield KEEP, COST[KEEP] + more, role
    yield REROLE, COST[REROLE] + more, _NEXT[state]


def _before(after: tuple[float, ...], initial: str, fault: str) -> tuple[float, ...]:
    return _with_inserts([min(cost + after[to] for _, cost, to in _moves(state, initial, fault)) for state in range(4)])


def cheapest_edits(codes: str) -> Iterator[tuple[str, int | None, int, int | None]]:
    """Edit, number of the turn (null for an insertion), cost and new role state of each step of the repair.

    ``codes`` has two characters for each turn: the initial of its role and its fault.
    """
    turns = len(codes) // 2
    block = math.isqrt(turns) + 1
    kept, costs = {}, _AT_END
    for turn in range(turns - 1, -1, -1):
        if (turn + 1) % block == 0 or turn == turns - 1:
            kept[turn // block] = costs  # those behind the last turn of the block
        costs = _before(costs, codes[2 * turn], codes[2 * turn + 1])
    state = _START
    for start in range(0, turns, block):
        end = min(start + block, turns)
        vectors = [kept.pop(start // block)]
        for turn in range(end - 1, start - 1, -1):
            vectors.append(_before(vectors[-1], codes[2 * turn], codes[2 * turn + 1]))
        for turn in range(start, end):
            here, after = vectors.pop(), vectors[-1]
            while True:
                tight = [m for m in _moves(state, codes[2 * turn], codes[2 * turn + 1]) if m[1] + after[m[2]] == here[state]]
                if COST[INSERT] + here[_NEXT[state]] == here[state] and (not tight or tight[0][0] > INSERT):
                    state = _NEXT[state]
                    yield INSERT, None, COST[INSERT], state
                    continue
                edit, cost, state = tight[0]
                yield edit, turn, cost, state if edit == REROLE else None
                break
    while _AT_END[state]:
        state = _NEXT[state]
        yield INSERT, None, COST[INSERT], state


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each conversation, in batches of bounded size whatever its length."""
    names, rows = ["conv_id", "step", "at", "edit", "role", "cost"], []

    def packed() -> pa.RecordBatch:
        types = [conv_type, pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        conv_type = batch.schema.field("conv_id").type
        for conv_id, pieces in zip(batch["conv_id"].to_pylist(), batch["pieces"], strict=True):
            pieces = [(piece["first"].as_py(), piece["codes"].as_py()) for piece in pieces]
            codes, begin, number = "".join(c for _, c in pieces), 0, 0
            for step, (edit, turn, cost, role) in enumerate(cheapest_edits(codes)):
                at = None
                if turn is not None:
                    while turn - begin >= len(pieces[number][1]) // 2:
                        begin, number = begin + len(pieces[number][1]) // 2, number + 1
                    at = pieces[number][0] + turn - begin
                rows.append((conv_id, step, at, edit, _NAMES.get(role), cost))
                if len(rows) == EDIT_ROWS:
                    yield packed()
                    rows.clear()
    if rows:
        yield packed()


def _in_order(order: str, value: str) -> Column:
    """The strings of a group joined by an order column."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda x: x[value]), "")


def judged_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, at, turn, role, text, fault`` for each row of a conversation table.

    ``at`` numbers the rows by conversation and turn, nulls first; rows of one
    turn are ordered by role and text.  The first fault of a row counts: no
    visible character, role and text seen before in the conversation, or no
    sentence mark at the end.  A null role or text counts as one space; rows
    without ``conv_id`` are left out.
    """
    small_batches(conversations.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in order[2:]))
    # A long conversation spreads over several partitions.
    rows = written(rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50))).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "conversation_repair")
    same = F.xxhash64("role", "text").alias("same")
    repeated = rows.groupBy("conv_id", same).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("at") > F.col("first"), DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    return rows.withColumn("same", same).join(repeated, ["conv_id", "same"], "left").select("at", "turn", *order[:1], *order[2:], fault.alias("fault"))


def _shapes(turns: DataFrame) -> DataFrame:
    """For each conversation its fault counts and ``pieces``, the codes of its rows by partition."""
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial.isin(*_INITIALS), initial).otherwise("-"), "fault")
    counts = {name: F.count_if(F.col("fault") == fault) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
    pieces = (turns.withColumn("code", code).groupBy("conv_id", F.shiftright("at", _PARTITION_BITS).alias("piece"))
              .agg(F.min("at").alias("first"), _in_order("at", "code").alias("codes"), *(c.alias(name) for name, c in counts.items())))
    return pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("pieces"),
                                         *(F.sum(name).alias(name) for name in counts))


def _repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    kept = edits.where(F.col("edit") != DELETE).withColumnRenamed("role", "new_role")
    return kept.join(turns.select("at", "turn", "role", "text"), "at", "left").select(
        "conv_id", "step", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The conversations after repair: ``conv_id, step, turn, role, text, edit`` in the order of ``step``.

    See ``judged_turns`` for the order and faults of the rows.  Blank and
    repeated rows go; others can stay, get another role, or go.  Inserted turns
    have an empty text and no ``turn``.
    """
    turns = written(judged_turns(conversations), "conversation_repair")
    return _repaired(turns, _edits(_shapes(turns)))


def _edits(shapes: DataFrame) -> DataFrame:
    conv_type = shapes.schema["conv_id"].dataType.simpleString()
    return written(shapes.select("conv_id", "pieces").mapInArrow(
        _walk, f"conv_id {conv_type}, step long, at long, edit string, role string, cost long"), "conversation_repair")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, which come sorted; only a running hash is kept."""
    own, digest, done = None, None, []
    schema = None
    for batch in batches:
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("sha256", pa.string())])
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is None or conv_id != own:
                if digest is not None:
                    done.append({"conv_id": own, "sha256": digest.hexdigest()})
                own, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    if digest is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": own, "sha256": digest.hexdigest()}], schema)


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conversation.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the rows by their first fault, and
    ``illegal`` the neighbours whose roles cannot follow each other.  ``cost`` is
    that of the cheapest edits, ``audit`` their initials, and ``repaired_sha256``
    the hash of the repaired ``role:text`` lines.
    """
    turns = written(judged_turns(conversations), "conversation_repair")
    shapes = written(_shapes(turns), "conversation_repair")
    edits = _edits(shapes)
    conv_type = shapes.schema["conv_id"].dataType.simpleString()

    numbers = turns.where("turn is not null").groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    audits = (edits.groupBy("conv_id", F.expr(f"step div {EDIT_ROWS}").alias("part"))
              .agg(_in_order("step", "edit").alias("edits"), F.sum("cost").alias("cost"))
              .groupBy("conv_id").agg(_in_order("part", "edits").alias("audit"), F.sum("cost").alias("cost")))
    digests = (_repaired(turns, edits).select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "step")
               .select("conv_id", "line").mapInArrow(_digests, f"conv_id {conv_type}, sha256 string"))

    initials = F.regexp_replace(F.array_join("pieces.codes", ""), "(.).", "$1")
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    return (shapes.withColumn("illegal", illegal).join(numbers, "conv_id", "left").join(audits, "conv_id", "left")
            .join(digests, "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
