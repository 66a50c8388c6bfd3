"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and
assistant turns in alternation.  Turns are reduced to symbols of role and fault.
Equal neighbouring symbols are one run, and the cheapest way on from each of four
states is carried across a run by binary powers of its min-plus transition.  From
the first state on, the choices along the cheapest way are then written out.
"""

from __future__ import annotations

import hashlib
from functools import cache, lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from quarry.llm.texts import BLANKS
from quarry.session import LineageCutter

NONE, TRUNCATED, DUPLICATE, BLANK = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
#: The state that a turn of each role leads to, from each state that allows it.
FOLLOWS = {SYSTEM: {0: 1}, USER: {0: 2, 1: 2, 3: 2}, ASSISTANT: {2: 3}, OTHER: {}}
KEEP, REROLE, DELETE, INSERT, FLAWED = 0, 3, 4, 3, 3
END = (0, 2 * INSERT, INSERT, 0)
Costs = tuple[float, ...]


def symbols(roles: list[str], texts: list[str], again: list[bool]) -> bytes:
    """One byte per turn: 4 * role + fault, where ``again`` tells which turns repeat an earlier one."""
    role = [max(0, "sua".find(r[:1])) if r[:1] in ("s", "u", "a") else OTHER for r in roles]
    ends = [t.rstrip(BLANKS)[-1:] for t in texts]
    return bytes(4 * r + (BLANK if not e else DUPLICATE if d else NONE if e in ".!?" else TRUNCATED)
                 for r, e, d in zip(role, ends, again))


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of everything that can be done with a turn."""
    role, fault = divmod(symbol, 4)
    out = [("D", DELETE, state)]
    if fault in (NONE, TRUNCATED):
        extra = FLAWED * (fault == TRUNCATED)
        out += [("K", KEEP + extra, FOLLOWS[role][state])] if state in FOLLOWS[role] else []
        out += [("R", REROLE + extra, FOLLOWS[r][state]) for r in (USER, ASSISTANT) if state in FOLLOWS[r]]
    return out


def _inserted(state: int) -> int:
    return 3 if state == 2 else 2


@cache
def _power(symbol: int, bit: int) -> tuple[Costs, ...]:
    """The min-plus transition of 2 ** ``bit`` turns with this symbol, insertions before each turn included."""
    if bit:
        half = _power(symbol, bit - 1)
        return tuple(tuple(min(a + b[j] for a, b in zip(row, half)) for j in range(4)) for row in half)
    rows = []
    for state in range(4):
        row, paid = [inf] * 4, 0
        for _ in range(3):  # more insertions in a row never pay
            for _, cost, after in _edits(symbol, state):
                row[after] = min(row[after], paid + cost)
            state, paid = _inserted(state), paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(symbol: int, n: int, after: Costs) -> Costs:
    """The least costs from each state on, ``n`` turns earlier."""
    bit = 0
    while n >> bit:
        if n >> bit & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, bit))
        bit += 1
    return after


@lru_cache(1 << 14)
def _unrolled(symbol: int, n: int, after: Costs, state: int) -> tuple[str, int]:
    """The letters of the cheapest edits for ``n`` equal turns, first in ASCII order among equals, and the next state."""
    if n > 1:
        first, state = _unrolled(symbol, n // 2, _shifted(_before(symbol, n - n // 2, after)), state)
        second, state = _unrolled(symbol, n - n // 2, after, state)
        return first + second, state
    letters, left = "", _before(symbol, 1, after)
    while True:
        ways = [(letter, to) for letter, cost, to in _edits(symbol, state) if cost + after[to] == left[state]]
        if INSERT + left[_inserted(state)] == left[state]:
            ways.append(("I", -1))
        letter, to = min(ways)
        letters += letter
        if letter != "I":
            return letters, to
        state = _inserted(state)


def _shifted(costs: Costs) -> Costs:
    """Only differences matter for choices, and there are few different ones."""
    return tuple(c - min(costs) for c in costs)


def plan_repair(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits: Keep, Rerole, Delete or Insert."""
    runs = [(symbol, len([*same])) for symbol, same in groupby(codes)]
    costs = [END]
    for symbol, n in reversed(runs):
        costs.append(_before(symbol, n, costs[-1]))
    letters, state = [], 0
    for (symbol, n), after in zip(runs, costs[-2::-1]):
        more, state = _unrolled(symbol, n, _shifted(after), state)
        letters.append(more)
    return int(costs[-1][0]), "".join(letters) + "I" * (END[state] // INSERT)


def apply_repair(roles: list[str], texts: list[str], letters: str, answer: bool = False) -> list[str]:
    """The repaired turns as ``role:text``; ``answer`` tells whether an assistant turn is due first."""
    out, turns = [], zip(roles, texts)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        if letter != "K":
            role = "assistant" if answer else "user"
        out.append(f"{role}:{text}")
        answer = role[:1] == "u"
    return out


def faults(codes: bytes) -> dict[str, int]:
    """How many turns are blank, duplicate or truncated, and how many neighbours may not follow each other."""
    kinds = codes.translate(bytes(i % 4 for i in range(256)))
    roles = codes.translate(bytes(i // 4 for i in range(256)))
    legal = sum(pair in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for pair in zip(roles, roles[1:]))
    return {"blank": kinds.count(BLANK), "duplicate": kinds.count(DUPLICATE), "truncated": kinds.count(TRUNCATED),
            "illegal": max(0, len(codes) - 1) - legal}


FAULT_NAMES = ["blank", "duplicate", "truncated", "illegal", "cost"]
FAULTS = ", ".join(f"{name} long" for name in FAULT_NAMES)


def _map_rows(frame: DataFrame, work, schema: str) -> DataFrame:
    """``work`` gets the values of one row and returns an iterable of rows of ``schema``."""
    target = frame.sparkSession.createDataFrame([], schema).schema

    def run(batches):
        arrow = to_arrow_schema(target)
        for batch in batches:
            rows = [row for values in zip(*[c.to_pylist() for c in batch.columns]) for row in work(*values)]
            columns = zip(*rows) if rows else [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array([*c], f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return frame.mapInArrow(run, target)


def _repair_whole(turns: DataFrame, conv: str) -> DataFrame:
    """Conversations that fit in one row."""
    def work(conv_id, turns):
        roles, texts = [t["role"] for t in turns], [t["text"] for t in turns]
        seen: set = set()
        codes = symbols(roles, texts, [pair in seen or seen.add(pair) is not None for pair in zip(roles, texts)])
        cost, letters = plan_repair(codes)
        numbers = {t["turn"] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        yield conv_id, gaps, *faults(codes).values(), cost, letters, apply_repair(roles, texts, letters)

    return _map_rows(turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text")))), work,
                     f"conv_id {conv}, gaps long, {FAULTS}, audit string, repaired array<string>") \
        .select("conv_id", F.lit(0).cast("long").alias("part"), F.lit(1).alias("parts"), "gaps", *FAULT_NAMES, "audit", "repaired")


def _repair_in_parts(turns: DataFrame, conv: str, cutter: LineageCutter, part_turns: int) -> DataFrame:
    """Conversations of any length.  Only their symbols, one byte a turn, meet in one task."""
    order = ["conv_id", "turn", "role", "text"]
    placed = cutter.cut(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.struct("conv_id").alias("conv"), "turn", "role", "text", F.monotonically_increasing_id().alias("place"))) \
        .withColumn("part", F.floor(F.col("place") / part_turns))
    keys = placed.select("conv", "part", "place", F.md5(F.concat_ws("\n", "role", "text")).alias("key"))
    again = keys.join(keys.groupBy("conv", "key").agg(F.min("place").alias("first")), ["conv", "key"]) \
        .where("place > first").groupBy("conv", "part").agg(F.collect_list("place").alias("again"))
    parts = cutter.cut(placed.groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
                       .join(again, ["conv", "part"], "left"))

    def read(conv, part, turns, again):
        again = {*(again or ())}
        yield conv, part, symbols([t["role"] for t in turns], [t["text"] for t in turns], [t["place"] in again for t in turns])

    def plan(conv, parts):
        codes = b"".join(p["codes"] for p in parts)
        cost, letters = plan_repair(codes)
        counts, at, state, done = faults(codes).values(), 0, 0, 0
        for p in parts:
            start, answer = at, state == 2
            done += len(p["codes"])
            last = p is parts[-1]
            for symbol in p["codes"]:
                while letters[at] == "I":
                    state, at = _inserted(state), at + 1
                state = next(to for letter, _, to in _edits(symbol, state) if letter == letters[at])
                at += 1
            yield conv, p["part"], len(parts), *counts, cost, letters[start:None if last else at], answer

    codes = _map_rows(parts.select("conv", "part", "turns", "again"), read, f"conv struct<conv_id: {conv}>, part long, codes binary")
    plans = _map_rows(codes.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "codes")))), plan,
                      f"conv struct<conv_id: {conv}>, part long, parts int, {FAULTS}, audit string, answer boolean")
    gaps = placed.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))

    def apply(row, turns, answer):
        yield row, apply_repair([t["role"] for t in turns], [t["text"] for t in turns], row["audit"], answer)

    row = F.struct("conv.conv_id", "part", "parts", "gaps", *FAULT_NAMES, "audit").alias("row")
    joined = parts.join(plans, ["conv", "part"]).join(gaps, "conv").select(row, "turns", "answer")
    return _map_rows(joined, apply, f"row {joined.schema['row'].dataType.simpleString()}, repaired array<string>").select("row.*", "repaired")


def repair_conversations(turns: DataFrame, whole_turns: int = 10_000, whole_bytes: int = 32_000_000,
                         part_turns: int = 256) -> DataFrame:
    """Conversations with their faults, the edits that repair them and the repaired turns, from (conv_id, turn, role, text).

    Turns go by number, those without one first, then by role and text.  A
    turn's fault is the first that holds: blank; duplicate, if role and text
    came before; truncated, if the last character is none of ``.!?``.
    ``illegal`` counts neighbours that may not follow each other, ``gaps`` the
    missing turn numbers.  ``audit`` has a letter per edit: Keep, Rerole to
    user or assistant, Delete or Insert an empty one.  ``repaired`` holds
    ``role:text``.  Null roles and texts count as empty ones.

    A conversation of more than ``whole_turns`` turns or ``whole_bytes`` bytes
    comes in several rows, numbered by ``part``, with the same counts; ``parts``
    tells how many.  The rest have one row.
    """
    conv = turns.schema["conv_id"].dataType.simpleString()
    cutter = LineageCutter(turns.sparkSession, "conversations")
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    # at most one conversation for every ``whole_turns`` turns or ``whole_bytes`` bytes of the table
    long = cutter.cut(turns.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
                      .where((F.col("n") > whole_turns) | (F.col("bytes") > whole_bytes)).select(F.col("conv_id").alias("of_long")))
    if long.isEmpty():
        return _repair_whole(turns, conv)
    is_long = F.col("conv_id").eqNullSafe(F.col("of_long"))
    return _repair_whole(turns.join(long, is_long, "left_anti"), conv).unionByName(
        _repair_in_parts(turns.join(long, is_long, "left_semi"), conv, cutter, part_turns))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, with the whole audit and the SHA-256 of the repaired turns."""
    names = ["gaps", *FAULT_NAMES]
    whole = repaired.where("parts = 1").select("conv_id", *names, "audit", F.sha2(F.array_join("repaired", "\n"), 256).alias("repaired_sha256"))
    row = F.struct("conv_id", *names).alias("row")
    parts = repaired.where("parts > 1").repartition("conv_id").sortWithinPartitions("conv_id", "part").select(
        row, "part", "parts", "audit", "repaired")
    schema = StructType([parts.schema["row"], StructField("audit", StringType()), StructField("repaired_sha256", StringType())])

    def run(batches):
        audit, digest, seen, n = [], hashlib.sha256(), 0, 0
        for batch in batches:
            done = []
            for row, _, parts, letters, turns in zip(*[c.to_pylist() for c in batch.columns]):
                for turn in turns:  # a text is hashed piece by piece, so that a task holds one part at a time
                    digest.update(b"\n" * (n > 0) + turn.encode())
                    n += 1
                audit.append(letters)
                seen += 1
                if seen == parts:
                    done.append((row, "".join(audit), digest.hexdigest()))
                    audit, digest, seen, n = [], hashlib.sha256(), 0, 0
            columns = zip(*done) if done else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array([*c], f.type) for c, f in zip(columns, to_arrow_schema(schema))],
                                             schema=to_arrow_schema(schema))

    return whole.unionByName(parts.mapInArrow(run, schema).select("row.*", "audit", "repaired_sha256"))
