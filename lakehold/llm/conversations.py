"""Repairing the turn structure of chat transcripts at the least cost.

A sound transcript is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept (K, free), given another role (R), deleted (D) or inserted with
empty text (I). Blank and repeated turns have to be deleted; a truncated turn that stays costs extra.

The cheapest edits are found by the Four-Russians method. What the rest of a transcript costs is a
vector with one entry for each state of the role pattern. Only few such vectors exist once their
least entry is taken off, so the step over every block of ``BLOCK`` turns is tabled in advance. A
transcript is walked from its end by one lookup a block. Then its blocks are expanded one after the
other, each backward from the vector behind it, to read off the edits.

Turns are taken in the order of ``turn`` (nulls first), then by role and a hash of the text. A null
role or text counts as empty, a null conversation key is a key like any other, and other columns are
ignored. The memory of a task is a byte for each turn of one conversation and a batch of rows, so a
conversation may hold a large share of all turns; texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The kinds of a turn by their place here: a turn to delete, then roles by initial, whole and truncated.
KINDS = ("x", "s", "u", "a", "o", "S", "U", "A", "O")
#: Pattern states: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
ENDS = (0, 2 * INSERT, INSERT, 0)
#: The state after a user or assistant turn, whichever the state asks for, and after a kept turn.
NEXT = (2, 2, 3, 2)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def edits(state: int, kind: str, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """What can be done with a turn of ``kind``: cost with all that follows, letter and next state."""
    found = [(DELETE + after[state], "D", state)]
    if kind != "x":
        extra = TRUNCATED * kind.isupper()
        found.append((RELABEL + extra + after[NEXT[state]], "R", NEXT[state]))
        if (kept := KEPT.get((state, kind.lower()))) is not None:
            found.append((extra + after[kept], "K", kept))
    return found


def before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from in front of a turn, given those from behind it."""
    costs = [min(edits(q, kind, after))[0] for q in STATES]
    for _ in range(2):  # At most a user and an assistant turn are worth inserting in one place.
        costs = [min(costs[q], INSERT + costs[NEXT[q]]) for q in STATES]
    return tuple(costs)


class BlockTables:
    """Cost vectors by number, and the steps over single turns and over whole blocks of them."""

    def __init__(self) -> None:
        self.vectors = [ENDS]
        steps, numbers = [], {ENDS: 0}
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for kind in KINDS:
                costs = before(kind, vector)
                least = min(costs)
                reduced = tuple(c - least for c in costs)
                if reduced not in numbers:
                    numbers[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                row.append((numbers[reduced], least))
            steps.append(row)
        table = np.array(steps)
        self.step, self.cost = table[:, :, 0], table[:, :, 1]
        # The number of a block has its first turn as the lowest digit.
        self.block_step, self.block_cost = self.step, self.cost
        for _ in range(BLOCK - 1):
            inner, spent = self.block_step, self.block_cost
            self.block_step = self.step[inner].reshape(len(inner), -1)
            self.block_cost = (spent[:, :, None] + self.cost[inner]).reshape(len(inner), -1)
        self.choices = {(v, k, q): self._choice(v, k, q) for v in range(len(self.vectors)) for k in range(len(KINDS)) for q in STATES}

    def _choice(self, vector: int, kind: int, state: int) -> tuple[str, int]:
        """The edits that take ``state`` past one turn, and the next state; ties go to the smallest letter."""
        after, letters = self.vectors[vector], ""
        costs = before(KINDS[kind], after)
        while True:
            options = [(letter, q) for cost, letter, q in edits(state, KINDS[kind], after) if cost == costs[state]]
            if costs[state] == INSERT + costs[NEXT[state]]:
                options.append(("I", NEXT[state]))
            letter, state = min(options)
            letters += letter
            if letter != "I":
                return letters, state

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of turns given by the place of their kind in ``KINDS``."""
        whole = len(kinds) // BLOCK
        blocks = kinds[: whole * BLOCK].reshape(whole, BLOCK).astype(np.int64) @ len(KINDS) ** np.arange(BLOCK)
        vector, cost = 0, 0
        for kind in kinds[whole * BLOCK :][::-1]:
            cost += int(self.cost[vector, kind])
            vector = self.step[vector, kind]
        behind = np.zeros(whole + 1, np.int16)  # for each block the vector behind it
        for b in range(whole - 1, -1, -1):
            behind[b] = vector
            cost += int(self.block_cost[vector, blocks[b]])
            vector = self.block_step[vector, blocks[b]]
        cost += self.vectors[vector][0]
        letters, state = [], 0
        for b in range(whole + 1):
            block = kinds[b * BLOCK : (b + 1) * BLOCK]
            vectors = [int(behind[b])]
            for kind in block[:0:-1]:
                vectors.append(self.step[vectors[-1], kind])
            for kind, vector in zip(block, reversed(vectors), strict=False):
                done, state = self.choices[int(vector), int(kind), state]
                letters.append(done)
        letters.append("I" * (ENDS[state] // INSERT))
        return cost, "".join(letters)


@lru_cache(1)
def block_tables() -> BlockTables:
    return BlockTables()


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns in use, under fixed names: key, turn, role, text and a hash of the text."""
    named = rows.select(F.col(conversation).alias("c"), F.col(turn).cast("long").alias("t"), *[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(y) for x, y in ((role, "r"), (text, "x"))])
    return named.withColumn("h", F.sha2("x", 256))


def _runs(keys: list) -> Iterator[tuple[object, int, int]]:
    """Start and end of every run of equal keys."""
    at = 0
    for key, run in groupby(keys):
        start, at = at, at + sum(1 for _ in run)
        yield key, start, at


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables, key, codes, low, high, distinct = block_tables(), None, [], None, None, 0

    def report() -> tuple:
        code = np.concatenate(codes)
        fault, role = code // 4, code % 4
        cost, audit = tables.repair(np.where((fault == 1) | (fault == 2), 0, role + 1 + 4 * (fault == 3)))
        legal = np.isin(role[:-1] * 4 + role[1:], (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1))  # system-user, user-assistant, assistant-user
        faults = [int((fault == k).sum()) for k in (1, 2, 3)]
        return key, high - low + 1 - distinct if distinct else 0, *faults, int((~legal).sum()), cost, audit

    for batch in batches:
        keys, turns, found = batch["c"].to_pylist(), batch["t"].to_pylist(), np.asarray(batch["code"])
        done = []
        for name, start, end in _runs(keys):
            if codes and name != key:
                done.append(report())
                codes, low, high, distinct = [], None, None, 0
            key = name
            codes.append(found[start:end])
            for t in turns[start:end]:  # in order, so equal ones are neighbours
                if t is not None and t != high:
                    low, high, distinct = t if distinct == 0 else low, t, distinct + 1
        yield _batch(done, _plan_schema(batch.schema.field("c").type))
    if codes:
        yield _batch([report()], _plan_schema(batch.schema.field("c").type))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _plan_schema(key: pa.DataType) -> pa.Schema:
    return pa.schema([("c", key), *[(n, pa.int64()) for n in COUNTS], ("audit", pa.string())])


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def plan_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of every conversation and its cheapest repair: one row each.

    Returns the key, ``gaps`` (turn numbers missing between the first and last), the turns whose
    first fault is ``blank``, ``duplicate`` (role and text stand earlier) or ``truncated`` (no final
    ``.``, ``!`` or ``?``), ``illegal`` neighbours, the ``cost`` of the repair and its ``audit``: the
    letters of its edits in order, of equally cheap ones the least in ASCII order.
    """
    turns = _turns(rows, conversation, turn, role, text)
    last = F.substring(F.rtrim("x", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    seen = F.row_number().over(Window.partitionBy("c", "r", "h").orderBy(F.col("t").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", 1).when(F.col("seen"), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("r", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = turns.select("c", "t", "r", "h", last.alias("last")).withColumn("seen", seen)
    coded = marked.select("c", "t", "r", "h", "seen", (fault * 4 + place).cast("byte").alias("code"))
    key = coded.schema["c"].dataType.simpleString()
    ordered = coded.repartition("c").sortWithinPartitions("c", F.col("t").asc_nulls_first(), "r", "h", "seen")
    plans = ordered.select("c", "t", "code").mapInArrow(_plan, f"c {key}, " + ", ".join(f"{n} long" for n in COUNTS) + ", audit string")
    return plans.withColumnRenamed("c", conversation)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow every conversation's edits, which stand in front of its turns."""
    letters, at, place, expects = "", 0, 0, "user"
    for batch in batches:
        out = []

        def put(letter: str, role: str | None, text: str) -> None:
            nonlocal place, expects
            place += 1
            role = role or expects
            expects = "assistant" if role[:1] == "u" else "user"
            out.append((key, place, letter, role, text))

        def inserts() -> None:
            nonlocal at
            while letters[at : at + 1] == "I":
                put("I", None, "")
                at += 1

        for key, audit, role, text in zip(*(batch[n].to_pylist() for n in ("c", "audit", "r", "x")), strict=True):
            if audit is not None:
                letters, at, place, expects = audit, 0, 0, "user"
            else:
                if letters[at] != "D":
                    put(letters[at], role if letters[at] == "K" else None, text)
                at += 1
            inserts()
        yield _batch(out, pa.schema([("c", batch.schema.field("c").type), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))


def repaired_turns(rows: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired transcripts: key, ``place`` from 1, the ``edit`` that made the turn, ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` over the same rows. The turns of a conversation stand
    together and in order within one partition, as :func:`transcript_hashes` needs them.
    """
    turns = _turns(rows, conversation, turn, role, text)
    heads = plans.select(F.col(conversation).alias("c"), "audit")
    both = turns.unionByName(heads, allowMissingColumns=True)
    ordered = both.repartition("c").sortWithinPartitions("c", F.col("audit").isNull(), F.col("t").asc_nulls_first(), "r", "h")
    key = turns.schema["c"].dataType.simpleString()
    return ordered.select("c", "audit", "r", "x").mapInArrow(_apply, f"c {key}, place long, edit string, role string, text string").withColumnRenamed("c", conversation)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        schema = pa.schema([("c", batch.schema.field(0).type), ("sha256", pa.string())])
        done = []
        for name, place, role, text in zip(*(batch[k].to_pylist() for k in range(4)), strict=True):
            if place == 1:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = name, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(done, schema)
    if digest:
        yield _batch([(key, digest.hexdigest())], schema)


def transcript_hashes(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of every repaired transcript, its turns written as ``role:text`` and joined by newlines.

    ``turns`` is the direct result of :func:`repaired_turns`. Transcripts without turns have no row.
    """
    key = turns.schema[conversation].dataType.simpleString()
    hashes = turns.select(conversation, "place", "role", "text").mapInArrow(_hash, f"c {key}, sha256 string")
    return hashes.withColumnRenamed("c", conversation)
