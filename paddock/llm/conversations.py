"""Conversations brought back into shape by the cheapest edits.

A conversation is right if, after one optional system turn, user and assistant
take turns and the assistant has the last word.  Every turn is kept, given the
other role or deleted, and empty turns may be inserted; each edit has its cost
and its letter.  What the rest of a conversation takes is one whole number: its
high digits are the cost, its low ones the letters of the edits in order, with
zeros where no edit is left.  The smallest number is thus the cheapest repair
and, among equally cheap ones, the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import staged

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
#: Edits in the order of their letters; a digit is a place in this text.
LETTERS = "\0DIKR"
DIGIT = 3  # bits
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
#: What may follow what: nothing yet, the system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The same without the system turn, which no edit can make.
MADE = {state: next(after for role, after in follows.items() if role != "s") for state, follows in NEXT.items()}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)

FINE, CUT, UNUSABLE = range(3)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, letters) for turns given by the first letter of their role and
    whether they are ``FINE``, ``CUT`` short or ``UNUSABLE``, so to be deleted.

    Takes a few steps a turn on numbers of six bits a turn.
    """
    width = DIGIT * (2 * len(turns) + 2)
    audit, first = (1 << width) - 1, width - DIGIT

    def after(rest: int | None, cost: int, letter: str) -> int | None:
        """The number for an edit and what follows it."""
        if rest is None:
            return None
        return ((rest >> width) + cost << width) + (LETTERS.index(letter) << first) + ((rest & audit) >> DIGIT)

    def least(*numbers: int | None) -> int | None:
        return min((n for n in numbers if n is not None), default=None)

    def with_inserts(best: list[int | None]) -> list[int | None]:
        """No repair inserts more than two turns at one place."""
        once = [least(best[s], after(best[MADE[s]], INSERT, "I")) for s in NEXT]
        return [least(best[s], after(once[MADE[s]], INSERT, "I")) for s in NEXT]

    best = with_inserts([0 if s in ENDS else None for s in NEXT])
    for role, state in reversed(turns):
        more = TRUNCATED if state == CUT else 0
        options = []
        for s, follows in NEXT.items():
            number = after(best[s], DELETE, "D")
            if state != UNUSABLE:
                kept = after(best[follows[role]], KEEP + more, "K") if role in follows else None
                number = least(number, kept, after(best[MADE[s]], REROLE + more, "R"))
            options.append(number)
        best = with_inserts(options)
    found = best[START]
    digits = ((found & audit) >> shift & 7 for shift in range(first, -1, -DIGIT))
    return found >> width, "".join(LETTERS[d] for d in digits if d)


def repaired(turns: Iterable[tuple[str, str]], letters: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn left or made when ``letters`` are carried out."""
    turns, state = iter(turns), START
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = NEXT[state][role[0]] if letter == "K" else MADE[state]
        yield role if letter == "K" else ROLES[state], text


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """(id, its rows) from sorted batches, whose first column is the id."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
    return groupby(rows, itemgetter(0))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _plan(rows: Iterator[tuple]) -> tuple:
    """Counts and edits of one conversation, a row at a time."""
    kinds, seen, turns, last = [], set(), [], ""
    blank = duplicate = truncated = illegal = different = 0
    for _, real, turn, role, end, digest in rows:
        if not real:
            continue
        if kinds and kinds[-1][0] + role[:1] not in ("su", "ua", "au"):
            illegal += 1
        if turn is not None:
            different += not turns or turns[-1] != turn
            turns = [turns[0] if turns else turn, turn]
        state = FINE
        if not end:
            state, blank = UNUSABLE, blank + 1
        elif digest in seen:
            state, duplicate = UNUSABLE, duplicate + 1
        elif end not in SENTENCE_ENDS:
            state, truncated = CUT, truncated + 1
        seen.add(digest)
        kinds.append((role[:1], state))
    cost, letters = cheapest_edits(kinds)
    gaps = turns[-1] - turns[0] + 1 - different if turns else 0
    return gaps, blank, duplicate, truncated, illegal, cost, letters


def _digest(turns: Iterable[tuple[str, str]]) -> str:
    """SHA-256 of the turns as lines ``role:text``."""
    whole, between = hashlib.sha256(), ""
    for role, text in turns:
        whole.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return whole.hexdigest()


def repaired_conversations(
    rows: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conversation, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256), one row a conversation.

    Turns go by number, those without one first, equal numbers by role.  ``gaps``
    counts numbers left out; a turn is blank, or repeats an earlier role and text,
    or is cut short of a sentence's end, whichever comes first; ``illegal`` counts
    neighbours whose roles may not follow each other.  ``audit`` has a letter for
    each edit: delete, insert, keep, rerole.  Null roles and texts count as empty,
    and rows without an id as one conversation.  Conversations of ``ids`` without
    any rows get zeros, no edits and the hash of nothing.

    A conversation's answer is one row with one hash, so one task reads it, a
    batch at a time: first only how each turn begins and ends, of which it keeps
    a digest a turn to decide the edits, then the texts.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    turns = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("digest", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)))
    key, order = turns.schema["conv"].dataType.simpleString(), ["turn", "role", "digest"]
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))

    heads = turns.select("conv", F.lit(True).alias("real"), "turn", "role", end.alias("end"), "digest")
    if ids is not None:
        none: list[Column] = [F.lit(None).cast(heads.schema[c].dataType).alias(c) for c in heads.columns[2:]]
        heads = heads.union(ids.select(F.col(conv_col), F.lit(False), *none).distinct())
    plan_columns = f"conv {key}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv", first.schema.field(0).type), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
            yield from _in_batches(((conv, *_plan(of)) for conv, of in _by_conversation(chain([first], batches))), schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def results() -> Iterator[tuple]:
            for conv, of in _by_conversation(chain([first], batches)):
                counts = next(of)[6:]
                yield conv, *counts, _digest(repaired((row[3:5] for row in of), counts[-1]))

        schema = pa.schema([("conv", first.schema.field(0).type), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
        yield from _in_batches(results(), schema)

    plans = staged(heads.repartition("conv").sortWithinPartitions("conv", *order).mapInArrow(plan, plan_columns), "conversation-edits")
    # A conversation's plan comes before its turns.
    both = turns.withColumn("is_turn", F.lit(True)).unionByName(plans.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    both = both.select("conv", "is_turn", "turn", "role", "text", "digest", *COUNTS, "audit").repartition("conv").sortWithinPartitions("conv", "is_turn", *order)
    return both.mapInArrow(finish, plan_columns + ", repaired_sha256 string").withColumnRenamed("conv", conv_col)
