"""Repair of conversations whose messages are missing, repeated, empty or in the wrong role.

A sound conversation is an optional system message followed by pairs of a user's
and an assistant's message.  A generalised LR parser reads the damaged messages in
order.  Its graph-structured stack holds every role sequence that is still
possible; sequences that end alike share one top, which keeps only the cheapest
edits, the first in ASCII order among equals.  Messages can be kept, deleted or
given the other role, and empty ones can be inserted anywhere.

The work is split in two.  ``repair_plans`` reads roles and flags, no texts, and
writes the edits of a conversation as one letter each.  ``repaired_messages``
applies these letters to the texts as they stream by.  A conversation goes through
a task message by message, so its length doesn't matter for memory but for the
letters themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.llm.common import SPACES
from profspark.operators.util import join_keys
from profspark.session import saved

#: Which roles, by their initials, may follow the last one; "" is the start.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")  # where a conversation may end
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
LEGAL = ("su", "ua", "au")
LONG = 4096  # letters that a stack top carries before they are put away
BATCH_BYTES = 4 << 20
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

# A stack top: cost, letters so far behind a rank that orders the letters put away, and these letters.
Top = tuple[int, str, tuple | None]


def _offer(stack: dict[str, Top], role: str, top: Top) -> bool:
    """Merge a top into the stack; tell whether it is the better one."""
    if role in stack and stack[role] <= top:
        return False
    stack[role] = top
    return True


def _with_inserts(stack: dict[str, Top]) -> dict[str, Top]:
    """Add what empty messages can reach from the tops."""
    waiting = list(stack)
    while waiting:
        last = waiting.pop()
        cost, audit, past = stack[last]
        for initial in FOLLOWS[last]:
            if initial != "s" and _offer(stack, initial, (cost + INSERT, audit + "I", past)):
                waiting.append(initial)
    return stack


def _put_away(stack: dict[str, Top]) -> dict[str, Top]:
    """Replace the common length of all letters by their rank; the order of the tops stays as it was."""
    cut = min(len(audit) for _, audit, _ in stack.values())
    heads = sorted({audit[:cut] for _, audit, _ in stack.values()})
    return {role: (cost, chr(48 + heads.index(audit[:cut])) + audit[cut:], (past, audit[1:cut])) for role, (cost, audit, past) in stack.items()}


def cheapest_repair(messages: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for messages ``(initial of the role, useless, truncated)``.

    Useless messages must go.  Letters are K for kept, R for the other role, D
    for deleted and I for inserted.  Of two different letter sequences for the same
    messages that cost the same, neither starts with the other, so whichever comes
    first stays first however the conversation goes on.
    """
    stack: dict[str, Top] = {"": (0, "0", None)}
    for initial, useless, truncated in messages:
        ahead: dict[str, Top] = {}
        more = TRUNCATED if truncated else 0
        for last, (cost, audit, past) in _with_inserts(stack).items():
            _offer(ahead, last, (cost + DELETE, audit + "D", past))
            if not useless:
                for role in FOLLOWS[last]:
                    if role == initial:
                        _offer(ahead, role, (cost + KEEP + more, audit + "K", past))
                    elif role != "s":
                        _offer(ahead, role, (cost + REROLE + more, audit + "R", past))
        stack = _put_away(ahead) if max(len(audit) for _, audit, _ in ahead.values()) > LONG else ahead
    stack = _with_inserts(stack)
    cost, audit, past = min(stack[last] for last in COMPLETE if last in stack)
    letters = [audit[1:]]
    while past:
        past, earlier = past
        letters.append(earlier)
    return cost, "".join(reversed(letters))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``BATCH_BYTES``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


ORDER = ["conv_id", "turn", "role", "opening", "digest"]


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages without nulls in role and text, and with what orders them in a conversation."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256))
    return rows.withColumns({"opening": F.left("text", F.lit(64)), "digest": digest})


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it, one row each.

    ``conversations`` has rows ``conv_id, turn, role, text``, read in the order of
    ``turn``, nulls first; messages of one turn go by role and text.  Returns
    ``conv_id``, ``gaps`` (missing turn numbers), the messages that are ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no ``. ! ?`` at
    the end), each counted by its first fault, ``illegal`` (neighbours whose roles
    may not follow each other), ``cost`` and ``audit``, the letters of the edits.  Null
    roles and texts count as empty; rows without a ``conv_id`` are one conversation.
    """
    rows = _messages(conversations)
    blank = F.regexp_replace("text", SPACES, "") == ""
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    rows = rows.select(*ORDER, blank.alias("blank"), (~ending.isin(".", "!", "?")).alias("open"))
    rows = saved(conversations.sparkSession, rows, "message-flags")
    # A null turn comes first, so the pair of both columns is ordered as the messages are.
    at = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = rows.groupBy("conv_id", "digest").agg(F.count("*").alias("copies"), F.min(at).alias("first")).where("copies > 1").drop("copies")
    repeated = saved(conversations.sparkSession, repeated, "repeated-messages")
    flagged = join_keys(rows, repeated, ["conv_id", "digest"], "left").select(*ORDER, "blank", "open", F.coalesce(at > F.col("first"), F.lit(False)).alias("later"))

    def plan(conv_id: int | None, messages: Iterator[tuple]) -> tuple:
        counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        first = last = None
        turns = 0

        def read() -> Iterator[tuple[str, bool, bool]]:
            nonlocal first, last, turns
            before = digest_before = None
            for _, turn, role, _, digest, blank, unfinished, later in messages:
                repeats = later or (digest == digest_before and turn == last)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                fault = "blank" if blank else "duplicate" if repeats else "truncated" if unfinished else None
                if fault:
                    counts[fault] += 1
                if before is not None and before + role[:1] not in LEGAL:
                    counts["illegal"] += 1
                before, digest_before = role[:1], digest
                yield role[:1], fault in ("blank", "duplicate"), fault == "truncated"

        cost, audit = cheapest_repair(read())
        gaps = last - first + 1 - turns if turns else 0
        return conv_id, gaps, *counts.values(), cost, audit

    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in PLAN.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (plan(*group) for group in groupby(_rows(batches), itemgetter(0)))
        yield from _in_batches(plans, schema, lambda row: 64 + len(row[-1]))

    return flagged.repartition("conv_id").sortWithinPartitions(*ORDER).mapInArrow(run, PLAN)


def repaired_messages(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of the repaired conversations: ``conv_id, place, role, text``.

    ``plans`` comes from ``repair_plans`` for the same rows.  The messages of a
    conversation stand together in one partition, in order; ``place`` counts them
    from 1.
    """
    messages = _messages(conversations).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conv_id", "audit").withColumns({c: F.lit(None).cast(messages.schema[c].dataType) for c in messages.columns if c not in ("conv_id", "audit")})
    # The edits of a conversation come before its messages.
    rows = messages.unionByName(edits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])

    def repaired(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        letters, place, last = iter(next(rows)[-1]), 0, ""

        def message(letter: str, role: str, text: str) -> tuple:
            nonlocal place, last
            if letter != "K":
                role = "assistant" if last == "u" else "user"
            place, last = place + 1, role[:1]
            return conv_id, place, role, "" if letter == "I" else text

        for role, text, *_ in rows:
            for letter in letters:
                if letter != "D":
                    yield message(letter, role, text)
                if letter != "I":
                    break
        for letter in letters:  # messages to insert after the last one
            yield message(letter, "", "")

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(2))
        found = (row for conv_id, group in groups for row in repaired(conv_id, group))
        yield from _in_batches(found, schema, lambda row: 64 + len(row[3]))

    return rows.select("role", "text", "conv_id", "audit").mapInArrow(run, "conv_id long, place long, role string, text string")


def transcript_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, joined by newlines.

    ``messages`` comes straight from ``repaired_messages``, in its order.
    """

    def digest(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        found, between = hashlib.sha256(), b""
        for _, role, text in rows:
            found.update(between + role.encode() + b":")
            found.update(text.encode())
            between = b"\n"
        return conv_id, found.hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((digest(*group) for group in groupby(_rows(batches), itemgetter(0))), schema, lambda row: 128)

    return messages.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")
