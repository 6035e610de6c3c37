"""Repair of damaged conversations by the cheapest edits.

A conversation is an optional system message and then pairs of a user's and an
assistant's message:

    conversation -> (nothing) | pairs | system pairs
    pairs        -> pair | pairs pair
    pair         -> user assistant

A generalised LR parser reads the messages.  Beside shifting a message as it
is, it may change its role, delete it or insert one, each at a cost, so it
follows several stacks at once.  A finished pair reduces to `pairs` whatever
lies below it; stacks with equal tops therefore have the same future, and only
the one with the least (cost, audit) goes on.

Long conversations are parsed in blocks.  A block whose beginning isn't the
conversation's is parsed from every stack top; joining the blocks' ends is then
a short pass over these results, without the messages.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5            # for a message that stays though its text breaks off

BLOCK_ROWS = 1000      # different messages of a conversation that are parsed together

# What lies on top of a stack, and what shifting a role makes of it.
TOPS = START, SYSTEM, USER, PAIRS = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
MISSING = {START: "user", SYSTEM: "user", PAIRS: "user", USER: "assistant"}
AFTER_MISSING = {top: SHIFT[top, role[0]] for top, role in MISSING.items()}
LEGAL_NEIGHBOURS = ("su", "ua", "au")

WHITE = " \t\n\x0b\x0c\r"

Tops = dict[int, tuple[int, str]]  # the least (cost, audit) of each stack top


def offer(tops: Tops, top: int, cost: int, audit: str) -> None:
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = cost, audit


def with_inserts(tops: Tops) -> Tops:
    """The stacks, and those that inserting one or two messages gives.

    More would only add whole pairs.  Inserting before a deleted message is
    never tried: behind it the same edits make the smaller audit.
    """
    found = dict(tops)
    for _ in range(2):
        for top, (cost, audit) in list(found.items()):
            offer(found, AFTER_MISSING[top], cost + COST[INSERT], audit + INSERT)
    return found


def read_message(tops: Tops, initial: str, fault: str, times: int) -> Tops:
    """The stacks after a message, or after `times` equal ones that must go."""
    found: Tops = {}
    for top, (cost, audit) in tops.items():
        found[top] = cost + COST[DELETE] * times, audit + DELETE * times
    if fault in ("blank", "duplicate"):
        return found
    extra = CUT_OFF if fault == "truncated" else 0
    for top, (cost, audit) in with_inserts(tops).items():
        if (top, initial) in SHIFT:
            offer(found, SHIFT[top, initial], cost + COST[KEEP] + extra, audit + KEEP)
        offer(found, AFTER_MISSING[top], cost + COST[REROLE] + extra, audit + REROLE)
    return found


def faults(conversations: DataFrame) -> DataFrame:
    """Messages with their fault, equal ones as one row with their number.

    Columns: conv_id, turn, role, text, fault (empty if none) and times.  Of
    `times` equal messages without a fault all but the first are duplicates.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("times"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    again = (rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first"))
    rows = rows.join(again, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r"))
                     & (F.col("digest") == F.col("d")), "left")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    earlier = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = (F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault"), "times")


BLOCK = ("conv_id bigint, block bigint, starts array<int>, ends array<int>, costs array<bigint>, audits array<string>, "
         "first_turn bigint, last_turn bigint, turns bigint, first_role string, last_role string, illegal bigint, "
         "blank bigint, duplicate bigint, truncated bigint, roles array<string>, texts array<string>, times array<bigint>")


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            yield from batch.slice(start, 200).to_pylist()


def as_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few hundred rows or megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(len, row.get("texts") or ())) + 1000
        if size > 1 << 22:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def in_arrow(rows_of: Callable[[Iterator[dict]], Iterator[dict]], df: DataFrame, ddl: str) -> DataFrame:
    """Apply a function on row dictionaries to each partition."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [part.split(" ") for part in ddl.split(", ")]
    schema = pa.schema([(n, pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]) for n, k in fields])
    return df.mapInArrow(lambda batches: as_batches(rows_of(records(batches)), schema), ddl)


def parsed_blocks(messages: Iterator[dict]) -> Iterator[dict]:
    """Parses sorted messages: one row for each block of a conversation."""
    number = TaskContext.get().partitionId() << 32
    first_of_all = True
    for conv_id, rows in groupby(messages, key=lambda m: m["conv_id"]):
        known_start = not first_of_all  # else the part before may hold its beginning
        first_of_all = False
        for _, block in groupby(enumerate(rows), key=lambda pair: pair[0] // BLOCK_ROWS):
            yield parsed_block(conv_id, number, [m for _, m in block], [START] if known_start else TOPS)
            number += 1
            known_start = False


def parsed_block(conv_id: int | None, number: int, messages: list[dict], tops: Iterable[int]) -> dict:
    """One block's counts, its messages, and the cheapest edits between any two stack tops."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    stacks = {top: {top: (0, "")} for top in tops}
    kept: list[tuple[str, str, int]] = []
    illegal, turns, before, turn = 0, 0, None, None
    for m in messages:
        initial = m["role"][:1]
        parts = [(m["fault"], m["times"])]
        if m["fault"] not in ("blank", "duplicate"):
            parts = [(m["fault"], 1), ("duplicate", m["times"] - 1)]
        for fault, times in parts:
            if times:
                if fault:
                    counts[fault] += times
                stacks = {top: read_message(ends, initial, fault, times) for top, ends in stacks.items()}
                gone = fault in ("blank", "duplicate")
                kept.append((m["role"], "" if gone else m["text"], times))
        illegal += m["times"] - 1 + (before is not None and before + initial not in LEGAL_NEIGHBOURS)
        turns += m["turn"] is not None and m["turn"] != turn
        before, turn = initial, m["turn"]
    results = [(start, end, cost, audit) for start, ends in stacks.items() for end, (cost, audit) in ends.items()]
    starts, ends, costs, audits = map(list, zip(*results))
    roles, texts, times = map(list, zip(*kept))
    known = [m["turn"] for m in messages if m["turn"] is not None] or [None]
    return {"conv_id": conv_id, "block": number, "starts": starts, "ends": ends, "costs": costs, "audits": audits,
            "first_turn": known[0], "last_turn": known[-1], "turns": turns, "first_role": messages[0]["role"][:1],
            "last_role": before, "illegal": illegal, **counts, "roles": roles, "texts": texts, "times": times}


def chosen_edits(blocks: Iterator[dict]) -> Iterator[dict]:
    """The edits of each block on the cheapest way through its conversation."""
    for _, rows in groupby(blocks, key=lambda b: b["conv_id"]):
        tops: Tops = {START: (0, "")}
        ways = []  # for each block: its number and how each top was reached
        for b in rows:
            found: Tops = {}
            way = {}
            for start, end, cost, audit in zip(b["starts"], b["ends"], b["costs"], b["audits"]):
                if start in tops:
                    so_far = tops[start][0] + cost, tops[start][1] + audit
                    if end not in found or so_far < found[end]:
                        found[end], way[end] = so_far, (start, cost, audit)
            ways.append((b["block"], way))
            # What all audits begin with doesn't tell them apart.
            shared = len(os.path.commonprefix([audit for _, audit in found.values()]))
            tops = {top: (cost, audit[shared:]) for top, (cost, audit) in found.items()}
        missing = {START: 0, PAIRS: 0, USER: 1, SYSTEM: 2}
        top = min(tops, key=lambda t: (tops[t][0] + missing[t] * COST[INSERT], tops[t][1] + missing[t] * INSERT))
        last = missing[top]
        for block, way in reversed(ways):
            start, cost, audit = way[top]
            yield {"part": block, "start": start, "cost": cost + last * COST[INSERT], "audit": audit + last * INSERT}
            top, last = start, 0


def edited(block: dict) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each message that a block keeps or gains."""
    top, letters = block["start"], iter(block["audit"])

    def until_row() -> Iterator[tuple[str, str]]:
        """Roles of inserted messages, then the edit of the next message."""
        for letter in letters:
            yield letter, MISSING[top]
            if letter != INSERT:
                return

    for role, text, times in zip(block["roles"], block["texts"], block["times"]):
        for _ in range(times):
            for letter, missing in until_row():
                if letter == DELETE:
                    continue
                role_now = role if letter == KEEP else missing
                yield letter, role_now, "" if letter == INSERT else text
                top = SHIFT[top, role_now[0]]
    for letter, missing in until_row():
        yield letter, missing, ""
        top = AFTER_MISSING[top]


def repaired_blocks(conversations: DataFrame) -> DataFrame:
    """Blocks with their edits, each conversation's together and in order.

    Messages are spread by their place in the order, not by conversation, so a
    conversation of any length is parsed by many tasks.
    """
    order = ["conv_id", "turn", "role"]
    ordered = (faults(conversations).repartitionByRange(*order, F.left("text", F.lit(20)))
               .sortWithinPartitions(*order, "text"))
    blocks = stored(in_arrow(parsed_blocks, ordered, BLOCK), "conversation-blocks")
    ends = blocks.select("conv_id", "block", "starts", "ends", "costs", "audits")
    edits = in_arrow(chosen_edits, ends.repartition("conv_id").sortWithinPartitions("conv_id", "block"),
                     "part bigint, start int, cost bigint, audit string")
    return (blocks.drop("starts", "ends", "costs", "audits").join(edits, F.col("block") == F.col("part"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "block"))


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), edit (K kept, R
    other role, I inserted), role and text."""
    def messages(blocks: Iterator[dict]) -> Iterator[dict]:
        for conv_id, rows in groupby(blocks, key=lambda b: b["conv_id"]):
            for i, (edit, role, text) in enumerate(m for b in rows for m in edited(b)):
                yield {"conv_id": conv_id, "position": i, "edit": edit, "role": role, "text": text}
    return in_arrow(messages, repaired_blocks(conversations),
                    "conv_id bigint, position bigint, edit string, role string, text string")


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired.

    Messages are taken by turn, a null turn first, equal turns by role and text.
    Each has one fault at most: it is blank, has the role and text of an earlier
    one (duplicate), or doesn't end a sentence (truncated).  Blank and duplicate
    messages are deleted.  A null role or text counts as one space.

    Returns conv_id, gaps (missing turns), blank, duplicate, truncated, illegal
    (neighbours in an order that no conversation has), cost, audit (one letter
    an edit: K, R, D or I; of equally cheap repairs the alphabetically first) and
    repaired_sha256 (of the repaired `role:text` lines).  Rows without a conv_id
    are one conversation.  No rows give none.
    """
    def report(blocks: Iterator[dict]) -> Iterator[dict]:
        for conv_id, rows in groupby(blocks, key=lambda b: b["conv_id"]):
            total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            audit, digest, lines = [], hashlib.sha256(), 0
            first_turn = last_turn = last_role = None
            turns = 0
            for b in rows:
                for name in total:
                    total[name] += b[name]
                if last_role is not None:
                    total["illegal"] += last_role + b["first_role"] not in LEGAL_NEIGHBOURS
                turns += b["turns"] - (last_turn is not None and b["first_turn"] == last_turn)
                if b["first_turn"] is not None:
                    first_turn = b["first_turn"] if first_turn is None else first_turn
                    last_turn = b["last_turn"]
                last_role = b["last_role"]
                audit.append(b["audit"])
                for _, role, text in edited(b):
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            gaps = 0 if first_turn is None else last_turn - first_turn + 1 - turns
            yield {"conv_id": conv_id, "gaps": gaps, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
    return in_arrow(report, repaired_blocks(conversations), REPORT)
