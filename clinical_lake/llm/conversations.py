"""Repair of chat conversations whose messages are lost, empty, repeated, cut
off or given to the wrong speaker.

A sound conversation is empty, or pairs of a user's and an assistant's message
after at most one system message. The cheapest edits that make one are found as
a lightest derivation: an item says that the first messages are dealt with and
what may follow; each edit is a weighted deduction from such an item and the
next message to a further item. An agenda pops items by cost, then by their
audit trail. An edit never lowers either, so an item's first pop is final.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinical_lake.session import ship_package

SPACE = " \t\n\x0b\x0c\r"
# What a conversation holds so far, and where a message by its role's initial leads.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
FOLLOWS = {EMPTY: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
COMPLETE = (EMPTY, ANSWERED)
RESPEAK, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
AT_ONCE = 256
# From any item, edits of at most this cost make up for what another item has
# ahead: at worst, a message to insert on each side of one to delete.
LEAD = 2 * INSERT + DELETE

Items = dict[int, tuple[int, str]]  # by what the conversation holds: cost and audit trail


def deductions(state: int, message: dict | None) -> Iterator[tuple[str, int, int, int]]:
    """Edits that fit: initial, cost, messages used up and what follows."""
    wanted = "a" if state == ASKED else "u"
    yield "I", INSERT, 0, FOLLOWS[state][wanted]
    if message:
        yield "D", DELETE, 1, state
        if message["fault"] not in ("blank", "duplicate"):
            more = CUT_OFF if message["fault"] == "truncated" else 0
            yield "R", RESPEAK + more, 1, FOLLOWS[state][wanted]
            if (kept := message["role"][:1]) in FOLLOWS[state]:
                yield "K", more, 1, FOLLOWS[state][kept]


def lightest(items: Items, messages: list[dict], last: bool) -> Items:
    """The best item of each kind after ``messages``, or the goal alone after the
    ``last`` of them. Items too dear to win any more are left out."""
    agenda = [(cost, audit, 0, state) for state, (cost, audit) in items.items()]
    heapify(agenda)
    final, found = set(), {}
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if found and cost > next(iter(found.values()))[0] + LEAD:
            break
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(messages):
            if last and state in COMPLETE:
                return {state: (cost, audit)}
            if not last:
                found[state] = cost, audit
                continue
        for edit, more, used, follows in deductions(state, messages[at] if at < len(messages) else None):
            heappush(agenda, (cost + more, audit + edit, at + used, follows))
    return found


class Repair:
    """One conversation, read message by message. Edits on which all remaining
    items agree are final, and only the messages after them stay in memory."""

    def __init__(self) -> None:
        self.items: Items = {EMPTY: (0, "")}
        self.new: list[dict] = []
        self.open: deque[dict] = deque()
        self.state, self.audit, self.cost = EMPTY, [], 0

    def add(self, message: dict) -> Iterator[tuple[str, str]]:
        """Take a message; yields the role and text of those now repaired."""
        self.new.append(message)
        if len(self.new) == AT_ONCE:
            yield from self.settle(last=False)

    def settle(self, last: bool = True) -> Iterator[tuple[str, str]]:
        self.items = lightest(self.items, self.new, last)
        self.open.extend(self.new)
        self.new = []
        agreed = commonprefix([audit for _, audit in self.items.values()])
        self.items = {state: (cost, audit[len(agreed) :]) for state, (cost, audit) in self.items.items()}
        self.cost = min(cost for cost, _ in self.items.values())
        self.audit.append(agreed)
        for edit in agreed:
            message = self.open.popleft() if edit != "I" else {"text": ""}
            if edit != "D":
                role = message["role"] if edit == "K" else "assistant" if self.state == ASKED else "user"
                self.state = FOLLOWS[self.state][role[0]]
                yield role, message["text"]


def _inspected(conversations: DataFrame) -> DataFrame:
    """The messages in order, each with its first ``fault``. A conversation's
    messages lie together in one task, which reads them one after the other."""
    role, text, stripped = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text", "text"))
    stripped = F.rtrim(stripped, F.lit(SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (
        F.when(stripped == "", "blank").when(F.col("seen") > 1, "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.repartition("conv_id").withColumn("seen", seen).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen").drop("seen")


REPORT = {
    **dict.fromkeys(["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64()),
    "audit": pa.string(), "repaired_sha256": pa.string(),
}
PAIRS = ("su", "ua", "au")


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, AT_ONCE)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for at in range(0, len(batch), AT_ONCE) for row in batch.slice(at, AT_ONCE).to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: how many turn numbers are missing between its
    first and last (``gaps``), how many messages are ``blank``, ``duplicate`` or
    ``truncated`` (each counts under the first of these that fits), how many
    neighbours have roles that may not follow each other (``illegal``), the
    ``cost`` of the cheapest repair, its ``audit`` (initials of the edits: Keep,
    Rerole, Delete, Insert) and the SHA-256 of the repaired ``role:text`` lines.

    Messages are taken by ``turn``, those without one first, equal turns by role
    and text. A NULL role or text counts as one space: such a text is blank, and
    no message can keep such a role. Messages without a ``conv_id`` are one
    conversation. An empty table gives no rows."""

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, messages in _by_conversation(batches):
            repair, digest, first = Repair(), sha256(), True
            row = dict.fromkeys(REPORT, 0) | {"conv_id": conv_id}
            turns, low, high, before = 0, None, None, None

            def write(lines: Iterator[tuple[str, str]]) -> None:
                nonlocal first
                for role, text in lines:
                    digest.update(("" if first else "\n").encode() + f"{role}:{text}".encode())
                    first = False

            for message in messages:
                if message["turn"] is not None and message["turn"] != high:
                    low, high, turns = message["turn"] if low is None else low, message["turn"], turns + 1
                if message["fault"]:
                    row[message["fault"]] += 1
                row["illegal"] += before is not None and before + message["role"][:1] not in PAIRS
                before = message["role"][:1]
                write(repair.add(message))
            write(repair.settle())
            row |= {"gaps": high - low + 1 - turns if turns else 0, "cost": repair.cost, "audit": "".join(repair.audit), "repaired_sha256": digest.hexdigest()}
            yield row

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(reports(batches), pa.schema(list(REPORT.items())))

    ship_package(conversations.sparkSession)
    return _inspected(conversations).mapInArrow(report, ", ".join(f"{n} {'string' if t == pa.string() else 'long'}" for n, t in REPORT.items()))


def repaired_messages(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role`` and
    ``text``, by the edits that ``repair_report`` lists."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def lines(messages: Iterator[dict]) -> Iterator[tuple[str, str]]:
        repair = Repair()
        for message in messages:
            yield from repair.add(message)
        yield from repair.settle()

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = _by_conversation(batches)
        rows = ({"conv_id": c, "place": i, "role": r, "text": t} for c, messages in conversations for i, (r, t) in enumerate(lines(messages)))
        return _batched(rows, schema)

    ship_package(conversations.sparkSession)
    return _inspected(conversations).mapInArrow(mend, "conv_id long, place long, role string, text string")
