"""Conversation repair against a search of all repairs. All messages are made up."""

import random
from functools import cache
from hashlib import sha256

from clinical_lake.llm import conversations as chats

SCHEMA = "conv_id long, turn int, role string, text string, fault string, seen int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}  # by the role before


def _expected(rows):
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    faults, seen = [], set()
    for *_, role, text in rows:
        bare = text.strip(chats.SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, before, inserted):
        wanted, options = "a" if before == "u" else "u", [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        name = {"a": "assistant", "u": "user"}[wanted]

        def edit(cost, initial, line, *then):
            if rest := best(*then):
                options.append((cost + rest[0], initial + rest[1], line + rest[2]))

        if inserted < 2:
            edit(3, "I", (f"{name}:",), i, wanted, inserted + 1)
        if i < len(rows):
            *_, role, text = rows[i]
            edit(4, "D", (), i + 1, before, 0)
            if faults[i] in ("", "truncated"):
                more = 3 if faults[i] else 0
                edit(3 + more, "R", (f"{name}:{text}",), i + 1, wanted, 0)
                if role and role[0] in FOLLOWS[before]:
                    edit(more, "K", (f"{role}:{text}",), i + 1, role[0], 0)
        return min(options, default=None)

    for i in range(len(rows), 0, -1):  # from the end, which keeps the recursion flat
        for before in FOLLOWS:
            best(i, before, 0)
    cost, audit, lines = best(0, "", 0)
    turns = [t for known, t, *_ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


def _made_up(draw, count):
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None], ["a.", "b!", "", None, "cut", " .\t", "　", *[f"text {i}?" for i in range(12)]]
    return [(draw.choice([None, i, i, i, i + 3]), draw.choice(roles), draw.choice(texts)) for i in range(count)]


def test_cheapest_repair(spark):
    draw = random.Random(8)
    made = {i: _made_up(draw, draw.choice([1, 2, 3, 5, 9, 14])) for i in range(150)}
    made |= {500: [(0, "user", "Hello.")] * 40, 501: _made_up(draw, 600), 502: [(None, "user", "x " * 50_000 + ".")], None: [(1, "user", "Hi."), (2, "assistant", "Hi.")]}
    rows = spark.createDataFrame([(c, *m, "other", 1) for c, messages in made.items() for m in messages], SCHEMA)
    want = {c: _expected(messages) for c, messages in made.items()}
    found = {r.conv_id: tuple(r)[1:] for r in chats.repair_report(rows).collect()}
    assert found == {c: (*row, sha256("\n".join(lines).encode()).hexdigest()) for c, (row, lines) in want.items()}
    messages = {}
    for r in chats.repaired_messages(rows).orderBy("place").collect():
        assert r.place == len(messages.setdefault(r.conv_id, []))
        messages[r.conv_id].append(f"{r.role}:{r.text}")
    assert messages == {c: list(lines) for c, (_, lines) in want.items() if lines}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chats.repair_report(none).count() == chats.repaired_messages(none).count() == 0
