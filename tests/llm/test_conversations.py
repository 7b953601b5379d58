"""Conversation repair against trying every edit.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidemark.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def cheapest(rows):
    """Try every sequence of edits with at most two insertions in a row."""
    found = []

    def follows(roles, role):
        before = roles[-1:] or "-"
        return role in {"-": "su", "s": "u", "u": "a", "a": "u"}[before]

    def go(at, roles, cost, audit, lines, inserted):
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, lines))
        if inserted < 2:
            for role in ("user", "assistant"):
                if follows(roles, role[0]):
                    go(at, roles + role[0], cost + 3, audit + "I", [*lines, f"{role}:"], inserted + 1)
        if at < len(rows):
            role, text, fault = rows[at]
            go(at + 1, roles, cost + 4, audit + "D", lines, 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if role and follows(roles, role[0]):
                    go(at + 1, roles + role[0], cost + extra, audit + "K", [*lines, f"{role}:{text}"], 0)
                for other in ("user", "assistant"):
                    if follows(roles, other[0]):
                        go(at + 1, roles + other[0], cost + 3 + extra, audit + "R", [*lines, f"{other}:{text}"], 0)

    go(0, "", 0, "", [], 0)
    return min(found)


def expected(rows):
    groups = defaultdict(list)
    for key, turn, role, text in rows:
        groups[key].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for key, turns in groups.items():
        seen, checked = set(), []
        for _, _, role, text in sorted(turns):
            body = text.strip(" \t\n\v\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
            seen.add((role, text))
            checked.append((role, text, fault))
        numbers = {n for known, n, _, _ in turns if known}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(checked, checked[1:])]
        cost, audit, lines = cheapest(checked)
        counts = tuple(sum(f == fault for _, _, f in checked) for fault in ("blank", "duplicate", "truncated"))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[key] = (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest), lines
    return out


def made_up_turns():
    pick = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    texts = ["Yes.", "No!", "é?", "cut off", "", " \t", None, "Well.\n", "So?  ", "Line one.\nline two"]
    rows = [(i, pick.choice([None, *range(8)]), pick.choice(roles), pick.choice(texts)) for i in range(150) for _ in range(pick.randint(1, 5))]
    return rows + [(None, 1, "user", "Hi."), (None, 3, "assistant", "Hi."), (900, 2**31 - 1, "user", "Hm."), (900, -5, "user", "Hm.")]


def test_repairs_are_the_cheapest_of_all(spark):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    repairs = conversations.plan_repairs(table, spark.createDataFrame([(1,), (1000,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in repairs.withColumn("edits", conversations.audit("edits")).collect()}
    answers = expected(rows)
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {key: values for key, (values, _) in answers.items()}

    turns = defaultdict(list)
    for r in sorted(conversations.repaired_turns(table, repairs).collect(), key=lambda r: r.position):
        turns[r.conv_id].append(f"{r.role}:{r.text}")
    assert turns == {key: lines for key, (_, lines) in answers.items() if lines}


def test_long_conversations_spill_their_decisions(spark, monkeypatch, tmp_path):
    rows = [("user" if i % 2 else "assistant", f"{i}{'.' if i % 7 else ''}", "" if i % 7 else "truncated") for i in range(3000)]
    reports = []
    for limit in (64, 1 << 20):
        monkeypatch.setattr(conversations, "SPILL_BYTES", limit)
        talk = conversations._Conversation("1", str(tmp_path))
        for i, row in enumerate(rows):
            talk.add(i, *row)
        reports.append(talk.report())
    assert reports[0] == reports[1]
    assert list(tmp_path.iterdir()) == []
    # The first turn goes, the last is answered, and all other cut turns stay.
    assert reports[0][6] == 4 + 3 + 3 * (len(range(0, 3000, 7)) - 1)


@pytest.mark.parametrize("expected_ids", [[], [(5,)]])
def test_no_turns(spark, expected_ids):
    ids = spark.createDataFrame(expected_ids, "conv_id long")
    found = conversations.plan_repairs(spark.createDataFrame([], SCHEMA), ids).collect()
    assert [r.conv_id for r in found] == [i for (i,) in expected_ids]
