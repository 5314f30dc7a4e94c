import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedgate.llm import conversations
from feedgate.llm.conversations import digest_conversations, repair

import plain

SCHEMA = "conv_id long, turn long, role string, text string, at int, said string, place int"


@pytest.fixture(scope="module")
def turns():
    """Conversations made up for the test: short ones of all kinds, one of 300 turns, and one without an id."""
    some, rows = random.Random(4), []
    for conv in [*range(400), None]:
        turn = some.randrange(3)
        for _ in range(300 if conv == 7 else some.randrange(1, 9)):
            role = some.choice(("user", "assistant", "user", "assistant", "system", "tool", None, ""))
            text = some.choice(("Yes.", "No!", "Why?", "and then", " \n", "", None, f"Number {turn}.", f"Number {turn} \t", "…"))
            rows.append((conv, turn, role, text, 0, "x", 5))
            turn += some.choice((1, 1, 1, 2, 5))
    return rows


def test_every_conversation_gets_the_cheapest_repair(spark, turns, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 16)
    report, repaired = repair(spark.createDataFrame(turns, SCHEMA).repartition(5))
    by_conv, result = defaultdict(list), defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for r in repaired.orderBy("conv_id", "place").collect():
        assert r["place"] == len(result[r["conv_id"]])
        result[r["conv_id"]].append((r["role"], r["text"]))
    got = {r["conv_id"]: r for r in report.collect()}
    assert set(got) == set(by_conv) and report.count() == len(by_conv)
    for conv, rows in by_conv.items():
        faults, cost, letters, want = plain.repair([r[1:] for r in rows])
        r = got[conv]
        assert (r["cost"], r["audit"], result[conv]) == (cost, letters, want)
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == rows[-1][0] - rows[0][0] + 1 - len(rows)
        assert r["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_turns_without_numbers_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hello."), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."), (2, None, "user", "Alone.")]
    report, repaired = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, report.collect())) == [(1, 0, 0, 1, 0, 1, 4, "KKD"), (2, 0, 0, 0, 0, 0, 3, "KI")]
    assert repaired.count() == 4


def test_no_turns(spark):
    report, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == digest_conversations(repaired).count() == 0


def test_digest_reads_lines_in_order(spark):
    rows = [(i % 3 or None, i // 3, "user", f"text {i}\n") for i in range(300)]
    got = dict(map(tuple, digest_conversations(spark.createDataFrame(rows, "conv_id long, place int, role string, text string").orderBy(F.rand(1))).collect()))
    want = {c: hashlib.sha256("\n".join(f"{r}:{t}" for k, _, r, t in rows if k == c).encode()).hexdigest() for c in (None, 1, 2)}
    assert got == want
