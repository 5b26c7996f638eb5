"""Conversation repair against a search over all edits.  All turns are made up for these tests."""

import hashlib
import heapq
import random

from pricewise.llm.conversation_repair import cheapest_edits, repair_report, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string, fault int"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(codes):
    """Cost and edits of the cheapest repair, the first in ASCII order, by uniform-cost search."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, turn, last = heapq.heappop(queue)
        if 2 * turn == len(codes) and last in ("", "a"):
            return cost, audit
        if (turn, last) in done:
            continue
        done.add((turn, last))
        then = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(queue, (cost + 5, audit + "I", turn, then))
        if 2 * turn < len(codes):
            initial, fault = codes[2 * turn: 2 * turn + 2]
            heapq.heappush(queue, (cost + 2, audit + "D", turn + 1, last))
            if fault in ".t":
                more = 5 * (fault == "t")
                heapq.heappush(queue, (cost + more + 1, audit + "R", turn + 1, then))
                if initial == then or initial == "s" and not last:
                    heapq.heappush(queue, (cost + more, audit + "K", turn + 1, initial))


def test_edits_match_search_over_all():
    rng = random.Random(5)
    for _ in range(1500):
        codes = "".join(rng.choice("suuaa-") + rng.choice("....ttbd") for _ in range(rng.randrange(14)))
        edits = list(cheapest_edits(codes))
        assert (sum(e[2] for e in edits), "".join(e[0] for e in edits)) == cheapest(codes)
        assert [e[1] for e in edits if e[1] is not None] == list(range(len(codes) // 2))


def test_long_conversation_over_many_partitions(spark):
    rng = random.Random(6)
    rows = [(1, i, rng.choice(["user", "assistant"]), rng.choice(["Yes.", "No", f"Turn {i}.", ""]), "x", 1) for i in range(3000)]
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(9)
    seen, codes = set(), ""
    for _, _, role, text, *_ in rows:
        codes += role[0] + ("b" if not text else "d" if (role, text) in seen else "." if text[-1] == "." else "t")
        seen.add((role, text))
    report = repair_report(conversations).first()
    assert (report.cost, report.audit) == cheapest(codes)
    mended = repaired_conversations(conversations).orderBy("step").collect()
    assert [r.role for r in mended] == ["user", "assistant"] * (len(mended) // 2)
    assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in mended).encode()).hexdigest()


def test_faults_of_odd_rows(spark):
    rows = [(1, 0, "system", "Be kind.", "", 0), (1, 1, "user", "Hi!", "", 0), (1, 4, "assistant", "Hello", "", 0), (1, 4, "assistant", "Hello", "", 0),
            (2, None, None, None, None, None), (3, None, "user", "Well?\n", "", 0), (3, 2, "tool", "é" * 70_000, "", 0),
            (None, 1, "user", "No conversation.", "", 0)]
    got = {r.conv_id: tuple(r)[1:8] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "RRDD"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 1, 1, 4, "DD")}
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0 and repaired_conversations(empty).count() == 0
