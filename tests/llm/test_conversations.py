"""Conversation repair against a search over all ways to edit. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

from debtcast.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, position int"
NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, letters and lines of the cheapest repair, by trying edits in order of cost and letters."""
    found, heap, done = faults(rows), [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            return cost, letters, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        speaker, following = NEXT[state]
        heapq.heappush(heap, (cost + 2, letters + "I", at, following, (*lines, speaker + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, state, lines))
            if found[at] not in ("blank", "duplicate"):
                cut = found[at] == "truncated"
                heapq.heappush(heap, (cost + 2 + cut, letters + "R", at + 1, following, (*lines, f"{speaker}:{text}")))
                if role[:1] == speaker[0]:
                    heapq.heappush(heap, (cost + cut, letters + "K", at + 1, following, (*lines, f"{role}:{text}")))
                if role[:1] == "s" and state == 0:
                    heapq.heappush(heap, (cost + cut, letters + "K", at + 1, 1, (*lines, f"{role}:{text}")))


def check(spark, rows):
    expected, by_id = {}, defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_id[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in by_id.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(f"{len(r[1].encode())}:{r[1]}{r[2]}".encode()).hexdigest()))
        cost, letters, lines = cheapest(turns)
        numbers = [turn for turn, *_ in turns if turn is not None]
        kinds = faults(turns)
        expected[conv_id] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *[kinds.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, letters, hashlib.sha256(lines.encode()).hexdigest(),
        )
    found = conversations.repair_report(conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(expected)


def made_up(seed: int, conversations_: int, most: int) -> list[tuple]:
    r = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "So?", "and then", "", None, " \n"]
    return [
        (conv_id, r.choice([turn, turn, turn, turn + 2, None]), r.choice(roles), r.choice([f"Line {r.random()}.", f"Line {r.random()}.", *texts]), 0)
        for conv_id in [None, *range(conversations_)] for turn in range(r.randint(1, most))
    ]


def test_repairs_are_the_cheapest(spark):
    check(spark, made_up(1, 120, 9))


def test_long_conversations_are_repaired_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK", 3)
    # A long run of one speaker, where costs from different starts never become alike.
    one_speaker = [(1000, i, "user", f"Question {i}?", 0) for i in range(31)]
    check(spark, made_up(2, 20, 40) + one_speaker)


def test_no_conversations(spark):
    assert conversations.repair_report(conversations.repair(spark.createDataFrame([], SCHEMA))).count() == 0
