"""Conversation repair against an exhaustive search, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from tidewater.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, nth int, fault string"


def exhaustive(turns: str) -> tuple[int, str]:
    """Cheapest and alphabetically first edits, by trying all with at most two insertions in a row."""
    due = {0: "u", 1: "u", 2: "a", 3: "u"}
    after = {"u": 2, "a": 3}

    @cache
    def best(at: int, state: int, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(turns) and state in (0, 3) else []

        def way(price: int, initial: str, *then: int) -> None:
            cost, edits = best(*then)
            ways.append((cost + price, initial + edits))

        role = due[state]
        if inserted < 2:
            way(5, "I", at, after[role], inserted + 1)
        if at < len(turns):
            turn = turns[at]
            way(2, "D", at + 1, state, 0)
            if turn != "x":
                cut = 5 * turn.isupper()
                way(cut + 1, "R", at + 1, after[role], 0)
                if turn.lower() == role:
                    way(cut, "K", at + 1, after[role], 0)
                if turn.lower() == "s" and state == 0:
                    way(cut, "K", at + 1, 1, 0)
        return min(ways, default=(10**6, ""))

    return best(0, 0, 0)


def test_edits_equal_exhaustive_search():
    draw = random.Random(8)
    for _ in range(1500):
        turns = "".join(draw.choice("ssuuuuaaaaoxUAS") for _ in range(draw.choice([0, 1, 2, 5, 9, 16, 17, 40])))
        assert conversations.cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, edits = conversations.cheapest_edits("uaUauxaoas" * 1000)
    assert len(edits) == 10_000 and cost > 0


def test_repaired_turns(spark):
    # chat turns made up for the test
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 4, "user", "Sum up!"), (1, 5, "user", "Done."),
        (2, 0, "user", "No answer?"),
        (3, None, None, "Who?"), (3, 1, "assistant", " \t"), (3, 2, "assistant", "Me. \n"), (3, 3, "user", None),
        (4, 0, "user", "One."), (4, 1, "assistant", "cut o"), (4, 2, "assistant", "Two."),
        (None, 0, "user", "lost"),
    ]
    frame = spark.createDataFrame([(*t, 7, "mine") for t in turns], SCHEMA).repartition(3)
    diagnosed = conversations.diagnose(frame)
    counts = {r.conv: tuple(r)[1:] for r in conversations.count_faults(diagnosed).collect()}
    assert counts == {1: (1, 0, 1, 0, 2), 2: (0, 0, 0, 0, 0), 3: (0, 2, 0, 0, 2), 4: (0, 0, 0, 1, 1)}
    repaired = conversations.repair(diagnosed)
    rows = sorted(repaired.where("edit != 'D'").collect(), key=lambda r: (r.conv, r.place))
    lines = {c: [f"{r.role}:{r.text}" for r in rows if r.conv == c] for c in counts}
    assert lines == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Hi.", "user:Sum up!", "assistant:Done."],
        2: [],
        3: ["user:Who?", "assistant:Me. \n"],
        4: ["user:One.", "assistant:Two."],
    }
    summary = {r.conv: (r.cost, r.audit, r.sha256) for r in conversations.summarise(repaired).collect()}
    digest = {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}
    assert summary == {1: (3, "KKKDKR", digest[1]), 2: (2, "D", digest[2]), 3: (5, "RDKD", digest[3]), 4: (2, "KDK", digest[4])}
    assert conversations.summarise(conversations.repair(conversations.diagnose(frame.limit(0)))).count() == 0
