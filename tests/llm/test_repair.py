"""Conversation repair against a search of all edits."""

import hashlib
import random
from functools import lru_cache

from stratus.llm import repair

ALLOWED = {0: "su", 1: "u", 2: "a", 3: "u"}
AFTER = {"s": 1, "u": 2, "a": 3}


def stated(turns):
    """Least cost, then first edits by letter, over ``(initial, must go, truncated, role, text)``; and the lines left."""

    @lru_cache(maxsize=None)
    def best(at, state, inserted):
        ways = [(0, "", ())] if at == len(turns) and state in (0, 3) else []

        def way(cost, edit, then, *lines):
            ways.append((then[0] + cost, edit + then[1], (*lines, *then[2])))

        for new, role in (("u", "user"), ("a", "assistant")):
            if new in ALLOWED[state]:
                if inserted < 2:
                    way(3, "I", best(at, AFTER[new], inserted + 1), f"{role}:")
                if at < len(turns) and not turns[at][1]:
                    way(3 + 3 * turns[at][2], "R", best(at + 1, AFTER[new], 0), f"{role}:{turns[at][4]}")
        if at < len(turns):
            initial, must_go, truncated, role, text = turns[at]
            way(4, "D", best(at + 1, state, 0))
            if not must_go and initial and initial in ALLOWED[state]:
                way(3 * truncated, "K", best(at + 1, AFTER[initial], 0), f"{role}:{text}")
        return min(ways, key=lambda w: w[:2], default=(10**6, "", ()))

    return best(0, 0, 0)


def test_edits_are_the_cheapest_and_first_by_letter():
    rng = random.Random(2)
    for _ in range(500):
        symbols = [rng.randrange(9) for _ in range(rng.randint(0, 14))]
        cost, edits = repair.cheapest_edits(bytes(symbols))
        expected = stated(tuple(("sua?"[s % 4], s == 8, 4 <= s < 8, "", "") for s in symbols))
        assert (cost, "".join(e[0] for turn in edits for e in turn.split(" "))) == expected[:2]


def test_long_conversations_are_repaired_in_one_go():
    cost, edits = repair.cheapest_edits(bytes([1, 2] * 200_000))
    assert cost == 0 and set(edits) == {"K"}


def test_reports_on_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE_TURNS", 3)  # so that small conversations have several pieces
    rng = random.Random(7)
    texts = ["Yes.", "No", "\t ", "", None, "Go on!", "Why? ", "漢字", "w " * 9000 + "."]  # made up
    turns = [(c, rng.choice([None, *range(14)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts), "x")
             for c in range(40) for _ in range(rng.randint(1, 12))]
    turns += [turns[0], turns[0]]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, at string")
    chats = spark.createDataFrame([(c,) for c in range(41)], "conv_id long")
    found = {r.conv_id: r for r in repair.repair_report(rows, chats).collect()}
    assert len(found) == 41 and found[40][1:8] == (0, 0, 0, 0, 0, 0, "")
    for c in range(41):
        own = sorted(((t is not None, t or 0, r or "", x or "") for name, t, r, x, _ in turns if name == c), key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
        faults, marked = [], []
        for k, (_, _, role, text) in enumerate(own):
            said = text.strip(" \t\n\v\f\r")
            faults.append("blank" if not said else "duplicate" if (role, text) in [t[2:] for t in own[:k]] else "" if said[-1] in ".!?" else "truncated")
            marked.append((role[:1], faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated", role, text))
        cost, audit, lines = stated(tuple(marked))
        numbers = {t for known, t, _, _ in own if known}
        assert found[c].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found[c][2:5] == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert found[c].illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert repair.repair_report(rows.limit(0), chats.limit(0)).count() == 0
