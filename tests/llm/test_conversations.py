"""Repairs of made-up conversations against all possible edits."""

import random
import re
from itertools import product

from tickerscope.llm import conversations
from tickerscope.llm.conversations import Audit, Turn, cheapest_audit, mark_faults, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain(turns):
    """(cost, audit) from trying every edit of every turn, with up to two insertions before each."""
    options = []
    for turn in turns:
        edits = [("D", 4, "")]
        if turn.fault not in ("blank", "duplicate"):
            more = 3 * (turn.fault == "truncated")
            edits += [("K", more, turn.role[:1] or "-"), ("R", 3 + more, "u"), ("R", 3 + more, "a")]
        options.append(edits)
    gaps = [("", 0, "")] + [("I", 3, r) for r in "ua"] + [("II", 6, r) for r in ("ua", "au")]
    steps = [gaps]
    for edits in options:
        steps += [edits, gaps]
    return min((sum(c for _, c, _ in way), "".join(e for e, _, _ in way)) for way in product(*steps)
               if SOUND.fullmatch("".join(r for _, _, r in way)))


def some_turns(pick, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", " "]
    texts = ["Fine.", "Cut off", "", " \t", "Well? ", "Other!"]
    return [Turn(pick.choice(roles), pick.choice(texts)) for _ in range(n)]


def test_cheapest_audit_is_the_best_of_all():
    pick = random.Random(2)
    for _ in range(150):
        turns = some_turns(pick, pick.choice([0, 1, 2, 3, 3]))
        mark_faults(turns)
        assert cheapest_audit(turns) == plain(turns), turns


def test_audits_compare_like_their_letters(monkeypatch):
    pick = random.Random(4)
    for prime in (conversations._PRIME, 5):  # with so small a prime most hashes collide
        monkeypatch.setattr(conversations, "_PRIME", prime)
        nodes = [Audit()]
        for _ in range(400):
            nodes.append(Audit(pick.choice(nodes[-20:]), pick.choice("DIKR")))
        for _ in range(3_000):
            a, b = pick.choice(nodes), pick.choice(nodes)
            assert (a < b) == (a.letters() < b.letters())


def test_repaired_conversations(spark):
    # chat turns that are made up for the test
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two."),
            (3, 5, "user", "Alone"), (4, None, None, None), (4, None, "user", "Hm."),
            (None, 1, "assistant", "No id."), (5, 1, "user", "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "conv_id int, turn int, role string, text string, audit string")
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"],
                          r["audit"], [tuple(t) for t in r["turns"]])
           for r in repair_conversations(docs).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hello.")]),
        2: (2, 0, 1, 0, 1, 4, "KDK", [("user", "One?"), ("assistant", "Two.")]),
        3: (0, 0, 0, 1, 0, 4, "D", []),
        4: (0, 1, 0, 0, 1, 7, "DKI", [("user", "Hm."), ("assistant", "")]),
        None: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "No id.")]),
        5: (0, 1, 0, 0, 0, 4, "D", []),
    }
    assert repair_conversations(docs.limit(0)).count() == 0


def test_long_conversation(spark):
    # every second turn is lost, so each remaining one needs a partner
    rows = spark.range(20_000).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role",
                                          "concat('Turn ', id, '.') AS text")
    got = repair_conversations(rows).first()
    assert got["cost"] == 3 * 10_000 and len(got["turns"]) == 20_000
    assert got["audit"] == "KR" * 10_000
