import itertools
import random
import re

import pytest

from basketry.llm import dialogue

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def all_repairs(turns):
    """(cost, edits) of every way to edit the turns, with up to two new turns in each gap, that ends sound."""
    new = [[("I", r) for r in s] for n in range(3) for s in itertools.product("ua", repeat=n)]
    gaps = [new] * (len(turns) + 1)
    ways = []
    for turn in turns:
        late = 3 if turn.isupper() else 0
        kept = [("K", turn.lower(), late)] + [("R", r, 3 + late) for r in "ua"]
        ways.append([("D", "", 4), *(kept if turn != "x" else [])])
    for rows in itertools.product(*ways):
        for inserted in itertools.product(*gaps):
            edits = [*inserted[0]]
            for row, more in zip(rows, inserted[1:], strict=True):
                edits += [row, *more]
            if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
                yield sum(e[2] if len(e) > 2 else 3 for e in edits), "".join(e[0] for e in edits)


@pytest.mark.parametrize("turns", ["", *"suaoxSUAO", *map("".join, itertools.product("suaxUO", repeat=2)), "uux", "aus", "SAU", "oaa"])
def test_cheapest_edits_equal_trying_all(turns):
    cost, audit, sources, roles = dialogue.cheapest_edits(turns)
    assert (cost, audit) == min(all_repairs(turns))
    result = "".join((role or turns[source - 1].lower())[0] for source, role in zip(sources, roles, strict=True))
    assert re.fullmatch("(s?(ua)+)?", result)
    assert [s for s in sources if s] == [i + 1 for i, e in enumerate(audit.replace("I", "")) if e != "D"]


def test_long_conversations():
    assert dialogue.cheapest_edits("s" + "ua" * 2000)[:2] == (0, "K" * 4001)
    assert dialogue.cheapest_edits("u" * 1000)[0] == 3 * 500


def test_faults_and_repairs_of_made_up_conversations(spark):
    # Conversations made up for this test. A no-break space is a character like any other.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "How?"), (2, 0, "user", "How?"), (2, 3, "assistant", "Like"), (2, 4, "assistant", " \t\n"), (2, 5, "assistant", None),
        (3, None, "user", "First."), (3, 7, None, "Who?"),
        (None, 1, "user", "No id. "), (None, 2, "tool", "None.\n"),
        (4, None, "assistant", "\u00a0"),
    ]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame([(*r, "clash", 0) for r in rows], "conv_id long, turn long, role string, text string, place string, rows int")
    got = {r.conv_id: r for r in dialogue.repair(turns).collect()}
    assert len(got) == 5
    figures = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert figures == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 2, 1, 1, 3, 4 + 3 + 8, "KDKDD"),
        3: (0, 0, 0, 0, 1, 3, "KR"),
        None: (0, 0, 0, 0, 1, 3, "KR"),
        4: (0, 0, 0, 1, 0, 4, "D"),
    }
    assert [tuple(t) for t in got[3].repaired] == [("user", "First."), ("assistant", "Who?")]
    assert [tuple(t) for t in got[2].repaired] == [("user", "How?"), ("assistant", "Like")] and got[4].repaired == []


def test_empty_table(spark):
    assert dialogue.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
