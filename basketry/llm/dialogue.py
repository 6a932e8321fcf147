"""Check and repair the structure of conversations.

A sound conversation is empty, or it opens with an optional system message, after which user and
assistant take turns and the assistant has the last word. `repair` finds the cheapest edits
that make a conversation sound. Spark orders the turns and finds blank, repeated and
truncated ones; a small function then decides on one letter for each turn.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Roles that a new or renamed turn can take, by what stands before it.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Edits as digits in alphabetical order; 0 stands after the last edit.
_LETTERS = " DIKR"
_WIDTH = 3


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and letters of the cheapest edits, then the turns that result.

    `turns` has a letter for each turn: s, u or a for its role, o for another role, in upper case
    if its text is truncated, and x if it must go. A resulting turn has the place of its source
    (from 1, or 0 if new) and its new role (None: as before).

    A plan is one integer: its cost, then a digit for each edit, the first edit highest. The least
    integer is the cheapest plan and, among equals, the first in the alphabet. Plans are made from
    the last turn to the first, since putting the same edit in front of two plans keeps their
    order. Two new turns in a row never pay, so there are 2n + 1 edits at most.
    """
    digits = _WIDTH * (2 * len(turns) + 1)
    edits_only = (1 << digits) - 1

    def before(letter: str, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        edits = rest & edits_only
        return rest - edits + (cost << digits) + (_LETTERS.index(letter) << (digits - _WIDTH)) + (edits >> _WIDTH)

    def least(*plans: int | None) -> int | None:
        return min((p for p in plans if p is not None), default=None)

    def with_insert(plans: list[int | None]) -> list[int | None]:
        return [least(plans[s], before("I", INSERT, plans[_NEXT[s][0]])) for s in range(4)]

    plans = with_insert([0, None, None, 0])
    for turn in reversed(turns):
        extra = TRUNCATED if turn.isupper() else 0
        options = []
        for s in range(4):
            ways = [before("D", DELETE, plans[s])]
            if turn != "x":
                ways.append(before("R", REROLE + extra, plans[_NEXT[s][0]]))
                if (s, turn.lower()) in _KEPT:
                    ways.append(before("K", extra, plans[_KEPT[s, turn.lower()]]))
            options.append(least(*ways))
        plans = with_insert(options)

    best = plans[START]
    octal = f"{best & edits_only:0{2 * len(turns) + 1}o}".rstrip("0")
    audit = "".join(_LETTERS[int(d)] for d in octal)
    state, place, sources, roles = START, 0, [], []
    for edit in audit:
        place += edit != "I"
        if edit == "D":
            continue
        sources.append(0 if edit == "I" else place)
        if edit == "K":
            state = _KEPT[state, turns[place - 1].lower()]
            roles.append(None)
        else:
            state, role = _NEXT[state]
            roles.append(role)
    return best >> digits, audit, sources, roles


def _edits(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(t) for t in turns], columns=["cost", "audit", "sources", "roles"])


def repair(turns: DataFrame) -> DataFrame:
    """One row for each conv_id of turns (conv_id, turn, role, text), with its faults and its repair.

    gaps: numbers missing between the first and the last turn. blank, duplicate, truncated: turns by
    their first fault; a duplicate repeats role and text of an earlier turn, a truncated text does
    not end in a full stop, question or exclamation mark. illegal: neighbours whose roles cannot follow
    one another. cost, audit: the cheapest edits, as K (keep), R (change the role to user or
    assistant), D (delete) and I (insert an empty turn). repaired: the resulting turns.

    Turns without a number come first; equal numbers are ordered by role and text. Null texts are blank,
    null roles unknown, and turns without conv_id form one conversation. Other columns are
    ignored. A conversation is one value of the result, so it must fit into a task's memory.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    placed = turns.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(in_order))
    copies = placed.withColumn("copy", F.row_number().over(same) > 1)

    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(F.coalesce(last, F.lit("")) == "", "blank").when(F.col("copy"), "duplicate")
        .when(~last.isin(".", "?", "!"), "truncated").otherwise("none")
    )
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    judged = copies.withColumn("fault", fault).withColumn("letter", letter).withColumn("initial", role)

    whole = judged.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.array_sort(F.collect_list(F.struct("place", "initial", "letter", "role", "text"))).alias("rows"),
    )
    plan = F.pandas_udf(_edits, "cost long, audit string, sources array<int>, roles array<string>")
    pairs = F.zip_with(F.col("rows.initial"), F.slice("rows.initial", 2, F.size("rows")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))
    edited = whole.withColumn("illegal", illegal.cast("long")).withColumn("plan", plan(F.array_join("rows.letter", "")))

    def turn(source, new_role):
        row = F.try_element_at(F.col("rows"), F.when(source > 0, source))
        return F.struct(F.coalesce(new_role, row.role).alias("role"), F.coalesce(row.text, F.lit("")).alias("text"))

    return edited.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal",
        "plan.cost", "plan.audit", F.zip_with("plan.sources", "plan.roles", turn).alias("repaired"),
    )
