"""Group spelling variants of words: those that differ by one letter.

Each word is marked with a terminator and rotated so that the letter in question comes last.
Two words that differ in this letter only then share all that stands before it, and a word
that lacks the letter is that shared part itself. So one pass over groups of equal prefixes
finds every replaced, inserted or deleted letter. A group holds a word for each
letter of the alphabet at most, however many words there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored

#: Latin letters, accented ones included.
WORD = r"[A-Za-zÀ-ÿ]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks the end of a word in its rotations; no word holds it.
_END = "\x00"


def words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the texts, A-Z in lower case; null texts have none."""
    text = F.translate(F.col("text"), _CAPITALS, _SMALL)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def _rotations(vocabulary: DataFrame) -> DataFrame:
    """(prefix, word, n, whole, first) for every rotation of every word, with and without its last letter.

    `whole` marks the rotations that keep all letters. `first` is false where the left-out
    letter follows an equal one: leaving out either gives the same word, and counts once.
    """
    word, letters = F.col("word"), F.char_length("word")

    def left_out(i):
        before = F.substring(word, i - 1, F.lit(1))
        return F.struct(
            F.concat(F.substring(word, i + 1, letters), F.lit(_END), F.substring(word, F.lit(1), i - 1)).alias("prefix"),
            F.lit(False).alias("whole"),
            ((i == 1) | (before != F.substring(word, i, F.lit(1)))).alias("first"),
        )

    def kept(i):
        rotated = F.concat(F.substring(word, i + 1, letters), F.lit(_END), F.substring(word, F.lit(1), i))
        return F.struct(rotated.alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("first"))

    rows = F.concat(F.transform(F.sequence(F.lit(1), letters), left_out), F.transform(F.sequence(F.lit(0), letters), kept))
    return vocabulary.where("word <> ''").select("word", "n", F.inline(rows))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, nearest) from distinct words with their counts (word, n).

    n_near is the number of words one letter away, nearest the most frequent of them with its
    count (ties: the first in code-point order). Words without any have no row.
    """
    member = F.struct((-F.col("n")).alias("less"), "word", "whole", "first")
    groups = _rotations(vocabulary).groupBy("prefix").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    members = F.col("members")
    counted = groups.select(
        "members",
        F.size(F.filter(members, lambda m: ~m.whole)).alias("shorter_by_one"),
        F.size(F.filter(members, lambda m: m["first"])).alias("counted_once"),
        F.exists(members, lambda m: m.whole).alias("has_whole"),
    )

    def links(m):
        others = F.col("shorter_by_one") - 1 + F.when(F.col("has_whole") & m["first"], 1).otherwise(0)
        best = F.when(members[0].word != m.word, members[0]).otherwise(members[1])
        return F.struct(
            m.word.alias("word"),
            F.when(m.whole, F.col("counted_once")).otherwise(others).alias("near"),
            F.struct(best.less.alias("less"), best.word.alias("word")).alias("best"),
        )

    found = counted.select(F.inline(F.transform(members, links)))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct(F.col("best.word"), (-F.col("best.less")).alias("n")).alias("nearest")
    )


def group_variants(occurrences: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word, from one row for each occurrence (`word`).

    Words take part from `min_letters` letters and `min_count` occurrences on. A word's form is its
    most frequent near word if that is at least `ratio` times as frequent, else null; its root
    is where the chain of forms ends, the word itself if it has no form. Null words do not
    count, and other columns of the occurrences are ignored.
    """
    counts = occurrences.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= min_count))
    common = F.col("nearest.n") >= ratio * F.col("n")
    variants = stored(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", F.when(common, F.col("nearest.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("nearest.n")).alias("form_n"),
        )
    )
    roots = _chain_ends(variants.where("form is not null").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(steps: DataFrame) -> DataFrame:
    """Follow (word, root) to the last root. Each round doubles the steps taken; chains have no circles."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = steps.where("moved").limit(1).count()
        steps = steps.select("word", "root")
        if not moved:
            return steps
