"""Spelling variants of frequent words, found through permuterm rotations.

A word is marked at its end and rotated to start at each of its characters, so
``word`` gives ``word$``, ``ord$w`` and so on. An edited character can be turned to
the end of a rotation: two words that differ in one replaced character share all
of a rotation but its last character, and a word with one character more shares
all but that character with a whole rotation of the shorter word. Sorted by what
comes before the edited character, words that are one edit apart stand together.

Such a run holds at most one word for each character of the alphabet and one
shorter word, so it is scanned as a whole, whatever the number of words. Each word
takes from it the number of its neighbours and the most frequent one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace

LETTERS = "A-Za-zÀ-ÿ"
MARK = "$"
LENGTH, OCCURRENCES, RATIO = 7, 2, 10


def word_counts(documents: DataFrame, length: int = LENGTH, occurrences: int = OCCURRENCES) -> DataFrame:
    """``(word, n)`` for words of at least ``length`` letters that occur ``occurrences`` times in ``documents(text)``.

    Words are longest runs of ``LETTERS``; only A-Z are lower-cased.
    """
    # A greedy match of at least ``length`` letters is a whole run.
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{length},}}"), 0)
    word = F.translate("run", ascii_uppercase, ascii_lowercase)
    counts = documents.select(F.explode(runs).alias("run")).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= occurrences)


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each word of ``words(word, n)`` that has others one edit away.

    ``best`` is the most frequent of them, the smallest by code point of equals,
    as a struct of its negated ``n`` and the word.
    """
    spun = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    before, edited = F.substring("word", F.lit(1), F.col("at")), F.substring("word", F.col("at") + 1, F.lit(1))

    def after(skipped: int) -> Column:
        return F.substring("word", F.col("at") + 1 + skipped, F.length("word"))

    whole = spun.select("word", "n", F.concat(after(0), F.lit(MARK), before).alias("range"), F.lit(None).cast("boolean").alias("first"))
    # Dropping any character of a run of equal ones gives the same word, so only the first counts as dropped.
    first = (F.col("at") == 0) | (edited != F.substring("word", F.col("at"), F.lit(1)))
    skipping = spun.filter(F.col("at") < F.length("word")).select("word", "n", F.concat(after(1), F.lit(MARK), before).alias("range"), first.alias("first"))

    run = Window.partitionBy("range").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = F.struct((-F.col("n")).alias("rank"), "word")
    replaced = F.when(F.col("first").isNotNull(), own)
    scanned = whole.union(skipping).select(
        "word",
        "first",
        F.count("first").over(run).alias("same_length"),
        F.count_if("first").over(run).alias("longer"),
        F.first(replaced, ignorenulls=True).over(run).alias("top"),
        F.nth_value(replaced, 2, ignoreNulls=True).over(run).alias("second"),
        F.first(F.when(F.col("first"), own), ignorenulls=True).over(run).alias("top_longer"),
        F.first(F.when(F.col("first").isNull(), own), ignorenulls=True).over(run).alias("shorter"),
    )
    shorter = F.when(F.col("first"), F.col("shorter"))
    other = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    near = F.when(F.col("first").isNull(), F.col("longer")).otherwise(F.col("same_length") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(F.col("first").isNull(), F.col("top_longer")).otherwise(F.least(other, shorter))
    found = scanned.select("word", near.alias("near"), best.alias("best")).filter("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(space: Workspace, forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where following the forms ends.

    Each step doubles the distance covered.
    """
    step, roots = 0, space.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots-0")
    while roots.filter("moved").limit(1).count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = space.write(moved, f"roots-{step}")
    return roots.drop("moved")


def spelling_variants(documents: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each frequent word of ``documents(text)`` with the form that it is probably a variant of.

    Returns ``word``, ``form`` (its most frequent neighbour, if that occurs at
    least ``ratio`` times as often, else null), ``root`` (the last of its form's
    forms, or the word itself), ``n``, ``n_near`` (words one edit away) and
    ``form_n``. Of equally frequent neighbours the smallest by code point counts.
    Null and empty texts have no words; repeated rows count each; no other column
    is read.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants: ratio must be above 1")
    space = Workspace(documents.sparkSession, "spelling")
    words = space.write(word_counts(documents), "words")
    found = words.join(neighbours(words), "word", "left")
    often = -F.col("best.rank") >= ratio * F.col("n")
    found = found.select(
        "word", F.when(often, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("best.rank")).alias("form_n")
    )
    found = space.write(found, "forms")
    roots = last_forms(space, found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
