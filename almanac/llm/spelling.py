"""Group spelling variants: words that are one edit apart, found among sorted rotations.

A word and its end mark are rotated so that each letter comes last in turn. Words that differ
in one letter then share all of a rotation but its last letter, and a word that lacks the letter
is, with its end mark, that shared start itself. Sorting rotations by this start brings such words
together. A start holds at most one word for each letter and one that lacks it, so groups
stay small however common a word is."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Latin letters, of which words are made.
LETTERS = r"([A-Za-z\x{C0}-\x{FF}]+)"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 2
_END = "$"


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters in ``text``, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(1))


def word_counts(documents: DataFrame) -> DataFrame:
    """word and n, its occurrences in the column text of all rows; null texts have none."""
    return documents.select(F.explode(letter_runs(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """One row for each word of ``documents`` with at least five letters and three occurrences.

    n counts its occurrences in all rows, repeated ones too, and n_near the words that differ from
    it by one inserted, deleted or replaced letter. form is the most frequent of those (of equally
    frequent ones the first in code-point order) and form_n its count, if it is at least twice
    as frequent as the word; else both are null. root is where forms lead to from the word,
    itself if it has no form. Null and empty texts add nothing, other columns are ignored."""
    frequent = (F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT)
    words = word_counts(documents).where(frequent).checkpoint()
    best = F.when(-F.col("best.rank") >= FORM_RATIO * F.col("n"), F.col("best"))
    joined = words.join(neighbours(words), "word", "left").withColumn("_form", best).checkpoint()
    roots = _last_forms(joined.where("_form is not null").select("word", F.col("_form.word").alias("root")))
    return joined.join(roots, "word", "left").select(
        "word",
        F.col("_form.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-F.col("_form.rank")).alias("form_n"),
    )


def neighbours(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word and n, no word twice) that has words one edit away: word, n_near
    and best, a struct of rank (minus its n) and word for the most frequent of them."""
    spelt, at = F.col("word"), lambda i: F.substring(F.col("word"), i + 1, F.lit(1))
    after = lambda i: F.substring(spelt, i + 1, F.length(spelt))
    start = lambda cut, i: F.concat(after(cut), F.lit(_END), F.substring(spelt, F.lit(1), i))
    # In a run of one letter, deleting any of them gives the same word; only the last one counts.
    lacking = F.transform(F.sequence(F.lit(0), F.length(spelt)), lambda i: F.struct(start(i, i).alias("start"), F.lit(True).alias("lacks"), F.lit(True).alias("counts")))
    having = F.transform(
        F.sequence(F.lit(0), F.length(spelt) - 1),
        lambda i: F.struct(start(i + 1, i).alias("start"), F.lit(False).alias("lacks"), (at(i) != at(i + 1)).alias("counts")),
    )
    rotations = words.select("word", (-F.col("n")).alias("rank"), F.explode(F.concat(lacking, having)).alias("r")).select("r.*", "rank", "word")
    groups = rotations.groupBy("start").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "lacks", "counts"))).alias("found")).where(F.size("found") > 1)
    lacks = F.exists("found", lambda w: w["lacks"]).cast("long")
    deletable = F.size(F.filter("found", lambda w: w["counts"] & ~w["lacks"]))
    members = groups.select("found", lacks.alias("lacking"), deletable.alias("deletable"), F.explode("found").alias("own"))
    replaced = F.size("found") - F.col("lacking") - 1
    near = F.when(F.col("own.lacks"), F.col("deletable")).otherwise(replaced + F.when(F.col("own.counts"), F.col("lacking")).otherwise(0))
    other = F.when(F.col("found")[0]["word"] == F.col("own.word"), F.col("found")[1]).otherwise(F.col("found")[0])
    pairs = members.select("own.word", near.alias("near"), F.struct(other["rank"].alias("rank"), other["word"].alias("word")).alias("other"))
    return pairs.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, root) to their ends. Each round doubles the steps taken; every
    step at least doubles the count, so there are few rounds and no circles."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = forms.join(further, "root", "left").checkpoint()
        forms = moved.select("word", F.coalesce("_next", "root").alias("root"))
        if moved.where("_next is not null").isEmpty():
            return forms
