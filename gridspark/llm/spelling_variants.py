"""Groups spellings of one word: each word points to a much more frequent word one edit away.

Pairs one edit apart are found with asymmetric chunks.  One word of a pair contributes its
two halves, the other all substrings of that length.  An edit changes at most one half and
moves the other by at most one place, so every pair shares a half; the exact distance decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters, with A-Z lower-cased.

    Repeats stay.  Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words that are long and frequent enough."""
    return (occurrences.where(F.length("word") >= min_chars).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _halves(words: DataFrame) -> DataFrame:
    """Two rows a word: its length, the number and the text of a half."""
    size = F.col("size")
    half = F.floor(size / 2).cast("int")
    return (words.withColumn("size", F.length("word"))
            .select("word", "n", "size", F.posexplode(F.array(
                F.substring("word", F.lit(1), half), F.substring("word", half + 1, half))).alias("half", "text")))


def _substrings(words: DataFrame) -> DataFrame:
    """All substrings that could equal a half of a word one edit away, under that half's key."""
    per_size = (words.withColumn("size", F.explode(F.array(*[F.length("word") + by for by in (-1, 0, 1)])))
                .withColumn("length", F.floor(F.col("size") / 2).cast("int"))
                .withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
                .withColumn("at", F.explode(F.array(*[F.col("half") * F.col("length") + by for by in (-1, 0, 1)]))))
    return (per_size.where("at >= 0 and at + length <= length(word)")
            .select("word", "n", "size", "half", F.substring("word", F.col("at") + 1, F.col("length")).alias("text"))
            .distinct())


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of distinct ``words`` (``word``, ``n``)
    that differ by one inserted, deleted or replaced character; both directions appear.

    Words need two characters or more.
    """
    pairs = (_halves(words).alias("a").join(_substrings(words).alias("b"), ["size", "half", "text"])
             .where("a.word < b.word").where(F.levenshtein("a.word", "b.word", 1) == 1)
             .selectExpr("a.word as low", "a.n as low_n", "b.word as high", "b.n as high_n").distinct())
    both = F.array(F.struct(F.col("low").alias("word"), F.col("high").alias("near"), F.col("high_n").alias("near_n")),
                   F.struct(F.col("high").alias("word"), F.col("low").alias("near"), F.col("low_n").alias("near_n")))
    return pairs.select(F.inline(both))


def ends_of_chains(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the word reached by following ``links`` (``word``, ``form``) to
    the end.  Links must not form circles.  Every pass doubles the distance covered."""
    roots = stored(links.selectExpr("word", "form as root"), "word-roots")
    while True:
        ahead = roots.selectExpr("word as root", "root as next")
        further = stored(roots.join(ahead, "root", "left").selectExpr(
            "word", "coalesce(next, root) as root", "next is not null as moved"), "word-roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5,
                      dominance: int = 5) -> DataFrame:
    """One row per word of the vocabulary of ``occurrences`` (a column ``word``, repeats included).

    ``form`` is the most frequent word one edit away (ties: the first in code-point order) if it
    is at least ``dominance`` times as frequent, else null; ``form_n`` is its count.  ``root`` is the
    last word reached by following forms, or the word itself.  ``n`` counts the word, ``n_near``
    the words one edit away.  Null words are ignored; without words there are no rows.
    """
    words = stored(vocabulary(occurrences, min_chars, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= dominance * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = ends_of_chains(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
