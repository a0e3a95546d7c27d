"""Groups of spelling variants: words one edit apart, led by the one that is written far more often.

Near words are found with asymmetric chunks. One word gives two disjoint
chunks, each half of it; the other gives every gram of that length with its
position. An edit leaves one of the chunks whole and moves it by one place at
most, so near words meet in a join on gram and position. The edit distance
then decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.sources.sinks import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"

MIN_LETTERS = 6
MIN_COUNT = 5

# A word is a variant of a near one that occurs at least so many times as often.
LEAD = 5


def letter_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """One row ``*keep, word`` for each run of letters of each whole text; only A-Z are lower-cased. A null text has none."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(*keep, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _grams(word: Column, size: Column, starts: Column) -> Column:
    """Grams of ``size`` characters of ``word`` at ``starts`` (from 1), each with its place."""
    return F.transform(starts, lambda at: F.struct(F.substring(word, at, size).alias("gram"), at.alias("place")))


def _movable(word: Column, size: Column, start: Column) -> Column:
    """The chunk of ``word`` at ``start``, at each place where one edit can leave it."""
    chunk = F.substring(word, start, size)
    return F.transform(F.sequence(start - 1, start + 1), lambda place: F.struct(chunk.alias("gram"), place.alias("place")))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, n`` for all pairs of different ``words`` (word, n, each word once) that are one edit apart, both ways; ``n`` is that of ``near``.

    Words need at least two characters.
    """
    size = _half(F.col("length"))
    sized = words.select("word", "n", F.char_length("word").alias("length"))
    chunks = F.concat(*[_movable(F.col("word"), size, start) for start in (F.lit(1), size + 1)])
    chunked = sized.select("word", "n", "length", F.explode(chunks).alias("key")).where("key.place > 0")
    # Grams as long as the chunks of words that are a letter shorter, equally long or a letter longer.
    sizes = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda more: _half(F.col("length") + more)))
    grams = F.flatten(F.transform(F.filter(sizes, lambda s: s > 0), lambda s: _grams(
        F.col("word"), s, F.sequence(F.lit(1), F.col("length") - s + 1)
    )))
    gram = sized.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("length").alias("other_length"), F.explode(grams).alias("key"))
    # Each pair is looked for once, from its first word. A word has many grams, so they are
    # merged: Spark judges them by the size of the words alone and would broadcast them all.
    pairs = chunked.join(gram.hint("merge"), "key").where(
        (F.col("word") < F.col("other")) & (F.abs(F.col("length") - F.col("other_length")) <= 1)
        & (F.levenshtein("word", "other", 1) == 1)
    ).select("word", "n", "other", "other_n").dropDuplicates(["word", "other"])
    return pairs.select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), "n"),
    )).alias("p")).select("p.*")


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of ``occurrences`` (word), one row for each time it is written.

    ``form`` is the most frequent near word (the first in code-point order of
    equal ones), if it occurs at least five times as often; else null.
    ``root`` is where the forms lead: the word itself if it has none. Words
    of under six characters or five occurrences are left out, and nulls.
    """
    spark = occurrences.sparkSession
    counted = occurrences.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(spark, counted.where(F.col("n") >= MIN_COUNT), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")
    )
    joined = words.join(best.hint("merge"), "word", "left").withColumn("best_n", -F.col("best.less"))
    leads = F.col("best_n") >= LEAD * F.col("n")
    forms = materialize(spark, joined.select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(leads, F.col("best_n")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``word, root`` to the last root, doubling the steps taken in each pass.

    Each step raises the count fivefold, so a few passes are enough.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(links.sparkSession, links.join(onward.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")
