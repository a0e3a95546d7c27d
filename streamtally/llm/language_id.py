"""Language identification with language-bitmask n-gram filters.

Learning finds the byte 4-grams that are common in each language and puts
them into bit-sliced Bloom filters: one array of words, in which bit l of a
word belongs to the filter of language l. Looking up an n-gram reads a few
words and ANDs them, which returns all languages holding it at once. A text
goes to the language with the largest share of its n-grams, after the share
that would be found by chance (the filter's false positives) is taken out.

The filters have a fixed size, so what is sent to the executors does not
grow with the corpus. Texts are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.byte_grams import GramCounter, gram_blocks
from streamtally.llm.tables import limit_batches, read_columns
from streamtally.sources.sinks import materialize

ORDER = 4

# Words of a filter: 2 to this power.
FILTER_BITS = 18

# Odd multipliers, one for each hash of an n-gram.
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

# An n-gram enters a language's filter if it makes up this share of the language's n-grams,
# so no filter takes more than its inverse.
MIN_SHARE = 1e-4

# Labelled documents of each language that are learned from, about; larger sets are thinned by a hash of the id.
LEARN_DOCS = 10_000

# Languages that share one 64-bit word.
PER_WORD = 63

UNKNOWN = "und"

# Texts of a lower score are in none of the languages.
MIN_SCORE = 0.3

LETTER = regex.compile(r"\p{L}")

# ASCII bytes other than letters count as spaces; bytes of other characters stay.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def plain_letters(text: str | None) -> bytes:
    """Lower-case bytes of ``text`` with a single space after each word; empty if it has no letter."""
    if not isinstance(text, str) or not LETTER.search(text):
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(FOLD).split()) + b" "


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for m in MULTIPLIERS:
        mixed = grams * np.uint32(m)
        mixed ^= mixed >> np.uint32(15)
        yield (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - FILTER_BITS)


@dataclass
class LanguageFilters:
    """``words[w][slot]`` holds the bits of languages w * PER_WORD and on."""

    languages: list[str]
    words: np.ndarray

    def chance(self) -> np.ndarray:
        """Share of foreign n-grams each language's filter accepts by chance."""
        fill = [((self.words[i // PER_WORD] >> np.uint64(i % PER_WORD)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(fill) ** len(MULTIPLIERS)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Corrected share of each text's n-grams that each language holds; NaN without letters."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for grams, starts, owners in gram_blocks(map(plain_letters, texts), ORDER):
            np.add.at(total, owners, np.diff(np.r_[starts, len(grams)]))
            for w, words in enumerate(self.words):
                found = None
                for slots in _slots(grams):
                    found = words[slots] if found is None else found & words[slots]
                for i in range(w * PER_WORD, min(len(self.languages), (w + 1) * PER_WORD)):
                    bit = ((found >> np.uint64(i % PER_WORD)) & np.uint64(1)).astype(np.int64)
                    np.add.at(hits[:, i], owners, np.add.reduceat(bit, starts))
        chance = self.chance()
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(total[:, None] > 0, np.clip((hits / total[:, None] - chance) / (1 - chance), 0, 1), np.nan)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language (the first by name among equals) and its share, for each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        known = ~np.isnan(shares[:, 0])
        best = np.where(known, np.nan_to_num(shares).argmax(axis=1), -1)
        score = np.where(known, np.nan_to_num(shares).max(axis=1), 0.0)
        return [self.languages[i] if i >= 0 else UNKNOWN for i in best], score


def learn_filters(labelled: DataFrame, learn_docs: int = LEARN_DOCS) -> LanguageFilters:
    """Filters from a frame with ``doc_id``, ``text`` and ``lang``; rows without text or lang are ignored.

    Spark counts n-grams by language, keeps those of at least ``MIN_SHARE``
    and ORs language bits by filter slot; the filters' fixed number of words
    is all that reaches the driver. Without usable rows there is no language.
    """
    spark = labelled.sparkSession
    limit_batches(spark)
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    words = np.zeros((-(-len(languages) // PER_WORD), 1 << FILTER_BITS), dtype=np.uint64)
    if not languages:
        return LanguageFilters([], words)
    index = {lang: i for i, lang in enumerate(languages)}
    keep = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, learn_docs / sizes[lang]))])
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0))), F.lit(1 << 20)) / float(1 << 20)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict[str, GramCounter] = {}
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                counter = counters.setdefault(lang, GramCounter())
                for grams, _, _ in gram_blocks(map(plain_letters, rows["text"]), ORDER):
                    counter.add(grams)
        for lang, c in counters.items():
            yield pd.DataFrame({"lang": index[lang], "gram": c.grams.astype(np.int64), "n": c.counts})

    def place_bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lang = frame["lang"].to_numpy()
            for slots in _slots(frame["gram"].to_numpy().astype(np.uint32)):
                yield pd.DataFrame({"word": lang // PER_WORD, "slot": slots.astype(np.int64), "bits": 1 << (lang % PER_WORD)})

    counted = (
        labelled.where(place < F.element_at(keep, F.col("lang")))
        .select("text", "lang")
        .mapInPandas(count, "lang long, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counted = materialize(spark, counted, "language-grams")
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilters([], words[:0])
    least = F.create_map(*[F.lit(x) for lang, n in totals.items() for x in (lang, MIN_SHARE * n)])
    filled = (
        counted.where(F.col("n") >= F.element_at(least, F.col("lang")))
        .select("lang", "gram")
        .mapInPandas(place_bits, "word long, slot long, bits long")
        .groupBy("word", "slot")
        .agg(F.bit_or("bits").alias("bits"))
        .toPandas()
    )
    words[filled["word"], filled["slot"]] = filled["bits"].to_numpy().astype(np.uint64)
    return LanguageFilters(languages, words)


def identify(df: DataFrame, filters: LanguageFilters, *keep: str) -> DataFrame:
    """Columns ``keep`` of ``df`` with ``lang_pred`` and ``score`` (0 to 1) of each whole ``text``.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if no language was learned. Equal shares go to the language
    that comes first by name. Repeated rows are scored alike.
    """
    limit_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lang, score = shared.value.predict(list(frame.pop("__text")))
            yield frame.assign(lang_pred=lang, score=score)

    source = df.select(*keep, F.col("text").alias("__text"))
    schema = source.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    return source.mapInPandas(run, schema)


def with_known_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language with a score of at least ``MIN_SCORE``.

    A null ``lang`` is replaced by that language; all else stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("string")
    def known(texts: pd.Series) -> pd.Series:
        lang, score = shared.value.predict(list(texts))
        return pd.Series([x if x != UNKNOWN and s >= MIN_SCORE else None for x, s in zip(lang, score, strict=True)], dtype="object")

    # Marked as not repeatable so that Spark reads each text once, not once for the filter and once for the column.
    found = docs.select(F.struct("*").alias("row"), known.asNondeterministic()("text").alias("found")).where("found is not null")
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "found")).alias("row")).select("row.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    filters = learn_filters(docs.where(~held_out()))
    return identify(docs, filters, "doc_id").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
