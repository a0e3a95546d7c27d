"""Quality rules for documents: counts of words, symbols and repeats, and n-gram perplexity bands.

The language model is a modified Kneser-Ney model over bytes. Spark counts
the 4-grams of every document that could serve as reference text; the model
is kept as sorted arrays of packed n-grams with their probabilities. It grows
with the variety of the text. An n-gram that makes up less than one part in
``MODEL_GRAMS`` of the text is judged by the shorter ones, so the model fits
into every task however large the corpus is. Four bytes reach across the gap
between two words, so text whose words or sentences are out of order stands
out as well.

Each document gets its mean surprise (the logarithm of its perplexity per
byte). Per language, the middle and the spread of these give a lower and an
upper band; documents outside are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.byte_grams import GramCounter, gram_blocks
from streamtally.llm.tables import limit_batches, read_columns
from streamtally.sources.sinks import materialize

ORDER = 4

# N-grams are kept from this share of the text on (one part in so many), which bounds their number.
MODEL_GRAMS = 1 << 24

# Different n-grams that a task counts before it hands them on.
COUNTED_GRAMS = 1 << 22

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = "\t\n\x0b\x0c\r "

MIN_WORDS = 20

# Words of a window whose second appearance counts as a repeat, and the most words in percent that may lie in such windows.
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Documents that pass the base rules are reference text unless they have over one symbol in so many words.
REFERENCE_WORDS_PER_SYMBOL = 20

# The first letter after the end of a sentence.
SENTENCE_START = re.compile(r"[.!?]\s+([^\W\d_])")

# Half width of the bands in spreads of the language's documents.
BAND_WIDTH = 5.5

# Languages whose documents are all alike still get bands of some width.
MIN_SPREAD = 0.005

# A text of so many bytes varies by sqrt(2) times as much as a very long one.
SHORT_TEXT_BYTES = 1500

# Languages with fewer documents are judged by the bands of all documents.
MIN_BAND_DOCS = 50

# The spread of so many documents is known half as well as that of very many, so bands are twice as wide.
UNSURE_DOCS = 10

BASE_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
BASE_NAMES = [field.split()[0] for field in BASE_FIELDS.split(", ")]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    own = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    runs = np.zeros(n, dtype=np.int64)
    for i in range(window):
        runs = runs * 0x2545F4914F6CDD1D + own[i : i + n]
    order = np.argsort(runs, kind="stable")
    same = np.diff(runs[order]) == 0
    if not same.any():
        return 0
    starts = order[np.r_[False, same] | np.r_[same, False]]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text (null: none of any)."""
    if not isinstance(text, str):
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fails_base(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


@dataclass
class ByteModel:
    """Modified Kneser-Ney model: for each order the sorted packed n-grams, their log probability, and what their context leaves to shorter ones."""

    grams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_rest: list[np.ndarray]

    def surprise(self, grams: np.ndarray) -> np.ndarray:
        """Negative log probability of each n-gram's last byte after the bytes before it."""
        out = np.zeros(len(grams))
        todo, keys = np.arange(len(grams)), grams
        for order in range(len(self.grams), 0, -1):
            found, place = _find(self.grams[order - 1], keys)
            out[todo[found]] -= self.log_probs[order - 1][place[found]]
            todo, keys = todo[~found], keys[~found]
            if not len(todo):
                return out
            seen, place = _find(self.contexts[order - 1], keys >> np.uint32(8))
            out[todo[seen]] -= self.log_rest[order - 1][place[seen]]
            keys = keys & np.uint32((1 << (8 * (order - 1))) - 1)
        out[todo] += np.log(256)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), dtype=np.int64)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[place] == wanted, place


@dataclass
class GramCounts:
    """Sorted n-grams of one length with their counts.

    ``totals`` says for each how often its context (all bytes but the last)
    occurs, also before n-grams that are left out here; ``rare`` how many
    n-grams have a count of 1, 2, 3 and 4.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    rare: list[int]

    @classmethod
    def complete(cls, grams: np.ndarray, counts: np.ndarray) -> GramCounts:
        """Counts from which no n-gram was left out."""
        _, of = np.unique(grams >> np.uint32(8), return_inverse=True)
        return cls(grams, counts, np.bincount(of, counts)[of], [int((counts == i).sum()) for i in range(1, 5)])

    def shorter(self, length: int) -> GramCounts:
        """N-grams of ``length`` bytes, one less than here, counted by the different bytes seen before them."""
        return self.complete(*np.unique(self.grams & np.uint32((1 << (8 * length)) - 1), return_counts=True))


def discounts(rare: list[int]) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and 3 or more (at 0: nothing)."""
    n1, n2, n3, n4 = (max(1, n) for n in rare)
    y = n1 / (n1 + 2 * n2)
    taken = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *[min(max(t, 0.1), i + 0.9) for i, t in enumerate(taken)]])


def fit_model(longest: GramCounts, second: GramCounts, order: int = ORDER) -> ByteModel:
    """Model from the n-grams of ``order`` bytes and those one byte shorter, which count the different bytes before them."""
    levels = [longest, second]
    for length in range(order - 2, 0, -1):
        levels.append(levels[-1].shorter(length))
    model = ByteModel([], [], [], [])
    lower = np.zeros(0)
    for length, level in enumerate(reversed(levels), start=1):
        taken = discounts(level.rare)[np.minimum(level.counts, 3).astype(np.int64)]
        own = (level.counts - taken) / level.totals
        contexts, of = np.unique(level.grams >> np.uint32(8), return_inverse=True)
        rest = 1 - np.bincount(of, own, len(contexts))
        if length == 1:
            below = np.full(len(level.grams), 1 / 256)
        else:
            below = lower[np.searchsorted(model.grams[-1], level.grams & np.uint32((1 << (8 * (length - 1))) - 1))]
        lower = own + rest[of] * below
        model.grams.append(level.grams)
        model.log_probs.append(np.log(lower).astype(np.float32))
        model.contexts.append(contexts)
        model.log_rest.append(np.log(rest).astype(np.float32))
    return model


def is_reference(text: str | None) -> bool:
    """Whether the model may learn from a text: it passes the base rules, has few symbols, and at most half of its sentences start in lower case."""
    n_words, _, n_symbols, _, n_repeat_words = base_counts(text)
    if fails_base(n_words, n_repeat_words) or n_symbols * REFERENCE_WORDS_PER_SYMBOL > n_words:
        return False
    starts = SENTENCE_START.findall(text)
    return 2 * sum(map(str.islower, starts)) <= len(starts)


def learn_model(docs: DataFrame) -> ByteModel:
    """Model of the whole ``text`` of every document of ``docs`` that is fit to be reference text."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = GramCounter()
        for frame in frames:
            texts = (t.encode("utf-8", "replace") for t in frame["text"] if is_reference(t))
            for grams, _, _ in gram_blocks(texts, ORDER):
                counter.add(grams)
                if len(counter.grams) > COUNTED_GRAMS:
                    yield pd.DataFrame({"gram": counter.grams.astype(np.int64), "n": counter.counts})
                    counter = GramCounter()
        yield pd.DataFrame({"gram": counter.grams.astype(np.int64), "n": counter.counts})

    counted = docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counted = materialize(docs.sparkSession, counted.withColumn("context", F.shiftright("gram", 8)), "quality-grams")
    least = (counted.agg(F.sum("n")).first()[0] or 0) / MODEL_GRAMS
    rare = {r["n"]: r["count"] for r in counted.where("n <= 4").groupBy("n").count().collect()}
    totals = counted.groupBy("context").agg(F.sum("n").alias("total"))
    longest = _columns(counted.where(F.col("n") >= least).join(totals, "context").select("gram", "n", "total"))
    tail = F.col("gram").bitwiseAND((1 << (8 * (ORDER - 1))) - 1)
    second = _columns(counted.groupBy(tail.alias("gram")).agg(F.count("*").alias("n")))
    return fit_model(GramCounts(*longest, [rare.get(i, 0) for i in range(1, 5)]), GramCounts.complete(*second))


def _columns(found: DataFrame) -> list[np.ndarray]:
    """The columns of n-grams and their counts, sorted by n-gram."""
    grams, *counts = (c.to_numpy() for c in found.toArrow().columns)
    order = np.argsort(grams)
    return [grams[order].astype(np.uint32), *[c[order] for c in counts]]


def scorer(spark: SparkSession, model: ByteModel) -> Callable[[str], Column]:
    """Function from a text column to a struct of base counts, ``n_bytes`` and ``surprise`` (mean per byte; null for an empty text)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(f"{BASE_FIELDS}, n_bytes long, surprise double")
    def score(column: pd.Series) -> pd.DataFrame:
        texts = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in column]
        total = np.zeros(len(texts))
        for grams, starts, owners in gram_blocks(texts, ORDER):
            np.add.at(total, owners, np.add.reduceat(shared.value.surprise(grams), starts))
        base = pd.DataFrame([base_counts(t) for t in column], columns=BASE_NAMES)
        size = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        mean = [s / n if n else None for s, n in zip(total, size, strict=True)]
        return base.assign(n_bytes=size, surprise=pd.Series(mean, dtype="float64"))

    return score


def judge(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """A ``verdict`` (struct) for each ``row`` (struct of the columns ``keep``) of ``docs``, which has text and lang.

    The verdict holds the base counts, ``base_failed``, the document's
    perplexity per byte, the bounds ``low`` and ``high`` of its language for
    its length, and ``kept``. The bounds lie ``BAND_WIDTH`` spreads (scaled
    median distances) from the median of the language's documents that pass
    the base rules, or of all such documents if the language has too few. The
    fewer documents stand behind them, the further apart they are. A null
    language is a group of its own. Null texts have no
    words and fail; repeated rows are judged alike; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    score = scorer(spark, learn_model(docs))
    row = F.struct(*[F.col(f"`{c}`") for c in keep])
    scored = docs.select(row.alias("row"), F.coalesce("lang", F.lit("")).alias("group"), score("text").alias("s"))
    scored = materialize(spark, scored, "quality-scores")
    s = F.col("s")
    failed = (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words)
    scored = scored.withColumn("failed", failed)
    widen = F.sqrt(1 + SHORT_TEXT_BYTES / F.greatest(s.n_bytes, F.lit(1)))

    passing = scored.where(~F.col("failed")).select("group", s.surprise.alias("surprise"), widen.alias("widen"))
    middle_of = [F.percentile_approx("surprise", 0.5, 10_000).alias("middle"), F.count("*").alias("n")]
    middle = materialize(spark, passing.groupBy("group").agg(*middle_of).where(F.col("n") >= MIN_BAND_DOCS), "quality-middles")

    def spread_from(center: Column, n: Column) -> Column:
        away = F.abs(F.col("surprise") - center) / F.col("widen")
        spread = F.greatest(1.4826 * F.percentile_approx(away, 0.5, 10_000), F.lit(MIN_SPREAD))
        return (spread * (1 + UNSURE_DOCS / F.greatest(n, F.lit(1)))).alias("spread")

    bands = passing.join(middle, "group").groupBy("group", "middle", "n").agg(spread_from(F.col("middle"), F.col("n")))
    bands = materialize(spark, bands.drop("n"), "quality-bands")
    common = passing.agg(*middle_of).first()
    common_middle = F.lit(common["middle"]).cast("double")
    common_spread = F.lit(passing.agg(spread_from(common_middle, F.lit(common["n"]))).first()["spread"]).cast("double")
    scored = scored.join(bands, "group", "left").withColumns({
        "middle": F.coalesce("middle", common_middle), "spread": F.coalesce("spread", common_spread),
    })
    width = BAND_WIDTH * F.col("spread") * widen
    inside = F.coalesce(F.abs(s.surprise - F.col("middle")) <= width, F.lit(True))
    verdict = F.struct(
        *[s[name].alias(name) for name in BASE_NAMES],
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & inside).alias("kept"),
        F.exp(s.surprise).alias("perplexity"),
        F.exp(F.col("middle") - width).alias("low"),
        F.exp(F.col("middle") + width).alias("high"),
    )
    return scored.select("row", verdict.alias("verdict"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, perplexity, low, high.
    """
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    return judge(docs, keep=("doc_id",)).select("row.doc_id", "verdict.*")
