"""Keeping documents whose wording is closer to trusted texts than to the raw corpus.

Hashed words and word pairs are counted over all trusted documents and over the
whole corpus. Two smoothed multinomials follow, and each document's score is
its log-likelihood ratio between them, divided by its number of n-grams. The
threshold comes from a fixed fifth of the trusted documents that is left out of the
trusted counts, so their scores are those of good texts the model has not seen: it
lies twice as far below their median as a low quantile. The same input always gives
the same verdicts. Simple counts per
document (words, symbols, repeated lines and word windows) come along, and two
fixed rules on them reject documents whatever their score.
"""

from __future__ import annotations

from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm.histograms import blocks, total
from zaiko.llm.texts import documents, id_and_body, per_document, slices
from zaiko.operators.joins import join_small
from zaiko.session import shared_dir

BUCKETS = 1 << 17
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SMOOTHING = 3.0
# The quantile of trusted documents' scores that sets the threshold.
LOW_QUANTILE = 0.005
# One trusted document in this many, by hash of its id, is held back for the threshold.
HELD_BACK = 5


def ngram_buckets(words: list[bytes]) -> np.ndarray:
    """Hash buckets of all words and pairs of neighbouring words."""
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = np.concatenate([one * np.uint64(0x9E3779B97F4A7C15), two])
    return (mixed >> np.uint64(47)).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has more than once."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)  # equal words, equal numbers
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, windows, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= again
    return int(covered.sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def letters(words: list[bytes]) -> int:
    """Code points in words: bytes that do not continue a character."""
    data = np.frombuffer(b"".join(words), np.uint8)
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def count_ngrams(marked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts of the trusted rows and of all rows. ``marked``: (body, trusted)."""

    def run(batches):
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            for body, trusted in zip(batch.column("body").to_pylist(), batch.column("trusted").to_pylist(), strict=True):
                found = np.bincount(ngram_buckets(body.split()), minlength=BUCKETS) if body else 0
                counts[1] += found
                if trusted:
                    counts[0] += found
        found = blocks(counts.ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in found], pa.int32()), pa.array([c for _, c in found], pa.binary())],
            names=["block", "counts"],
        )

    both = total(marked.mapInArrow(run, "block int, counts binary"), 2 * BUCKETS)
    return both[:BUCKETS], both[BUCKETS:]


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, the log of its smoothed share in trusted texts over that in the corpus.

    The corpus counts are scaled to the size of the trusted texts first, so both
    get the same weight of smoothing and rare n-grams say little either way.
    """
    expected = corpus * (trusted.sum() / corpus.sum())
    return np.log(trusted + SMOOTHING) - np.log(expected + SMOOTHING)


def judge_quality(
    docs: DataFrame, trusted_ids: DataFrame, low: float = LOW_QUANTILE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept) per row.

    ``trusted_ids`` has one column of ids of trusted documents. If chance holds
    back none of a few, the threshold comes from those counted. Without any
    trusted document all scores are 0 and only the fixed rules reject. A
    null or empty text has no words and fails them; repeated rows each count and
    each get their row.
    """
    shared_dir(docs.sparkSession)
    bodies = id_and_body(docs, id_col, text_col)
    trusted = trusted_ids.toDF("doc_id").dropna().distinct()
    trusted = trusted.withColumn("trusted", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) != 0)
    # Texts stay where they are unless there are too many trusted ids to broadcast.
    counts = count_ngrams(join_small(bodies, trusted, "doc_id", "left").select("body", "trusted"))
    ratios = log_ratios(*counts) if counts[0].any() else np.zeros(BUCKETS)

    def make():
        def one(text: bytes):
            words = text.split()
            score = float(ratios[ngram_buckets(words)].mean()) if words else 0.0
            symbols = sum(map(text.count, (SYMBOLS[i : i + 1] for i in range(len(SYMBOLS)))))
            return len(words), letters(words), symbols, duplicate_lines(text), repeated_words(words), score

        return lambda texts: tuple(zip(*map(one, texts), strict=True))

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = [*((name, pa.int64()) for name in names), ("score", pa.float64())]
    scored = per_document(bodies, make, fields).checkpoint()
    # Exact quantiles of rounded scores: few distinct values, whatever the number of documents.
    quantiles = F.percentile(F.round("score", 3), F.array(F.lit(low), F.lit(0.5)))
    own = join_small(scored.where("n_words > 0"), trusted, "doc_id").groupBy("trusted").agg(quantiles.alias("scores"))
    found = {row.trusted: row.scores for row in own.collect()}
    lowest, median = found.get(False) or found.get(True) or (0.0, 0.0)
    threshold = 2 * lowest - median
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id",
        *names,
        failed.alias("base_failed"),
        "score",
        (~failed & (F.col("score") >= threshold)).alias("kept"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on all documents; trusted are those labelled good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    trusted = labels.where("quality = 1").select("doc_id")
    return judge_quality(documents(spark, tables_dir), trusted)
