"""A text quality classifier: support vectors on naive Bayes features.

A text is the set of its hashed byte n-grams. Counting them over all labelled
texts of either class gives each n-gram a log-count ratio; these ratios scale
the indicators, and a linear hinge-loss model is fitted on the scaled, length-one
vectors by dual coordinate descent, one labelled text at a time. The counts cover
every labelled text; the linear model is fitted on a sample of bounded size, in
one task. Scoring is one pass over the texts with the weights at hand.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm.histograms import blocks, total
from zaiko.llm.texts import documents, id_and_body, per_document, slices
from zaiko.session import shared_dir

BUCKETS = 1 << 18
GRAMS = (2, 3, 4, 6)
REPEATS = (0.02, 0.05, 0.1, 0.2)  # shares of words equal to the one before
# Most labelled texts that the linear model is fitted on, and passes over them.
SAMPLE_ROWS = 6_000
PASSES = 12
COST = 1.0


def indicators(text: bytes) -> np.ndarray:
    """The sorted hash buckets of the n-grams that occur in a text.

    The first few buckets also tell how often a word follows itself, which no
    hashed n-gram shows for a word that is new.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    seen = np.zeros(BUCKETS, bool)
    for size in GRAMS:
        if len(data) >= size:
            codes = np.full(len(data) - size + 1, size, np.uint64)
            for i in range(size):
                codes = codes * np.uint64(257) + data[i : len(data) - size + 1 + i]
            seen[(codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)] = True
    words = text.split()
    if len(words) > 1:
        share = sum(map(eq, words, words[1:])) / len(words)
        seen[: sum(share > least for least in REPEATS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of scaled n-grams, and a bias in the last place.

    Dual coordinate descent for squared hinge loss: each row has one dual
    variable, and its step has a closed form.
    """
    weights = np.zeros(BUCKETS + 1)
    signs = np.where(labels == 1, 1.0, -1.0)
    slack = 1 / (2 * COST)
    vectors = [scaled(row, ratios).astype(np.float32) for row in rows]
    duals, order = np.zeros(len(rows)), np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            row, vector = rows[i], vectors[i]
            slope = signs[i] * (weights[row] @ vector + weights[-1]) - 1 + slack * duals[i]
            new = max(0.0, duals[i] - slope / (vector @ vector + 1 + slack))
            step = (new - duals[i]) * signs[i]
            if step:
                duals[i] = new
                weights[row] += step * vector
                weights[-1] += step
    return weights


def scaled(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[row]
    return values / (np.sqrt(values @ values) or 1.0)


def score_text(text: bytes, ratios: np.ndarray, weights: np.ndarray) -> float:
    """Between 0 and 1; 0.5 on the separating plane."""
    row = indicators(text)
    return float(1 / (1 + np.exp(-3 * (weights[row] @ scaled(row, ratios) + weights[-1]))))


def read_labelled(batches):
    """A task's n-gram counts by class in blocks, and the indicators of its sampled texts."""
    schema = pa.schema([("block", pa.int32()), ("counts", pa.binary()), ("label", pa.int32())])

    def made(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        rows = []
        for body, label, sampled in zip(*(batch.column(c).to_pylist() for c in ("body", "label", "sampled")), strict=True):
            row = indicators(body)
            counts[label, row] += 1
            if sampled:
                rows.append((None, row.tobytes(), label))
        yield made(rows)
    yield made([(block, part, None) for block, part in blocks(counts.ravel())])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams' log-count ratios and the weights of the linear model.

    ``docs``: (doc_id, body); ``labels``: (doc_id, label), where 1 is good and 0
    is bad. At most about ``sample_rows`` texts, drawn by a hash of the id, take
    part in the linear model; the counts cover all. Without labelled texts of
    both classes every text scores 0.5 or more.
    """
    shared_dir(docs.sparkSession)
    labels = labels.where("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    share = min(1.0, sample_rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    known = docs.join(labels.select("doc_id", F.col("label").cast("int"), drawn.alias("sampled")), "doc_id")
    read = known.select("body", "label", "sampled").mapInArrow(read_labelled, "block int, counts binary, label int").checkpoint()

    bad, good = total(read.where("block is not null"), 2 * BUCKETS).reshape(2, BUCKETS)
    if not bad.any() or not good.any():
        return np.zeros(BUCKETS), np.zeros(BUCKETS + 1)
    ratios = np.log((good + 1) / (good.sum() + BUCKETS)) - np.log((bad + 1) / (bad.sum() + BUCKETS))

    def learn(batches):
        known = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("counts", "label")), strict=True)]
        known.sort()  # the same order in every run
        weights = fit_hinge([np.frombuffer(row, np.int32) for row, _ in known], np.array([label for _, label in known]), ratios)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], names=["weights"])

    sample = read.where("block is null").select("counts", "label").repartition(1)
    return ratios, np.frombuffer(sample.mapInArrow(learn, "weights binary").collect()[0][0])


def score_quality(docs: DataFrame, ratios: np.ndarray, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` with ``score`` instead of ``body``. An empty text scores by the bias alone."""
    model = docs.sparkSession.sparkContext.broadcast((ratios, weights))  # of fixed size

    def make():
        return lambda texts: ([score_text(text, *model.value) for text in texts],)

    return per_document(docs, make, [("score", pa.float64())])


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept out of training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All rows and columns of ``docs`` with their ``score``.

    The model learns from the labelled documents of ``tables_dir`` outside the
    held-out third.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    model = fit(id_and_body(documents(spark, tables_dir)), labels.select("doc_id", F.col("quality").alias("label")))
    return score_quality(docs.withColumn("body", F.coalesce(docs["text"].cast("binary"), F.lit(b""))), *model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents: (doc_id, held_out, score, predicted)."""
    scores = scored_rows(spark, documents(spark, tables_dir).select("doc_id", "text"), tables_dir)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
