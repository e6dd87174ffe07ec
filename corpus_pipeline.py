"""Preparing a training corpus from raw documents, stage by stage.

Documents that read badly go, then lines that many documents share, then all but
one of each group of near-duplicates. What is left is mixed by source to the
target weights and encoded as token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return the columns of documents. ``run`` writes every stage's result to
the shared folder and reads it again for the next, so a lost executor repeats
no more than its own part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zaiko.llm import line_dedup, mixing, piece_codec, quality_classifier, simhash
from zaiko.llm.texts import documents, id_and_body
from zaiko.session import fresh_subdir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled documents."""
    return quality_classifier.scored_rows(spark, docs.select(*COLUMNS), tables_dir).where("score >= 0.5").select(*COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that several share; a document may become empty, none goes."""
    kept = line_dedup.drop_repeated_lines(docs, carry=("lang", "source"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once if its row is repeated.

    Ids may be null or shared by different texts, so rows are told apart by id and text digest.
    """
    key, digest = F.coalesce("doc_id", F.lit(-(1 << 63))), F.unhex(F.sha2("body", 256))
    groups = simhash.group_rows(id_and_body(docs).withColumn("_digest", digest))
    least = F.min(F.struct(F.col("doc_id").isNull(), key.alias("_key"), "_digest")).alias("least")
    first = groups.groupBy("component").agg(least).select("least._key", "least._digest")
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(*COLUMNS, key.alias("_key"), F.unhex(F.sha2(body, 256)).alias("_digest"))
    own = ["_key", "_digest"]
    return rows.join(first.hint("merge"), own, "left_semi").dropDuplicates(own).drop(*own)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs.select(*COLUMNS))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies")))).select(*COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids."""
    return piece_codec.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, tables_dir)
    folder = fresh_subdir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
