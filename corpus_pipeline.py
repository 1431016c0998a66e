"""Turns the documents of a corpus into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, root)``: ``docs`` is
what the stage before it kept and ``root`` the folder of the stored tables. All stages but the
last return the columns of ``docs``. ``run`` stores every stage's result as Parquet in the shared
checkpoint folder, so a lost executor never repeats more than one stage.

Null and empty texts are clean and have no copies; they pass every filter. Rows without an id pass
the duplicate filter, as no row can stand for them. Columns that a stage does not know stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidings.llm import mixing, ngram_join, packing, secrets, toxicity
from tidings.llm.common import prepare, stored

#: Slots of the mixing schedule that lie in one stretch of the written order.
SLOTS_TOGETHER = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.7) -> DataFrame:
    """Documents whose nearest labelled examples don't make them toxic."""
    index = toxicity.learn(docs, prepare(spark).read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity.toxicity_column(spark, index)(F.col("text").cast("string")) < threshold)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near copies.

    Different texts under one id are different documents. Rows with the same id and text are one
    document, for which the row whose other columns come first as JSON stands.
    """
    prepare(spark)
    key = F.xxhash64("doc_id", F.col("text").cast("string"))
    named = docs.where("doc_id is not null")
    keyed = named.select(key.alias("row_key"), "doc_id", "text")
    classes = ngram_join.similarity_classes(keyed, id_col="row_key").select(F.col("doc_id").alias("class_key"), "class_id")
    ids = keyed.select("row_key", "doc_id").distinct()
    first = classes.join(ids, F.col("class_key") == F.col("row_key")).groupBy("class_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    others = F.to_json(F.struct("doc_id", *(c for c in docs.columns if c not in ("doc_id", "text"))))
    rows = named.select(F.struct("*").alias("doc"), key.alias("key"), others.alias("others")).join(first.select("first.row_key"), F.col("key") == F.col("row_key"), "left_semi")
    kept = rows.withColumn("nth", F.row_number().over(W.partitionBy("key").orderBy("others"))).where("nth = 1").select("doc.*")
    return kept.unionByName(docs.where("doc_id is null"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and ``n_chars`` adjusted."""
    prepare(spark)
    clean = secrets.redaction_column(secrets.learn_formats(secrets.scan(docs)))
    changed = docs.withColumn("text", clean(F.col("text").cast("string")))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else changed


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, written in an order that mixes their sources by the square root of their sizes."""
    prepare(spark)
    order = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("order_id")).agg(F.min(F.struct("slot", "place")).alias("at"))
    placed = docs.select(F.struct("*").alias("doc")).join(order, F.col("doc.doc_id").eqNullSafe(F.col("order_id"))).select("doc", "at", F.floor(F.col("at.slot") / SLOTS_TOGETHER).alias("stretch"))
    return placed.repartition("stretch").sortWithinPartitions("stretch", "at").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, in the pieces that make them up."""
    prepare(spark)
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=2)


STAGES = [("toxicity", drop_toxic), ("n-gram join", drop_similar), ("secrets", redact_secrets), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents below ``root``."""
    docs = prepare(spark).read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
