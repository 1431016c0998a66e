"""Continuously maintained counts over streams of headlines or landed posts.

Each query runs in update mode into a folder sink written by ``foreachBatch``: epoch N writes
the groups it changed to ``<out>/epoch=N``. The current result is the newest value of every
group (``read_latest``), so a restarted query that replays an epoch rewrites the same folder
and the result does not change. Aggregation state lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings import schemas
from tidings.functions.timefn import local_day
from tidings.operators.writes import is_file, path_exists
from tidings.plans.reports import dimension
from tidings.sources.posts import read_posts


def _start(agg: DataFrame, out_dir: str, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch:08d}")

    w = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], empty_schema: str | None = None) -> DataFrame:
    """The current value of every group: its row from the newest epoch that changed it.

    Before any epoch has written output the result is empty, typed by ``empty_schema``.
    """
    if not path_exists(spark, out_dir) and empty_schema is not None:
        return spark.createDataFrame([], empty_schema)
    rows = spark.read.option("basePath", out_dir).parquet(f"{out_dir}/epoch=*")
    newest = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return rows.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "epoch")


def headline_stream(spark: SparkSession, table: str) -> DataFrame:
    """The headlines stored at ``table``, be it one file or a folder of part files, as a stream."""
    reader = spark.readStream.schema(schemas.HEADLINES)
    if is_file(spark, table):  # a stream watches folders
        folder, _, name = table.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(table)


def start_daily_counts(
    headlines: DataFrame, outlets: DataFrame, out_dir: str, checkpoint: str, tz: str = "UTC",
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Per-day, per-country headline counts from a headline stream joined to static outlets.

    No watermark: a headline that arrives late still counts in its own day; the state is one
    row per (day, country).
    """
    dim = dimension(outlets).select("account", "country")
    agg = (
        headlines.join(dim, "account")
        .groupBy(local_day(F.col("date"), tz).alias("day"), "country")
        .agg(F.count(F.lit(1)).alias("n_headlines"))
    )
    return _start(agg, out_dir, checkpoint, available_now, processing_time)


def start_sliding_counts(
    feed: DataFrame, outlets: DataFrame, out_dir: str, checkpoint: str,
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Posts per country in one-hour windows sliding every 15 minutes, one count per post id.

    Ids are de-duplicated with streaming state so a refetched post counts once; no watermark
    is set, so no late post is dropped.
    """
    dim = dimension(outlets).select("account", "country")
    posts = read_posts(feed).select("id", "account", "date").dropDuplicates(["id"])
    agg = (
        posts.join(dim, "account")
        .groupBy(F.window("date", "1 hour", "15 minutes").alias("w"), "country")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(F.col("w.start").alias("window_start"), "country", "n_posts")
    )
    return _start(agg, out_dir, checkpoint, available_now, processing_time)


def start_watermarked_counts(
    feed: DataFrame, out_dir: str, checkpoint: str, lateness: str = "1 day",
    available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Hourly posts per account, dropping posts published more than ``lateness`` behind the
    newest publication time the stream has seen (a Spark watermark), which bounds the state."""
    posts = read_posts(feed).select("id", "account", "date").withWatermark("date", lateness)
    agg = (
        posts.dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("date", "1 hour").alias("w"), "account")
        .agg(F.count(F.lit(1)).alias("n_posts"))
        .select(F.col("w.start").alias("hour"), "account", "n_posts")
    )
    return _start(agg, out_dir, checkpoint, available_now, processing_time)
