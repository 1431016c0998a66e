"""Writing tables all or nothing: batch publishing, table versions and table creation.

Parquet has no transactions, so a batch becomes visible by renaming a finished staging
folder into the table folder. Readers list only ``batch=<id>`` folders; staging folders start
with ``_`` and are ignored by every Spark file reader. Renaming a folder is atomic on HDFS and
local file systems (object stores need a committing table format instead). One writer per table
is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas


class TableExistsError(RuntimeError):
    pass


class BatchRejected(RuntimeError):
    """A batch broke a table constraint; nothing was written."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {src} as {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created itself (a staging or superseded copy)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def batch_size_and_fingerprint(batch: DataFrame, keys: list[str] | None = None) -> tuple[int, str]:
    """Row count and a content id of a batch (an order-independent hash of its key columns),
    from one aggregate."""
    cols = [F.col(k) for k in (keys or ["id"])]
    row = batch.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).collect()[0]
    n = int(row["n"])
    return n, f"{n}-{int(row['h'] or 0) % (1 << 64):016x}"


def batch_fingerprint(batch: DataFrame, keys: list[str] | None = None) -> str:
    """A content id of a batch: row count and an order-independent hash of its key columns."""
    return batch_size_and_fingerprint(batch, keys)[1]


class FactTable:
    """An append-only table: read-only seed files plus published batch folders under ``root``.

    ``seeds`` are earlier snapshots the table starts from (never written to); every append
    publishes one ``root/batch=<id>`` folder.
    """

    def __init__(self, spark: SparkSession, root: str, schema=schemas.HEADLINES, seeds: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seeds = list(seeds or [])

    def batch_path(self, batch_id: str) -> str:
        return f"{self.root}/batch={batch_id}"

    def has_batch(self, batch_id: str) -> bool:
        return path_exists(self.spark, self.batch_path(batch_id))

    def read(self) -> DataFrame:
        cols = self.schema.fieldNames()
        parts = [self.spark.read.schema(self.schema).parquet(p).select(*cols) for p in self.seeds]
        if path_exists(self.spark, self.root):
            parts.append(
                self.spark.read.schema(self.schema).option("basePath", self.root).parquet(f"{self.root}/batch=*").select(*cols)
                if self._has_any_batch()
                else self.spark.createDataFrame([], self.schema)
            )
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _has_any_batch(self) -> bool:
        fs, p = _fs(self.spark, self.root)
        return any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(p))

    def stage(self, batch: DataFrame, label: str = "batch") -> str:
        """Write ``batch`` into a hidden staging folder of this table and return its path.

        Staging materialises the batch once, so validation and publishing read the written
        files instead of recomputing the batch.
        """
        import uuid

        staging = f"{self.root}/_staging-{label}-{uuid.uuid4().hex[:12]}"
        out = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if "id" in self.schema.fieldNames():
            # Rows sorted by id inside each file keep Parquet row-group id ranges narrow, so
            # id-range filters of later cycles skip most of the table.
            out = out.sortWithinPartitions("id")
        out.write.mode("errorifexists").parquet(staging)
        return staging

    def read_staged(self, staging: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging)

    def commit(self, staging: str, batch_id: str) -> bool:
        """Publish a staged batch with one rename; False (and the staging removed) if a batch
        with this id is already published."""
        if self.has_batch(batch_id):
            delete_own(self.spark, staging)
            return False
        rename(self.spark, staging, self.batch_path(batch_id))
        return True

    def discard(self, staging: str) -> None:
        delete_own(self.spark, staging)


POINTER = "CURRENT"


def current_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest published version of the table ``target``; null before the first."""
    fs, pointer = _fs(spark, f"{target}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return f"{target}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
    finally:
        stream.close()


def publish_version(spark: SparkSession, df: DataFrame, target: str, write) -> str:
    """Make the output of ``write(df, path)`` the current version of the table ``target``.

    Every version is a folder of its own below ``target``; a one-line file names the current one
    and is replaced by a single rename, so readers find the old version or the new one at any
    moment. Earlier versions stay for readers that have already opened them.
    """
    import uuid

    version = f"version-{uuid.uuid4().hex[:12]}"
    write(df, f"{target}/{version}")
    fs, draft = _fs(spark, f"{target}/_{version}")
    out = fs.create(draft)
    out.write(version.encode())
    out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    how = sc._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(draft, hadoop.Path(f"{target}/{POINTER}"), how)
    return f"{target}/{version}"


def create_empty(spark: SparkSession, path: str, schema) -> None:
    """Create an empty typed table; fails, writing nothing, if it exists."""
    if path_exists(spark, path):
        raise TableExistsError(path)
    spark.createDataFrame([], schema).coalesce(1).write.mode("errorifexists").parquet(path)
