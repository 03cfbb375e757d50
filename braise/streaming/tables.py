"""Written tables that streams keep current: a keyed table updated by upsert, and an append log.

Both build on the versioned sink: each micro-batch commits a new version
tagged with its batch id.  Structured Streaming replays an unfinished batch
with the same id and the same rows after a restart, so a batch whose tag is
already committed is skipped; a batch stopped before its commit is simply
written again.  Nothing is lost or counted twice.

Both tables are split into hash buckets of their bucket keys, written as
``__bucket=N`` partitions.  An upsert reads and rewrites only the buckets
its rows fall into, and its commit names those buckets; every other bucket
stays with the version that last wrote it.  So the cost of a micro-batch
follows the buckets it touches, not the size of the table.  Each log batch
also names its buckets in its commit, so the log is read back bucket by
bucket too, without listing the folders of other buckets.  Each bucket of
a version is written by one task, so choose ``buckets`` to keep a bucket
within what one task writes comfortably (about table size / 1 GB).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from braise.sources.sinks import COMMITS, committed_markers, committed_tags, write_table

BUCKET = "__bucket"
DEFAULT_BUCKETS = 64
BUCKET_SEED = 17


def batch_tag(batch_id: int) -> str:
    return f"batch-{batch_id}"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Hash bucket in ``0 .. buckets - 1`` of the key columns."""
    return F.pmod(F.xxhash64(F.lit(BUCKET_SEED), *[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def touched_buckets(rows: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """Buckets that ``rows`` fall into; at most ``buckets`` numbers reach the driver."""
    return sorted(r[0] for r in rows.select(bucket_of(keys, buckets).alias("b")).distinct().collect())


class KeyedTable:
    """A table of rows identified by ``keys``; an upsert replaces every row sharing a key.

    ``bucket_keys`` (default: ``keys``) decide the bucket of a row; every
    upsert must replace by keys that include them, so that all rows it
    replaces lie in the buckets of its new rows.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType,
                 bucket_keys: Sequence[str] | None = None, buckets: int = DEFAULT_BUCKETS):
        self.path, self.keys, self.schema = path.rstrip("/"), list(keys), schema
        self.bucket_keys = list(bucket_keys or keys)
        self.buckets = buckets

    def _owners(self, spark: SparkSession) -> tuple[dict[int, str], set[str]]:
        """The version holding each bucket (the newest commit naming it), and the committed batch tags."""
        owners, tags = {}, set()
        for version, tag in committed_markers(spark, self.path):
            name, _, listed = (tag or "").partition("|")
            tags.add(name)
            for b in listed.split(","):
                if b:
                    owners[int(b)] = version
        return owners, tags

    def read(self, spark: SparkSession, buckets: Sequence[int] | None = None) -> DataFrame:
        """The current rows, or only those of the listed buckets."""
        owners, _ = self._owners(spark)
        wanted = sorted(owners) if buckets is None else [b for b in buckets if b in owners]
        paths = [f"{self.path}/{owners[b]}/{BUCKET}={b}" for b in wanted]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read_touching(self, rows: DataFrame) -> DataFrame:
        """The current rows of the buckets that ``rows`` fall into."""
        return self.read(rows.sparkSession, touched_buckets(rows, self.bucket_keys, self.buckets))

    def upsert(self, rows: DataFrame, batch_id: int, replace_keys: Sequence[str] | None = None,
               buckets: Sequence[int] | None = None) -> None:
        """Replace the rows whose ``replace_keys`` (default: the keys) occur in ``rows``.

        ``buckets`` may pass the buckets of ``rows`` when the caller already knows them.
        """
        spark = rows.sparkSession
        tag = batch_tag(batch_id)
        owners, tags = self._owners(spark)
        if tag in tags:
            return
        by = list(replace_keys or self.keys)
        missing = [k for k in self.bucket_keys if k not in by]
        if missing:
            raise ValueError(f"replace keys {by} must include the bucket keys {self.bucket_keys}")
        new = rows.select(*self.schema.names)
        hit = sorted(buckets) if buckets is not None else touched_buckets(new, self.bucket_keys, self.buckets)
        if not hit:
            return
        current = self.read(spark, hit)
        kept = current.join(new.select(*by).distinct(), by, "left_anti")
        out = kept.unionByName(new).withColumn(BUCKET, bucket_of(self.bucket_keys, self.buckets))
        write_table(out.repartition(BUCKET), self.path, partition_by=[BUCKET],
                    tag=f"{tag}|{','.join(str(b) for b in hit)}")


class AppendLog:
    """Rows appended batch by batch; each batch is its own committed folder, split into key buckets."""

    def __init__(self, path: str, schema: T.StructType, bucket_keys: Sequence[str],
                 buckets: int = DEFAULT_BUCKETS):
        self.path, self.schema = path.rstrip("/"), schema
        self.bucket_keys, self.buckets = list(bucket_keys), buckets

    def append(self, rows: DataFrame, batch_id: int, buckets: Sequence[int] | None = None) -> None:
        """Log ``rows`` as batch ``batch_id``; ``buckets`` may pass their buckets when already known."""
        folder = f"{self.path}/b{batch_id:012d}"
        spark = rows.sparkSession
        if committed_tags(spark, folder):
            return
        out = rows.select(*self.schema.names)
        hit = sorted(buckets) if buckets is not None else touched_buckets(out, self.bucket_keys, self.buckets)
        out = out.withColumn(BUCKET, bucket_of(self.bucket_keys, self.buckets))
        write_table(out.repartition(BUCKET), folder, partition_by=[BUCKET],
                    tag=f"{batch_tag(batch_id)}|{','.join(str(b) for b in hit)}")

    def read(self, spark: SparkSession, buckets: Sequence[int] | None = None) -> DataFrame:
        """All logged rows, or only those of the listed buckets (other bucket folders are not read)."""
        try:
            markers = (spark.read.text(f"{self.path}/b*/{COMMITS}/*")
                       .select(F.input_file_name().alias("f"), "value").collect())
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        folders: dict[str, tuple[str, list[int]]] = {}
        for r in markers:
            batch_dir = r["f"].split(f"/{COMMITS}/")[0]
            version, _, tag = r["value"].partition(" ")
            listed = [int(b) for b in tag.partition("|")[2].split(",") if b]
            if batch_dir not in folders or version > folders[batch_dir][0]:
                folders[batch_dir] = (version, listed)
        wanted = None if buckets is None else set(buckets)
        paths = [f"{d}/{v}/{BUCKET}={b}" for d, (v, listed) in sorted(folders.items())
                 for b in listed if wanted is None or b in wanted]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read_touching(self, rows: DataFrame) -> DataFrame:
        """The logged rows of the buckets that ``rows`` fall into."""
        return self.read(rows.sparkSession, touched_buckets(rows, self.bucket_keys, self.buckets))
