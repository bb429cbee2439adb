"""The event-document store: Parquet partitioned by a hash bucket of event_id.

An upsert matches documents by ``event_id``: a matched document takes the
update's ``pub_date`` and whole ``indications`` array and keeps every other
top-level field; an unmatched update is inserted; documents not in the update
are untouched.  Only the buckets that the update touches are read and
rewritten (dynamic partition overwrite), after staging the merged rows with a
checkpoint in the shared folder, so a bucket is never read while it is being
replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscore.session import shared_dir

BUCKET = "doc_bucket"
DEFAULT_BUCKETS = 256
# Sizing a new store: about this many documents per bucket, within bounds.
DOCS_PER_BUCKET = 200_000
MAX_BUCKETS = 4096
REPLACED = ["pub_date", "indications"]


def buckets_for(documents: int) -> int:
    """Bucket count for a store of about ``documents`` documents."""
    return max(1, min(MAX_BUCKETS, -(-documents // DOCS_PER_BUCKET)))


def bucket_of(event_id, buckets: int) -> F.Column:
    """Name of a document's bucket, such as ``3_of_16``: it tells how many the store has."""
    return F.concat(F.pmod(F.xxhash64(event_id), F.lit(buckets)).cast("string"), F.lit(f"_of_{buckets}"))


class DocumentStore:
    """Documents under ``path``.  ``buckets`` counts for a new store only; a stored one keeps its own."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = self._stored_buckets() or buckets

    def _stored_buckets(self) -> int | None:
        """The number of buckets in the names of the stored ones; None for a new store."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        names = [f.getPath().getName() for f in files.listStatus(folder)]
        return next((int(n.rsplit("_of_", 1)[1]) for n in names if n.startswith(f"{BUCKET}=")), None)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(BUCKET)

    def _write(self, docs: DataFrame) -> None:
        # Rebalancing splits large buckets by their size, so no task writes more as the store grows.
        (
            docs.select("*", bucket_of(F.col("event_id"), self.buckets).alias(BUCKET))
            .hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )

    def load(self, docs: DataFrame) -> None:
        """Write documents into the store (buckets present in ``docs`` are replaced)."""
        self._write(docs)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert by event_id, replacing pub_date and indications of matched documents."""
        shared_dir(self.spark)
        stored = self.read()
        upd = updates.select("event_id", *REPLACED).dropDuplicates(["event_id"])
        upd_b = upd.select("*", bucket_of(F.col("event_id"), self.buckets).alias("_b"))
        touched = upd_b.select(F.col("_b").alias(BUCKET)).distinct()
        # At most one row per bucket, so always small; without the hint all documents are shuffled by bucket.
        current = self.spark.read.parquet(self.path).join(F.broadcast(touched), BUCKET, "left_semi").drop(BUCKET)
        others = [c for c in stored.columns if c not in ("event_id", *REPLACED)]
        u = upd_b.drop("_b").select(
            "event_id", *[F.col(c).alias(f"_u_{c}") for c in REPLACED], F.lit(True).alias("_u")
        )
        merged = current.join(u, "event_id", "full_outer")
        cols = [F.col("event_id")]
        for c in stored.columns:
            if c == "event_id":
                continue
            if c in REPLACED:
                cols.append(F.when(F.col("_u").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        staged = merged.select(*cols).select("event_id", *REPLACED, *others).checkpoint(eager=True)
        self._write(staged.select(*stored.columns))
