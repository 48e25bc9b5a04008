"""Parquet tables with one row per key, kept current by merging.

Rows lie in a fixed number of buckets by hash of the key, each a folder of the
table. A merge reads and rewrites only the buckets whose keys it touches.

The merged rows are first written whole beside the table and then swapped in.
If a merge stops halfway, calling it again with the same ``merge_id`` finishes
it from that copy, so no stored row is lost. The copy is replaced by the next
merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import exists

BUCKET, MERGE = "key_bucket", "merge_id"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key; null keys share one."""
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows, one per key."""
    return spark.read.parquet(path).drop(BUCKET)


def merge(path: str, changes: DataFrame, key: str, resolve: Callable[[DataFrame], DataFrame], merge_id: str,
          buckets: int = 64) -> None:
    """Merge ``changes`` into the table at ``path``, creating it if there is none.

    * ``resolve`` takes stored and changed rows together and returns one row
      per ``key`` with the same columns. It must not depend on their order,
      and rows that the table has seen must change nothing.
    * ``merge_id``, of letters, digits and hyphens, is this merge's own name.
      Repeat it only to finish or repeat the same merge.
    * ``buckets`` must be the same in every merge; choose it so that the rows
      of a bucket fit a task.

    Merges into one table must follow one another.
    """
    if not merge_id.replace("-", "").isalnum():
        raise ValueError(f"merge_id {merge_id!r} has characters other than letters, digits and hyphens")
    spark = changes.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):  # no merge has ended yet, so there is nothing to keep
        rows = resolve(changes)
        (rows.withColumn(BUCKET, bucket_of(key, buckets)).repartition(BUCKET)
         .write.mode("overwrite").partitionBy(BUCKET).parquet(path))
        rows.limit(0).write.mode("overwrite").parquet(f"{path}/{BUCKET}=-1")  # columns of a table without rows
        return
    staged = f"{path}_merge"
    if not (exists(spark, f"{staged}/_SUCCESS") and exists(spark, f"{staged}/{MERGE}={merge_id}")):
        found = changes.withColumn(BUCKET, bucket_of(key, buckets)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # one small number per bucket reaches the driver
            touched = [r[0] for r in found.select(BUCKET).distinct().collect()]
            rows = spark.read.parquet(path).where(F.col(BUCKET).isin(touched)).unionByName(found)
            (resolve(rows.drop(BUCKET)).withColumns({BUCKET: bucket_of(key, buckets), MERGE: F.lit(merge_id)})
             .repartition(BUCKET).write.mode("overwrite").partitionBy(MERGE, BUCKET).parquet(staged))
        finally:
            found.unpersist()
    if exists(spark, f"{staged}/{MERGE}={merge_id}"):  # there is none if no row came in
        (spark.read.parquet(f"{staged}/{MERGE}={merge_id}").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
