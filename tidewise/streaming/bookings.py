"""Structured Streaming over the booking feed.

The feed lands as Parquet files in received_at order.  Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off: file sources remember the files they consumed, state stores remember
the versions already seen, and sinks either log committed files (Parquet
sink) or overwrite one folder per micro-batch id (``foreachBatch``), which
makes a replayed batch land on the same files.

State size: version dedupe keeps one key per distinct (BookingId, booked_at)
for as long as copies may arrive; on a large feed run the session with the
RocksDB state store provider.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedupe import latest_per_key
from ..operators.learn import positive_probability
from ..sources import keyed_table
from ..spec import PASSENGER

BOOKING_SCHEMA = T.StructType([
    T.StructField("BookingId", T.LongType()), T.StructField("VoyageId", T.LongType()),
    T.StructField("Pclass", T.IntegerType()), T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()), T.StructField("Age", T.DoubleType()),
    T.StructField("SibSp", T.IntegerType()), T.StructField("Parch", T.IntegerType()),
    T.StructField("Ticket", T.StringType()), T.StructField("Fare", T.DoubleType()),
    T.StructField("Cabin", T.StringType()), T.StructField("Embarked", T.StringType()),
    T.StructField("booked_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
])
VERSION_KEY = ["BookingId", "booked_at"]
# A version counts in the hourly report only if it arrives within this delay.
ACCEPTED_DELAY = "INTERVAL 24 HOURS"
# Watermark delay on received_at, the order of the feed: how far out of order it may land.
WATERMARK_DELAY = "1 hour"


def booking_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """The feed as a stream of rows, ``files_per_batch`` landed files per micro-batch.

    With None a micro-batch takes all files that wait. Use it where a slice of
    the feed lands as several files, which are in no order among themselves.
    """
    reader = spark.readStream.schema(BOOKING_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the available-now trigger to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def distinct_versions(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies: the first row per (BookingId, booked_at), whatever its delay."""
    return stream.dropDuplicates(VERSION_KEY)


def start_dedupe(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write each distinct booking version once to a Parquet folder."""
    return (distinct_versions(stream).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _scorable() -> Column:
    present = F.lit(True)
    for c in PASSENGER.required_present:
        present = present & F.col(c).isNotNull()
    return present


def start_scoring(stream: DataFrame, model: PipelineModel, out: str,
                  checkpoint: str) -> StreamingQuery:
    """Score each distinct, scorable booking version once with an already loaded model.

    The model's stages are projections and joins with its own small tables, so
    scoring adds no state; output rows
    are ``BookingId, booked_at, VoyageId, p, prediction``.
    """
    versions = distinct_versions(stream).where(_scorable())
    scored = model.transform(versions).select(
        "BookingId", "booked_at", "VoyageId", positive_probability().alias("p"), "prediction")
    return (scored.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def too_late() -> Column:
    return F.col("received_at") > F.col("booked_at") + F.expr(ACCEPTED_DELAY)


def hourly_versions(stream: DataFrame) -> DataFrame:
    """Distinct versions with their UTC hour of booked_at, marked ``late`` if over 24 hours late.

    Windows are aligned to the epoch, so they are UTC hours whatever the
    session time zone.

    Copies are dropped by a dedupe whose state the watermark bounds. The
    watermark follows received_at, so a booking stamped far ahead does not
    shut out the versions that arrive after it.
    """
    return (stream.withWatermark("received_at", WATERMARK_DELAY)
            .dropDuplicates([*VERSION_KEY, "received_at"])
            .select("VoyageId", "BookingId", too_late().alias("late"),
                    F.window("booked_at", "1 hour")["start"].alias("window_start")))


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per micro-batch: versions per (sailing, hour, booking); every later step is a sum."""
    return batch.groupBy("VoyageId", "window_start", "BookingId").agg(
        F.count_if(~F.col("late")).alias("versions"), F.count_if("late").alias("late_versions"))


def batch_folder_writer(out: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``out/batch_id=<id>``.

    The folder of a batch is overwritten, so a batch replayed after a restart
    replaces its own earlier output instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def start_hourly(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write each micro-batch's partial hourly counts into its own batch folder."""
    return (hourly_versions(stream).writeStream
            .foreachBatch(batch_folder_writer(out, hourly_partials))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """``VoyageId, window_start, versions, bookings`` folded from the partials of all batches.

    Both steps are plain sums and counts, combined map-side, so a sailing-hour
    holding many bookings is spread over tasks rather than held in one state row.
    """
    partials = spark.read.parquet(out).where("versions > 0")
    per_booking = partials.groupBy("VoyageId", "window_start", "BookingId").agg(
        F.sum("versions").alias("versions"))
    return per_booking.groupBy("VoyageId", "window_start").agg(
        F.sum("versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).alias("bookings"))


def late_versions(spark: SparkSession, out: str) -> int:
    """Distinct versions left out of the hourly counts as too late, over all runs of the stream."""
    return spark.read.parquet(out).agg(F.coalesce(F.sum("late_versions"), F.lit(0))).first()[0]


def merge_scored_versions(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """Per micro-batch: the latest version of each booking in it, scored.

    A version lacking Pclass, SibSp or Parch is kept with null p and prediction.
    """
    def prepare(batch: DataFrame) -> DataFrame:
        latest = latest_per_key(batch, "BookingId", "booked_at") \
            .withColumn("__scorable", _scorable())
        placeholder = latest.fillna({c: 0 for c in PASSENGER.required_present})
        scored = model.transform(placeholder)
        ok = F.col("__scorable")
        return scored.select("BookingId", "booked_at", "VoyageId",
                             F.when(ok, positive_probability()).alias("p"),
                             F.when(ok, F.col("prediction")).alias("prediction"))

    return prepare


def start_scores_merge(stream: DataFrame, model: PipelineModel, table: str,
                       checkpoint: str) -> StreamingQuery:
    """Upsert scored versions into the table of scored bookings, one row per BookingId.

    A version replaces the stored one only if it was booked later, so
    redeliveries and older versions arriving late change nothing. Each
    micro-batch is a merge of its own; one that is replayed after a restart
    repeats its merge.
    """
    score, stream_id = merge_scored_versions(model), uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge(table, score(batch), "BookingId",
                          lambda rows: latest_per_key(rows, "BookingId", "booked_at"), f"{stream_id}-{batch_id}")

    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The stored scores: ``BookingId, booked_at, VoyageId, p, prediction``."""
    return keyed_table.read_keyed(spark, table).select("BookingId", "booked_at", "VoyageId", "p", "prediction")
