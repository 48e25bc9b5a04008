"""Incremental ingest of CSV uploads as they land.

The file source records every file it has consumed in the checkpoint, so each
upload is parsed exactly once across stops and restarts; a resent upload under
a new name is a new file.  Each upload is read whole (``wholetext``), split
into numbered lines, and parsed by the same rules as the batch ingest; the
header join stays within the micro-batch, since a file's header travels with
its lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import uploads


def upload_stream(spark: SparkSession, landing: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """One row per landed upload: ``path`` and its whole text.

    A micro-batch takes as many waiting uploads as ``bytes_per_batch`` holds, one at least.
    """
    return (spark.readStream.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").option("maxBytesPerTrigger", bytes_per_batch)
            .load(landing)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def percent_decoded(text: Column) -> Column:
    """Undo percent codes and nothing else: a plus sign stays one."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def numbered_lines(files: DataFrame, landing_name: str) -> DataFrame:
    """``file_name, line_no, line`` from whole files; the name is the path below the landing folder.

    File paths come as URIs, so the name is percent-decoded.

    A final newline ends the last line rather than starting an empty one.
    """
    marker = f"/{landing_name}/"
    below = F.substring(F.col("path"), F.instr(F.col("path"), marker) + len(marker), 1 << 20)
    name = percent_decoded(below)
    body = F.regexp_replace(F.col("text"), "\n$", "")
    return files.select(name.alias("file_name"), F.posexplode(F.split(body, "\n", -1))) \
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                F.col("col").alias("line"))


def start_ingest(stream: DataFrame, landing_name: str, out: str,
                 checkpoint: str) -> StreamingQuery:
    """Parse each micro-batch of uploads; append typed rows and quarantined lines.

    Both outputs are written to ``batch_id=<id>`` folders that a replay overwrites.
    The lines of a micro-batch are parsed once for both.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch, landing_name)
        parsed = uploads.parse_lines(lines, uploads.header_rows(lines)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            typed, quarantine = uploads.split_parsed(parsed)
            typed.write.mode("overwrite").parquet(f"{out}/manifest/batch_id={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
