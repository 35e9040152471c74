"""Archive pages as a stream: opening statistics computed as pages arrive.

The stream itself is stateless: each micro-batch splits its pages into
records, classifies them and writes, under its batch id, the partial
statistics of its games and the quarantine of its malformed records. The
checkpoint records which pages were committed, so a restart resumes after the
last committed batch, and overwriting a batch folder makes a replay
idempotent. The statistics at any time are the partial sums consolidated,
which is the same merge that combines statistics files of separate runs, so
the result does not depend on where batch boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit import schema
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.sources.archive import split_records

PAGES_SCHEMA = "page_id bigint, archive string, received_at timestamp, text string"


def read_pages(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of archive pages from the Parquet files in ``path``, a folder or a pattern."""
    stream = spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(path)


def write_pages_batch(out: str):
    """foreachBatch writer: partial statistics and quarantine per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = G.classify(split_records(batch)).persist()
        try:
            S.opening_stats(G.games_from(classified)).write.mode("overwrite").parquet(
                f"{out}/stats_parts/batch_id={batch_id}"
            )
            G.malformed_from(classified).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        finally:
            classified.unpersist()

    return write


def run_pages(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Process every page file available now, then stop (resumes from ``checkpoint``)."""
    query = (
        read_pages(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_pages_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def pages_stats(spark: SparkSession, out: str) -> DataFrame:
    """Opening statistics so far: the partial sums of every committed batch merged."""
    try:
        parts = spark.read.parquet(f"{out}/stats_parts")
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        parts = spark.createDataFrame([], schema.STATS_DDL)
    return S.consolidate(parts)
