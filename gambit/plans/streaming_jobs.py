"""Streaming jobs: follow a table's files, keep their progress, and read what has been written.

The stream reads the table in place, be it one file or a folder of part files. Its checkpoint remembers which
files are done, so a rerun only takes what is new. If a file has been replaced or removed, the table is read anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.operators.players import winning_streaks
from gambit.plans.workspace import read_or_empty, run_dir, state_dir
from gambit.streaming import feed, pages


def _stored(folder: str, name: str) -> str:
    """Pattern that only table ``name`` fits; file streams take a single file only by a pattern."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _progress(spark: SparkSession, job: str, folder: str, name: str) -> str:
    """Folder with the progress of ``job`` over table ``name``, a new one unless all files it has taken are unchanged."""
    known = state_dir(spark, job, folder)
    listed = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}.parquet")
    files = listed.select("path", "length", "modificationTime")
    last = read_or_empty(spark, f"{known}/last", "base string").first()
    if last is not None and spark.read.parquet(f"{last['base']}/files").join(files, files.columns, "left_anti").isEmpty():
        base = last["base"]
    else:
        base = run_dir(spark, job)
    files.write.mode("overwrite").parquet(f"{base}/files")
    spark.createDataFrame([(base,)], "base string").coalesce(1).write.mode("overwrite").parquet(f"{known}/last")
    return base


def _feed_run(spark: SparkSession, folder: str) -> str:
    """Run the feed stream (resuming from its checkpoint) and return its output folder."""
    base = _progress(spark, "feed", folder, "game_feed")
    feed.run_feed(spark, _stored(folder, "game_feed"), f"{base}/out", f"{base}/checkpoint")
    return f"{base}/out"


def feed_opening_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Opening statistics of the feed, each game counted once."""
    return feed.feed_stats(spark, _feed_run(spark, folder))


def feed_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts of the feed, one record per game."""
    return feed.feed_outcomes(spark, _feed_run(spark, folder))


def feed_hourly_tempo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed games per start hour and tempo, late arrivals included."""
    return feed.feed_hourly(spark, _feed_run(spark, folder))


def feed_game_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's games, each by its earliest delivery; malformed ones lie in the quarantine beside them."""
    return feed.feed_games(spark, _feed_run(spark, folder))


def feed_player_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Current winning streak of every player of the feed; late games count where they belong."""
    return winning_streaks(feed.feed_deliveries(spark, _feed_run(spark, folder)), ["started_at", "delivery_id"])


def feed_watermarked_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly feed counts finalised after a two-hour lateness allowance."""
    base = _progress(spark, "feed_windows", folder, "game_feed")
    # Part files hold deliveries in no order. Read one by one, the watermark of the first would drop games of the next.
    feed.run_hourly_windows(spark, _stored(folder, "game_feed"), f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=2**31 - 1)
    return spark.read.parquet(f"{base}/out")


def pages_stream_opening_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Opening statistics of archive pages processed as a stream."""
    base = _progress(spark, "pages_stream", folder, "pgn_pages")
    pages.run_pages(spark, _stored(folder, "pgn_pages"), f"{base}/out", f"{base}/checkpoint")
    return pages.pages_stats(spark, f"{base}/out")
