"""Batch jobs over the game feed table (``game_feed``) and feed outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions import pgn
from gambit.operators import games as G
from gambit.plans.workspace import run_dir, state_dir, table, written
from gambit.sinks import files


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Per game_ref, the row of its smallest delivery_id (then earliest arrival).

    One aggregation with map-side partial results: a game delivered many
    times still sends at most one partial row per map task.
    """
    cols = [c for c in feed.columns]
    return (
        feed.groupBy("game_ref")
        .agg(F.min_by(F.struct(*cols), F.struct("delivery_id", "received_at")).alias("d"))
        .select("d.*")
    )


def feed_late_arrivals(spark: SparkSession, folder: str, minutes: float = 120.0) -> DataFrame:
    """Feed games that arrived more than ``minutes`` after they started.

    Start time and tempo are read from each delivery first, so the shuffle
    that picks first deliveries carries small rows, not record text.
    """
    feed = G.with_header_fields(table(spark, folder, "game_feed")).select(
        "delivery_id", "game_ref", "received_at", "started_at", pgn.tempo(F.col("record")).alias("tempo")
    )
    first = first_deliveries(feed)
    delay = (F.unix_micros("received_at") - F.unix_micros("started_at")) / 60_000_000.0
    return first.where(F.col("started_at").isNotNull() & (delay > minutes)).select(
        "game_ref", "tempo", "started_at", "received_at", delay.alias("delay_minutes")
    )


def feed_redelivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: feed rows, games first delivered in it, and repeats."""
    feed = table(spark, folder, "game_feed").select("delivery_id", "game_ref", "received_at")
    hour = pgn.hour_floor(F.col("received_at"))
    rows = feed.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    first = first_deliveries(feed).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("new_games"))
    j = rows.join(first, on="hour", how="left")
    new = F.coalesce("new_games", F.lit(0)).cast("long")
    return j.select("hour", "rows", new.alias("new_games"), (F.col("rows") - new).alias("repeats"))



def feed_month_archives(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Close the feed into one PGN archive per month, every game once, in order of play.

    A game belongs to the month it started in, or arrived in if its start is
    unknown. A rerun replaces the archives. Returns the archive and the kept
    delivery of every game.
    """
    feed = table(spark, folder, "game_feed")
    # Only ids are aggregated; the texts are joined to the smallest ones.
    first = feed.groupBy("game_ref").agg(F.min("delivery_id").alias("delivery_id"))
    kept = feed.join(first, ["game_ref", "delivery_id"]).dropDuplicates(["game_ref", "delivery_id"])
    at = F.coalesce("started_at", "received_at")
    month = F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "yyyy-MM")
    dated = G.with_header_fields(kept).select(
        F.concat(F.lit("standard_rated_"), month, F.lit(".pgn")).alias("archive"), "game_ref", "delivery_id", "record", at.alias("at")
    )
    dated = written(dated, run_dir(spark, "feed_month_archives"))
    files.write_pgn_archives(dated, out or f"{state_dir(spark, 'feed_month_archives', folder)}/archives")
    return dated.drop("at")
