"""Live game feed: exactly-once games table and running statistics.

The feed delivers single PGN games; a game may be delivered again later
(with a new ``delivery_id``) and some rows arrive twice. For every
``game_ref`` only the delivery with the smallest ``delivery_id`` counts:

* records are classified first, so only small rows are stored;
* ``foreachBatch`` writes the earliest delivery of each game in a micro-batch
  into a folder keyed by the batch id. Overwriting it makes a replay after a
  failure idempotent, and the checkpoint holds the offsets, so a restart
  neither loses nor repeats games;
* once a run has taken all files, its batches are merged into a table with one
  row per game: well-formed games in one partition, the others with their
  text in a quarantine.

The earliest delivery over all batches wins before anything is filtered or
summed, so no result depends on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema
from gambit.functions import pgn
from gambit.operators import games as G
from gambit.operators import stats as S

FEED_SCHEMA = "delivery_id bigint, game_ref string, received_at timestamp, record string"

# Classified columns a feed game is stored with.
_CARRIED = [
    "game_ref",
    "delivery_id",
    "received_at",
    "started_at",
    "white",
    "black",
    "result_tag",
    *schema.KEYS,
    "score",
    "draw_count",
    "white_win_count",
    "black_win_count",
    "sum_white_elo",
    "sum_black_elo",
    "reason",
    "has_white_win",
    "has_black_win",
    "has_draw",
    "malformed_record",
]
_CARRIED_SCHEMA = (
    "game_ref string, delivery_id bigint, received_at timestamp, started_at timestamp, "
    "white string, black string, result_tag string, "
    "opening string, eco string, tempo string, avg_elo_class string, rating_diff_class string, "
    "score double, draw_count bigint, white_win_count bigint, black_win_count bigint, "
    "sum_white_elo double, sum_black_elo double, reason string, "
    "has_white_win boolean, has_black_win boolean, has_draw boolean, malformed_record string"
)

GAME_SINK_COLUMNS = [
    "game_ref",
    "delivery_id",
    "received_at",
    *schema.KEYS,
    "score",
    "draw_count",
    "white_win_count",
    "black_win_count",
    "sum_white_elo",
    "sum_black_elo",
]


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of feed deliveries from the Parquet files in ``path``, a folder or a pattern."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def classify_deliveries(feed: DataFrame) -> DataFrame:
    """Classify each delivered record exactly like an archive record (stateless)."""
    rows = G.classify(G.with_header_fields(feed))
    rec = F.col("record")
    return rows.select(
        "game_ref",
        "delivery_id",
        "received_at",
        "started_at",
        "white",
        "black",
        "result_tag",
        *schema.KEYS,
        "score",
        "draw_count",
        "white_win_count",
        "black_win_count",
        F.col("white_elo").alias("sum_white_elo"),
        F.col("black_elo").alias("sum_black_elo"),
        "reason",
        rec.contains("1-0").alias("has_white_win"),
        rec.contains("0-1").alias("has_black_win"),
        rec.contains("1/2-1/2").alias("has_draw"),
        F.when(F.col("reason").isNotNull(), rec).alias("malformed_record"),
    )


def earliest_deliveries(classified: DataFrame) -> DataFrame:
    """Per game_ref, the delivery with the smallest delivery_id."""
    return classified.groupBy("game_ref").agg(F.min_by(F.struct(*_CARRIED), "delivery_id").alias("g")).select("g.*")


def write_feed_batch(out: str):
    """foreachBatch writer: the earliest delivery of each game in the batch, at ``deliveries/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        earliest_deliveries(batch).write.mode("overwrite").parquet(f"{out}/deliveries/batch_id={batch_id}")

    return write


def run_feed(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Take every feed file available now, merge the games and stop (resumes from ``checkpoint``)."""
    feed = read_feed(spark, source, max_files_per_trigger)
    query = (
        classify_deliveries(feed)
        .writeStream.foreachBatch(write_feed_batch(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    merge_batches(spark, out)


def _parts(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """All batch folders below ``path`` (empty when no batch has been written)."""
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema_ddl)
        raise


def _last_merge(spark: SparkSession, out: str):
    """The last batch that has been merged and the slot that holds the table, or None."""
    return _parts(spark, f"{out}/merges", "batch_id long, slot int").orderBy(F.desc("batch_id")).first()


def merge_batches(spark: SparkSession, out: str) -> None:
    """Upsert the deliveries of all batches since the last merge into the table of games.

    The table has two slots. A merge reads one, writes the other and then records
    it, so one that fails leaves the table as it was and is done again next time.
    """
    last = _last_merge(spark, out)
    batches = _parts(spark, f"{out}/deliveries", f"{_CARRIED_SCHEMA}, batch_id int")
    new = batches if last is None else batches.where(F.col("batch_id") > last["batch_id"])
    newest = new.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    slot = 0 if last is None else 1 - last["slot"]
    merged = earliest_deliveries(feed_deliveries(spark, out).select(*_CARRIED).unionByName(new.select(*_CARRIED)))
    status = F.when(F.col("reason").isNull(), "game").otherwise("malformed")
    merged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{out}/games/slot={slot}")
    spark.createDataFrame([(newest, slot)], "batch_id long, slot int").coalesce(1).write.mode("append").parquet(f"{out}/merges")


def feed_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """The earliest delivery of every game; ``status`` is its partition, ``game`` or ``malformed``."""
    last = _last_merge(spark, out)
    ddl = f"{_CARRIED_SCHEMA}, status string"
    return spark.createDataFrame([], ddl) if last is None else spark.read.schema(ddl).parquet(f"{out}/games/slot={last['slot']}")


def feed_games(spark: SparkSession, out: str) -> DataFrame:
    """One row per game whose earliest delivery is well-formed."""
    return feed_deliveries(spark, out).where("status = 'game'").select(*GAME_SINK_COLUMNS)


def feed_stats(spark: SparkSession, out: str) -> DataFrame:
    """Opening statistics of the feed's games."""
    games = feed_games(spark, out).withColumn("game_count", F.lit(1).cast("long"))
    return S.summed_stats(games)


def feed_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Games (malformed included) and the three independent outcome counts."""
    return feed_deliveries(spark, out).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("has_white_win").alias("white_wins"),
        F.count_if("has_black_win").alias("black_wins"),
        F.count_if("has_draw").alias("draws"),
    )


def feed_hourly(spark: SparkSession, out: str) -> DataFrame:
    """Games per hour of start (UTC) and tempo, late arrivals counted in their start hour."""
    return (
        feed_deliveries(spark, out)
        .where(F.col("started_at").isNotNull())
        .groupBy(pgn.hour_floor(F.col("started_at")).alias("hour"), "tempo")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("score") == 1.0).alias("white_wins"),
            F.count_if(F.col("score") == 0.5).alias("draws"),
        )
    )


def feed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Games whose earliest delivery is malformed, with the first failing reason and the text."""
    bad = feed_deliveries(spark, out).where("status = 'malformed'")
    return bad.select("game_ref", "delivery_id", "received_at", "reason", F.col("malformed_record").alias("record"))


def hourly_windows(classified: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly counts by game start that finalise once the watermark passes the hour.

    A game that arrives more than ``lateness`` after the end of its hour is dropped.
    Its own time of arrival decides, so it makes no difference which batch brings it.
    Deliveries are deduplicated by game_ref within the watermark (the latest
    start seen minus ``lateness``). An hour is written once, in append mode,
    in the first batch that runs with the watermark past its end.
    """
    in_time = F.col("received_at") <= pgn.hour_floor(F.col("started_at")) + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}")
    # A start after the arrival is a wrong date; it must not move the watermark.
    timed = classified.where("started_at <= received_at").where(in_time).withWatermark("started_at", lateness)
    once = timed.dropDuplicatesWithinWatermark(["game_ref"])
    return (
        once.groupBy(F.window("started_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("score") == 1.0).alias("white_wins"),
            F.count_if(F.col("score") == 0.5).alias("draws"),
        )
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "games", "white_wins", "draws")
    )


def run_hourly_windows(spark: SparkSession, source: str, out: str, checkpoint: str, lateness: str = "2 hours", max_files_per_trigger: int = 1) -> None:
    """Append finalised hourly windows to Parquet files at ``out`` (file sink, exactly once)."""
    feed = read_feed(spark, source, max_files_per_trigger)
    query = (
        hourly_windows(classify_deliveries(feed), lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
