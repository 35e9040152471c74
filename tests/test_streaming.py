"""Streams end equal to the batch answers, whatever the batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gambit import schema
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.plans import feed_jobs, streaming_jobs
from gambit.plans.workspace import table
from gambit.sources.archive import split_records
from gambit.streaming import feed, pages


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def land_in_parts(df, order, dest, parts):
    """Write ``df`` as ``parts`` files, one write each, in ``order``."""
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        part.coalesce(1).write.mode("append").parquet(dest)


def batch_feed_games(spark, folder):
    first = feed_jobs.first_deliveries(table(spark, folder, "game_feed"))
    return G.classify(G.with_header_fields(first))


def test_feed_stream_equals_batch_and_survives_restarts(spark, sf001, scratch_dir):
    deliveries = table(spark, sf001, "game_feed")
    src = os.path.join(scratch_dir, "feed_in")
    out, ckpt = os.path.join(scratch_dir, "feed_out"), os.path.join(scratch_dir, "feed_ckpt")
    early = deliveries.where(F.col("delivery_id") <= 60)
    land_in_parts(early, "delivery_id", src, 2)
    feed.run_feed(spark, src, out, ckpt)
    feed.run_feed(spark, src, out, ckpt)  # restart with nothing new
    land_in_parts(deliveries.where(F.col("delivery_id") > 60), "delivery_id", src, 3)
    feed.run_feed(spark, src, out, ckpt)

    batch = batch_feed_games(spark, sf001)
    good = G.games_from(batch, extra=("game_ref", "delivery_id", "received_at"))
    assert rows(feed.feed_stats(spark, out), schema.STATS_COLUMNS) == rows(S.opening_stats(good), schema.STATS_COLUMNS)

    sink_cols = ["game_ref", "delivery_id", "received_at", *schema.KEYS, "score"]
    assert rows(feed.feed_games(spark, out), sink_cols) == rows(good, sink_cols)

    outcome = feed.feed_outcomes(spark, out).first().asDict()
    want = S.outcome_summary(feed_jobs.first_deliveries(deliveries)).first().asDict()
    assert outcome == want

    hourly = feed.feed_hourly(spark, out)
    with_start = batch.where(F.col("started_at").isNotNull())
    assert hourly.agg(F.sum("games")).first()[0] == with_start.count()
    bad = feed.feed_quarantine(spark, out).count()
    assert bad == batch.where(F.col("reason").isNotNull()).count()


def test_late_earlier_delivery_replaces_the_kept_one(spark, scratch_dir):
    # Made-up feed: the same game delivered as id 9 first, then as id 3.
    record = (
        '[Event "Rated Blitz game"]\n[Site "https://example.org/abcdefgh"]\n[White "ann"]\n[Black "bob"]\n'
        '[Result "1-0"]\n[UTCDate "2019.01.01"]\n[UTCTime "10:00:00"]\n[WhiteElo "1500"]\n[BlackElo "1500"]\n'
        '[ECO "B20"]\n[Opening "Sicilian Defense"]\n\n1. e4 c5 1-0\n'
    )
    src = os.path.join(scratch_dir, "in")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def mk(i, h, record=record):
        return spark.createDataFrame(
            [(i, "abcdefgh", f"2019-01-01 {h}:00:00", record)],
            "delivery_id long, game_ref string, received_at string, record string",
        ).withColumn("received_at", F.to_timestamp("received_at"))

    mk(9, "11").coalesce(1).write.mode("append").parquet(src)
    feed.run_feed(spark, src, out, ckpt)
    mk(3, "12", record.replace("Sicilian Defense", "French Defense")).coalesce(1).write.mode("append").parquet(src)
    feed.run_feed(spark, src, out, ckpt)
    games = feed.feed_games(spark, out).collect()
    assert [(g["game_ref"], g["delivery_id"]) for g in games] == [("abcdefgh", 3)]
    assert [(r["opening"], r["game_count"]) for r in feed.feed_stats(spark, out).collect()] == [("French Defense", 1)]

    # A malformed delivery that is earlier still takes the game out and into the quarantine.
    mk(1, "13", record.replace('[Result "1-0"]\n', "").replace('[Opening "Sicilian Defense"]\n', "")).coalesce(1).write.mode("append").parquet(src)
    feed.run_feed(spark, src, out, ckpt)
    assert feed.feed_games(spark, out).count() == feed.feed_stats(spark, out).count() == 0
    (bad,) = feed.feed_quarantine(spark, out).collect()
    assert bad["delivery_id"] == 1 and bad["record"].startswith('[Event "Rated Blitz game"]')


def test_pages_stream_equals_batch(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "pages_in")
    out, ckpt = os.path.join(scratch_dir, "pages_out"), os.path.join(scratch_dir, "pages_ckpt")
    arrived = table(spark, sf001, "pgn_pages").withColumn("_t", F.unix_micros("received_at"))
    land_in_parts(arrived, "_t", src, 3)
    pages.run_pages(spark, src, out, ckpt)
    pages.run_pages(spark, src, out, ckpt)
    got = pages.pages_stats(spark, out)
    want = S.opening_stats(G.games_table(split_records(table(spark, sf001, "pgn_pages"))))
    assert rows(got, schema.STATS_COLUMNS) == rows(want, schema.STATS_COLUMNS)


def test_watermarked_windows_finalise_hours(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "w_in")
    land_in_parts(table(spark, sf001, "game_feed"), "delivery_id", src, 3)
    out = os.path.join(scratch_dir, "w_out")
    feed.run_hourly_windows(spark, src, out, os.path.join(scratch_dir, "w_ckpt"))
    windows = spark.read.parquet(out)
    assert windows.count() > 0
    assert windows.where(F.col("hour_end") != F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).count() == 0
    # No hour is written twice, and no window counts more games than the feed has.
    assert windows.select("hour_start").distinct().count() == windows.count()
    total = table(spark, sf001, "game_feed").select("game_ref").distinct().count()
    assert windows.agg(F.sum("games")).first()[0] <= total


def test_replaced_feeds_are_read_anew_and_grown_ones_go_on(spark, sf0001, scratch_dir):
    deliveries, path = table(spark, sf0001, "game_feed"), f"{scratch_dir}/game_feed.parquet"

    def games():
        return streaming_jobs.feed_outcome_summary(spark, scratch_dir).first()["games"]

    few = deliveries.where("delivery_id % 3 = 0")
    few.write.parquet(path)
    assert games() == few.select("game_ref").distinct().count()
    deliveries.where("delivery_id % 3 > 0").write.mode("append").parquet(path)
    assert games() == deliveries.select("game_ref").distinct().count()
    few.limit(2).write.mode("overwrite").parquet(path)
    assert games() == 2


def test_games_that_arrive_too_late_are_dropped_in_any_batch(spark, sf001, scratch_dir):
    windows = streaming_jobs.feed_watermarked_windows(spark, sf001)
    start = batch_feed_games(spark, sf001).where("started_at <= received_at")
    in_time = start.where("received_at <= date_trunc('hour', started_at) + INTERVAL 3 HOURS")
    last = windows.agg(F.max("hour_end")).first()[0]
    assert windows.agg(F.sum("games")).first()[0] == in_time.where(F.col("started_at") < last).count() < start.count()


def test_streamed_tables_may_be_files_or_folders(spark, sf0001, scratch_dir):
    for name in ("game_feed", "pgn_pages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streaming_jobs.feed_game_sink, streaming_jobs.feed_watermarked_windows, streaming_jobs.pages_stream_opening_stats):
        of_file, of_folder = (job(spark, folder).count() for folder in (sf0001, scratch_dir))
        assert of_file == of_folder > 0
