"""Jobs follow their input when it changes, and read what this library wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from gambit.operators import models
from gambit.plans import archive_jobs, stat_file_jobs


def pages(spark, openings):
    """Made-up games, one page each."""
    text = '[Event "Rated Blitz game"]\n[White "a"]\n[Black "b"]\n[Result "1-0"]\n[WhiteElo "1500"]\n[BlackElo "1500"]\n[ECO "A00"]\n[Opening "%s"]\n\n1. e4 1-0\n\n'
    rows = [(i, "standard_rated_2017-01.pgn", text % o) for i, o in enumerate(openings)]
    return spark.createDataFrame(rows, "page_id long, archive string, text string").withColumn("received_at", F.current_timestamp())


def test_replaced_and_empty_archives_give_new_results(spark, scratch_dir):
    for openings in (["x"] * 3, ["x"] * 9, []):
        pages(spark, openings).coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/pgn_pages.parquet")
        assert archive_jobs.games_table(spark, scratch_dir).count() == len(openings)


def test_consolidating_own_files_again_changes_nothing(spark, scratch_dir):
    pages(spark, ["A | B", "C"]).write.parquet(f"{scratch_dir}/pgn_pages.parquet")
    first = archive_jobs.archive_opening_stats(spark, scratch_dir, f"{scratch_dir}/one")
    again = stat_file_jobs.consolidate_stat_folder(spark, f"{scratch_dir}/one/stats_file", f"{scratch_dir}/two")
    columns = ["opening", "eco", "game_count", "score"]
    assert sorted(first.select(columns).collect()) == sorted(again.select(columns).collect())


def test_ratings_of_two_players_do_not_overshoot(spark):
    pairs = spark.createDataFrame([("a", "b", 200.0, 150.0)], "white string, black string, n double, s double")
    ratings = spark.createDataFrame([("a", 200, 150.0, 1500.0), ("b", 200, 50.0, 1500.0)], "player string, games long, score double, rating double")
    for _ in range(12):
        rows = models.rating_step(pairs, ratings, 1500.0, 350.0).collect()
        ratings = spark.createDataFrame(rows, ratings.schema)
    rating = {r.player: r.rating for r in rows}
    assert 170 < rating["a"] - rating["b"] < 191
