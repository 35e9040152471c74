"""Statistics files and PGN archives written by month, and read back. All games are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

from gambit import schema
from gambit.plans import archive_jobs, feed_jobs, stat_file_jobs
from gambit.sources.pgn_files import read_pgn_files
from tests.fixtures import GAMES, page_text, pages, render, write_tables


def rows(df):
    return sorted((tuple(r[c] for c in schema.STATS_COLUMNS) for r in df.collect()), key=str)


def test_monthly_files_add_up_to_the_statistics_of_the_archive(spark, scratch_dir):
    odd = "".join(render(f"o{i}", "Rated Blitz game", "ann", "1-0", "1500", "1500", "B2|0", name) for i, name in enumerate(["A | B", "C  ", "", "é", "|"]))
    months = [pages(spark, [page_text(), text], f"standard_rated_2017-0{m}.pgn") for m, text in ((7, odd), (8, odd + page_text()))]
    folder = write_tables(spark, scratch_dir, pgn_pages=months[0].unionByName(months[1].withColumn("page_id", months[1].page_id + 10)))
    want = rows(archive_jobs.opening_stats(spark, folder))
    out = f"{scratch_dir}/out"
    for _ in range(2):  # a rerun gives the same
        assert rows(stat_file_jobs.monthly_files_consolidation(spark, folder, out)) == want
    written = [f for f in os.listdir(f"{out}/monthly_files") if f.endswith("OpeningsFile")]
    assert len(written) == 2 and spark.read.parquet(f"{out}/consolidated/quarantine").isEmpty()
    again = stat_file_jobs.consolidate_stat_folder(spark, f"{out}/consolidated/stats_file", f"{scratch_dir}/again")
    assert rows(again) == want


def deliveries(spark, games):
    columns = "delivery_id long, game_ref string, received_at timestamp, record string"
    return spark.createDataFrame(games, columns)


def test_feed_becomes_one_archive_per_month(spark, scratch_dir):
    received = datetime(2019, 2, 1, 0, 5)
    game = lambda ref, date, **_: render(ref, *GAMES[0][1:8], date=date)
    feed = [
        (5, "b", received, game("b", "2019.01.31")),
        (3, "a", received, game("a", "2019.01.02").replace("\n", "\r\n")),
        (9, "a", received, game("a", "2019.01.02") + "delivered again"),
        (3, "a", received, game("a", "2019.01.02").replace("\n", "\r\n")),
        (7, "c", received, '[Event "no start"]\n\n1. e4 *'),
    ]
    folder, out = write_tables(spark, scratch_dir, game_feed=deliveries(spark, feed)), f"{scratch_dir}/out"
    for _ in range(2):  # a rerun replaces the archives
        kept = {(r.archive, r.game_ref, r.delivery_id): r.record for r in feed_jobs.feed_month_archives(spark, folder, out).collect()}
    january, february = "standard_rated_2019-01.pgn", "standard_rated_2019-02.pgn"
    assert kept == {(january, "b", 5): feed[0][3], (january, "a", 3): feed[1][3], (february, "c", 7): feed[4][3]}
    found = read_pgn_files(spark, [f"{out}/archive={january}", f"{out}/archive={february}"]).orderBy("archive", "record_id").collect()
    plain = lambda text: text.removeprefix("[Event ").rstrip("\r\n")
    assert [(r.archive, r.record.rstrip("\r\n")) for r in found] == [(january, plain(feed[1][3])), (january, plain(feed[0][3])), (february, plain(feed[4][3]))]
