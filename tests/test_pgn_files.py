"""Raw PGN files: the same records and statistics however the files are split or compressed."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest

from gambit import schema
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.plans import archive_jobs as A
from gambit.sources.archive import split_records
from gambit.sources.pgn_files import read_pgn_files
from tests import fixtures as X


def rows(df):
    return sorted((tuple(r) for r in df.select(*schema.STATS_COLUMNS).collect()), key=str)


def expected(spark, text):
    return rows(S.opening_stats(G.games_table(split_records(X.pages(spark, [text])))))


def write(path, text, opener=open):
    with opener(path, "wt", encoding="utf-8") as f:
        f.write(text)


# Made-up archive: the fourteen fixture games repeated, with a blank lead and an EventDate tag.
TEXT = "\n\n" + X.page_text() * 40 + X.render(
    "z1", "Rated Blitz game", "ann", "1-0", "1500", "1500", "B20", "Sicilian Defense"
).replace('[Result "1-0"]\n', '[Result "1-0"]\n[EventDate "2017.07.01"]\n')


@pytest.mark.parametrize("split_bytes", [None, 4096])
def test_small_splits_lose_and_repeat_nothing(spark, scratch_dir, split_bytes):
    path = os.path.join(scratch_dir, "standard_rated_2017-07.pgn")
    write(path, TEXT)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    if split_bytes:
        spark.conf.set(key, str(split_bytes))
    try:
        recs = read_pgn_files(spark, path)
        assert recs.rdd.getNumPartitions() > (1 if split_bytes else 0)
        assert recs.count() == 14 * 40 + 1
        assert rows(S.opening_stats(G.games_table_from(recs))) == expected(spark, TEXT)
    finally:
        spark.conf.set(key, old)


def test_several_and_compressed_files(spark, scratch_dir):
    half = len(X.GAMES) // 2
    write(os.path.join(scratch_dir, "a.pgn"), X.page_text(X.GAMES[:half]))
    write(os.path.join(scratch_dir, "b.pgn.bz2"), X.page_text(X.GAMES[half:]), bz2.open)
    write(os.path.join(scratch_dir, "c.pgn.gz"), X.page_text(), gzip.open)
    recs = read_pgn_files(spark, [os.path.join(scratch_dir, n) for n in ("a.pgn", "b.pgn.bz2", "c.pgn.gz")])
    assert recs.count() == 2 * len(X.GAMES)
    assert rows(S.opening_stats(G.games_table_from(recs))) == expected(spark, X.page_text() * 2)
    assert A.pgn_file_outcomes(spark, os.path.join(scratch_dir, "a.pgn")).first()["games"] == half


def test_file_job_writes_the_statistics_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.pgn")
    write(path, X.page_text())
    stats = A.pgn_file_stats(spark, path, os.path.join(scratch_dir, "out"))
    assert rows(stats) == expected(spark, X.page_text())
    files = [f for f in os.listdir(os.path.join(scratch_dir, "out", "stats_file")) if f.startswith("part-")]
    assert len(files) == 1


def test_malformed_records_can_fail_the_job(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bad.pgn")
    write(path, X.page_text() + X.render("m1", "Rated Blitz game", "ann", "1-0", "-", "1500", "A00", "Any"))
    stats = A.pgn_file_stats(spark, path, os.path.join(scratch_dir, "q"))
    assert stats.agg({"game_count": "sum"}).first()[0] == len(X.GAMES)
    assert spark.read.parquet(os.path.join(scratch_dir, "q", "quarantine")).first()["reason"] == "bad_white_elo"
    with pytest.raises(ValueError, match="bad_white_elo"):
        A.pgn_file_stats(spark, path, os.path.join(scratch_dir, "f"), on_malformed="fail")
