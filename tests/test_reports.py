"""Ranked reports: threshold, half-up rounding, order, headings, written files."""

from __future__ import annotations

import glob
import os

from gambit import schema
from gambit.operators import reports as R
from gambit.sinks import files

GAMES_DDL = "tempo string, opening string, score double, game_count long"


def report_games(spark):
    """Made-up Blitz games: per opening, white wins, draws, the rest black wins."""
    spec = {"D": (160, 74, 0), "C": (112, 63, 0), "B": (103, 58, 0), "A": (101, 100, 1), "E": (100, 50, 0)}
    rows = []
    for opening, (n, wins, draws) in spec.items():
        rows += [("Blitz", opening, 1.0, 1)] * wins + [("Blitz", opening, 0.5, 1)] * draws
        rows += [("Blitz", opening, 0.0, 1)] * (n - wins - draws)
    return spark.createDataFrame(rows, GAMES_DDL)


def test_opening_report_lines_and_ranks(spark, scratch_dir):
    report = R.opening_report(report_games(spark))
    got = {r["opening"]: (r["line"], r["rank"], r["game_count"]) for r in report.collect()}
    assert got == {
        "D": ("D : 0.463 from 160 games", 1, 160),
        "C": ("C : 0.563 from 112 games", 2, 112),
        "B": ("B : 0.563 from 103 games", 3, 103),
        "A": ("A : 0.995 from 101 games", 4, 101),
    }
    path = os.path.join(scratch_dir, "report")
    files.write_opening_report(report, path)
    [part] = glob.glob(os.path.join(path, "part-*"))
    assert open(part, encoding="utf-8").read().splitlines() == [
        "D : 0.463 from 160 games",
        "C : 0.563 from 112 games",
        "B : 0.563 from 103 games",
        "A : 0.995 from 101 games",
    ]


def test_tempo_report_keeps_empty_sections(spark, scratch_dir):
    report = R.tempo_report(report_games(spark))
    headings = report.where("rank = 0").collect()
    assert sorted(r["line"] for r in headings) == sorted(schema.TEMPO_HEADINGS.values())
    assert all(r["opening"] is None and r["game_count"] is None for r in headings)
    path = os.path.join(scratch_dir, "tempo_report")
    files.write_tempo_report(report, path)
    [part] = glob.glob(os.path.join(path, "part-*"))
    assert open(part, encoding="utf-8").read().splitlines() == [
        "ultraBullet performance",
        "bullet performance",
        "blitz performance",
        "D : 0.463 from 160 games",
        "C : 0.563 from 112 games",
        "B : 0.563 from 103 games",
        "A : 0.995 from 101 games",
        "classical performance",
    ]


def test_ties_share_a_rank(spark):
    rows = [("Blitz", o, s, 1) for o in ("X", "Y") for s in [1.0] * 60 + [0.0] * 60]
    report = R.opening_report(spark.createDataFrame(rows, GAMES_DDL))
    assert sorted(r["rank"] for r in report.collect()) == [1, 1]


def test_unknown_tempo_gets_no_section(spark):
    rows = [("?", "Z", 1.0, 1)] * 150
    report = R.tempo_report(spark.createDataFrame(rows, GAMES_DDL))
    assert report.where("rank > 0").count() == 0
    assert R.opening_report(spark.createDataFrame(rows, GAMES_DDL)).count() == 1
