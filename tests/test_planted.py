"""Open-ended queries recover effects planted in made-up archives."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from gambit.operators import models as M
from gambit.plans import model_jobs as MJ
from gambit.streaming import feed
from tests import fixtures as X


def made_up_archive(spark, folder, games):
    """Write made-up games (tuples for fixtures.render) as pages of 50 games."""
    texts = ["".join(X.render(*g) for g in games[i : i + 50]) for i in range(0, len(games), 50)]
    X.write_tables(spark, folder, pgn_pages=X.pages(spark, texts))
    return folder


def test_opening_effect_recovers_a_planted_advantage(spark, scratch_dir):
    rng = np.random.default_rng(7)
    games = []
    for i in range(3000):
        opening = ["Good Gambit", "Plain Opening", "Quiet System"][i % 3]
        w, b = int(rng.integers(1200, 2000)), int(rng.integers(1200, 2000))
        p = 1 / (1 + 10 ** ((b - w) / 400)) + (0.15 if opening == "Good Gambit" else 0.0)
        result = "1-0" if rng.random() < min(p, 0.99) else "0-1"
        games.append((f"e{i}", "Rated Blitz game", "ann", result, str(w), str(b), "A00", opening))
    folder = made_up_archive(spark, os.path.join(scratch_dir, "effect"), games)
    got = {r["opening"]: r for r in MJ.opening_effect_model(spark, folder).collect()}
    # Effects are measured against a model of all games, so the planted +0.15
    # shows as a contrast: the good opening above the two plain ones.
    good, plain, quiet = (got[o]["effect"] for o in ("Good Gambit", "Plain Opening", "Quiet System"))
    assert 0.09 < good - (plain + quiet) / 2 < 0.21
    assert abs(plain - quiet) < 0.06
    assert good - 2 * got["Good Gambit"]["std_error"] > 0


def test_player_ratings_recover_planted_strengths(spark, scratch_dir):
    rng = np.random.default_rng(11)
    strength = {f"p{k}": 1200 + 100 * k for k in range(8)}
    names = list(strength)
    games = []
    for i in range(2400):
        a, b = rng.choice(len(names), 2, replace=False)
        w, bl = names[a], names[b]
        p = 1 / (1 + 10 ** ((strength[bl] - strength[w]) / 400))
        result = "1-0" if rng.random() < p else "0-1"
        text = X.render(f"r{i}", "Rated Blitz game", w, result, "1500", "1500", "A00", "Any Opening")
        games.append(text.replace('[Black "bob"]', f'[Black "{bl}"]'))
    folder = os.path.join(scratch_dir, "ratings")
    X.write_tables(spark, folder, pgn_pages=X.pages(spark, ["".join(games[i : i + 50]) for i in range(0, len(games), 50)]))
    r = {row["player"]: row["rating"] for row in MJ.player_rating_fit(spark, folder).collect()}
    fitted = [r[n] for n in names]
    assert fitted == sorted(fitted)
    gap = (fitted[-1] - fitted[0]) / (strength[names[-1]] - strength[names[0]])
    assert 0.7 < gap < 1.2


def test_rating_steps_do_not_carry_earlier_plans(spark, scratch_dir, monkeypatch):
    games = [X.render(f"r{i}", "Rated Blitz game", f"p{i % 3}", "1-0", "1500", "1500", "A00", "Any Opening") for i in range(12)]
    folder = os.path.join(scratch_dir, "steps")
    X.write_tables(spark, folder, pgn_pages=X.pages(spark, games))
    constraints, plans, step = [], [], M.rating_step

    def watched(pairs, ratings, *args):
        constraints.append(ratings._jdf.queryExecution().optimizedPlan().constraints().size())
        moved = step(pairs, ratings, *args)
        plans.append(moved._jdf.queryExecution().executedPlan().toString())
        return moved

    monkeypatch.setattr(M, "rating_step", watched)
    assert MJ.player_rating_fit(spark, folder).count() == 4
    assert len(constraints) > 3 and max(constraints) == constraints[0]
    assert not any("Broadcast" in p for p in plans)


def test_watermark_drops_games_later_than_the_allowance(spark, scratch_dir):
    # Made-up feed: games every hour, then one game that arrives a day after its hour closed.
    def record(ref, hour):
        return X.render(ref, "Rated Blitz game", "ann", "1-0", "1500", "1500", "B20", "Sicilian Defense").replace(
            '[UTCDate "2017.07.15"]\n[UTCTime "12:00:00"]', f'[UTCDate "2019.01.01"]\n[UTCTime "{hour:02d}:30:00"]'
        ).replace("[Event ", "[Event ", 1)

    rows = [(i + 1, f"g{i:07d}", f"2019-01-01 {i:02d}:40:00", record(f"g{i:07d}", i)) for i in range(10)]
    on_time = [(101, "gnext000", "2019-01-01 09:50:00", record("gnext000", 9))]
    late = [(102, "glate000", "2019-01-02 05:00:00", record("glate000", 1))]
    src = os.path.join(scratch_dir, "wm_in")
    ddl = "delivery_id long, game_ref string, received_at string, record string"
    # Three arrivals: the hours, an on-time game (its batch closes hours before 07:30), the late game.
    for part in (rows, on_time, late):
        spark.createDataFrame(part, ddl).withColumn("received_at", F.to_timestamp("received_at")).coalesce(1).write.mode(
            "append"
        ).parquet(src)
    out = os.path.join(scratch_dir, "wm_out")
    feed.run_hourly_windows(spark, src, out, os.path.join(scratch_dir, "wm_ckpt"), lateness="2 hours")
    written = spark.read.parquet(out).collect()
    hours = [r["hour_start"].hour for r in written]
    assert len(hours) == len(set(hours))  # every hour written once
    got = {r["hour_start"].hour: r["games"] for r in written}
    assert got.get(1) == 1  # the late game of hour 1 was dropped
    assert all(got.get(h) == 1 for h in range(0, 7))


def test_clusters_separate_planted_profiles(spark, scratch_dir):
    rng = np.random.default_rng(5)
    games = []
    low_strong = [f"Low Line {k}" for k in range(4)]
    high_strong = [f"High Line {k}" for k in range(4)]
    for i in range(4000):
        opening = (low_strong + high_strong)[i % 8]
        low = bool(rng.random() < 0.5)
        elo = "1100" if low else "2500"
        good = (opening in low_strong) == low
        result = "1-0" if rng.random() < (0.85 if good else 0.15) else "0-1"
        games.append((f"c{i}", "Rated Blitz game", "ann", result, elo, elo, "A00", opening))
    folder = made_up_archive(spark, os.path.join(scratch_dir, "clusters"), games)
    got = {r["opening"]: r["cluster"] for r in MJ.opening_profile_clusters(spark, folder, k=2).collect()}
    assert len({got[o] for o in low_strong}) == 1 and len({got[o] for o in high_strong}) == 1
    assert got[low_strong[0]] != got[high_strong[0]]
