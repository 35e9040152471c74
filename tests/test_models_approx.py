"""Models against brute-force fits; approximate queries against exact answers."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from gambit.operators import models as M
from gambit.plans import analytics_jobs as AJ
from gambit.plans import archive_jobs as A
from gambit.plans import model_jobs as MJ


def newton_elo_fit(d, s, iters=100):
    """Brute-force maximum likelihood of p = sigmoid(a d + b) with fractional labels."""
    a, b = 0.0, 0.0
    x = np.stack([d, np.ones_like(d)], axis=1)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ np.array([a, b]))))
        g = x.T @ (s - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(h, g)
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-13:
            break
    c = math.log(10) / a
    h_pts = b / a
    p = 1 / (1 + np.exp(-(a * d + b)))
    loss = -np.mean(s * np.log(p) + (1 - s) * np.log(1 - p))
    return h_pts, c, loss


def test_elo_curve_fit_matches_newton(spark, sf001):
    got = MJ.elo_curve_fit(spark, sf001).first()
    games = M.rated_games(A.games(spark, sf001)).select("white_elo", "black_elo", "score").toPandas()
    d = (games.white_elo - games.black_elo).to_numpy(float)
    h, c, loss = newton_elo_fit(d, games.score.to_numpy(float))
    assert got["games"] == len(games)
    assert abs(got["h"] - h) < 0.5
    assert abs(got["c"] / c - 1) < 1e-3
    assert abs(got["log_loss"] / loss - 1) < 1e-3


def test_outcome_model_beats_its_baseline(spark, sf001, scratch_dir):
    preds = MJ.outcome_model(spark, sf001, out=scratch_dir + "/outcome")
    sums = preds.select((F.col("p_white") + F.col("p_draw") + F.col("p_black")).alias("t"))
    assert sums.where(F.abs(F.col("t") - 1) > 1e-9).count() == 0
    m = spark.read.parquet(scratch_dir + "/outcome/metrics").first()
    assert m["test_games"] == preds.count() > 0
    assert m["test_log_loss"] < m["baseline_log_loss"]


def test_player_ratings_order_follows_results(spark, sf0001):
    r = MJ.player_rating_fit(spark, sf0001).toPandas()
    assert r.player.is_unique and r.rating.notna().all()
    per_game = r[r.games >= 5].assign(rate=lambda x: x.score / x.games)
    if len(per_game) > 3:
        assert np.corrcoef(per_game.rate, per_game.rating)[0, 1] > 0.5


def test_clusters_cover_frequent_openings(spark, sf001):
    got = MJ.opening_profile_clusters(spark, sf001, min_games=20).toPandas()
    games = A.games(spark, sf001).groupBy("opening").count().where("count > 20").count()
    assert len(got) == games and got.cluster.notna().all()


def test_approximate_distinct_players(spark, sf001):
    est = {r["month"]: r["distinct_players"] for r in AJ.approx_distinct_players_by_month(spark, sf001).collect()}
    from gambit.operators import games as G
    from gambit.functions import pgn

    recs = G.with_header_fields(A.records(spark, sf001)).withColumn("month", pgn.archive_month("archive"))
    names = recs.select("month", F.explode(F.array("white", "black")).alias("n")).where("n is not null")
    exact = {r["month"]: r["c"] for r in names.groupBy("month").agg(F.count_distinct("n").alias("c")).collect()}
    assert set(est) == set(recs.select("month").distinct().toPandas().month)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_approximate_quantiles_are_near_target_ranks(spark, sf001):
    got = {r["tempo"]: r for r in AJ.approx_rating_quantiles_by_tempo(spark, sf001).collect()}
    g = M.rated_games(A.games(spark, sf001)).select("tempo", ((F.col("white_elo") + F.col("black_elo")) / 2).alias("m"))
    pdf = g.toPandas()
    for tempo, part in pdf.groupby("tempo"):
        values = np.sort(part.m.to_numpy())
        n = len(values)
        assert got[tempo]["games"] == n
        for q, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            target = math.ceil(q * n)
            v = got[tempo][col]
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert v in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_openings_are_exact(spark, sf001):
    got = AJ.approx_top_openings(spark, sf001).toPandas()
    exact = A.games(spark, sf001).groupBy("opening").count().toPandas().set_index("opening")["count"]
    assert len(got) == 20
    twentieth = exact.sort_values(ascending=False).iloc[19]
    for _, r in got.iterrows():
        assert r.games_estimate == exact[r.opening] and exact[r.opening] >= twentieth


def test_sample_size_is_within_bounds(spark, sf001):
    n = A.games_table(spark, sf001).count()
    sample = AJ.sampled_games(spark, sf001)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sample.count() == k  # one sample, however often it is evaluated
    games = A.games_table(spark, sf001)
    assert sample.join(games, on=list(sample.columns), how="left_anti").count() == 0
