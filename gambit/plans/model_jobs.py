"""Model-fitting jobs over the archive games.

Each job materialises its training rows as a Parquet table under the
session's checkpoint folder before fitting, so iterative optimisers re-read a
small columnar table, not the archive text; iterative DataFrame loops cut
their lineage with reliable checkpoints.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit import schema
from gambit.functions import pgn
from gambit.operators import models as M
from gambit.plans import archive_jobs as A
from gambit.plans.workspace import cut_lineage, run_dir, written

log = logging.getLogger(__name__)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def elo_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """White's rating advantage h and the logistic scale c, by maximum likelihood."""
    out = run_dir(spark, "elo_curve_fit")
    games = _materialize(
        spark,
        A.games(spark, folder).select("white_elo", "black_elo", "white_known", "black_known", "score"),
        f"{out}/games",
    )
    return M.fit_elo_curve(games)


# ---------------------------------------------------------------- outcome model

TRAIN_MONTHS = ("2016-01", "2018-06")
TEST_MONTHS = ("2018-07", "2018-12")


def outcome_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Predict each test game's result from pre-game facts; persist model and metrics.

    Trains a multinomial logistic regression on archives 2016-01 to 2018-06
    (label from the Result tag) and scores every labelled game of archives
    2018-07 to 2018-12. Features: rating gap and mean, Elo expectation,
    whether each rating is known, tempo, gap class and clock. The model is
    saved under ``out/model``; the test log loss and that of the gap-class
    frequency baseline are written to ``out/metrics`` and logged.
    """
    out = out or run_dir(spark, "outcome_model")
    label = F.create_map(*[x for k, v in M.OUTCOME_LABELS.items() for x in (F.lit(k), F.lit(float(v)))])
    games = A.games(spark, folder).withColumn("label", label[F.col("result_tag")]).where(F.col("label").isNotNull())
    feats = M.outcome_features(games.withColumn("month", pgn.archive_month("archive")))
    cols = ["page_id", "seq", "month", "label", *[c for c in feats.columns if c.startswith(("f_", "c_"))]]
    feats = _materialize(spark, feats.select(*cols), f"{out}/features")
    train = feats.where(F.col("month").between(*TRAIN_MONTHS))
    test = feats.where(F.col("month").between(*TEST_MONTHS))
    model = M.outcome_pipeline().fit(train)
    model.write().overwrite().save(f"{out}/model")
    preds = M.class_probabilities(model.transform(test))
    baseline = M.class_frequency_baseline(train, test)
    scored = preds.agg(M.log_loss(preds).alias("ll"), F.count(F.lit(1)).alias("n")).first()
    base = baseline.agg(M.log_loss(baseline).alias("ll")).first()
    metrics = spark.createDataFrame(
        [(scored["ll"], base["ll"], scored["n"])], "test_log_loss double, baseline_log_loss double, test_games long"
    )
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    log.info("outcome model: test log loss %s, baseline %s, %s test games", scored["ll"], base["ll"], scored["n"])
    return preds.select("page_id", "seq", "p_white", "p_draw", "p_black")


# ---------------------------------------------------------------- player ratings


def player_rating_fit(spark: SparkSession, folder: str, tolerance: float = 1.0, prior_sd: float = 350.0) -> DataFrame:
    """Elo-scale strength of every player, fitted to all archive results.

    Games are reduced to (white, black, games, White's score) per ordered
    pair; ratings start at 1500 and ascend the
    paired-comparison likelihood until no rating changes by ``tolerance``, with a normal prior (mean 1500, sd
    ``prior_sd``). Each iteration is two joins and one aggregation over the
    pair table, written as a table: a checkpoint would hand the constraints of
    its plan on to the next, where they double. Hot players (bots) are
    ordinary keys of a shuffle join that adaptive execution splits when skewed.
    """
    out = run_dir(spark, "player_rating_fit")
    games = A.games(spark, folder).select("white", "black", "score")
    pairs = _materialize(spark, M.player_pairs(games), f"{out}/pairs")
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("white").alias("player"), F.col("n").alias("n"), F.col("s").alias("s")),
                F.struct(F.col("black").alias("player"), F.col("n").alias("n"), (F.col("n") - F.col("s")).alias("s")),
            )
        ).alias("x")
    ).select("x.*")
    ratings = sides.groupBy("player").agg(
        F.sum("n").cast("long").alias("games"), F.sum("s").alias("score")
    ).withColumn("rating", F.lit(1500.0))
    ratings = written(ratings, f"{out}/ratings/step=0")
    change, step = tolerance, 0
    while change is not None and change >= tolerance:
        step += 1
        moved = written(M.rating_step(pairs, ratings, 1500.0, prior_sd), f"{out}/ratings/step={step}")
        before = ratings.select("player", F.col("rating").alias("before")).hint("merge")
        change = moved.join(before, "player").agg(F.max(F.abs(F.col("rating") - F.col("before")))).first()[0]
        ratings = moved
    return ratings.select("player", "games", "score", "rating")


# ---------------------------------------------------------------- opening effects


def opening_effect_model(spark: SparkSession, folder: str, min_games: int = schema.REPORT_MIN_GAMES) -> DataFrame:
    """Each frequent opening's score above or below what ratings and tempo predict.

    A logistic model of White's score on the Elo expectation of the rating
    gap, the known-rating flags and the tempo is fitted to all games (grouped
    by those features first). An opening's effect is its mean residual
    (score - prediction), with the standard error of that mean; effects are
    relative to the average game, so they average to about zero over games.
    """
    out = run_dir(spark, "opening_effect_model")
    g = M.outcome_features(A.games(spark, folder))
    keys = ["f_expected", "f_gap", "f_white_known", "f_black_known", "c_tempo"]
    per = _materialize(
        spark,
        g.groupBy("opening", *keys).agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.sum("score").alias("s"),
            F.sum(F.col("score") * F.col("score")).alias("ss"),
        ),
        f"{out}/groups",
    )
    cells = per.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    tempos = [t for t in schema.TEMPOS]
    with_tempo = cells.select("*", *[(F.col("c_tempo") == t).cast("double").alias("t_" + t) for t in tempos])
    features = ["f_expected", "f_gap", "f_white_known", "f_black_known", *["t_" + t for t in tempos]]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(M.weighted_outcomes(with_tempo))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.0, maxIter=100).fit(rows)
    coef = [float(x) for x in model.coefficients]
    margin = F.lit(float(model.intercept))
    for name, c in zip(features, coef):
        col = (F.col("c_tempo") == name[2:]).cast("double") if name.startswith("t_") else F.col(name)
        margin = margin + F.lit(c) * col
    p = 1 / (1 + F.exp(-margin))
    scored = per.withColumn("p", p)
    agg = scored.groupBy("opening").agg(
        F.sum("n").cast("long").alias("game_count"),
        F.sum("s").alias("_s"),
        F.sum(F.col("n") * F.col("p")).alias("_e"),
        F.sum(F.col("ss") - 2 * F.col("p") * F.col("s") + F.col("n") * F.col("p") * F.col("p")).alias("_r2"),
    ).where(F.col("game_count") > min_games)
    n = F.col("game_count")
    effect = (F.col("_s") - F.col("_e")) / n
    var = F.greatest(F.col("_r2") / n - effect * effect, F.lit(0.0)) * n / (n - 1)
    return agg.select(
        "opening",
        "game_count",
        (F.col("_s") / n).alias("average_score"),
        (F.col("_e") / n).alias("expected_score"),
        effect.alias("effect"),
        F.sqrt(var / n).alias("std_error"),
    )


# ---------------------------------------------------------------- opening clusters


def opening_profile_clusters(
    spark: SparkSession, folder: str, k: int = 5, min_games: int = schema.REPORT_MIN_GAMES, prior_games: float = 20.0
) -> DataFrame:
    """Cluster frequent openings by White's score across the rating bands and tempos.

    The profile of an opening is its average score in each of the nine
    rating bands and four named tempos, each shrunk towards the opening's
    overall average with ``prior_games`` pseudo-games so that thin cells do
    not dominate; k-means (MLlib) groups the profiles.
    """
    g = A.games(spark, folder)
    overall = g.groupBy("opening").agg(F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s"))
    overall = overall.where(F.col("game_count") > min_games).withColumn("average_score", F.col("_s") / F.col("game_count"))
    bands = g.groupBy("opening").pivot("avg_elo_class", schema.BAND_LABELS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")
    )
    tempos = g.groupBy("opening").pivot("tempo", schema.TEMPOS).agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    prof = overall.join(bands, on="opening").join(tempos, on="opening")
    feats = []
    for label in [*schema.BAND_LABELS, *schema.TEMPOS]:
        name = "p_" + "".join(ch if ch.isalnum() else "_" for ch in label)
        n = F.coalesce(F.col(f"`{label}_n`"), F.lit(0))
        s = F.coalesce(F.col(f"`{label}_s`"), F.lit(0.0))
        prof = prof.withColumn(name, (s + prior_games * F.col("average_score")) / (n + prior_games))
        feats.append(name)
    prof = cut_lineage(prof.select("opening", "game_count", "average_score", *feats))
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(prof)
    n_openings = prof.count()
    if n_openings < 2:
        return prof.select("opening", "game_count", "average_score", F.lit(0).alias("cluster"))
    model = KMeans(k=min(k, n_openings), seed=7, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("opening", "game_count", "average_score", F.col("cluster").cast("int"))
