"""Rating models fitted with Spark MLlib and DataFrame iterations.

Games are first reduced to sufficient statistics wherever the model allows
(counts and score sums per rating difference, per pair of players), so the
optimisers iterate over aggregated rows rather than over every game.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit import schema

LN10 = math.log(10.0)


def rated_games(games: DataFrame) -> DataFrame:
    """Games with both ratings known."""
    return games.where(F.col("white_known") & F.col("black_known"))


def weighted_outcomes(grouped: DataFrame) -> DataFrame:
    """Split (n, s) per row into a win row (weight s) and a loss row (weight n - s).

    A draw scores one half, so the log-likelihood s ln p + (1 - s) ln(1 - p)
    equals that of the two weighted binary rows.
    """
    return grouped.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), F.col("s").alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("s")).alias("weight")),
            )
        ).alias("o"),
    ).select("*", "o.label", "o.weight").drop("o").where(F.col("weight") > 0)


def fit_elo_curve(games: DataFrame, max_iter: int = 200) -> DataFrame:
    """Fit p = 1 / (1 + 10^(-(d + h) / c)) to White's scores by maximum likelihood.

    Games are grouped by rating difference d (few distinct values), split into
    weighted win and loss rows and fitted by MLlib logistic regression without
    regularisation; then c = ln 10 / slope and h = intercept / slope. Returns
    one row: games, h, c, log_loss.
    """
    d = (F.col("white_elo") - F.col("black_elo")).alias("d")
    grouped = rated_games(games).groupBy(d).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("score").alias("s"))
    rows = VectorAssembler(inputCols=["d"], outputCol="features").transform(weighted_outcomes(grouped))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=0.0, maxIter=max_iter, tol=1e-12
    )
    model = lr.fit(rows)
    slope, intercept = float(model.coefficients[0]), float(model.intercept)
    c = LN10 / slope
    h = intercept / slope
    p = 1 / (1 + F.pow(F.lit(10.0), -(F.col("d") + F.lit(h)) / F.lit(c)))
    ll = F.col("s") * F.log(p) + (F.col("n") - F.col("s")) * F.log(1 - p)
    return grouped.agg(
        F.sum("n").cast("long").alias("games"),
        F.lit(h).alias("h"),
        F.lit(c).alias("c"),
        (-F.sum(ll) / F.sum("n")).alias("log_loss"),
    )


def elo_expected(d: Column, h: float = 0.0, c: float = 400.0) -> Column:
    return 1 / (1 + F.pow(F.lit(10.0), -(d + F.lit(h)) / F.lit(c)))


# ------------------------------------------------------------ outcome model

OUTCOME_LABELS = {"1-0": 0, "1/2-1/2": 1, "0-1": 2}


def outcome_features(games: DataFrame) -> DataFrame:
    """Pre-game features: rating gap and mean, known flags, tempo, gap class, time control."""
    w, b = F.col("white_elo"), F.col("black_elo")
    both = F.col("white_known") & F.col("black_known")
    base = F.regexp_extract(F.coalesce(F.col("time_control"), F.lit("")), r"^(\d+)", 1)
    inc = F.regexp_extract(F.coalesce(F.col("time_control"), F.lit("")), r"\+(\d+)$", 1)
    return games.select(
        "*",
        F.when(both, (w - b) / 400.0).otherwise(0.0).alias("f_gap"),
        F.when(both, elo_expected(w - b) - 0.5).otherwise(0.0).alias("f_expected"),
        F.when(both, ((w + b) / 2 - 1500.0) / 400.0).otherwise(0.0).alias("f_mean"),
        F.col("white_known").cast("double").alias("f_white_known"),
        F.col("black_known").cast("double").alias("f_black_known"),
        F.log1p(F.coalesce(base.try_cast("double"), F.lit(0.0)) + 40 * F.coalesce(inc.try_cast("double"), F.lit(0.0))).alias(
            "f_clock"
        ),
        F.coalesce(F.col("tempo"), F.lit(schema.UNKNOWN)).alias("c_tempo"),
        F.coalesce(F.col("rating_diff_class"), F.lit(schema.UNKNOWN)).alias("c_gap"),
    )


def outcome_pipeline(reg: float = 1e-2) -> Pipeline:
    numeric = ["f_gap", "f_expected", "f_mean", "f_white_known", "f_black_known", "f_clock"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["c_tempo", "c_gap"], outputCols=["i_tempo", "i_gap"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["i_tempo", "i_gap"], outputCols=["o_tempo", "o_gap"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "o_tempo", "o_gap"], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", family="multinomial", regParam=reg, maxIter=200, tol=1e-9
            ),
        ]
    )


def class_probabilities(predictions: DataFrame) -> DataFrame:
    """p_white, p_draw, p_black from MLlib's probability vector."""
    arr = vector_to_array(F.col("probability"))
    return predictions.select("*", arr[0].alias("p_white"), arr[1].alias("p_draw"), arr[2].alias("p_black"))


def log_loss(df: DataFrame, label: str = "label") -> Column:
    """Mean negative log-probability of the true class (probabilities clipped at 1e-15)."""
    p = F.when(F.col(label) == 0, F.col("p_white")).when(F.col(label) == 1, F.col("p_draw")).otherwise(F.col("p_black"))
    return -F.avg(F.log(F.greatest(p, F.lit(1e-15))))


def class_frequency_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test games scored with the training frequencies of the results in their gap class."""
    freq = train.groupBy("c_gap").agg(
        F.avg((F.col("label") == 0).cast("double")).alias("p_white"),
        F.avg((F.col("label") == 1).cast("double")).alias("p_draw"),
        F.avg((F.col("label") == 2).cast("double")).alias("p_black"),
    )
    overall = train.agg(
        F.avg((F.col("label") == 0).cast("double")).alias("w0"),
        F.avg((F.col("label") == 1).cast("double")).alias("d0"),
        F.avg((F.col("label") == 2).cast("double")).alias("b0"),
    ).first()
    # One row per gap class (at most eight): small by construction.
    j = test.join(F.broadcast(freq), on="c_gap", how="left")
    return j.withColumns(
        {
            "p_white": F.coalesce("p_white", F.lit(overall["w0"])),
            "p_draw": F.coalesce("p_draw", F.lit(overall["d0"])),
            "p_black": F.coalesce("p_black", F.lit(overall["b0"])),
        }
    )


# ------------------------------------------------------------ player ratings


def player_pairs(games: DataFrame) -> DataFrame:
    """Games reduced to (white, black, n, s): games and White's score per ordered pair."""
    return (
        games.where(F.col("white").isNotNull() & F.col("black").isNotNull())
        .groupBy("white", "black")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("score").alias("s"))
    )


def rating_step(pairs: DataFrame, ratings: DataFrame, prior_mean: float, prior_sd: float, scale: float = 400.0) -> DataFrame:
    """One ascent step of the Elo (Bradley-Terry) likelihood with a normal prior.

    For every player: g = k * sum(score - expected) - (r - mean) / sd^2 and
    H = k^2 * sum(n / 2) + 1 / sd^2 over their games as either colour, with
    k = ln 10 / scale; the new rating is r + g / H. Both players of a pair move
    at once, and this H is large enough that they never overshoot. The prior keeps
    players with only wins or only losses finite. Ratings are joined by sorting, as
    broadcasts of one step after the other would pile up in the driver.
    """
    k = LN10 / scale
    rw = ratings.select(F.col("player").alias("white"), F.col("rating").alias("rw")).hint("merge")
    rb = ratings.select(F.col("player").alias("black"), F.col("rating").alias("rb")).hint("merge")
    j = pairs.join(rw, on="white").join(rb, on="black")
    p = 1 / (1 + F.exp(-k * (F.col("rw") - F.col("rb"))))
    j = j.withColumn("p", p)
    sides = j.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("white").alias("player"),
                    (F.col("s") - F.col("n") * F.col("p")).alias("g"),
                    (F.col("n") / 2).alias("h"),
                ),
                F.struct(
                    F.col("black").alias("player"),
                    (F.col("n") * F.col("p") - F.col("s")).alias("g"),
                    (F.col("n") / 2).alias("h"),
                ),
            )
        ).alias("x")
    ).select("x.*")
    sums = sides.groupBy("player").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    inv_var = 1.0 / (prior_sd * prior_sd)
    upd = ratings.join(sums.hint("merge"), on="player", how="left").select(
        "player",
        "games",
        "score",
        (
            F.col("rating")
            + (k * F.coalesce("g", F.lit(0.0)) - (F.col("rating") - prior_mean) * inv_var)
            / (k * k * F.coalesce("h", F.lit(0.0)) + inv_var)
        ).alias("rating"),
    )
    return upd
