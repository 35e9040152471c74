"""Analyses of the archive games: trends, rankings, rating effects, data quality.

All are aggregations over the games (or records) of ``pgn_pages``. Grouped
sums and counts are combined map-side before their one shuffle; rankings rank
the aggregated rows, never the games; small fixed tables (the archive
catalog, the nine band labels) join by broadcast or generator, never as a
cross join.
"""

from __future__ import annotations

import logging
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit import schema
from gambit.functions import pgn
from gambit.operators import games as G
from gambit.operators import stats as S
from gambit.operators.ranking import rank_by
from gambit.operators.stats import ratio
from gambit.plans import archive_jobs as A
from gambit.plans.workspace import run_dir, table, written

log = logging.getLogger(__name__)


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return A.games(spark, folder)


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", pgn.archive_month("archive"))


def opening_stats_by_game_month(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per (month the game started, five keys)."""
    g = _games(spark, folder)
    return S.summed_stats(g, keys=["game_month", *schema.KEYS])


def monthly_opening_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each opening's share of its archive month, and the change from the month before."""
    g = _month(_games(spark, folder))
    per = g.groupBy("month", "opening").agg(F.count(F.lit(1)).alias("games"))
    totals = per.groupBy("month").agg(F.sum("games").alias("_total"))
    shares = per.join(totals, on="month").withColumn("share", ratio("games", "_total")).drop("_total")
    prev = shares.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        "opening",
        F.col("share").alias("previous_share"),
    )
    return shares.join(prev, on=["month", "opening"], how="left").select(
        "month", "opening", "games", "share", "previous_share", (F.col("share") - F.col("previous_share")).alias("change")
    )


def result_tag_opening_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics scored from the Result tag; other results are left out."""
    g = _games(spark, folder)
    score = pgn.result_tag_score(F.col("result_tag"))
    flags = pgn.outcome_flags(F.col("score"))
    scored = g.withColumn("score", score).where(F.col("score").isNotNull()).withColumns(flags)
    return S.opening_stats(scored)


def tempo_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Archive outcome counts per tempo (records without ``]`` form a NULL group)."""
    r = A.catalogued(spark, folder)
    return r.groupBy("tempo").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("has_white_win").alias("white_wins"),
        F.count_if("has_black_win").alias("black_wins"),
        F.count_if("has_draw").alias("draws"),
    )


def opening_stats_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Games and score for every subset of the five keys (``level`` bit i = key i).

    Games are first summed to the full five-key level, so the 32-way cube
    expands the groups, not the games.
    """
    full = S.opening_stats(_games(spark, folder))
    cube = full.cube(*schema.KEYS).agg(
        F.sum("game_count").alias("game_count"),
        F.sum("score").alias("score"),
        *[F.grouping(k).alias("_g" + str(i)) for i, k in enumerate(schema.KEYS)],
    )
    level = sum(((1 - F.col("_g" + str(i))) * (2**i)) for i in range(len(schema.KEYS)))
    return cube.select(
        level.cast("int").alias("level"),
        *schema.KEYS,
        F.col("game_count").cast("long").alias("game_count"),
        "score",
        ratio("score", "game_count").alias("average_score"),
    )


def elo_expectation_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Observed score against the Elo expectation per rating-gap class."""
    g = _games(spark, folder).where(F.col("rating_diff_class") != schema.UNKNOWN)
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("black_elo") - F.col("white_elo")) / 400))
    agg = g.groupBy("rating_diff_class").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.sum("score").alias("_s"),
        F.avg(expected).alias("expected"),
    )
    return agg.select(
        "rating_diff_class",
        "game_count",
        ratio("_s", "game_count").alias("observed"),
        "expected",
        (ratio("_s", "game_count") - F.col("expected")).alias("surplus"),
    )


def _score_rates(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("game_count"),
        F.sum("score").alias("_s"),
        F.sum("draw_count").alias("_d"),
        F.sum("white_win_count").alias("_w"),
        F.sum("black_win_count").alias("_b"),
    )


def time_control_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Games, White's score, draw rate and number of tempos per exact time control."""
    g = _games(spark, folder)
    agg = g.groupBy("time_control").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.sum("score").alias("_s"),
        F.sum("draw_count").alias("_d"),
        F.count_distinct("tempo").alias("tempos"),
    )
    return agg.select(
        "time_control",
        "game_count",
        ratio("_s", "game_count").alias("average_score"),
        ratio("_d", "game_count").alias("draw_rate"),
        "tempos",
    )


def termination_by_tempo(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (tempo, Termination value) and their share of the tempo."""
    per = A.catalogued(spark, folder).groupBy("tempo", "termination").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("tempo")
    return per.select("tempo", "termination", "records", ratio("records", F.sum("records").over(w)).alias("share"))


def white_score_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """White's average score and draw rate per archive month and tempo."""
    agg = _score_rates(_month(_games(spark, folder)), ["month", "tempo"])
    return agg.select(
        "month",
        "tempo",
        "game_count",
        ratio("_s", "game_count").alias("average_score"),
        ratio("_d", "game_count").alias("draw_rate"),
    )


def upset_rate_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How often the lower-rated side wins, per tempo and gap class."""
    g = _games(spark, folder).where(~F.col("rating_diff_class").isin(schema.EVEN_GAP, schema.UNKNOWN))
    upset = F.when(F.col("rating_diff_class").startswith("White"), F.col("black_win_count")).otherwise(
        F.col("white_win_count")
    )
    agg = g.groupBy("tempo", "rating_diff_class").agg(
        F.count(F.lit(1)).alias("game_count"), F.sum(upset).alias("upsets"), F.sum("draw_count").alias("draws")
    )
    return agg.select("tempo", "rating_diff_class", "game_count", "upsets", "draws", ratio("upsets", "game_count").alias("upset_rate"))


def eco_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """ECO codes with more than 100 games ranked by White's average score."""
    g = _games(spark, folder)
    agg = (
        g.groupBy("eco")
        .agg(F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s"), F.count_distinct("opening").alias("openings"))
        .where(F.col("game_count") > schema.REPORT_MIN_GAMES)
        .select("eco", "game_count", ratio("_s", "game_count").alias("average_score"), "openings")
    )
    return rank_by(agg, "average_score")


def opening_family(opening: F.Column) -> F.Column:
    """Opening name without its variation: text before ``:``, ``#n`` suffix and spaces removed."""
    head = F.substring_index(opening, ":", 1)
    return F.trim(F.regexp_replace(head, r" #[0-9]+$", ""))


def opening_family_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Opening families (name before the variation) with more than 100 games ranked by score."""
    g = _games(spark, folder).withColumn("family", opening_family(F.col("opening")))
    agg = (
        g.groupBy("family")
        .agg(F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s"), F.count_distinct("opening").alias("variations"))
        .where(F.col("game_count") > schema.REPORT_MIN_GAMES)
        .select("family", "game_count", ratio("_s", "game_count").alias("average_score"), "variations")
    )
    return rank_by(agg, "average_score")


def draw_rate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Openings with more than 100 games ranked by draw rate, most drawish first."""
    g = _games(spark, folder)
    agg = (
        g.groupBy("opening")
        .agg(F.count(F.lit(1)).alias("game_count"), F.sum("draw_count").alias("draw_count"))
        .where(F.col("game_count") > schema.REPORT_MIN_GAMES)
        .withColumn("draw_rate", ratio("draw_count", "game_count"))
    )
    return rank_by(agg, "draw_rate", descending=True)


def band_gap_scores(spark: SparkSession, folder: str) -> DataFrame:
    """White's score and result rates per rating band and rating-gap class."""
    agg = _score_rates(_games(spark, folder), ["avg_elo_class", "rating_diff_class"])
    return agg.select(
        "avg_elo_class",
        "rating_diff_class",
        "game_count",
        ratio("_s", "game_count").alias("average_score"),
        ratio("_w", "game_count").alias("white_win_rate"),
        ratio("_d", "game_count").alias("draw_rate"),
        ratio("_b", "game_count").alias("black_win_rate"),
    )


def tempo_gap_scores(spark: SparkSession, folder: str) -> DataFrame:
    """White's score and draw rate per tempo and rating-gap class."""
    agg = _score_rates(_games(spark, folder), ["tempo", "rating_diff_class"])
    return agg.select(
        "tempo",
        "rating_diff_class",
        "game_count",
        ratio("_s", "game_count").alias("average_score"),
        ratio("_d", "game_count").alias("draw_rate"),
    )


def top_openings_per_band(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most played openings per rating band; ties at the cut are kept."""
    agg = _games(spark, folder).groupBy("avg_elo_class", "opening").agg(
        F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s")
    )
    agg = agg.select("avg_elo_class", "opening", "game_count", ratio("_s", "game_count").alias("average_score"))
    return rank_by(agg, "game_count", by=["avg_elo_class"], descending=True).where(F.col("rank") <= top)


def _named_tempo_games(spark: SparkSession, folder: str) -> DataFrame:
    return _games(spark, folder).where(F.col("tempo").isin(schema.TEMPOS))


def opening_vs_tempo_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent openings' score against the average score of their tempo."""
    g = _named_tempo_games(spark, folder)
    per = g.groupBy("tempo", "opening").agg(F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s"))
    w = Window.partitionBy("tempo")
    with_base = per.withColumn("tempo_average", ratio(F.sum("_s").over(w), F.sum("game_count").over(w)))
    return with_base.where(F.col("game_count") > schema.REPORT_MIN_GAMES).select(
        "tempo",
        "opening",
        "game_count",
        ratio("_s", "game_count").alias("average_score"),
        "tempo_average",
        (ratio("_s", "game_count") - F.col("tempo_average")).alias("delta"),
    )


def rare_opening_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each named tempo's games whose opening has 100 games or fewer there."""
    g = _named_tempo_games(spark, folder)
    per = g.groupBy("tempo", "opening").agg(F.count(F.lit(1)).alias("n"))
    rare = F.col("n") <= schema.REPORT_MIN_GAMES
    agg = per.groupBy("tempo").agg(
        F.sum("n").alias("games"),
        F.coalesce(F.sum(F.when(rare, F.col("n"))), F.lit(0)).cast("long").alias("rare_games"),
        F.count_if(rare).alias("rare_openings"),
    )
    return agg.withColumn("rare_share", ratio("rare_games", "games"))


def opening_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per opening: games, games with both ratings known, mean ratings and gap."""
    g = _games(spark, folder)
    rated = F.col("white_known") & F.col("black_known")
    return g.groupBy("opening").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.count_if(rated).alias("rated_games"),
        F.avg(F.when(rated, F.col("white_elo"))).alias("avg_white_elo"),
        F.avg(F.when(rated, F.col("black_elo"))).alias("avg_black_elo"),
        F.avg(F.when(rated, F.col("white_elo") - F.col("black_elo"))).alias("avg_gap"),
    )


def opening_band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each opening with more than 100 games in every one of the nine bands."""
    g = _games(spark, folder)
    per = g.groupBy("opening", "avg_elo_class").agg(F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s"))
    qualified = (
        per.groupBy("opening").agg(F.sum("game_count").alias("_n")).where(F.col("_n") > schema.REPORT_MIN_GAMES)
    )
    grid = qualified.select("opening", F.explode(F.array(*[F.lit(b) for b in schema.BAND_LABELS])).alias("avg_elo_class"))
    return grid.join(per, on=["opening", "avg_elo_class"], how="left").select(
        "opening",
        "avg_elo_class",
        F.coalesce("game_count", F.lit(0)).cast("long").alias("game_count"),
        ratio("_s", "game_count").alias("average_score"),
    )


def eco_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """ECO codes used with several opening names, and names filed under several codes."""
    g = _games(spark, folder).where((F.col("eco") != schema.UNKNOWN) & (F.col("opening") != schema.UNKNOWN))
    pairs = g.groupBy("eco", "opening").agg(F.count(F.lit(1)).alias("n"))

    def side(kind: str, key: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("games"))
            .where(F.col("variants") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "variants", "games")
        )

    return side("eco", "eco", "opening").unionByName(side("opening", "opening", "eco"))


# ---------------------------------------------------------------- data quality


def duplicate_games(spark: SparkSession, folder: str) -> DataFrame:
    """Game ids held by more than one record, with pages and whether all copies are equal.

    Only small per-record values cross the shuffle: the record's length and
    two independent 64-bit hashes of its text. Copies differing in any value
    are certainly different; copies agreeing in all three are taken as equal
    (a false match needs two independent 64-bit hash collisions).
    """
    slim = A.catalogued(spark, folder).where(F.col("game_id").isNotNull()).select(
        "game_id",
        "page_id",
        F.col("record_length").alias("_len"),
        F.col("record_hash").alias("_h1"),
        F.col("record_hash2").alias("_h2"),
    )
    agg = slim.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("page_id").alias("pages"),
        *[f(c).alias(f"_{f.__name__}{c}") for c in ("_len", "_h1", "_h2") for f in (F.min, F.max)],
    )
    same = None
    for c in ("_len", "_h1", "_h2"):
        eq = F.col(f"_min{c}") == F.col(f"_max{c}")
        same = eq if same is None else (same & eq)
    return agg.where(F.col("occurrences") > 1).select("game_id", "occurrences", "pages", same.alias("identical"))


def deduplicated_opening_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics with every game counted once; the deduplicated games are written."""
    dedup = G.one_per_game(_games(spark, folder))
    path = run_dir(spark, "deduplicated_games")
    dedup.write.mode("overwrite").parquet(path)
    return S.opening_stats(spark.read.parquet(path))


def archive_validation_summary(
    spark: SparkSession, folder: str, max_malformed_share: float = 0.05, fail: bool = False
) -> DataFrame:
    """Per archive: pages, records, malformed, distinct and repeated games, arrival.

    Archives whose malformed share exceeds ``max_malformed_share`` are logged
    as an alert, or fail the run when ``fail`` is set.
    """
    pages = table(spark, folder, "pgn_pages")
    per_page = pages.groupBy("archive").agg(
        F.count(F.lit(1)).alias("pages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    rows = A.catalogued(spark, folder)
    per_rec = rows.groupBy("archive").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
        F.count(F.col("game_id")).alias("_with_id"),
        F.count_distinct("game_id").alias("distinct_games"),
    )
    summary = per_page.join(per_rec, on="archive", how="left").select(
        "archive",
        "pages",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
        F.coalesce("distinct_games", F.lit(0)).cast("long").alias("distinct_games"),
        (F.coalesce("_with_id", F.lit(0)) - F.coalesce("distinct_games", F.lit(0))).cast("long").alias("repeated_records"),
        "first_received",
        "last_received",
    )
    path = run_dir(spark, "archive_validation_summary")
    summary.write.mode("overwrite").parquet(path)
    summary = spark.read.parquet(path)
    over = written(summary.where(ratio("malformed", "records") > max_malformed_share), f"{path}-alerts").count()
    if over:
        message = f"{over} archives above {max_malformed_share:.2%} malformed records, listed in {path}-alerts"
        if fail:
            raise ValueError(message)
        log.warning(message)
    return summary


def late_pages(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Pages received more than ``days`` after publication, or of uncatalogued archives.

    The catalog holds one row per monthly archive, so it is broadcast.
    """
    pages = table(spark, folder, "pgn_pages").select("page_id", "archive", "received_at")
    catalog = table(spark, folder, "archive_catalog").select("archive", "published_at", "republished_at")
    j = pages.join(F.broadcast(catalog), on="archive", how="left")
    delay = (F.unix_micros("received_at") - F.unix_micros("published_at")) / 86_400_000_000.0
    return j.where(F.col("published_at").isNull() | (delay > days)).select(
        "page_id",
        "archive",
        "received_at",
        "published_at",
        delay.alias("delay_days"),
        F.coalesce(F.col("received_at") >= F.col("republished_at"), F.lit(False)).alias("after_republish"),
    )


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Archives in the catalog or the pages, with page and record counts."""
    pages = table(spark, folder, "pgn_pages")
    per_page = pages.groupBy("archive").agg(F.count(F.lit(1)).alias("pages"))
    per_rec = A.catalogued(spark, folder).groupBy("archive").agg(F.count(F.lit(1)).alias("records"))
    found = per_page.join(per_rec, on="archive", how="left")
    catalog = table(spark, folder, "archive_catalog").select("archive", "month_start", F.lit(True).alias("_in"))
    j = found.join(catalog, on="archive", how="full")
    return j.select(
        "archive",
        F.coalesce("_in", F.lit(False)).alias("in_catalog"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "month_start",
    )


def month_boundary_games(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose UTC start month differs from the month of their archive."""
    r = A.catalogued(spark, folder).withColumn("archive_month", pgn.archive_month("archive"))
    return r.where(
        F.col("started_at").isNotNull() & ~F.col("game_month").eqNullSafe(F.col("archive_month"))
    ).select("page_id", "seq", "game_id", "archive_month", "game_month", "started_at")


def rating_text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Irregular WhiteElo and BlackElo values per archive (NULL when the tag is missing)."""
    t = A.catalogued(spark, folder)
    sides = F.explode(
        F.array(
            F.struct(F.lit("white").alias("side"), F.col("white_elo_text").alias("value")),
            F.struct(F.lit("black").alias("side"), F.col("black_elo_text").alias("value")),
        )
    )
    v = t.select("archive", sides.alias("s")).select("archive", "s.side", "s.value")
    odd = v.where(F.col("value").isNull() | ~F.col("value").rlike("^[0-9]+$"))
    return odd.groupBy("archive", "side", "value").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- approximate


def approx_distinct_players_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct White and Black names per archive month."""
    r = A.catalogued(spark, folder).withColumn("month", pgn.archive_month("archive"))
    names = r.select("month", F.explode(F.array("white", "black")).alias("name"))
    per = r.groupBy("month").agg(F.count(F.lit(1)).alias("_n")).select("month")
    est = names.where(F.col("name").isNotNull()).groupBy("month").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_players")
    )
    return per.join(est, on="month", how="left").select(
        "month", F.coalesce("distinct_players", F.lit(0.0)).alias("distinct_players")
    )


def approx_rating_quantiles_by_tempo(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the mean rating per tempo."""
    g = _games(spark, folder).where(F.col("white_known") & F.col("black_known"))
    m = (F.col("white_elo") + F.col("black_elo")) / 2
    agg = g.groupBy("tempo").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx(m, [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("tempo", "games", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(["q10", "q50", "q90"])])


def approx_top_openings(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` most played openings in one aggregation pass.

    Counts are combined map-side per opening (exact, hence within any error
    bound), and the top rows are taken per partition before one small merge.
    """
    counts = _games(spark, folder).groupBy("opening").agg(F.count(F.lit(1)).cast("double").alias("games_estimate"))
    return counts.orderBy(F.desc("games_estimate"), "opening").limit(top)


def sampled_games(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of the games table: each row kept with probability ``fraction``.

    Without a ``seed`` each call draws a new one, so calls differ while one
    returned DataFrame gives the same rows every time it is evaluated.
    """
    seed = random.randrange(2**31) if seed is None else seed
    return _games(spark, folder).select(*G.GAME_COLUMNS).sample(withReplacement=False, fraction=fraction, seed=seed)


# ---------------------------------------------------------------- further analyses


def opening_score_intervals(spark: SparkSession, folder: str, z: float = 1.959963984540054) -> DataFrame:
    """White's score per opening with more than 100 games, with a Wilson interval.

    The interval treats the score share s / n as a proportion (a draw counts
    half) and gives the bounds at confidence ``z`` (95% by default), so two
    openings can be told apart only when their intervals do not overlap.
    """
    per = (
        _games(spark, folder)
        .groupBy("opening")
        .agg(F.count(F.lit(1)).alias("game_count"), F.sum("score").alias("_s"))
        .where(F.col("game_count") > schema.REPORT_MIN_GAMES)
    )
    n = F.col("game_count").cast("double")
    p = F.col("_s") / n
    z2 = z * z
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    return per.select(
        "opening",
        "game_count",
        p.alias("average_score"),
        (centre - half).alias("low"),
        (centre + half).alias("high"),
    )


def player_repertoire(spark: SparkSession, folder: str, min_games: int = 20, top: int = 5) -> DataFrame:
    """The ``top`` most played openings of every player with at least ``min_games`` games.

    One row per (player, colour, opening) with rank <= ``top`` (ties at the
    cut kept): games and the player's own score with that opening (White's
    score as White, one minus it as Black). Games are first summed per
    (player, colour, opening), so a very active account ranks its openings,
    not its games.
    """
    g = _games(spark, folder)
    sides = g.select(
        F.explode(
            F.array(
                F.struct(F.col("white").alias("player"), F.lit("white").alias("colour"), "opening", F.col("score").alias("s")),
                F.struct(F.col("black").alias("player"), F.lit("black").alias("colour"), "opening", (1 - F.col("score")).alias("s")),
            )
        ).alias("x")
    ).select("x.*").where(F.col("player").isNotNull())
    per = sides.groupBy("player", "colour", "opening").agg(F.count(F.lit(1)).alias("games"), F.sum("s").alias("_s"))
    totals = per.groupBy("player").agg(F.sum("games").alias("_total")).where(F.col("_total") >= min_games)
    kept = per.join(totals, on="player", how="left_semi").withColumn("player_score", F.col("_s") / F.col("games"))
    ranked = rank_by(kept, "games", by=["player", "colour"], descending=True)
    return ranked.where(F.col("rank") <= top).select("player", "colour", "opening", "games", "player_score", "rank")


def trend_breaks(shares: DataFrame, z: float = 3.0, min_months: int = 6) -> DataFrame:
    """Rows of ``shares`` whose ``change`` stands out from the opening's other changes.

    A change is a break when it lies at least ``z`` standard deviations from the
    mean of the opening's *other* changes, so a jump does not hide itself. The
    deviation is at least the sampling error of a change, so that steady openings
    are not flagged for noise. Openings need ``min_months`` changes.
    """
    w = Window.partitionBy("opening")  # one row per month, never games
    scored = shares.where(F.col("change").isNotNull()).select(
        "*",
        (F.count(F.lit(1)).over(w) - 1).alias("_n"),
        (F.sum("change").over(w) - F.col("change")).alias("_sum"),
        (F.sum(F.col("change") * F.col("change")).over(w) - F.col("change") * F.col("change")).alias("_squares"),
        ((F.col("share") + F.col("previous_share")) / 2).alias("_p"),
    )
    mean = F.col("_sum") / F.col("_n")
    spread = (F.col("_squares") - F.col("_sum") * mean) / (F.col("_n") - 1)
    sampling = 2 * F.col("_p") * (1 - F.col("_p")) * F.col("share") / F.col("games")
    scored = scored.where((F.col("_n") >= min_months - 1) & (F.col("_p") < 1)).withColumn(
        "z", (F.col("change") - mean) / F.sqrt(F.greatest(spread, sampling))
    )
    return scored.where(F.abs("z") >= z).select("month", "opening", "games", "share", "previous_share", "change", "z")


def opening_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Months where an opening's share of the month moves unusually against its other months."""
    return trend_breaks(monthly_opening_share(spark, folder))


def rating_band_transition(spark: SparkSession, folder: str) -> DataFrame:
    """How players move between rating bands from one archive month to the next.

    A player's band in a month is the band of the mean of their known ratings
    in that month's games (as either colour). Pairs of a player's bands in
    consecutive calendar months are counted per (from_band, to_band) as
    ``transitions``, with ``share`` = that count over all pairs leaving
    ``from_band``. Games are
    reduced to one row per (player, month) before the self-join, so an
    active account joins months, not games.
    """
    g = _month(_games(spark, folder))
    sides = g.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("white").alias("player"), F.col("white_elo").alias("elo"), F.col("white_known").alias("known")),
                F.struct(F.col("black").alias("player"), F.col("black_elo").alias("elo"), F.col("black_known").alias("known")),
            )
        ).alias("x"),
    ).select("month", "x.*").where(F.col("player").isNotNull() & F.col("known"))
    per = sides.groupBy("player", "month").agg(F.avg("elo").alias("_m"))
    band = None
    for bound, label in schema.RATING_BANDS:
        band = (F.when if band is None else band.when)(F.col("_m") < bound, F.lit(label))
    banded = per.select("player", "month", band.otherwise(F.lit(schema.TOP_BAND)).alias("band"))
    nxt = banded.select(
        "player",
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM").alias("month"),
        F.col("band").alias("to_band"),
    )
    pairs = banded.withColumnRenamed("band", "from_band").join(nxt, on=["player", "month"])
    counts = pairs.groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("from_band")
    return counts.withColumn("share", ratio("transitions", F.sum("transitions").over(w)))
