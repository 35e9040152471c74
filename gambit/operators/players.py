"""Players over time: ratings by month, scores within a sitting, winning streaks, years in review, and pools of connected players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions import pgn
from gambit.operators.components import connected
from gambit.plans.workspace import written

PLAY_ORDER = ["started_at", "page_id", "seq"]


def player_games(records: DataFrame, *more: str) -> DataFrame:
    """Two rows for each game between two named players that has a start time: one for each player.

    ``more`` names columns of the game that both rows keep.
    ``points`` is NULL for a game without a result, and a rating is NULL if its
    text holds ``?`` or is no number.
    """
    known = {c: F.when(F.col(f"{c}_known"), F.col(f"{c}_elo")) for c in ("white", "black")}
    score = pgn.result_tag_score("result_tag")

    def side(own: str, other: str, points: Column) -> Column:
        return F.struct(
            F.col(own).alias("player"),
            F.col(other).alias("opponent"),
            known[own].alias("rating"),
            known[other].alias("opponent_rating"),
            points.alias("points"),
        )

    between_two = records.where("started_at IS NOT NULL AND white <> black")
    return between_two.select("tempo", "game_month", *more, *PLAY_ORDER, F.inline(F.array(side("white", "black", score), side("black", "white", 1 - score))))


def rating_history(games: DataFrame) -> DataFrame:
    """Results and ratings of each player by tempo and month; ``change`` is against the last month with a rating.

    Only the monthly rows of a player meet in one task, however many games there are.
    """
    months = games.groupBy("player", "tempo", F.col("game_month").alias("month")).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("points") == 1).alias("wins"),
        F.count_if(F.col("points") == 0.5).alias("draws"),
        F.count_if(F.col("points") == 0).alias("losses"),
        F.max_by("rating", F.when(F.col("rating").isNotNull(), F.struct(*PLAY_ORDER))).alias("last_rating"),
        F.max("rating").alias("peak_rating"),
    )
    earlier = Window.partitionBy("player", "tempo").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("change", F.col("last_rating") - F.last("last_rating", ignorenulls=True).over(earlier))


def sitting_scores(games: DataFrame, minutes: int = 60) -> DataFrame:
    """Average and expected score by the number of the game within a sitting.

    A game that starts more than ``minutes`` after the player's last one opens a new
    sitting. Games are numbered within a player's day, and the number reached is
    carried from day to day, so no task holds all games of a busy player.
    """
    by_day = Window.partitionBy("player", "day").orderBy(*PLAY_ORDER)
    second = F.unix_micros("started_at") / 1e6
    played = games.withColumn("day", F.floor(second / 86_400)).withColumn("second", second)
    opens = F.coalesce((F.col("second") - F.lag("second").over(by_day) > minutes * 60).cast("int"), F.lit(0))
    numbered = played.withColumn("opens", opens).withColumn("part", F.sum("opens").over(by_day))
    within = Window.partitionBy("player", "day", "part").orderBy(*PLAY_ORDER)
    numbered = numbered.withColumn("number", F.row_number().over(within))

    days = numbered.groupBy("player", "day").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.max("part").alias("parts"), F.max_by("number", F.struct("part", "number")).alias("reached")
    )
    of_player = Window.partitionBy("player").orderBy("day")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(of_player) > minutes * 60, F.lit(True))
    days = days.withColumn("fresh", fresh).withColumn("run", F.sum((F.col("fresh") | (F.col("parts") > 0)).cast("int")).over(of_player))
    # Days without a break add up to the number that the next day starts from.
    so_far = F.sum("reached").over(Window.partitionBy("player", "run").orderBy("day"))
    days = days.withColumn("so_far", so_far)
    carried = days.select("player", "day", F.when(~F.col("fresh"), F.lag("so_far").over(of_player)).otherwise(0).alias("carried"))

    number = F.col("number") + F.when(F.col("part") == 0, F.col("carried")).otherwise(0)
    scored = numbered.where("points IS NOT NULL AND rating IS NOT NULL AND opponent_rating IS NOT NULL").join(carried, ["player", "day"])
    expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("opponent_rating") - F.col("rating")) / 400))
    return scored.groupBy(number.cast("int").alias("game_no")).agg(
        F.count("*").alias("games"), F.avg("points").alias("average_score"), F.avg(expected).alias("expected_score")
    )


def winning_streaks(records: DataFrame, order: list[str]) -> DataFrame:
    """Games, current winning streak and latest start of each player.

    ``order`` are the columns by which a player's games follow each other,
    ``started_at`` first. Games without a start, a result or two different players
    do not count. A player's games are only ever counted, never gathered.
    """
    score = pgn.result_tag_score("result_tag")
    side = lambda own, points: F.struct(F.col(own).alias("player"), (score == points).alias("won"))
    finished = records.where("started_at IS NOT NULL AND white <> black").where(score.isNotNull())
    games = finished.select(F.struct(*order).alias("at"), F.inline(F.array(side("white", 1.0), side("black", 0.0))))
    ends = games.groupBy("player").agg(F.max(F.when(~F.col("won"), F.col("at"))).alias("ended"))
    since = F.col("won") & (F.col("ended").isNull() | (F.col("at") > F.col("ended")))
    return games.join(ends, "player").groupBy("player").agg(
        F.count("*").alias("games"), F.count_if(since).alias("winning_streak"), F.max("at.started_at").alias("last_started_at")
    )


def year_review(games: DataFrame) -> DataFrame:
    """Each player's year: results, favourite opening and opponent, longest winning streak and best win.

    ``games`` are rows of ``player_games`` with the ``opening``. Ties go to the
    smallest name. Streaks are counted within days and then joined over the days
    of the year, so no task holds all games of a busy player.
    """
    own = ["player", "year"]
    played = games.withColumn("year", F.substring("game_month", 1, 4).cast("int"))
    results = played.groupBy(*own).agg(
        F.count("*").alias("games"),
        F.count_if(F.col("points") == 1).alias("wins"),
        F.count_if(F.col("points") == 0.5).alias("draws"),
        F.count_if(F.col("points") == 0).alias("losses"),
        F.max(F.when(F.col("points") == 1, F.col("opponent_rating"))).alias("best_win"),
    )

    named = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name"))
    names = played.select(*own, F.inline(F.array(named("opening"), named("opponent")))).where("name IS NOT NULL")
    counts = names.groupBy(*own, "kind", "name").agg((-F.count("*")).alias("n"))
    first = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("n", "name")))
    favourites = counts.groupBy(*own).agg(first("opening").alias("opening"), first("opponent").alias("opponent"))

    day = F.floor(F.unix_micros("started_at") / 86_400e6)
    in_order = Window.partitionBy("player", "day").orderBy(*PLAY_ORDER)
    finished = played.where("points IS NOT NULL").withColumn("day", day)
    # A part begins with a game that was not won; part 0 continues the day before.
    parts = finished.withColumn("part", F.sum((F.col("points") < 1).cast("int")).over(in_order))
    runs = parts.groupBy(*own, "day", "part").agg(F.count_if(F.col("points") == 1).alias("wins"))
    days = runs.groupBy(*own, "day").agg(
        F.coalesce(F.sum(F.when(F.col("part") == 0, F.col("wins"))), F.lit(0)).alias("begins"),
        F.max("wins").alias("most"),
        F.max_by("wins", "part").alias("ends"),
        (F.max("part") > 0).alias("broken"),
    )
    longest = F.expr("""
        aggregate(days, named_struct('run', 0L, 'most', 0L), (s, d) -> named_struct(
            'run', if(d.broken, d.ends, s.run + d.begins), 'most', greatest(s.most, d.most, s.run + d.begins)), s -> s.most)""")
    streaks = days.groupBy(*own).agg(F.array_sort(F.collect_list(F.struct("day", "begins", "most", "ends", "broken"))).alias("days"))
    streaks = streaks.select(*own, longest.alias("streak"))

    return results.join(favourites, own).join(streaks, own, "left").select(
        *own, "games", "wins", "draws", "losses",
        F.col("opening.name").alias("favourite_opening"),
        F.col("opponent.name").alias("favourite_opponent"),
        (-F.col("opponent.n")).alias("opponent_games"),
        F.coalesce("streak", F.lit(0)).cast("long").alias("longest_winning_streak"),
        "best_win",
    )


def player_pools(games: DataFrame, path: str) -> DataFrame:
    """Pool of every player at each tempo, named after its smallest player, and the pool's size.

    Players (``white`` and ``black`` of ``games``) are numbered in order of their
    names, so the smallest number of a pool belongs to its smallest name. The
    numbers are written to ``path``.
    """
    met = games.where("white <> black").select("tempo", "white", "black").distinct()
    named = met.select("tempo", F.explode(F.array("white", "black")).alias("player")).distinct()
    ordered = named.repartitionByRange("tempo", "player").sortWithinPartitions("tempo", "player")
    players = written(ordered.withColumn("node", F.monotonically_increasing_id()), path)

    def number(pairs: DataFrame, column: str, node: str) -> DataFrame:
        numbers = players.select(F.col("tempo").alias("at"), F.col("player").alias("name"), F.col("node").alias(node))
        return pairs.join(numbers, pairs["tempo"].eqNullSafe(numbers["at"]) & (pairs[column] == numbers["name"])).drop("at", "name")

    found = connected(number(number(met, "white", "a"), "black", "b").select("a", "b"))
    rooted = players.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    pools = rooted.groupBy("root").agg(F.count("*").alias("pool_players"))
    names = players.select(F.col("node").alias("root"), F.col("player").alias("pool"))
    return rooted.join(pools.join(names, "root"), "root").select("player", "tempo", "pool", "pool_players")
