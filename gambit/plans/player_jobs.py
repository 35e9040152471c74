"""Jobs that follow the archive's players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.operators import games as G
from gambit.operators import players as P
from gambit.plans.archive_jobs import catalogued, games
from gambit.plans.workspace import run_dir


def _played(spark: SparkSession, folder: str) -> DataFrame:
    """Every game of every player, each game once."""
    return P.player_games(G.one_per_game(catalogued(spark, folder)))


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Results and ratings of each player by tempo and month."""
    history = P.rating_history(_played(spark, folder))
    return history.select("player", "tempo", "month", "games", "wins", "draws", "losses", "last_rating", "peak_rating", "change")


def sitting_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Average and expected score by the number of the game within a sitting."""
    return P.sitting_scores(_played(spark, folder))


def player_year_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's year in review."""
    return P.year_review(P.player_games(G.one_per_game(catalogued(spark, folder)), "opening"))


def player_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Pools of players whom games connect, at each tempo."""
    return P.player_pools(games(spark, folder), run_dir(spark, "player_pools"))
