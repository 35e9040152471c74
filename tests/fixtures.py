"""Small hand-built inputs. Every game, player and file below is made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

TEMPLATE = (
    '[Event "{event}"]\n'
    '[Site "https://example.org/{id}"]\n'
    '[White "{white}"]\n'
    '[Black "bob"]\n'
    '[Result "{result}"]\n'
    '[UTCDate "{date}"]\n'
    '[UTCTime "12:00:00"]\n'
    '[WhiteElo "{white_elo}"]\n'
    '[BlackElo "{black_elo}"]\n'
    '[ECO "{eco}"]\n'
    '[Opening "{opening}"]\n'
    '[TimeControl "300+0"]\n'
    '[Termination "Normal"]\n'
    "\n"
    "1. e4 e5 2. Nf3 Nc6 {result}\n"
    "\n"
)

# Made-up games covering every tempo, rating band and gap class, with the
# expected tempo, band, gap class and score of each.
GAMES = [
    # id, event, white, result, white_elo, black_elo, eco, opening, tempo, band, gap, score
    ("g01", "Rated Blitz game", "ann", "1-0", "1500", "1500", "B20", "Sicilian Defense", "Blitz", "1400-1599", "White=Black", 1.0),
    ("g02", "Rated Blitz game", "ann", "0-1", "1550", "1451", "B20", "Sicilian Defense", "Blitz", "1400-1599", "White=Black", 0.0),
    ("g03", "Rated Blitz tournament", "BulletFan", "1/2-1/2", "1400", "1400", "B20", "Sicilian Defense", "Blitz", "1400-1599", "White=Black", 0.5),
    ("g04", "Rated UltraBullet game", "ann", "1-0", "1199", "1200", "A00", "Van't Kruijs Opening", "UltraBullet", "0-1199", "White=Black", 1.0),
    ("g05", "Rated Bullet game", "ann", "0-1", "1250", "1150", "C00", "French Defense #2", "Bullet", "1200-1399", "White+200", 0.0),
    ("g06", "Rated Classical game", "ann", "1-0", "1451", "1750", "C44", "Scotch Game", "Classical", "1600-1799", "Black+200", 1.0),
    ("g07", "Rated Classical game", "ann", "1/2-1/2", "1950", "1650", "C34", "King's Gambit Accepted, Fischer Defense", "Classical", "1800-1999", "White+400", 0.5),
    ("g08", "Rated Correspondence game", "ann", "0-1", "1751", "2250", "D00", "Queen's Pawn Game", "?", "2000-2199", "Black+400", 0.0),
    ("g09", "Rated Blitz game", "ann", "1-0", "2450", "1950", "C60", "Ruy Lopez", "Blitz", "2200-2399", "White+500+", 1.0),
    ("g10", "Rated Blitz game", "ann", "0-1", "2100", "2700", "C60", "Ruy Lopez", "Blitz", "2400+", "Black+500+", 0.0),
    ("g11", "Rated Blitz game", "ann", "1-0", "?", "1600", "?", "?", "Blitz", "?", "?", 1.0),
    ("g12", "Rated Blitz game", "ann", "*", "1500", "1500?", "?", "?", "Blitz", "?", "?", 0.0),
    ("g13", "Rated Bullet game", "agent1-0", "0-1", "1250", "1150", "C00", "French Defense #2", "Bullet", "1200-1399", "White+200", 1.0),
    ("g14", "Rated Bullet game", "ann", "*", "1250", "1150", "C00", "French Defense #2", "Bullet", "1200-1399", "White+200", 0.0),
]


def render(game_id: str, event: str, white: str, result: str, white_elo: str, black_elo: str, eco: str, opening: str, date: str = "2017.07.15") -> str:
    return TEMPLATE.format(
        id=game_id, event=event, white=white, result=result, white_elo=white_elo,
        black_elo=black_elo, eco=eco, opening=opening, date=date,
    )


def page_text(games=GAMES) -> str:
    return "".join(render(*g[:8]) for g in games)


PAGE_SCHEMA = "page_id bigint, archive string, received_at timestamp, text string"


def pages(spark: SparkSession, texts: list[str], archive: str = "standard_rated_2017-07.pgn") -> DataFrame:
    rows = [(i + 1, archive, datetime(2017, 8, 2) + timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


LINE_SCHEMA = "file_path string, line_no bigint, line string"


def stat_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)
