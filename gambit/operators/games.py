"""Archive records → classified games.

A game is a statistics row with a count of one: five grouping keys and seven
additive measures. Classification is a pure projection of each record, so it
pipelines with the scan and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gambit import schema
from gambit.functions import pgn

TAG_COLUMNS = {
    "opening": "Opening",
    "eco": "ECO",
    "white_elo_text": "WhiteElo",
    "black_elo_text": "BlackElo",
}

# Malformed-record reasons, in the order they are tested.
REASONS = [
    "no_bracket",
    "missing_opening",
    "missing_eco",
    "missing_white_elo",
    "missing_black_elo",
    "bad_white_elo",
    "bad_black_elo",
]

GAME_COLUMNS = [
    "page_id",
    "seq",
    "archive",
    *schema.KEYS,
    "score",
    "game_count",
    "draw_count",
    "white_win_count",
    "black_win_count",
    "sum_white_elo",
    "sum_black_elo",
]


def with_tags(records: DataFrame, record: str = "record") -> DataFrame:
    """Add the four tag values used for classification (see ``pgn.tag_value``)."""
    return records.select(
        "*", *[pgn.tag_value(F.col(record), tag).alias(name) for name, tag in TAG_COLUMNS.items()]
    )


def classify(records: DataFrame, record: str = "record") -> DataFrame:
    """Every column derived from a record, malformed records included.

    Adds the tag values, ``tempo``, numeric ratings with their ``*_known`` flags,
    both rating classes, ``score`` with its one-hot outcome counts, and
    ``reason``: NULL for a well-formed game, otherwise the first failing check
    of ``REASONS``.
    """
    tagged = with_tags(records, record).withColumn("tempo", pgn.tempo(F.col(record)))
    wt, bt = F.col("white_elo_text"), F.col("black_elo_text")
    rated = tagged.select(
        "*",
        pgn.rating(wt).alias("white_elo"),
        pgn.rating(bt).alias("black_elo"),
        pgn.rating_known(wt).alias("white_known"),
        pgn.rating_known(bt).alias("black_known"),
        pgn.text_score(F.col(record)).alias("score"),
    )
    w, b = F.col("white_elo"), F.col("black_elo")
    usable = pgn.rating_usable(wt) & pgn.rating_usable(bt)
    reason = (
        F.when(F.col("tempo").isNull(), F.lit("no_bracket"))
        .when(F.col("opening").isNull(), F.lit("missing_opening"))
        .when(F.col("eco").isNull(), F.lit("missing_eco"))
        .when(wt.isNull(), F.lit("missing_white_elo"))
        .when(bt.isNull(), F.lit("missing_black_elo"))
        .when(~pgn.rating_usable(wt), F.lit("bad_white_elo"))
        .when(~pgn.rating_usable(bt), F.lit("bad_black_elo"))
    )
    flags = pgn.outcome_flags(F.col("score"))
    return rated.select(
        "*",
        F.when(usable, pgn.rating_band(wt, bt, w, b)).alias("avg_elo_class"),
        F.when(usable, pgn.rating_gap(wt, bt, w, b)).alias("rating_diff_class"),
        *[c.alias(n) for n, c in flags.items()],
        reason.alias("reason"),
    )


def evaluated_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``df``, each computed once even when a filter follows.

    Catalyst pushes a filter below the projection that computes the columns it
    tests, so the tag lookups would run in the filter and again in the
    projection. A one-element generator is a boundary filters do not cross.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def games_from(classified: DataFrame, extra: tuple[str, ...] = ("page_id", "seq", "archive")) -> DataFrame:
    """Well-formed games with their keys and measures (``game_count`` = 1)."""
    needed = [
        *extra,
        *schema.KEYS,
        "score",
        "draw_count",
        "white_win_count",
        "black_win_count",
        "white_elo",
        "black_elo",
        "reason",
    ]
    return evaluated_once(classified, list(dict.fromkeys(needed))).where(F.col("reason").isNull()).select(
        *extra,
        *schema.KEYS,
        "score",
        F.lit(1).cast("long").alias("game_count"),
        "draw_count",
        "white_win_count",
        "black_win_count",
        F.col("white_elo").alias("sum_white_elo"),
        F.col("black_elo").alias("sum_black_elo"),
    )


def malformed_from(classified: DataFrame, extra: tuple[str, ...] = ("page_id", "seq", "archive"), record: str = "record") -> DataFrame:
    """Records that cannot be classified, with the first failing reason."""
    once = evaluated_once(classified, list(dict.fromkeys([*extra, "reason", record])))
    return once.where(F.col("reason").isNotNull()).select(*extra, "reason", record)


def games_table(records: DataFrame) -> DataFrame:
    """One row per well-formed record: ``GAME_COLUMNS``."""
    return games_from(classify(records))


def games_table_from(records: DataFrame, extra: tuple[str, ...] = ("archive", "record_id")) -> DataFrame:
    """Well-formed games of records that carry other identifying columns (such as raw files)."""
    return games_from(classify(records), extra=extra)


def malformed_records(records: DataFrame) -> DataFrame:
    """One row per malformed record: page_id, seq, archive, reason, record."""
    return malformed_from(classify(records))


def tag_values(records: DataFrame) -> DataFrame:
    return with_tags(records).select("page_id", "seq", *TAG_COLUMNS)


def tempo_classes(records: DataFrame) -> DataFrame:
    return records.select("page_id", "seq", pgn.tempo(F.col("record")).alias("tempo"))


def player_ratings(records: DataFrame) -> DataFrame:
    return classify(records).select(
        "page_id", "seq", "white_elo", "black_elo", "white_known", "black_known"
    )


def rating_classes(records: DataFrame) -> DataFrame:
    """Both rating classes for records whose two rating values are usable."""
    c = classify(records)
    return c.where(
        pgn.rating_usable(F.col("white_elo_text")) & pgn.rating_usable(F.col("black_elo_text"))
    ).select("page_id", "seq", "avg_elo_class", "rating_diff_class")


def game_outcomes(records: DataFrame) -> DataFrame:
    score = pgn.text_score(F.col("record"))
    flags = pgn.outcome_flags(score)
    return records.select(
        "page_id",
        "seq",
        score.alias("score"),
        flags["white_win_count"].alias("white_win"),
        flags["draw_count"].alias("draw"),
        flags["black_win_count"].alias("black_win"),
    )


HEADER_TAGS = {
    "white": "White",
    "black": "Black",
    "result_tag": "Result",
    "time_control": "TimeControl",
    "termination": "Termination",
}


def with_header_fields(records: DataFrame, record: str = "record") -> DataFrame:
    """Add game_id, players, result tag, start time, time control, termination.

    Values come from whole tag lines (``pgn.header_tag``), so a tag name inside
    another value never matches. ``game_id`` is the Site value after its last
    ``/``; ``started_at`` combines UTCDate and UTCTime as a UTC timestamp.
    """
    rec = F.col(record)
    site = pgn.header_tag(rec, "Site")
    date = pgn.header_tag(rec, "UTCDate")
    time = pgn.header_tag(rec, "UTCTime")
    return records.select(
        "*",
        F.substring_index(site, "/", -1).alias("game_id"),
        *[pgn.header_tag(rec, tag).alias(name) for name, tag in HEADER_TAGS.items()],
        pgn.utc_start(date, time).alias("started_at"),
        F.when(pgn.utc_start(date, time).isNotNull(), pgn.utc_month(date)).alias("game_month"),
    )


def header_fields(records: DataFrame) -> DataFrame:
    return with_header_fields(records).select(
        "page_id",
        "seq",
        "game_id",
        "white",
        "black",
        "result_tag",
        "started_at",
        "time_control",
        "termination",
    )


def game_rows(records: DataFrame) -> DataFrame:
    """Records with their header fields and every classification column."""
    return classify(with_header_fields(records))


def materialize(records: DataFrame, path: str) -> StructType:
    """Write classified records as one columnar table, partitioned by status and archive.

    ``status=game`` holds the well-formed games with every derived column;
    ``status=malformed`` the quarantine with reason and record text. Both
    carry the outcome substring flags and the record's length and two hashes
    (to compare copies without the text). One scan of the archive text feeds
    both, and later jobs read the slim columnar table instead of re-parsing text. Returns the
    schema, with which an empty table can be read too.
    """
    rows = game_rows(records)
    is_game = F.col("reason").isNull()
    out = rows.select(
        "page_id",
        "seq",
        "archive",
        "game_id",
        *HEADER_TAGS,
        "started_at",
        "game_month",
        "white_elo_text",
        "black_elo_text",
        "white_elo",
        "black_elo",
        "white_known",
        "black_known",
        *schema.KEYS,
        "score",
        F.lit(1).cast("long").alias("game_count"),
        "draw_count",
        "white_win_count",
        "black_win_count",
        F.col("white_elo").alias("sum_white_elo"),
        F.col("black_elo").alias("sum_black_elo"),
        "reason",
        F.col("record").contains("1-0").alias("has_white_win"),
        F.col("record").contains("0-1").alias("has_black_win"),
        F.col("record").contains("1/2-1/2").alias("has_draw"),
        F.length("record").alias("record_length"),
        F.xxhash64("record").alias("record_hash"),
        F.hash(F.lit("copy"), "record").alias("record_hash2"),
        F.when(~is_game, F.col("record")).alias("record"),
        F.when(is_game, F.lit("game")).otherwise(F.lit("malformed")).alias("status"),
    )
    out.write.mode("overwrite").partitionBy("status", "archive").parquet(path)
    return out.schema


def one_per_game(records: DataFrame) -> DataFrame:
    """Records with each ``game_id`` kept once, by the smallest (``page_id``, ``seq``); those without an id all stay.

    Only ids that repeat are joined back, so records are not sorted, and as long as
    few repeat they are not shuffled either.
    """
    place = F.col("page_id").cast("decimal(38,0)") * 2**31 + F.col("seq")
    repeated = records.groupBy("game_id").agg(F.min(place).alias("first_place"), F.count("*").alias("n")).where("n > 1 AND game_id IS NOT NULL")
    marked = records.join(repeated.drop("n"), "game_id", "left")
    return marked.where(F.col("first_place").isNull() | (place == F.col("first_place"))).select(*records.columns)


def read_materialized(spark, path: str, status: str) -> DataFrame:
    """One side of a materialized table: ``game`` or ``malformed``."""
    return spark.read.parquet(path).where(F.col("status") == status).drop("status")
