"""Half-moves of game records, and what the lines of play say about a large set of games.

A game carries its moves and clocks as two arrays of equal length, so questions
about neighbouring moves need no shuffle: the moves of a game never leave its row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.plans.workspace import written

RESULTS = ["1-0", "0-1", "1/2-1/2", "*"]
#: A comment up to its closing brace or the end, with its first clock time.
COMMENT = r"\{(?:[^}]*?\[%clk ([0-9]+:[0-9]{2}:[0-9]{2})\])?[^}]*(?:\}|\z)"
MOVE_NUMBER = r"(?<![^ \t\r\n])[0-9]+\.+"


def move_words(record: Column) -> Column:
    """The record's half-moves in text order, with clock times as ``{h:mm:ss`` in between.

    The moves follow the first empty line. Comments without a clock, move numbers,
    results and ``$`` annotations are left out. NULL if there is no empty line.
    """
    text = F.get(F.split(record, r"(?:\A|\n)\r?\n", 2), F.lit(1))
    # Only a clock time can start with a brace once the comments are replaced.
    plain = F.regexp_replace(F.regexp_replace(text, COMMENT, " {$1 "), MOVE_NUMBER, "")
    return F.filter(F.split(plain, "[ \t\r\n]+"), lambda w: ~w.isin("", "{", *RESULTS) & ~w.startswith("$"))


def with_moves(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``moves`` and ``clocks``, two arrays with an element for each half-move.

    A clock holds the seconds of the first ``[%clk h:mm:ss]`` between the move and
    the next, NULL if there is none.
    """
    words = records.withColumn("words", F.coalesce(move_words(F.col(record)), F.array().cast("array<string>")))
    pairs = F.transform("words", lambda w, i: F.struct(w.alias("san"), F.get("words", i + 1).alias("after")))
    paired = words.withColumn("pairs", F.filter(pairs, lambda p: ~p["san"].startswith("{"))).drop("words")
    seconds = lambda t: t[0].try_cast("int") * 3600 + t[1].cast("int") * 60 + t[2].cast("int")
    clock = F.transform("pairs", lambda p: F.when(p["after"].startswith("{"), seconds(F.split(F.substr(p["after"], F.lit(2)), ":"))))
    return paired.withColumns({"moves": F.transform("pairs", lambda p: p["san"]), "clocks": clock}).drop("pairs")


def move_rows(games: DataFrame, keys: list[str]) -> DataFrame:
    """One row per half-move: ``keys``, ``ply`` from 1, ``san`` and ``clock_seconds``."""
    rows = games.select(*keys, F.posexplode(F.arrays_zip("moves", "clocks")).alias("at", "move"))
    return rows.select(*keys, (F.col("at") + 1).alias("ply"), F.col("move.moves").alias("san"), F.col("move.clocks").alias("clock_seconds"))


def thinking_times(games: DataFrame) -> DataFrame:
    """Mean time spent and time left per ``tempo`` and move number, over both sides.

    A move counts if its clock and that of the same player's previous move are
    known and the time control is ``seconds+increment``.
    """
    increment = F.when(F.col("time_control").rlike(r"^[0-9]+\+[0-9]+\z"), F.substring_index("time_control", "+", -1).try_cast("long"))
    timed = games.select("tempo", "clocks", increment.alias("increment")).where("increment IS NOT NULL")
    step = F.transform(
        "clocks",
        lambda own, i: F.struct(
            F.floor((i + 2) / 2).cast("int").alias("move_no"),
            (F.when(i > 1, F.get("clocks", i - 2)) + F.col("increment") - own).alias("spent"),
            own.alias("left"),
        ),
    )
    steps = timed.select("tempo", F.inline(F.filter(step, lambda s: s["spent"].isNotNull())))
    return steps.groupBy("tempo", "move_no").agg(
        F.count("*").alias("moves"), F.avg("spent").alias("average_spent"), F.avg("left").alias("average_left")
    )


#: Half-moves by which lines grow in the first round; later rounds double it.
FIRST_STEP = 8
LINE_COUNTS = ["game_count", "white_win_count", "draw_count", "black_win_count", "score"]


def explore_lines(games: DataFrame, path: str, least: int = 10) -> DataFrame:
    """Results of every line of play, from the first move, that at least ``least`` games follow.

    A round counts all lines that extend the known ones by up to a number of
    half-moves. Only games whose line is frequent at the end of a round enter
    the next, and carry the number of that line and their remaining moves, so
    neither long lines nor rare ones are shuffled. The number of half-moves
    doubles each round, and there is no limit on the length. Rounds are written
    below ``path``.
    """
    spark = games.sparkSession
    going = games.where(F.size("moves") > 0).select(
        F.lit(0).cast("long").alias("line"), "moves", "opening", *LINE_COUNTS, F.pmod(F.hash("page_id", "seq"), F.lit(16)).alias("salt")
    )
    known = spark.createDataFrame([(0, "", 0)], "line long, text string, depth int")
    step, number = FIRST_STEP, 0
    while True:
        lengths = F.sequence(F.lit(1), F.least(F.lit(step), F.size("moves")))
        parts = going.withColumn("length", F.explode(lengths)).withColumn("part", F.array_join(F.slice("moves", 1, F.col("length")), " "))
        named = parts.groupBy("line", "part", "length", "opening").agg(*[F.sum(c).alias(c) for c in LINE_COUNTS])
        commonest = F.min(F.struct((-F.col("game_count")).alias("games"), "opening"))["opening"]
        counted = named.groupBy("line", "part", "length").agg(*[F.sum(c).alias(c) for c in LINE_COUNTS], commonest.alias("opening"))
        frequent = counted.where(F.col("game_count") >= least).withColumnRenamed("line", "start")
        texts = known.select(F.col("line").alias("start"), "text", "depth")
        found = frequent.join(texts, "start").select(
            F.monotonically_increasing_id().alias("line"),
            "start",
            "part",
            F.ltrim(F.concat_ws(" ", "text", "part")).alias("text"),
            (F.col("depth") + F.col("length")).cast("int").alias("depth"),
            (F.col("length") == step).alias("open"),
            *LINE_COUNTS,
            "opening",
        )
        known = written(found, f"{path}/lines/round={number}").where("open")
        if known.isEmpty():
            break
        # Every salt meets a copy of the lines, so the games of one line spread over tasks.
        lines = known.select(F.col("start").alias("line"), F.col("part").alias("begun"), F.col("line").alias("next"), F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
        longer = going.where(F.size("moves") > step).withColumn("begun", F.array_join(F.slice("moves", 1, step), " "))
        rest = F.slice("moves", step + 1, F.size("moves"))
        followed = longer.join(lines, ["line", "begun", "salt"]).select(F.col("next").alias("line"), rest.alias("moves"), "opening", *LINE_COUNTS, "salt")
        going = written(followed, f"{path}/games/round={number}")
        step, number = 2 * step, number + 1
    lines = spark.read.parquet(f"{path}/lines")
    return lines.select(
        F.col("text").alias("moves"),
        F.col("depth").alias("ply"),
        "game_count",
        "white_win_count",
        "draw_count",
        "black_win_count",
        (F.col("score") / F.col("game_count")).alias("average_score"),
        "opening",
    )


def _parts(games: DataFrame, step: int) -> DataFrame:
    """Each game once for every ``length`` up to ``step``, with its next ``length`` moves as ``part``."""
    lengths = F.sequence(F.lit(1), F.least(F.lit(step), F.size("moves")))
    return games.where(F.size("moves") > 0).withColumn("length", F.explode(lengths)).withColumn("part", F.array_join(F.slice("moves", 1, F.col("length")), " "))


def follow_lines(games: DataFrame, path: str, sum_up: Callable[[DataFrame], DataFrame], goes_on: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Follow lines of play from the first move; yields ``(parts, lines)`` for each round.

    ``parts`` has every game that is still followed once per line that it extends,
    and ``sum_up`` reduces it to one row for each ``line``, ``part`` and ``length``. To
    those, ``lines`` adds the half-moves so far, ``ply``, and the last of them, ``san``.
    Only games whose line fits the condition ``goes_on`` at the end of a round enter
    the next, which is twice as long, with the number of that line and their
    remaining moves. So long lines are never shuffled whole, and there is no limit
    on their length. Rounds are written below ``path``.
    """
    going = games.withColumns({"line": F.lit(0).cast("long"), "salt": F.pmod(F.hash("page_id", "seq"), F.lit(16))})
    step, depth, number = FIRST_STEP, 0, 0
    while True:
        parts = _parts(going, step)
        lines = sum_up(parts).withColumns(
            {"ply": F.col("length") + depth, "san": F.substring_index("part", " ", -1), "next": F.monotonically_increasing_id()}
        )
        lines = written(lines, f"{path}/lines/round={number}")
        yield parts, lines
        open_lines = lines.where((F.col("length") == step) & F.expr(goes_on))
        if open_lines.isEmpty():
            return
        # Every salt meets a copy of the lines, so the games of one line spread over tasks.
        copies = open_lines.select("line", "part", "next", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
        longer = going.where(F.size("moves") > step).withColumn("part", F.array_join(F.slice("moves", 1, step), " "))
        rest = longer.join(copies, ["line", "part", "salt"]).withColumns({"line": F.col("next"), "moves": F.slice("moves", step + 1, F.size("moves"))})
        going = written(rest.drop("part", "next"), f"{path}/games/round={number}")
        step, depth, number = 2 * step, depth + step, number + 1


def novelties(games: DataFrame, path: str) -> DataFrame:
    """How long each game follows earlier ones, its first new move, and how many later games took that up.

    ``games`` have ``started_at``, ``page_id``, ``seq`` (their order) and at least one of
    ``moves``. Every line of play belongs to the first game that had it. A game's
    novelty ends the shortest line that is its own; one without any repeats another.
    """
    order = F.struct("started_at", "page_id", "seq")

    def sum_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy("line", "part", "length").agg(F.min(order).alias("first"), F.count("*").alias("games"))

    for _ in follow_lines(games.select("started_at", "page_id", "seq", "moves"), path, sum_up, "games > 1"):
        pass
    lines = games.sparkSession.read.parquet(f"{path}/lines")
    new = lines.groupBy("first.page_id", "first.seq").agg(F.min(F.struct("ply", "san", "games")).alias("new"))
    return games.select("page_id", "seq", F.size("moves").alias("plies")).join(new, ["page_id", "seq"], "left").select(
        "page_id",
        "seq",
        F.coalesce(F.col("new.ply") - 1, "plies").cast("int").alias("known_plies"),
        F.col("new.san").alias("novelty"),
        (F.col("new.games") - 1).alias("followers"),
    )


def name_openings(records: DataFrame, path: str) -> DataFrame:
    """Opening of every record that lacks one, from the named records that share most of its first moves.

    A record is named if neither ``opening`` nor ``eco`` is NULL, empty or ``?``. Of the
    records that match longest, the commonest pair of names counts. Lines that only
    named or only unnamed records follow are not followed further.
    """
    spark = records.sparkSession
    known = lambda c: F.coalesce(~F.col(c).isin("", "?"), F.lit(False))
    marked = records.select("page_id", "seq", "moves", "opening", "eco", (known("opening") & known("eco")).alias("named"))
    marked = marked.withColumns({c: F.when(F.col("named"), F.col(c)) for c in ("opening", "eco")})

    def sum_up(parts: DataFrame) -> DataFrame:
        pairs = parts.groupBy("line", "part", "length", "named", "opening", "eco").agg(F.count("*").alias("n"))
        return pairs.groupBy("line", "part", "length").agg(
            F.coalesce(F.sum(F.when(F.col("named"), F.col("n"))), F.lit(0)).alias("named_games"),
            F.count_if(~F.col("named")).alias("unnamed"),
            F.min(F.when(F.col("named"), F.struct((-F.col("n")).alias("n"), "opening", "eco"))).alias("name"),
        )

    for number, (parts, lines) in enumerate(follow_lines(marked, path, sum_up, "named_games > 0 AND unnamed > 0")):
        helpful = lines.where("named_games > 0 AND unnamed > 0").select("line", "part", "ply", "named_games", "name")
        found = parts.where("NOT named").select("page_id", "seq", "line", "part").join(helpful, ["line", "part"])
        longest = found.groupBy("page_id", "seq").agg(F.max_by(F.struct("ply", "named_games", "name"), "ply").alias("match"))
        longest.write.parquet(f"{path}/matches/round={number}")
    matches = spark.read.parquet(f"{path}/matches").groupBy("page_id", "seq").agg(F.max_by("match", "match.ply").alias("match"))
    return marked.where("NOT named").select("page_id", "seq").join(matches, ["page_id", "seq"], "left").select(
        "page_id",
        "seq",
        F.col("match.name.opening").alias("opening"),
        F.col("match.name.eco").alias("eco"),
        F.coalesce("match.ply", F.lit(0)).cast("int").alias("matched_plies"),
        F.coalesce("match.named_games", F.lit(0)).cast("long").alias("matched_games"),
    )
