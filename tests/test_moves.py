"""Half-moves, thinking times and lines of play on games made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

from gambit.operators import moves as M
from gambit.plans import move_jobs
from tests.fixtures import GAMES, pages, render, write_tables

# Move texts with odd comments, numbering and line ends, and the half-moves they hold.
MOVE_TEXTS = [
    ('"x"]\n\n1. e4 { [%clk 0:03:00] } e5?! { [%clk 0:02:59] } 1-0\n', [("e4", 180), ("e5?!", 179)]),
    ('"x"]\r\n\r\n1.e4 1...e5\r\n2. Nf3+ *\r\n', [("e4", None), ("e5", None), ("Nf3+", None)]),
    ('"x"]\n\n{ [%clk 9:00:00] } 1. d4{quiet}{ [%clk 1:00:01] [%clk 0:00:07] }$1 d5 0-1', [("d4", 3601), ("d5", None)]),
    ('"x"]\n\n1. c4 { never closed [%clk 0:00:05] 1... c5', [("c4", 5)]),
    ('"x"]\n\n12.3.a4\ta5 ...b4 {a 1. b}h6 1/2-1/2', [("3.a4", None), ("a5", None), ("...b4", None), ("h6", None)]),
    ('"x"]\n1. e4 e5', []),
    ("\n1. e4", [("e4", None)]),
    ('"x"]\n\n', []),
]


def test_half_moves_of_odd_move_texts(spark):
    records = spark.createDataFrame([(i, 1, text) for i, (text, _) in enumerate(MOVE_TEXTS)], "page_id long, seq int, record string")
    found = defaultdict(list)
    for row in M.move_rows(M.with_moves(records), ["page_id", "seq"]).orderBy("page_id", "ply").collect():
        found[row.page_id].append((row.san, row.clock_seconds))
        assert row.ply == len(found[row.page_id])
    assert [found[i] for i in range(len(MOVE_TEXTS))] == [want for _, want in MOVE_TEXTS]


def test_thinking_time_needs_both_clocks_and_an_increment(spark):
    rows = [
        ("Blitz", "180+2", [180, 180, 170, None, 175, 160]),
        ("Blitz", "180+2", [180, 180, 178]),
        (None, "60+0", [60, 59, 58, 50]),
        ("Blitz", "-", [180, 180, 170]),
        ("Blitz", None, [180, 180, 170]),
        ("Blitz", "180+2", []),
    ]
    games = spark.createDataFrame(rows, "tempo string, time_control string, clocks array<int>")
    got = {tuple(r) for r in M.thinking_times(games).collect()}
    assert got == {("Blitz", 2, 2, 8.0, 174.0), ("Blitz", 3, 1, -3.0, 175.0), (None, 2, 2, 5.5, 54.0)}


def lines_by_brute_force(games, least):
    lines = defaultdict(lambda: [0, 0.0, Counter()])
    for moves, score, opening in games:
        for n in range(1, len(moves) + 1):
            line = lines[" ".join(moves[:n])]
            line[0] += 1
            line[1] += score
            line[2][opening] += 1
    return {
        (text, len(text.split()), n, score / n, min((-count, name) for name, count in names.items())[1])
        for text, (n, score, names) in lines.items()
        if n >= least
    }


def test_every_line_with_ten_games_however_long(spark, scratch_dir):
    long = [f"m{i}" for i in range(60)]
    games = [(long[: 60 - i % 13], i % 2 / 2, "B" if i % 2 else "A") for i in range(30)]  # an end within a later round
    games += [(["m0", f"x{i % 3}", "m2"], 1.0, "C") for i in range(31)] + [([], 1.0, "D")] * 12 + [(long[:8], 0.0, "E")] * 3
    rows = [(i, 1, moves, opening, 1, int(score == 1), int(score == 0.5), int(score == 0), score) for i, (moves, score, opening) in enumerate(games)]
    columns = "page_id long, seq int, moves array<string>, opening string, game_count long, white_win_count long, draw_count long, black_win_count long, score double"
    lines = M.explore_lines(spark.createDataFrame(rows, columns), scratch_dir).collect()
    got = {(r.moves, r.ply, r.game_count, r.average_score, r.opening) for r in lines}
    assert len(lines) == len(got) and got == lines_by_brute_force(games, 10)
    assert all(r.white_win_count + r.draw_count + r.black_win_count == r.game_count for r in lines)


def test_jobs_over_an_archive(spark, scratch_dir):
    text = "".join(render(*g[:8]) for g in GAMES)
    folder = write_tables(spark, scratch_dir, pgn_pages=pages(spark, [text, "no game"]))
    assert move_jobs.game_moves(spark, folder).count() == 4 * len(GAMES)
    explored = {r.moves: r.game_count for r in move_jobs.opening_explorer(spark, folder).collect()}
    assert explored == {line: len(GAMES) for line in ("e4", "e4 e5", "e4 e5 Nf3", "e4 e5 Nf3 Nc6")}
    assert move_jobs.thinking_time_by_move(spark, folder).count() == 0


def test_pages_of_one_row_group_are_read_by_several_tasks(spark, scratch_dir):
    rng = random.Random(3)
    texts = [f'[Event "made up"]\n\n1. e4 {{ {rng.randbytes(4000).hex()} }} e5 1-0\n' for _ in range(600)]  # made-up comments
    folder = write_tables(spark, scratch_dir, pgn_pages=pages(spark, texts).coalesce(1))
    games = move_jobs.played(spark, folder)
    assert games.count() == len(texts) and games.where("moves = array('e4', 'e5')").count() == len(texts)
    assert games.select("_metadata.file_path").distinct().count() > 1


def made_up_lines(count: int):
    """Made-up games that share openings of all lengths; some repeat another or stop within it."""
    rng = random.Random(12)
    games = [[rng.choice("abc") + str(i) for i in range(90)]]
    for _ in range(count):
        old = rng.choice(games)
        games.append(old[: rng.choice([0, 3, 8, 24, 56, 90, rng.randrange(90)])] + [rng.choice("abc") + "+" for _ in range(rng.choice([0, 0, 1, 40]))])
    return rng, games


def common_length(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_novelties_equal_a_plain_version(spark, scratch_dir):
    rng, games = made_up_lines(250)
    rows = [(datetime(2017, 1, 1 + rng.randrange(5)), i // 4, i % 4, g) for i, g in enumerate(games) if g]
    got = M.novelties(spark.createDataFrame(rows, "started_at timestamp, page_id long, seq int, moves array<string>"), scratch_dir).collect()
    want, ordered = {}, sorted(rows)
    for i, (_, page, seq, moves) in enumerate(ordered):
        known = max((common_length(moves, other[3]) for other in ordered[:i]), default=0)
        new = known < len(moves)
        followers = sum(other[3][: known + 1] == moves[: known + 1] for other in ordered[i + 1 :])
        want[page, seq] = (known, moves[known] if new else None, followers if new else None)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_openings_of_unnamed_records_equal_a_plain_version(spark, scratch_dir):
    rng, games = made_up_lines(250)
    names = [("x", "A00"), ("x", "A01"), ("y", "A00"), (None, "A00"), ("?", "B00"), ("z", "")]
    rows = [(i // 4, i % 4, g, *rng.choice(names)) for i, g in enumerate(games)] + [(999, 1, ["never"], None, None)]
    table = spark.createDataFrame(rows, "page_id long, seq int, moves array<string>, opening string, eco string")
    named, want = [r for r in rows if r[3:] in names[:3]], {}
    for page, seq, moves, *name in rows:
        if tuple(name) not in names[:3]:
            plies = max(common_length(moves, r[2]) for r in named)
            found = [r[3:] for r in named if plies and r[2][:plies] == moves[:plies]]
            best = min(((-found.count(n), n) for n in found), default=(0, (None, None)))[1]
            want[page, seq] = (*best, plies, len(found))
    got = M.name_openings(table, scratch_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
