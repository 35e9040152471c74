"""Player jobs on games made up for the tests, most of them by one player."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from gambit.operators import games as G
from gambit.operators import players as P

SIDES = "player string, opponent string, rating double, opponent_rating double, points double, tempo string, game_month string, started_at timestamp, page_id long, seq int"


def busy_days(count: int):
    """A player who hardly pauses for days, and a few others."""
    rng, at = random.Random(4), datetime(2017, 1, 30, 20)
    for i in range(count):
        at += timedelta(minutes=rng.choice([0, 5, 60, 60, 61] if i % 150 == 0 else [0, 1, 5, 30]))
        player = "bot" if i % 10 else f"p{i % 70}"
        rating = None if i % 17 == 0 else 1500.0 + rng.randrange(200)
        yield (player, "x", rating, 1600.0, rng.choice([1.0, 0.5, 0.0, None]), "Blitz", at.strftime("%Y-%m"), at, i // 3, i % 3)


def test_sittings_go_on_over_midnight(spark):
    rows = list(busy_days(1500))
    want, last, number = defaultdict(list), {}, {}
    for player, _, own, other, points, _, _, at, *_ in rows:
        going = player in last and at - last[player] <= timedelta(hours=1)
        number[player] = number[player] + 1 if going else 1
        last[player] = at
        if points is not None and own is not None:
            want[number[player]].append((points, 1 / (1 + 10 ** ((other - own) / 400))))
    random.Random(1).shuffle(rows)
    got = {r.game_no: r for r in P.sitting_scores(spark.createDataFrame(rows, SIDES)).collect()}
    assert got.keys() == want.keys() and max(want) > 100
    for n, scores in want.items():
        assert got[n].games == len(scores)
        assert got[n].average_score == pytest.approx(sum(p for p, _ in scores) / len(scores))
        assert got[n].expected_score == pytest.approx(sum(e for _, e in scores) / len(scores))


def test_rating_changes_reach_over_months_without_a_rating(spark):
    day = datetime(2017, 1, 1)
    ratings = [("2017-01", 1500.0), ("2017-01", 1510.0), ("2017-01", None), ("2017-03", None), ("2017-04", 1400.0), ("2017-04", 1490.0)]
    rows = [("ann", "x", r, None, 1.0, "Blitz", m, day + timedelta(days=i), i, 1) for i, (m, r) in enumerate(ratings)]
    rows += [("ann", "x", 900.0, None, None, None, "2017-05", day, 99, 1)]
    got = {(r.tempo, r.month): (r.games, r.wins, r.last_rating, r.peak_rating, r.change) for r in P.rating_history(spark.createDataFrame(rows, SIDES)).collect()}
    assert got == {
        ("Blitz", "2017-01"): (3, 3, 1510.0, 1510.0, None),
        ("Blitz", "2017-03"): (1, 1, None, None, None),
        ("Blitz", "2017-04"): (2, 2, 1490.0, 1490.0, -20.0),
        (None, "2017-05"): (1, 0, 900.0, 900.0, None),
    }


def test_only_games_of_two_players_with_known_ratings_count(spark):
    columns = "white string, black string, white_elo double, black_elo double, white_known boolean, black_known boolean, result_tag string, tempo string, game_month string, started_at timestamp, page_id long, seq int"
    at = datetime(2017, 1, 1)
    row = lambda white, black, result, start=at: (white, black, 1500.0, 0.0, True, False, result, "Blitz", "2017-01", start, 1, 1)
    records = [row("a", "b", "1-0"), row("a", "b", "*"), row("a", "a", "1-0"), row(None, "b", "1-0"), row("a", "b", "1-0", None)]
    got = [(r.player, r.opponent, r.rating, r.opponent_rating, r.points) for r in P.player_games(spark.createDataFrame(records, columns)).collect()]
    assert sorted(got, key=str) == sorted([("a", "b", 1500.0, None, 1.0), ("b", "a", None, 1500.0, 0.0), ("a", "b", 1500.0, None, None), ("b", "a", None, 1500.0, None)], key=str)


def test_pools_are_chains_of_any_length_within_a_tempo(spark, scratch_dir):
    chain = [("Blitz", f"n{i:02}", f"n{i + 1:02}") for i in range(40)]
    rows = chain + [("Blitz", "hub", f"h{i}") for i in range(50)] + [("Bullet", "n05", "hub"), (None, "n00", "n01"), ("Blitz", "alone", "alone"), ("Blitz", None, "x"), chain[3]]
    got = {(r.tempo, r.player): (r.pool, r.pool_players) for r in P.player_pools(spark.createDataFrame(rows, "tempo string, white string, black string"), scratch_dir).collect()}
    want = {("Blitz", f"n{i:02}"): ("n00", 41) for i in range(41)} | {("Blitz", n): ("h0", 51) for n in ["hub", *[f"h{i}" for i in range(50)]]}
    want |= {("Bullet", "n05"): ("hub", 2), ("Bullet", "hub"): ("hub", 2), (None, "n00"): ("n00", 2), (None, "n01"): ("n00", 2)}
    assert got == want


def test_one_record_per_game(spark):
    rows = [("g", 2, 1), ("g", 1, 7), ("g", 1, 3), ("h", 5, 5), (None, 1, 1), (None, 1, 2)]
    kept = G.one_per_game(spark.createDataFrame(rows, "game_id string, page_id long, seq int"))
    assert {tuple(r) for r in kept.collect()} == {("g", 1, 3), ("h", 5, 5), (None, 1, 1), (None, 1, 2)}


def test_years_in_review_and_current_streaks(spark):
    """Made-up games over two years, most of them by one player, against a plain version."""
    rng, rows = random.Random(8), []
    for i in range(3000):
        at = datetime(2017, 12, 1) + timedelta(minutes=rng.randrange(60 * 24 * 60))
        white, black = rng.choice(["bot", "bot", "a", "b", None]), rng.choice(["c", "a", "bot"])
        result = rng.choice(["1-0"] * 6 + ["0-1", "1/2-1/2", "*"])
        rows.append((white, black, float(1400 + i % 90), 1500.0, i % 3 > 0, True, result, "Blitz", at.strftime("%Y-%m"), at, i // 5, i % 5, rng.choice(["x", "y", None])))
    columns = "white string, black string, white_elo double, black_elo double, white_known boolean, black_known boolean, result_tag string, tempo string, game_month string, started_at timestamp, page_id long, seq int, opening string"
    records = spark.createDataFrame(rows, columns)

    years, streaks = defaultdict(list), defaultdict(lambda: [0, 0, None])
    for white, black, elo, other, known, _, result, _, month, at, _, _, opening in sorted(rows, key=lambda r: r[9:12]):
        if white is None or white == black:
            continue
        points = {"1-0": 1, "0-1": 0, "1/2-1/2": 0.5}.get(result)
        for player, opponent, own, rating in ((white, black, points, other), (black, white, None if points is None else 1 - points, elo if known else None)):
            years[player, int(month[:4])].append((own, opponent, rating, opening))
            if own is not None:
                games, run, _ = streaks[player]
                streaks[player] = [games + 1, run + 1 if own == 1 else 0, at]

    def favourite(names):
        return min(((-names.count(n), n) for n in set(names) if n), default=(None, None))

    def review(games):
        run = most = 0
        for own, *_ in games:
            run = run if own is None else run + 1 if own == 1 else 0
            most = max(most, run)
        points = [g[0] for g in games]
        count, opponent = favourite([g[1] for g in games])
        best = max((g[2] for g in games if g[0] == 1 and g[2] is not None), default=None)
        return (len(games), points.count(1), points.count(0.5), points.count(0), favourite([g[3] for g in games])[1], opponent, -count, most, best)

    got = {(r[0], r[1]): tuple(r[2:]) for r in P.year_review(P.player_games(records, "opening")).collect()}
    assert got == {k: review(v) for k, v in years.items()}
    current = {r[0]: list(r[1:]) for r in P.winning_streaks(records, P.PLAY_ORDER).collect()}
    assert current == dict(streaks)
