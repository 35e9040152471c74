"""The command line runs the statistics, consolidation, outcome and report commands."""

from __future__ import annotations

import glob
import os

from gambit.__main__ import main
from tests import fixtures as X


def part(folder):
    [path] = glob.glob(os.path.join(folder, "part-*"))
    return open(path, encoding="utf-8").read().splitlines()


def test_commands_end_to_end(spark, scratch_dir, capsys):
    pgn = os.path.join(scratch_dir, "archive.pgn")
    with open(pgn, "w", encoding="utf-8") as f:
        f.write(X.page_text() * 30)  # made-up games, repeated
    main(["stats", pgn, "--out", os.path.join(scratch_dir, "run")])
    lines = part(os.path.join(scratch_dir, "run", "stats_file"))
    assert lines[0].startswith("opening|eco|tempo|") and len(lines) == 10
    main(["outcomes", pgn])
    assert "Processed games: 420" in capsys.readouterr().out
    stats_file = os.path.join(scratch_dir, "run", "stats_file")
    main(["consolidate", stats_file, stats_file, "--out", os.path.join(scratch_dir, "merged")])
    merged = part(os.path.join(scratch_dir, "merged", "stats_file"))
    sicilian = [ln for ln in merged if ln.startswith("Sicilian Defense|")]
    assert sicilian and sicilian[0].split("|")[7] == "180.0"  # 3 games x 30 copies x 2 files
    main(["report", os.path.join(scratch_dir, "merged", "stats_file"), "--out", os.path.join(scratch_dir, "rep")])
    assert part(os.path.join(scratch_dir, "rep", "openings"))[0].endswith("games")
    assert part(os.path.join(scratch_dir, "rep", "tempos"))[0] == "ultraBullet performance"
