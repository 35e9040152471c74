"""Command line: ``python -m gambit <command> ...`` (run with spark-submit on a cluster).

Commands
  stats PGN... --out DIR          opening statistics of raw PGN files: DIR/stats (Parquet),
                                  DIR/stats_file (pipe-delimited), DIR/quarantine
  consolidate FILES... --out DIR  merge statistics files of earlier runs the same way
  outcomes PGN...                 print games, white wins, black wins and draws
  report FILES... --out DIR       ranked reports from statistics files: DIR/openings, DIR/tempos
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gambit.operators import reports as R
from gambit.operators import stats as S
from gambit.plans import archive_jobs, stat_file_jobs
from gambit.sinks import files
from gambit.sources import stat_files as SF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gambit", description="Chess archive analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("stats", help="opening statistics of raw PGN files")
    p.add_argument("paths", nargs="+")
    p.add_argument("--out", required=True)
    p.add_argument("--fail-on-malformed", action="store_true", help="stop if any record is malformed")
    p = sub.add_parser("consolidate", help="merge statistics files of earlier runs")
    p.add_argument("paths", nargs="+")
    p.add_argument("--out", required=True)
    p = sub.add_parser("outcomes", help="count white wins, black wins and draws of raw PGN files")
    p.add_argument("paths", nargs="+")
    p = sub.add_parser("report", help="ranked reports from statistics files")
    p.add_argument("paths", nargs="+")
    p.add_argument("--out", required=True)
    p.add_argument("--more-than", type=int, default=100)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"gambit {args.command}").getOrCreate()
    if args.command == "stats":
        policy = "fail" if args.fail_on_malformed else "quarantine"
        archive_jobs.pgn_file_stats(spark, args.paths, args.out, on_malformed=policy)
    elif args.command == "consolidate":
        stat_file_jobs.consolidate_stat_folder(spark, args.paths, args.out)
    elif args.command == "outcomes":
        row = archive_jobs.pgn_file_outcomes(spark, args.paths).first()
        print(f"Processed games: {row['games']}")
        print(f"White wins: {row['white_wins']}")
        print(f"Black wins: {row['black_wins']}")
        print(f"Draws: {row['draws']}")
    elif args.command == "report":
        merged = S.consolidate(SF.parse_lines(SF.read_stat_files(spark, args.paths), quoted=True))
        files.write_opening_report(R.opening_report(merged, args.more_than), f"{args.out}/openings")
        files.write_tempo_report(R.tempo_report(merged, args.more_than), f"{args.out}/tempos")


if __name__ == "__main__":
    main()
