"""gambit: opening statistics, reports and rating models over PGN chess archives, on Apache Spark."""
