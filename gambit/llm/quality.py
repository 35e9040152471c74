"""Quality rules: drop documents whose statistics are outliers of their group.

Each language and source gets a robust centre and covariance of the documents'
transformed statistics, from the half of its documents that lie closest to the
centre (minimum covariance determinant, by concentration steps). Documents far
from the centre in Mahalanobis distance are rejected. All of it is sums per
group, so a source holding most rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.plans.workspace import run_dir, written

#: Logarithms or roots, so that ordinary documents spread about evenly around the centre.
FEATURES = {
    "f_symbols": "sqrt(n_symbols / greatest(word_chars, 1))",
    "f_word_length": "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
    "f_capitals": "sqrt(n_capitals / greatest(word_chars, 1))",
    "f_repeats": "sqrt(n_repeat_words / greatest(n_words, 1))",
}
#: Least standard deviation of each feature; most documents have no symbols or repeats at all.
FLOORS = {"f_symbols": 0.03, "f_word_length": 0.08, "f_capitals": 0.04, "f_repeats": 0.1}
#: Squared distance beyond which a document is rejected.
LIMIT = 36.0
#: Groups with fewer documents use the estimate of their language, or of all documents.
LEAST_GROUP = 100
#: Languages with fewer documents are held against the centre of all documents, not their own.
LEAST_CENTRE = 20
#: The steps converge quickly; they stop once no group's determinant falls by 1%.
MOST_STEPS = 8
#: Of the normal distribution in four dimensions: variance of the inner half against that of all.
HALF_VARIANCE = 0.37


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over the whole text; a null text counts as empty.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words
    that lie in an eight-word window found at least twice in the text.
    """
    text = F.coalesce(text, F.lit(""))
    space, symbols = " \t\n\x0b\f\r", "#*$%&|<>"
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "words": words,
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, space, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, symbols, ""))).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }


def repeat_words(words: str, window: int = 8) -> Column:
    """Words covered by windows that occur at least twice in the array column ``words``."""
    hashes = f"transform(sequence(0, size({words}) - {window}), i -> xxhash64(slice({words}, i + 1, {window})))"
    # Sorted with their positions, equal windows are neighbours.
    covered = f"""
        aggregate(
          array_sort(transform(
            filter(
              transform(s, (x, i) -> named_struct('at', x.at, 'twice',
                (i > 0 and s[greatest(i - 1, 0)].h = x.h) or (i + 1 < size(s) and s[least(i + 1, size(s) - 1)].h = x.h))),
              x -> x.twice),
            x -> x.at)),
          named_struct('n', 0L, 'last', -{window}),
          (a, p) -> named_struct('n', a.n + least({window}, p - a.last), 'last', p),
          a -> a.n)"""
    return F.expr(f"""
        case when size({words}) <= {window} then 0L
        else element_at(transform(array({hashes}), h ->
          case when size(array_distinct(h)) = size(h) then 0L
          else element_at(transform(array(array_sort(transform(h, (x, i) -> named_struct('h', x, 'at', i)))), s -> {covered}), 1)
          end), 1)
        end""")


def _estimates(rows: DataFrame, by: list[str]) -> DataFrame:
    """Count, means and Cholesky factor of the covariance of the features per group."""
    names = list(FEATURES)
    sums = [F.count("*").alias("n_rows")] + [F.avg(a).alias(f"m_{a}") for a in names]
    sums += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]]
    out = rows.groupBy(*by).agg(*sums)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            value = F.col(f"c_{a}_{b}") / HALF_VARIANCE + (F.lit(FLOORS[a] ** 2) if i == j else F.lit(0.0))
            for c in names[:j]:
                value -= F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            out = out.withColumn(f"l_{a}_{b}", F.sqrt(value) if i == j else value / F.col(f"l_{b}_{b}"))
    volume = sum((F.ln(F.col(f"l_{a}_{a}")) for a in names), F.lit(0.0))
    kept = [c for c in out.columns if c[:2] in ("m_", "l_")]
    return out.select(*by, "n_rows", volume.alias("volume"), F.struct(*kept).alias("model"))


def distance(model: str = "model") -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    parts: dict[str, Column] = {}
    for a in FEATURES:
        rest = F.col(a) - F.col(f"{model}.m_{a}")
        for b, z in parts.items():
            rest -= F.col(f"{model}.l_{a}_{b}") * z
        parts[a] = rest / F.col(f"{model}.l_{a}_{a}")
    return sum((z * z for z in parts.values()), F.lit(0.0))


def _concentrated(rows: DataFrame, by: list[str]) -> DataFrame:
    """The minimum-covariance-determinant estimate of each group."""
    spark = rows.sparkSession
    # There are few languages; sources may be many, so Spark chooses the join.
    small = (lambda models: models) if "source" in by else F.broadcast
    medians = rows.groupBy(*by).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in FEATURES])
    start = F.struct(
        *[F.col(f"m_{a}") for a in FEATURES],
        *[F.lit(FLOORS[a] if a == b else 0.0).alias(f"l_{a}_{b}") for i, a in enumerate(FEATURES) for b in list(FEATURES)[: i + 1]],
    )
    models, before = medians.select(*by, start.alias("model")), None
    for _ in range(MOST_STEPS):
        near = rows.join(small(models.select(*by, "model")), by).withColumn("d", distance())
        half = near.groupBy(*by).agg(F.percentile_approx("d", 0.5, 1000).alias("half"))
        models = written(_estimates(near.join(small(half), by).where("d <= half"), by), run_dir(spark, "quality-model"))
        volume = models.agg(F.sum("volume")).first()[0]
        if volume is None or before is not None and abs(before - volume) < 0.01:
            break
        before = volume
    return models


def _of_all_documents(good: DataFrame) -> DataFrame:
    """``(lang, model)`` for every language: the spread of all documents around the language's centre.

    A centre is known from few documents, a covariance is not. So the covariance is
    that of all documents, each taken relative to the centre of its language.
    """
    spark = good.sparkSession
    middle = F.struct(*[F.percentile_approx(a, 0.5, 1000).alias(a) for a in FEATURES])
    centres = good.groupBy("lang").agg(F.count("*").alias("n"), middle.alias("own")).join(F.broadcast(good.agg(middle.alias("common"))))  # one row
    centres = centres.select("lang", F.when(F.col("n") >= LEAST_CENTRE, F.col("own")).otherwise(F.col("common")).alias("centre"))
    centres = written(centres, run_dir(spark, "quality-centres"))
    moved = good.join(F.broadcast(centres), "lang").select(F.lit("").alias("every"), *[(F.col(a) - F.col(f"centre.{a}")).alias(a) for a in FEATURES])
    model = _concentrated(moved, ["every"])
    means = [(F.col(f"model.m_{a}") + F.col(f"centre.{a}")).alias(f"m_{a}") for a in FEATURES]
    factor = [F.col(f"model.l_{a}_{b}") for i, a in enumerate(FEATURES) for b in list(FEATURES)[: i + 1]]
    return centres.join(F.broadcast(model)).select("lang", F.struct(*means, *factor).alias("model"))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``distance`` and ``kept`` for every document row.

    Reads ``doc_id``, ``text``, ``lang`` and ``source`` only. Fewer than 20 words, or
    more than 30% of them in repeated windows, fail at once and take no part in the
    estimates. Null languages and sources form groups of their own. Repeated rows are
    judged one by one, an empty table gives an empty result.
    """
    spark = documents.sparkSession
    stats = text_statistics(F.col("text"))
    plain = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), *[c.alias(n) for n, c in stats.items()]
    )
    counted = plain.withColumn("n_repeat_words", repeat_words("words")).drop("words")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumns({n: F.expr(e) for n, e in FEATURES.items()})
    counted = written(counted, run_dir(spark, "quality-statistics"))
    good = counted.where("not base_failed")
    out = counted
    for name, by in {"group": ["lang", "source"], "language": ["lang"]}.items():
        sizes = good.groupBy(*by).count().where(F.col("count") >= LEAST_GROUP).drop("count")
        models = _concentrated(good.join(F.broadcast(sizes) if name == "language" else sizes, by, "left_semi"), by)
        models = models.select(*by, F.col("model").alias(f"by_{name}"))
        out = out.join(F.broadcast(models) if name == "language" else models, by, "left")
    out = out.join(F.broadcast(_of_all_documents(good).withColumnRenamed("model", "by_all")), "lang", "left")
    # Only a language without any document in the estimates has no distance; all its documents have failed.
    far = F.coalesce(*[F.when(F.col(f"by_{n}").isNotNull(), distance(f"by_{n}")) for n in ("group", "language", "all")], F.lit(0.0))
    return out.withColumn("distance", far).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= LIMIT)).alias("kept"), "distance",
    )
