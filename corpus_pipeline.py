"""Prepare a training corpus from raw documents, stage by stage.

Each stage is a function ``(spark, docs, folder) -> DataFrame``. Its result is
written as a table and read again as the next stage's documents. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm import bpe, decontamination, language_id, near_duplicates, quality
from gambit.llm.queries import word_vocabulary
from gambit.plans.workspace import run_dir, table, written

#: A document of which less than this share of trigrams fits any language is dropped.
LEAST_LANGUAGE_SCORE = 0.3
#: Bits for each rejected key, so that one other document in 32 is compared, and bits at least.
BITS_PER_KEY, LEAST_BITS = 32, 2**20


def _only(docs: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """The documents whose ``key`` is not among the ``rejected`` ones.

    Each rejected key marks one of many bits, and a document whose bit is unmarked
    stays without a further look. Only the texts of the others may be moved to
    compare whole keys, however many are rejected.
    """
    spark = docs.sparkSession
    rejected = written(rejected.distinct().toDF("rejected"), run_dir(spark, "corpus-rejected"))
    bits = max(LEAST_BITS, BITS_PER_KEY * rejected.count())
    place = lambda of: F.pmod(F.xxhash64(of), F.lit(bits))
    own, bit = place(key), F.bitmap_bit_position(place(key))
    places = rejected.select(place("rejected").alias("place")).withColumn("bucket", F.bitmap_bucket_number("place")).repartition("bucket")
    marks = F.broadcast(places.groupBy("bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(own) == F.col("bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    compared = docs.join(marks, marked, "left_semi").join(rejected, key == F.col("rejected"), "left_anti")
    return docs.join(marks, marked, "left_anti").union(compared)


def _content(*columns: str) -> Column:
    """A key for all rows that agree in ``columns``, for verdicts that depend on nothing else."""
    return F.struct(F.xxhash64(*columns), F.hash(F.lit("key"), *columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers of their group."""
    key = _content("text", "lang", "source")
    judged = quality.judge_quality(docs.select(key.alias("doc_id"), "text", "lang", "source"))
    return _only(docs, key, judged.where("not kept").select("doc_id"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language; the labels of the rest are the training data."""
    model = language_id.learn_languages(docs)
    found = docs.withColumn("language_found", language_id.language_column(docs, model)("text"))
    fits = (F.col("language_found.lang") != language_id.UNDETERMINED) & (F.col("language_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(fits).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    A ``doc_id`` may be missing, repeated or shared, so rows are stored with a key
    of their own.
    """
    rows = written(docs.withColumn("row_id", F.monotonically_increasing_id()), run_dir(spark, "corpus-rows"))
    judged = near_duplicates.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    return _only(rows, F.col("row_id"), judged.where("not kept").select("doc_id")).drop("row_id")


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited copies included."""
    key = F.xxhash64("text")
    leaks = decontamination.find_leaks(docs.select(key.alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    return _only(docs, key, leaks.select("doc_id"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), bpe.read_definition(spark, word_vocabulary()))


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("decontamination", no_benchmark_items),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), run_dir(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
