"""Jobs ``(spark, folder) -> DataFrame`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm import bpe, decontamination, hard_negatives, host_reputation, language_id, licences, manifest, near_duplicates, nearest_neighbours, perspectives, quality, sharding, token_files
from gambit.plans.workspace import run_dir, table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def word_vocabulary() -> str:
    """Path of the vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document's token ids and of the text decoded from them."""
    definition = bpe.read_definition(spark, word_vocabulary())
    decoded = bpe.round_trip(table(spark, folder, "documents"), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, "doc_id", 24, "text_crc32", "size")
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return quality.judge_quality(table(spark, folder, "documents"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Chat samples of every conversation from the view of each participant."""
    return perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule or reputation verdict of every page; a page is bad if its document was labelled low quality or toxic.

    The number in a page's path is the id of the document that it shows.
    """
    pages = table(spark, folder, "pages")
    shown = pages.select("url", F.regexp_extract("url", r"/[a-z]{2}/([0-9]{1,18})", 1).try_cast("long").alias("doc_id"))
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return host_reputation.filter_urls(pages, shown.join(labels, "doc_id"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of shingle similarity 0.75 or more."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, score and place."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents in packed blocks and read them back."""
    definition = bpe.read_definition(spark, word_vocabulary())
    path = run_dir(spark, "token-blocks")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_files.write_token_blocks(table(spark, folder, "documents"), definition, 2, path, shards)
    return token_files.read_token_blocks(spark, path).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter by id is held out from learning."""
    documents = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language_id.learn_languages(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", language_id.language_column(documents, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licences.scan_licences(table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which half of them have lost their line ends."""
    documents = table(spark, folder, "documents")
    named = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    joined = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    digests = documents.select(
        "source", "doc_id", manifest.row_digest(*named, F.col("text")).alias("leaf"), manifest.row_digest(*named, joined).alias("presented")
    )
    path = run_dir(spark, "manifest")
    manifest.write_manifest(digests, path)
    checked = manifest.check_rows(spark, path, f"{path}/checked")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), "folded_root", "verified")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all embeddings."""
    rows = table(spark, folder, "embeddings")
    index = nearest_neighbours.build_index(rows, "vec_id", "embedding", 5, run_dir(spark, "vector-graphs"))
    return nearest_neighbours.nearest(index, rows.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels is shifted, so that wrong labels occur."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_negatives(rows, "id % 100 = 0", run_dir(spark, "hard-negatives"))
