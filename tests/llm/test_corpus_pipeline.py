"""The corpus stages judge every row by itself, whatever its id."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_preparation import made_up_text


def test_rows_without_or_with_shared_ids_are_judged_one_by_one(spark, scratch_dir):
    rng = random.Random(8)
    a, b, c, item = (made_up_text(rng, 40) for _ in range(4))  # made-up texts
    rows = [(None, a), (None, a), (1, b), (1, b), (2, c), (2, item), (None, f"{item} more")]
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.no_benchmark_items(spark, docs, scratch_dir)
    assert sorted(r.text for r in clean.collect()) == sorted([a, a, b, b, c])
    once = corpus_pipeline.one_of_each_group(spark, clean, scratch_dir)
    assert sorted(r.text for r in once.collect()) == sorted([a, b, c]) and once.columns == docs.columns


def test_texts_that_stay_are_not_moved_however_many_are_rejected(spark, scratch_dir):
    made_up = F.concat_ws(" ", *[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(20)])
    rows = spark.range(20_000).coalesce(1).select(F.col("id").alias("doc_id"), made_up.alias("text"))
    rows.write.parquet(f"{scratch_dir}/docs")  # one row group, which one task reads
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # too little for the rejected keys
    try:
        kept = corpus_pipeline._only(docs, F.xxhash64("text"), docs.where("doc_id % 10 = 0").select(F.xxhash64("text")))
        found = kept.select("doc_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r.doc_id for r in found) == [i for i in range(20_000) if i % 10]
    assert max(Counter(r.task for r in found).values()) > 0.9 * len(found)
