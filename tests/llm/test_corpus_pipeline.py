"""The stages one after another, on the stored tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from corpus_texts import prose, tables
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark):
    folder = tables("odd")
    # Names that the stages might use themselves.
    names = ["_row", "_key", "_plan", "_copies", "_copy", "number", "document", "key", "row", "copies", "plan", "quality"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *[F.lit(n).alias(n) for n in names])
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, folder), "stage-test")
        if name != "token files":
            assert out.columns == docs.columns
            assert out.select(names).distinct().collect() == [tuple(names)]
        counts.append(out.count())
        docs = out
    assert counts[0] > counts[1] > counts[2] > counts[3] > 400
    assert counts[5] == counts[4] > 0 and docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_stages_take_empty_tables(spark):
    folder = tables("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage-test")
    assert corpus_pipeline.pack_tokens(spark, docs, folder).count() == 0


def test_rows_count_one_by_one_whatever_their_ids(spark):
    folder = tables("odd")
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 80").first().text
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80)), (None, prose(3, 80)), (4, prose(4, 80)), (4, prose(5, 80))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({(1, prose(1, 80)), *rows[3:]}, key=str)
    shared = spark.createDataFrame([(7, prose(6, 80)), (7, passage), (None, passage), (None, prose(7, 80))], docs.schema)
    clean = corpus_pipeline.drop_benchmark_passages(spark, shared, folder).collect()
    assert {tuple(r) for r in clean} == {(7, prose(6, 80)), (None, prose(7, 80))} and len(clean) == 2
