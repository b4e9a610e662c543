"""The corpus pipeline on a small table folder."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_rows import no_documents, odd_documents


def test_stages_keep_columns_and_drop_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r[0] for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id").collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert good & {r["doc_id"] for r in stages["language"](spark, docs, folder).collect()} == good
    kept = stages["quality"](spark, docs, folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.selectExpr("max(offset + length)").first()[0] <= 4096
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} <= {r["doc_id"] for r in kept.collect()}


def stored(spark, scratch, docs, labels):
    """A table folder with these made-up rows."""
    docs.withColumn("n_chars", F.char_length("text").cast("long")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_odd_rows_pass_every_stage(spark, scratch):
    """Nulls, blank texts, repeated rows and ids, a very long text and columns named like those of the stages."""
    labels = [(i, 1, 0) for i in (1, 1, 9, 10, 11, 14)] + [(None, 1, 0), (2, None, None), (99, 0, 1)]
    packed = corpus_pipeline.run(spark, stored(spark, scratch, odd_documents(spark), labels)).collect()
    # 2 and 3 are copies of 1; 4 to 8, 12 and 13 have too few words.
    assert {r["doc_id"] for r in packed} == {None, 1, 9, 10, 11, 14}
    # Rows with equal ids are one document, so both rows of 11 stay.
    assert sorted(r["doc_id"] or 0 for r in packed if r["start"] == 0) == [0, 1, 9, 10, 11, 11, 14]
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    ends = {(sequence, offset + length) for sequence, offset, length in places}
    assert all(offset == 0 or (sequence, offset) in ends for sequence, offset, _ in places)
    assert len({place[:2] for place in places}) == len(places)


def test_no_documents_and_no_labels(spark, scratch):
    assert corpus_pipeline.run(spark, stored(spark, scratch, no_documents(spark), [])).collect() == []
