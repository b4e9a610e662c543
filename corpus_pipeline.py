"""From raw documents to packed token sequences, in five stages.

Each stage takes the documents that the one before it kept, with all their
columns, and the folder of the tables; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.jobs import END_ID, tokenizer_file
from propgraph.llm.language_id import UNDETERMINED, fit_language_model, language_column
from propgraph.llm.packing import pack_documents
from propgraph.llm.passages import without_repeats
from propgraph.llm.quality import fit_quality_model, quality_columns
from propgraph.llm.shingle_join import without_near_copies
from propgraph.llm.text_arrays import limit_batches
from propgraph.session import scratch_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go.

    The languages are learned from the documents that carry a label. Where none
    does, no language can be told and every document goes.
    """
    limit_batches(spark)
    model = fit_language_model(docs)
    return docs.where(language_column(F.col("text"), model)["lang_pred"] != UNDETERMINED)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, fitted on the labelled documents."""
    limit_batches(spark)
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_columns(F.col("text"), model)["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of its five-word shingles."""
    limit_batches(spark)
    return without_near_copies(docs, shingle=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones have."""
    limit_batches(spark)
    return without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4,096."""
    limit_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one keeps is stored in the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = scratch_folder(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
