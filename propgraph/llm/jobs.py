"""Corpus jobs over a folder of tables, each a function of ``(spark, base_dir)``.

``base_dir`` holds ``documents.parquet`` (``doc_id, text, lang, source, n_chars``),
``labels.parquet`` (``doc_id, quality, toxic``), ``benchmark.parquet`` (``item_id, text``),
``pages.parquet`` (``page_id, url, html``) and ``embeddings.parquet`` (``vec_id, embedding``). Every job reads whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propgraph.llm.byte_bpe import encode_and_decode
from propgraph.llm.fill_middle import fill_in_middle, restored_text
from propgraph.llm.hash_shards import assign_shards
from propgraph.llm.language_id import identify_languages
from propgraph.llm.licenses import find_licenses
from propgraph.llm.packing import pack_documents
from propgraph.llm.passages import repeated_passages
from propgraph.llm.quality import judge_quality
from propgraph.llm.resampling import resample
from propgraph.llm.shingle_join import shingle_classes
from propgraph.llm.text_arrays import limit_batches
from propgraph.llm.token_store import read_token_shards, write_token_shards
from propgraph.llm.topk import highest_products
from propgraph.llm.url_templates import SALTS, judge_urls
from propgraph.session import scratch_folder

#: The id that closes a document in token sequences.
END_ID = 2
#: How the byte-level tokenizer splits texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sites and paths that are always blocked, and those allowed within them or elsewhere.
BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
#: Bytes of text in a shard at most.
SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked by 90 % or more of their three-word shingles, as classes."""
    return shingle_classes(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    return identify_languages(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    return judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_token_shards(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token shards, read them back and report each document's place and checksum."""
    path = scratch_folder(spark, "token-shards")
    write_token_shards(_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers), END_ID)
    return read_token_shards(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and licences of every document."""
    return find_licenses(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, with at most ``SHARD_BYTES`` of text in each."""
    return assign_shards(_table(spark, base_dir, "documents"), SHARD_BYTES)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return highest_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens, with its checksum."""
    pieces = pack_documents(_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens").withColumnRenamed("id", "doc_id")


def byte_bpe_roundtrip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    coded = encode_and_decode(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers), SPLIT_PATTERN)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(_table(spark, base_dir, "documents")).withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def fill_in_middle_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents and the texts restored from them, as digests."""
    made = fill_in_middle(_table(spark, base_dir, "documents"))
    return made.select(
        F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twentieth of the documents whose n-grams are most like those of the benchmark texts."""
    drawn = resample(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the address of every page.

    A page whose article is the text of a labelled document counts as labelled itself:
    good if every such document is of quality 1 and not toxic. Texts are compared whole, by
    their letters and digits.
    """
    pages = _table(spark, base_dir, "pages")
    labels = _table(spark, base_dir, "labels").where("quality is not null")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    texts = _table(spark, base_dir, "documents").select("doc_id", _letters(F.col("text")).alias("letters"))
    known = texts.join(labels.select("doc_id", good.alias("good")), "doc_id").groupBy("letters").agg(F.min("good").alias("good"))
    known = known.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    article = F.regexp_extract("html", r"(?s)<article>(.*?)</article>", 1)
    article = F.regexp_replace(article, r"(?s)<h1>.*?</h1>|<[^>]*>|&#?\w+;", "")
    copy = F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")
    labelled = pages.select("page_id", "url", _letters(article).alias("letters"), copy.alias("copy")).join(known, ["letters", "copy"], "left")
    return judge_urls(labelled, F.col("good"), BLOCKED_URLS, ALLOWED_URLS).withColumnRenamed("id", "page_id")


def _letters(text: Column) -> Column:
    """A digest of the letters and digits of a text."""
    return F.md5(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))
