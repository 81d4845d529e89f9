"""The corpus operators as jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.llm import (
    byte_encoding,
    divergence,
    exact_duplicates,
    near_duplicates,
    packing,
    page_templates,
    token_counts,
    token_files,
    top_k,
    toxicity,
    url_filter,
    whitening,
)
from examlens.llm.workers import tokenizer_file

LISTED_URLS = """
SELECT * FROM VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                     ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS listed(host, path, verdict)
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return page_templates.extract_main_text(_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are longer than 512 tokens, and how long every document is."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by a short list of hosts and paths."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), spark.sql(LISTED_URLS))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model fitted on the labels that are not held out."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and report each document as read back from them."""
    return token_files.token_file_round_trip(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings most like each embedding whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", top_k.quantised("embedding").alias("weights"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0)


def document_byte_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_encoding.encode_texts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"),
                                      with_ids=False)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of each document's exact copies stays: the one with the largest doc_id."""
    return exact_duplicates.find_copies(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, in steps of 1/64.

    Entries beyond 2**45 steps count as that many; embeddings hold none.
    """
    steps = F.transform(top_k.quantised("embedding"), lambda x: F.greatest(F.lit(-(1 << 45)), F.least(F.lit(1 << 45), x)) + 1_000_000)
    found = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", steps.alias("values")), 32)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of a language differ most in their words, and by which words."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))
