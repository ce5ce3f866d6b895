"""The subpackage's operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bootlace.llm.alignment import align_tokens, count_links
from bootlace.llm.benchmarks import find_leaks
from bootlace.llm.counts import count_pieces, read_vocabulary
from bootlace.llm.id_files import read_documents, write_ids
from bootlace.llm.language import fit_languages, identify
from bootlace.llm.packing import pack
from bootlace.llm.pages import extract_pages
from bootlace.llm.passages import shared_passages
from bootlace.llm.scoring import score_texts
from bootlace.llm.search import top_products
from bootlace.llm.similar import similar_groups
from bootlace.session import new_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of at most 2,048 tokens."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every 50th embedding with all others."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of 50 words or more with another one."""
    return shared_passages(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return similar_groups(table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on four of five labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.expr("pmod(crc32(cast(doc_id AS string)), 5) = 0").alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files, and return what each document is in them."""
    path = new_path(spark, "token-ids")
    write_ids(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_documents(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or nearly so."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six of seven of them."""
    return score_texts(table(spark, data_dir, "documents"), "pmod(crc32(cast(doc_id AS string)), 7) = 2")


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram-tokenizer pieces of every document."""
    vocabulary = read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return count_pieces(table(spark, data_dir, "documents"), vocabulary)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    aligned = align_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.coalesce(F.sha2("groups", 256), F.lit(""))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
