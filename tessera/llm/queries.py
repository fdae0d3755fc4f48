"""Jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import (
    decontamination, embeddings, html_extraction, licenses, line_dedup, mixing, near_duplicates, personal_data, sharding, token_alignment, token_counts, toxicity,
    whitening,
)
from tessera.sources.tables import read_table


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and quoted licence texts of all documents."""
    return licenses.license_report(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal size."""
    return sharding.shard_places(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents under the 32k piece vocabulary in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.document_token_counts(read_table(spark, data_dir, "documents"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones that are not held out."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of all documents."""
    return near_duplicates.similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order in which all documents are read so that the sources mix in proportion to the roots of their sizes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark, with the item."""
    return decontamination.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component and number of links of all embeddings."""
    return embeddings.similar_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "removed")


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary in ``$TOKENIZER_DIR`` align in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(read_table(spark, data_dir, "documents"), *paths)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest whitened components of all embeddings."""
    return whitening.whitened_components(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return html_extraction.extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
