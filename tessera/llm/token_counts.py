"""Token counts with a digest cache.

Counts are kept by the digests of the content and of the tokenizer file.  A
run joins the documents' digests to the stored counts, encodes each distinct
missing text once, and appends the new counts to the cache.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


from tessera.operators.joins import join_hot_keys
from tessera.workspace import job_dir, path_exists

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"
#: Texts are handed to the tokenizer in groups of about so many characters, which bounds its memory.
GROUP_CHARS = 1 << 20


def content_digest(text: Column) -> Column:
    """Digest of the normalised content: a null text is the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def tokenizer_digest(spark: SparkSession, model_path: str) -> str:
    """Digest of the tokenizer file, so that a new version never meets old counts."""
    return spark.read.format("binaryFile").load(_as_uri(model_path)).select(F.sha2("content", 256)).head()[0]


def _as_uri(path: str) -> str:
    return path if "://" in path else f"file://{os.path.abspath(path)}"


@lru_cache(maxsize=2)
def load_tokenizer(model_path: str):
    """A function from texts to token counts, without begin, end or added special tokens."""
    if model_path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def token_count(text: Column, model_path: str) -> Column:
    """Number of tokens of each whole text; the tokenizer file must be readable on every executor."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode, counts, group, size = load_tokenizer(model_path), [], [], 0
        for text in texts:
            group.append(text.as_py() or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                counts += encode(group)
                group, size = [], 0
        return pa.array(counts + (encode(group) if group else []), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, cache_dir: str, text_col: str = "text") -> DataFrame:
    """The stored counts of all texts in ``docs``: one row per distinct content digest.

    ``cache_dir`` is a Parquet table that grows by the texts not seen before; it
    may not exist yet.  Concurrent runs may both append a text's count; the
    copies are equal and are returned once.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(spark, model_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    missing = docs.select(content_digest(F.col(text_col)).alias("content"), text.alias("text"))
    if path_exists(spark, cache_dir):
        missing = missing.join(_stored(spark, cache_dir, version), "content", "left_anti")
    missing.dropDuplicates(["content"]).select(
        "content", F.lit(version).alias("tokenizer"), token_count(F.col("text"), model_path).alias("n_tokens")
    ).write.mode("append").parquet(cache_dir)
    return _stored(spark, cache_dir, version).dropDuplicates(["content"])


def _stored(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version).select("content", "n_tokens")


def document_token_counts(docs: DataFrame, model_path: str, cache_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    Every input row gives one row; a null text counts as empty.  Columns other
    than ``doc_id`` and ``text`` are ignored.  Without ``cache_dir`` the counts go
    to a fresh table in the shared checkpoint folder.
    """
    counts = count_tokens(docs, model_path, cache_dir or job_dir(docs.sparkSession, "token_counts"))
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), content_digest(F.col("text")).alias("content"))
    return join_hot_keys(sized, counts, ["content"]).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
