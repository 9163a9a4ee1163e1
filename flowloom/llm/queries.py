"""Predefined corpus jobs over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Jobs whose operators return full texts or token ids report sizes and digests instead. Vocabularies are loaded
from the directory in the ``TOKENIZER_DIR`` environment variable, unless one is passed explicitly.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    col,
    crc32,
    lit,
    rint,
    sha2,
    size,
    sort_array,
    transform,
)

from flowloom.errors import InputError
from flowloom.llm import bpe
from flowloom.llm.exact_dedup import mark_exact_duplicates
from flowloom.llm.licenses import scan_licenses
from flowloom.llm.near_dedup import mark_near_duplicates
from flowloom.llm.packing import tokenize_and_split, pack_pieces
from flowloom.llm.pii import build_pseudonym_report
from flowloom.llm.search import top_inner_products
from flowloom.llm.substring_dedup import remove_repeated_windows
from flowloom.llm.suffix_dedup import remove_repeated_bytes
from flowloom.llm.toxicity import THRESHOLD, ToxicityModel
from flowloom.sources.tables import load_table

KEY_SETTING = "spark.flowloom.pseudonyms.secret"
DEMO_KEY = "public key for trials"

log = logging.getLogger(__name__)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    return mark_exact_duplicates(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = _load_documents(spark, data_dir)
    scores = fit_toxicity(docs, data_dir).score(docs)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    return remove_repeated_bytes(
        _load_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and report removal statistics per document."""
    return remove_repeated_windows(_load_documents(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the kinds of PII that were replaced."""
    return build_pseudonym_report(
        _load_documents(spark, data_dir), get_pseudonym_key(spark)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document, their positions, and whether any of them restricts use."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        array_contains("matches.terms", "restricted").alias("restricted"),
        "matches",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return mark_near_duplicates(_load_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, with components quantized in steps of 1/64."""
    quantized = transform("embedding", lambda x: _round_down(64 * x.cast("double")))
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    neighbors = top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)
    return neighbors.withColumn("score", col("score").try_cast("long"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's sequence id and offset."""
    return build_packing_manifest(_load_documents(spark, data_dir), tokenizer_dir)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return bpe.encode(
        _load_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, excluding the held-out labels."""
    return ToxicityModel.fit(
        docs, load_table(docs.sparkSession, data_dir, "labels").where(~_is_held_out())
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` with end-of-document token id 1, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=1
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or log a warning and fall back to the public demo key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return key or DEMO_KEY


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _round_down(value: Column) -> Column:
    """Round down to a whole number. Unlike ``floor``, this preserves NaN and infinite values."""
    return rint(value) - (rint(value) > value).cast("double")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )
