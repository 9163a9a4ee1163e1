"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, pseudonymises PII and packs the result. Each stage
reads the stored output of the previous one, so losing an executor only recomputes part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowloom.llm.exact_dedup import drop_exact_duplicates
from flowloom.llm.near_dedup import drop_near_duplicates
from flowloom.llm.pii import pseudonymize
from flowloom.llm.queries import fit_toxicity, build_packing_manifest, get_pseudonym_key
from flowloom.runtime.session import get_session
from flowloom.runtime.staging import stage
from flowloom.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the ``labels`` table. Empty texts carry no toxicity signal."""
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and recompute ``n_chars``, which is null for null text. No rows are dropped."""
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text yields a single one-token chunk."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = load_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, pseudonymise and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.tables).write.parquet(options.output)
