"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import random

import corpus_pipeline
from flowloom.runtime.staging import local_table, stage
from tests.llm.support import make_random_words, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_is_applied_and_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(make_random_words(rng, 80) + ["idiot"] * (doc_id < 10))
        for doc_id in range(60)
    ]
    # The IP address is synthetic test data.
    texts += [
        texts[10].replace("a", "A"),
        f"{texts[11]} more",
        "at 192.0.2.1",
        None,
        "",
        "long " * 450_000,
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs = local_table(
        spark, [*rows, rows[12], (None, "no id", "en", "web", 5)], DOCUMENT_SCHEMA
    )
    docs = with_conflicting_columns(docs, "score", "kept", "length")
    labels = [(doc_id, None, int(doc_id < 10)) for doc_id in range(60)]
    local_table(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    input_columns, results = docs.columns, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stage(apply_stage(spark, docs, str(tmp_path)), name)
        results[name] = docs.collect()

    ids = {name: {row.doc_id for row in rows} for name, rows in results.items()}
    assert ids["toxicity"] == {*range(10, 66), None}
    assert (
        ids["exact_dedup"] == ids["toxicity"] - {10, 63}
        and len(results["exact_dedup"]) == 55
    )
    assert (
        ids["near_dedup"] == ids["exact_dedup"] - {61} == ids["pii"] == ids["packing"]
    )
    (redacted_text,) = {row.text for row in results["pii"]} - {
        row.text for row in results["near_dedup"]
    }
    assert redacted_text.startswith("at ") and all(
        row.n_chars == len(row.text) for row in results["pii"]
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    local_table(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    local_table(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert pieces.count() == 0
