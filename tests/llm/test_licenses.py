"""Tests for license detection."""

import random

import pytest

from flowloom.llm import queries
from flowloom.llm.license_templates import TEMPLATES, LicenseTemplate
from flowloom.llm.licenses import BAND_ROWS, compute_num_bands, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_words,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_column, sample_dir


def detect_license_names(spark, texts, *scan_args):
    matches_per_doc = collect_column(
        scan_licenses(make_corpus(spark, texts), *scan_args), "matches", by="doc_id"
    )
    return [[match.license for match in matches] for matches in matches_per_doc]


def test_band_count_is_minimal_for_miss_probability():
    n_bands = compute_num_bands(0.3, 1e-6)
    assert (
        (1 - 0.3**BAND_ROWS) ** n_bands <= 1e-6 < (1 - 0.3**BAND_ROWS) ** (n_bands - 1)
    )


def test_detects_each_embedded_template_without_matching_similar_licenses(spark):
    rng = random.Random(0)
    texts = [
        " ".join(
            [
                *make_random_words(rng, rng.randint(0, 90)),
                text.upper(),
                *make_random_words(rng, 40),
            ]
        )
        for _, _, text in TEMPLATES
    ]
    assert detect_license_names(spark, texts) == [
        [template.license] for template in TEMPLATES
    ]


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(1)
    template_words = [
        [f"t{size}w{i}" for i in range(size)] for size in (9, 20, 41, 200)
    ]
    templates = [
        LicenseTemplate(str(len(words)), "permissive", " ".join(words))
        for words in template_words
    ]
    texts, expected = [], []
    for words in template_words * 50:
        edited = [word if rng.random() > 0.07 else "other" for word in words]
        n_shared_bigrams = len(
            set(zip(words, words[1:])) & set(zip(edited, edited[1:]))
        )
        texts.append(
            " ".join(
                make_random_words(rng, rng.randint(0, 300))
                + edited
                + make_random_words(rng, rng.randint(0, 300))
            )
        )
        expected.append(
            [str(len(words))] * (n_shared_bigrams / (len(words) - 1) >= 0.85)
        )
    assert 50 < sum(map(len, expected)) < 150
    assert detect_license_names(spark, texts, templates) == expected


def test_handles_edge_case_inputs(spark):
    texts = [*EDGE_CASE_TEXTS, "all rights", "reserved"]
    assert not any(
        row.matches
        for row in scan_licenses(
            make_corpus(spark, texts).orderBy("doc_id").coalesce(1)
        ).collect()
    )
    long_text = "word " * 500_000 + "All rights reserved. But: the MIT-License!"
    docs = with_conflicting_columns(
        make_corpus(spark, [long_text, long_text], ids=[None, None]), "matches"
    )
    expected = [
        (500_000, 3, "LicenseRef-All-Rights-Reserved", "restricted", 1),
        (500_004, 3, "MIT", "permissive", 1),
    ]
    assert scan_licenses(docs).collect() == [(None, expected)] * 2
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(docs, [LicenseTemplate("MIT", "permissive", "MIT")])


def test_job_matches_substring_search(spark):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "the mit license",
    }
    texts = {
        doc["doc_id"]: " ".join(doc["text"].lower().split())
        for doc in load_sample_rows("documents")
    }
    expected = {
        doc_id: [name for name, notice in notices.items() if notice in text]
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.license_notices(spark, sample_dir("sf0.01"))
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
