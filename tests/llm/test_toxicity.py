"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random

import pytest

from flowloom.llm import queries
from flowloom.llm.deobfuscation import deobfuscate_texts
from flowloom.llm.toxicity import THRESHOLD, ToxicityModel
from flowloom.runtime.staging import local_table
from tests.llm.support import make_corpus, load_sample_rows, with_conflicting_columns
from tests.support import collect_column, sample_dir

CLEAN_WORDS = "you are a good friend and we all like the letter that i sent from this little town last week".split()
INSULTS = ["idiot", "stupid", "loser", "scum"]
LABEL_SCHEMA = "doc_id long, toxic int"

OBFUSCATION_CASES = {
    "You 1d10t!": "you idiot",
    "you are a s t u p i d friend": "you are a stupid friend",
    "l.o.s.e.r.": "loser",
    "stuuuuupid $cum": "stupid scum",
    "1 0 5 e r": "loser",
    "id|()t": "idiot",
    "st*pid lo\u200bser": "stupid loser",
    "іdiоt ｓｃｕｍ": "idiot scum",
    "Good letter, all 2024 Été.": "good letter all été",
}


def fit_toxicity_model(spark, toxic, clean):
    labels = list(enumerate([1] * len(toxic) + [0] * len(clean)))
    return ToxicityModel.fit(
        make_corpus(spark, list(map(" ".join, toxic + clean))),
        local_table(spark, labels, LABEL_SCHEMA),
    )


def predict_toxicity(spark, model, texts):
    return [
        score >= THRESHOLD
        for score in collect_column(
            model.score(make_corpus(spark, texts)), "score", by="doc_id"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on unobfuscated texts (10% with two insults) plus many duplicates of one text with a rare word."""
    rng = random.Random(0)
    texts = [
        rng.choices(CLEAN_WORDS, k=30) + rng.choices(INSULTS, k=2 * (i % 10 == 0))
        for i in range(900)
    ]
    texts += [["harbour", "idiot", "scum", *CLEAN_WORDS]] * 450
    labels = [
        (doc_id, int(not set(INSULTS).isdisjoint(words)))
        for doc_id, words in enumerate(texts)
    ]
    labels += [(None, 1), (1, None), (0, 0)]
    return ToxicityModel.fit(
        make_corpus(spark, list(map(" ".join, texts))),
        local_table(spark, labels, LABEL_SCHEMA),
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    deobfuscated_df = deobfuscate_texts(
        make_corpus(spark, [*OBFUSCATION_CASES, None, "12 + 3"]), model.character_costs
    )
    assert collect_column(deobfuscated_df, "text", by="doc_id") == [
        *OBFUSCATION_CASES.values(),
        "",
        "",
    ]


def test_spaced_letters_are_not_joined_across_documents(spark, model):
    deobfuscated_df = deobfuscate_texts(
        make_corpus(spark, ["s c", "u m"]).orderBy("doc_id").coalesce(1),
        model.character_costs,
    )
    assert collect_column(deobfuscated_df, "text", by="doc_id") == ["s c", "u m"]


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    scores = collect_column(
        model.score(make_corpus(spark, [*OBFUSCATION_CASES, "the little harbour"])),
        "score",
        by="doc_id",
    )
    assert [score >= THRESHOLD for score in scores] == [True] * 8 + [False] * 2


def test_clean_words_sharing_a_prefix_with_insults_are_not_flagged(spark, model):
    assert (
        predict_toxicity(
            spark,
            model,
            ["a good idiom", "the lost student", "that sculpture", "a stupor"],
        )
        == [False] * 4
    )


def test_word_common_in_long_clean_texts_is_flagged_only_at_high_density(spark):
    rng = random.Random(1)
    toxic_texts = [rng.choices(CLEAN_WORDS, k=30) + ["rat", "rat"] for _ in range(40)]
    long_clean_texts = [
        rng.choices(CLEAN_WORDS, k=1500) + ["rat", "rat"] for _ in range(40)
    ]
    short_clean_texts = [
        rng.choices(CLEAN_WORDS, k=30) + ["rat"] * (i % 2) for i in range(300)
    ]
    fitted_model = fit_toxicity_model(
        spark, toxic=toxic_texts, clean=long_clean_texts + short_clean_texts
    )
    long_text = " ".join(CLEAN_WORDS * 500 + ["rat"] * 9)
    assert predict_toxicity(
        spark, fitted_model, ["rat you rat", "a rat", long_text]
    ) == [True, False, False]


def test_learns_rare_insult_from_toxic_texts_without_common_insults(spark):
    rng = random.Random(2)
    toxic_texts = [
        rng.choices(CLEAN_WORDS, k=30) + [insult]
        for insult in ["idiot"] * 60 + ["trottel"] * 3
    ]
    fitted_model = fit_toxicity_model(
        spark, toxic_texts, clean=[rng.choices(CLEAN_WORDS, k=30) for _ in range(300)]
    )
    assert predict_toxicity(
        spark, fitted_model, ["du trottel", "you idiot", "good friend"]
    ) == [True, True, False]


def test_scores_and_filters_edge_case_rows(spark, model):
    long_text = " ".join(CLEAN_WORDS * 30_000)
    docs = make_corpus(
        spark,
        [None, "", long_text, f"{long_text} 1diot", "scum", "scum", "good"],
        ids=[0, 1, 2, 3, 4, 4, None],
    )
    docs = with_conflicting_columns(docs, "score", "toxic")
    scores = model.score(docs).collect()
    assert len(scores) == 7 and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[0] == dict(scores)[1] == pytest.approx(model.background)
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.select("doc_id").collect()} == {
        0,
        1,
        2,
        None,
    }


@pytest.mark.parametrize(
    ("texts", "labels", "scores"), [([], [], []), ([None, "a b"], [(1, 0)], [0, 0])]
)
def test_scores_are_zero_without_toxic_training_examples(spark, texts, labels, scores):
    docs = make_corpus(spark, texts)
    fitted_model = ToxicityModel.fit(docs, local_table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in fitted_model.score(docs).collect()] == scores


def test_toxicity_job_is_accurate_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    rows = queries.toxicity_scores(spark, sample_dir("sf0.1")).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(load_sample_rows("documents", "sf0.1"))
    assert outcomes.count((1, 0)) + outcomes.count((0, 1)) <= 0.1 * outcomes.count(
        (1, 1)
    )
