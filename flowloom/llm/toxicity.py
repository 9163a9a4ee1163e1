"""Toxicity scoring on deobfuscated text.

The classifier is a noisy-OR over features (cues) learned from labelled documents: words and word stems that
occur at least once, repeatedly or densely. Each feature independently makes a text toxic with its own
probability. An unambiguous insult therefore has the same weight in a book as in a single line, while a word
that could appear by chance in any long text only contributes when its density is high.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    rtrim,
    struct,
    when,
    xxhash64,
)

from flowloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    list_lengths,
    sorted_distinct,
    iter_text_chunks,
)
from flowloom.llm.corpus import select_id_and_text, valid_utf8_text
from flowloom.llm.deobfuscation import Decoder, fit_character_model, deobfuscate_texts
from flowloom.llm.near_dedup import shingle_sets
from flowloom.runtime.staging import materialize, stage

THRESHOLD = 0.3
STEM_LENGTHS = range(3, 9)

# Feature name suffixes: `STEM` is a prefix match, `REPEATED` requires at least two occurrences, and `DENSE`
# requires at least two occurrences and at least one per `DENSE_WORDS` words.
STEM, REPEATED, DENSE = "*", "+", "%"
DENSE_WORDS = 200

# Minimum log-likelihood ratios against the overall toxic rate for a feature to be a candidate, and to be selected.
CANDIDATE_MIN_LLR = 4.0
MIN_LLR = 8.0
# A feature must also be this many times as common in toxic texts as in clean ones. With many labels, even
# common words pass the log-likelihood ratio threshold.
MIN_LIFT = 2.0
# A feature is redundant if one stronger feature of comparable precision covers this fraction of its toxic texts.
REDUNDANCY_THRESHOLD = 0.8
PRECISION_TOLERANCE = 0.02
# Pseudo-count of clean texts containing every feature. Shrinks rare features when others explain the same texts.
PRIOR_CLEAN_TEXTS = 2.0
EM_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, per-feature probabilities, and the background probability for texts with no features.

    Feature names end in ``*`` for a stem, ``+`` if they require repeated use, and ``%`` if they require dense use.
    """

    character_costs: np.ndarray
    cues: dict[str, float]
    background: float

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 200_000,
        max_features: int = 20_000,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs``, and learn features from ``labels`` (``doc_id``, ``toxic``).

        Features are fitted on at most ``max_labelled`` labelled rows, sampled by id hash. Null ids and labels
        are ignored, and an id with conflicting labels is treated as toxic. Without toxic examples every score is 0.
        """
        costs = fit_character_model(docs)
        examples, n_toxic, n_texts = _sample_training_examples(
            docs, labels, costs, max_labelled
        )
        if not 0 < n_toxic < n_texts:
            return ToxicityModel(costs, {}, n_toxic / (n_texts + PRIOR_CLEAN_TEXTS))
        candidates = _find_candidate_features(examples, n_toxic / n_texts, max_features)
        names = candidates["cue"].combine_chunks()
        doc_freqs = candidates["n"].to_numpy()
        rows, features = _collect_features(examples.where("toxic"), names.to_pylist())
        is_selected = _select_features(rows, features, doc_freqs, n_toxic, n_texts)[
            features
        ]
        probs, background = _fit_noisy_or(
            rows[is_selected], features[is_selected], doc_freqs, n_toxic, n_texts
        )
        return ToxicityModel(
            costs,
            {name: p for name, p in zip(names.to_pylist(), probs.tolist()) if p},
            background,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 per input row. Null or empty texts get the background score.

        The score depends only on the text, so ids may be null or duplicated.
        Texts are never truncated, other columns are ignored, and an empty input returns no rows.
        """
        return self._scored(select_id_and_text(docs), "doc_id")

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the rows that `score` below ``threshold``, with all their columns unchanged. Requires no shuffle."""
        df = docs.select(struct("*").alias("row"), valid_utf8_text().alias("text"))
        return self._scored(df, "row").where(col("score") < threshold).select("row.*")

    def _scored(self, df: DataFrame, passthrough_col: str) -> DataFrame:
        model_bc = df.sparkSession.sparkContext.broadcast(
            (self.character_costs, self.cues, self.background)
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            costs, probs, background = model_bc.value
            decoder = Decoder(costs)
            names = pa.array(list(probs), pa.string())
            log_complements = np.log1p(-np.array(list(probs.values())))
            for chunk in iter_text_chunks(batches):
                rows, features, _ = _extract_features(
                    decoder.restore(chunk["text"]), names
                )
                log_prob_clean = np.log1p(-background) + np.bincount(
                    rows, log_complements[features], len(chunk)
                )
                yield pa.record_batch(
                    {
                        passthrough_col: chunk[passthrough_col],
                        "score": np.abs(np.expm1(log_prob_clean)),
                    }
                )

        return df.mapInArrow(
            score_batches, df.select(passthrough_col, lit(0.0).alias("score")).schema
        )


def _extract_features(
    words: TokenizedTexts, known_features: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return distinct (text, feature) index pairs and the feature names, limited to ``known_features`` if given."""
    terms = words.rewritten(
        _with_stems(words.vocabulary)
        if known_features is None
        else _match_known_forms(words.vocabulary, known_features)
    )
    occurrences = (
        np.repeat(np.arange(len(terms.counts)) << 32, terms.counts) + terms.codes
    )
    doc_terms, term_freqs = np.unique(occurrences, return_counts=True)
    is_dense = term_freqs >= np.maximum(2, words.counts / DENSE_WORDS)[doc_terms >> 32]
    tiers = {
        "": doc_terms,
        REPEATED: doc_terms[term_freqs > 1],
        DENSE: doc_terms[is_dense],
    }
    pairs = np.sort(
        np.concatenate(
            [
                tier_pairs + tier * len(terms.vocabulary)
                for tier, tier_pairs in enumerate(tiers.values())
            ]
        )
    )
    names = pa.concat_arrays(
        [pc.binary_join_element_wise(terms.vocabulary, suffix, "") for suffix in tiers]
    )
    features = TokenizedTexts(
        pairs.astype(np.int32),
        names,
        np.bincount(pairs >> 32, minlength=len(terms.counts)),
    )
    features = (
        features
        if known_features is None
        else _restrict_to_vocabulary(features, known_features)
    )
    return (
        np.repeat(np.arange(len(features.counts)), features.counts),
        features.codes,
        features.vocabulary,
    )


def _with_stems(vocabulary: pa.Array) -> TokenizedTexts:
    """Expand each word into the word itself followed by its stems."""
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, 2**31, STEM),
            "",
        )
        for length in STEM_LENGTHS
    )
    return TokenizedTexts.of(pc.binary_join_element_wise(vocabulary, *stems, " "))


def _match_known_forms(vocabulary: pa.Array, features: pa.Array) -> TokenizedTexts:
    """Match each word to the words and stems in ``features``. Only words sharing a feature's prefix are stemmed."""
    forms = pc.utf8_rtrim(features, REPEATED + DENSE).unique()
    word_prefixes, feature_prefixes = (
        pc.utf8_slice_codeunits(terms, 0, min(STEM_LENGTHS))
        for terms in (vocabulary, forms)
    )
    is_candidate = pc.is_in(word_prefixes, feature_prefixes).to_numpy(
        zero_copy_only=False
    )
    matches = _restrict_to_vocabulary(
        _with_stems(vocabulary.filter(is_candidate)), forms
    )
    counts = np.zeros(len(vocabulary), np.int64)
    counts[is_candidate] = matches.counts
    return TokenizedTexts(matches.codes, forms, counts)


def _restrict_to_vocabulary(
    words: TokenizedTexts, vocabulary: pa.Array
) -> TokenizedTexts:
    codes = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    return TokenizedTexts(codes, vocabulary, words.counts).where(codes >= 0)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, costs: np.ndarray, limit: int
) -> tuple[DataFrame, int, int]:
    """Return the training sample (deobfuscated ``text`` and label), its toxic row count and its total row count.

    Texts with the same minimum shingle hash are usually near-duplicates. Only one is kept per label; otherwise
    every word of a heavily duplicated toxic text would look predictive.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(labels_by_id.orderBy(xxhash64("doc_id")).limit(limit))
    labelled = select_id_and_text(docs).join(broadcast(sample), "doc_id", "left_semi")
    deobfuscated = stage(deobfuscate_texts(labelled, costs), "restored-examples")

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            min_hashes = [
                shingles[:1].sum() for shingles in shingle_sets(chunk["text"], 5)
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "signature": min_hashes})

    signatures = deobfuscated.mapInArrow(
        compute_signatures, "doc_id long, signature long"
    ).join(broadcast(sample), "doc_id")
    deduplicated = (
        signatures.groupBy("signature", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("signature")
        .distinct()
    )
    examples = deobfuscated.join(broadcast(materialize(deduplicated)), "doc_id")
    n_toxic, n_texts = examples.agg(count_if("toxic"), count("*")).first()
    return examples, n_toxic, n_texts


def _find_candidate_features(
    examples: DataFrame, toxic_rate: float, limit: int
) -> pa.Table:
    """Return the top ``limit`` features by descending log-likelihood ratio, with their document frequency ``n``.

    Ties go to the most specific feature, so that harmless words are not flagged just for sharing a prefix
    with an insult.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows, features, names = _extract_features(TokenizedTexts.of(chunk["text"]))
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[rows]
            n, n_toxic = (
                np.bincount(codes, minlength=len(names))
                for codes in (features, features[is_toxic])
            )
            yield pa.record_batch({"cue": names, "n": n, "n_toxic": n_toxic}).filter(
                n > 0
            )

    def compute_llr_term(observed: Column, base_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n") * base_rate))
        ).otherwise(0.0)

    counts = examples.mapInArrow(count_features, "cue string, n long, n_toxic long")
    totals = counts.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    llr = compute_llr_term(col("n_toxic"), toxic_rate) + compute_llr_term(
        col("n") - col("n_toxic"), 1 - toxic_rate
    )
    has_min_lift = col("n_toxic") / toxic_rate >= MIN_LIFT * (
        col("n") - col("n_toxic")
    ) / (1 - toxic_rate)
    candidates = totals.where(has_min_lift & (llr >= CANDIDATE_MIN_LLR))
    term_length = F.length(rtrim("cue", lit(STEM + REPEATED + DENSE)))
    sort_keys = llr.desc(), term_length.desc(), col("cue").contains(STEM), "cue"
    return candidates.orderBy(*sort_keys).limit(limit).toArrow()


def _collect_features(
    examples: DataFrame, names: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the (text, candidate feature) index pairs of the bounded sample to the driver."""

    def list_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            rows, features, _ = _extract_features(
                TokenizedTexts.of(chunk["text"]), pa.array(names, pa.string())
            )
            feature_lists = to_list_array(
                features, np.bincount(rows, minlength=len(chunk))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "cues": feature_lists})

    table = (
        examples.mapInArrow(list_features, "doc_id long, cues array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = table["cues"].combine_chunks()
    return (
        np.repeat(np.arange(len(feature_lists)), list_lengths(feature_lists)),
        feature_lists.flatten().to_numpy(),
    )


def _select_features(
    rows: np.ndarray,
    features: np.ndarray,
    doc_freqs: np.ndarray,
    n_toxic: int,
    n_texts: int,
) -> np.ndarray:
    """Greedily select significant, non-redundant candidates, strongest first, and return the selection mask.

    Insults in a rare language have too few examples to be significant across all texts. They are significant
    among the texts that stronger features leave unexplained, so the residual log-likelihood ratio also counts.
    """
    rows_by_feature = to_list_array(
        rows[np.argsort(features, kind="stable")],
        np.bincount(features, minlength=len(doc_freqs)),
    )
    is_selected = np.zeros(len(doc_freqs), bool)
    n_clean = n_texts - n_toxic
    accepted: list[tuple[int, float]] = []
    unexplained = (1 << int(n_toxic)) - 1
    for feature, toxic_rows in enumerate(rows_by_feature):
        packed_bits = np.packbits(
            np.bincount(toxic_rows.values, minlength=n_toxic) > 0, bitorder="little"
        )
        bitmap, clean_hits = int.from_bytes(packed_bits.tobytes(), "little"), doc_freqs[
            feature
        ] - len(toxic_rows)
        overall_llr = _log_likelihood_ratio(
            len(toxic_rows), clean_hits, n_toxic, n_clean
        )
        residual_llr = _log_likelihood_ratio(
            (bitmap & unexplained).bit_count(),
            clean_hits,
            unexplained.bit_count(),
            n_clean,
        )
        if max(overall_llr, residual_llr) < MIN_LLR:
            continue
        precision = len(toxic_rows) / doc_freqs[feature]
        comparable_bitmaps = (
            other
            for other, other_precision in accepted
            if other_precision >= precision - PRECISION_TOLERANCE
        )
        if all(
            (bitmap & other).bit_count() < REDUNDANCY_THRESHOLD * len(toxic_rows)
            for other in comparable_bitmaps
        ):
            is_selected[feature] = True
            accepted.append((bitmap, precision))
            unexplained &= ~bitmap
    return is_selected


def _log_likelihood_ratio(
    toxic_hits: int, clean_hits: int, n_toxic: int, n_clean: int
) -> float:
    """Return the log-likelihood ratio of a feature's toxic rate against the overall rate, or 0 if it is not higher."""
    if toxic_hits * n_clean <= clean_hits * n_toxic:
        return 0.0
    rate = (toxic_hits + clean_hits) / (n_toxic + n_clean)
    return sum(
        hits * math.log(hits / (rate * n))
        for hits, n in ((toxic_hits, n_toxic), (clean_hits, n_clean))
        if hits
    )


def _fit_noisy_or(
    rows: np.ndarray,
    features: np.ndarray,
    doc_freqs: np.ndarray,
    n_toxic: int,
    n_texts: int,
) -> tuple[np.ndarray, float]:
    """Fit by expectation maximisation, attributing each toxic text to its features and the background by probability."""
    smoothed_freqs = doc_freqs + PRIOR_CLEAN_TEXTS
    probs = np.bincount(features, minlength=len(doc_freqs)) / smoothed_freqs
    background = n_toxic / (n_texts + PRIOR_CLEAN_TEXTS)
    for _ in range(EM_STEPS):
        weights = -1 / np.expm1(
            np.log1p(-background)
            + np.bincount(rows, np.log1p(-probs)[features], n_toxic)
        )
        probs = (
            probs
            * np.bincount(features, weights[rows], len(doc_freqs))
            / smoothed_freqs
        )
        background *= weights.sum() / (n_texts + PRIOR_CLEAN_TEXTS)
    return probs, float(background)
