"""A toxicity classifier regularised against identity-term bias.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019). Abuse often names its
targets, so a plain classifier learns to flag the names themselves. Here each labelled sentence with an identity term
is paired with copies in which the terms are swapped, and the squared logit difference is added to the loss.

The model is a sparse logistic regression on binary word and stem features. Weights are non-negative, so padding
cannot hide abuse. It is fitted on a bounded sample and scores each full text in one pass without a shuffle.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc, log, when, xxhash64

from relayscope.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    hash_strings,
    list_offsets,
    map_batches,
    parent_indices,
    split_words,
    slice_by_text_bytes,
)
from relayscope.scratch import materialize_measuring, scratch_scope

# Categories of interchangeable terms. The first term in each category is neutral.
IDENTITY_TERMS = tuple(
    tuple(terms.split())
    for terms in (
        """local gay lesbian bisexual transgender queer straight nonbinary male female black white asian african arab
        hispanic indigenous american european mexican chinese indian muslim jewish christian catholic hindu buddhist
        sikh atheist deaf blind disabled autistic elderly""",
        """people men women gays lesbians muslims jews christians catholics hindus buddhists sikhs atheists asians
        africans arabs americans europeans mexicans latinos immigrants refugees""",
        "person man woman jew latino latina immigrant refugee",
        "leute männer frauen schwule lesben muslime juden christen türken ausländer flüchtlinge",
        "gens hommes femmes homosexuels musulmans juifs chrétiens noirs arabes immigrés réfugiés",
        "personas hombres mujeres homosexuales musulmanes judíos cristianos gitanos inmigrantes refugiados",
    )
)

_CATEGORY_BY_TERM = {
    term: category for category in IDENTITY_TERMS for term in category[1:]
}
_IDENTITY_TERM = re.compile(rf"(?i)\b(?:{'|'.join(_CATEGORY_BY_TERM)})\b")
_SENTENCE_END = re.compile(r"[.!?\n]")
_STEM_LENGTHS = (4, 6)

_LASSO, _RIDGE = 0.1, 0.02
_TOLERANCE = 0.02
_MAX_SWEEPS = 200


class TrainingConfig(NamedTuple):
    """Training settings. At most ``max_examples`` texts are collected, encoded with up to ``max_features`` features.

    ``pairing`` weights the counterfactual penalty relative to the loss. Among a million features, some correlate with
    toxicity by chance, up to a log-likelihood ratio of about ``chance_evidence``. Below it, L1 penalties rise steeply.
    """

    max_examples: int = 20_000
    max_features: int = 2_000
    pairing: float = 5.0
    chance_evidence: float = 10.0


class Features(NamedTuple):
    """A sparse matrix in COO format: entry ``i`` is at row ``rows[i]`` and column ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, index_lists: pa.ListArray, num_columns: int) -> "Features":
        """Build a matrix from per-row column indices: ``column`` encodes 1 and ``~column`` encodes -1."""
        signed_indices = index_lists.flatten().to_numpy()
        columns = np.maximum(signed_indices, ~signed_indices)
        values = np.where(signed_indices < 0, -1.0, 1.0)
        return cls(
            parent_indices(list_offsets(index_lists)),
            columns,
            values,
            (len(index_lists), num_columns),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, self.shape[1]
        )

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        ends = np.cumsum(np.bincount(self.columns, minlength=self.shape[1]))
        return [
            (self.rows[idx], self.values[idx])
            for idx in np.split(np.argsort(self.columns), ends)[:-1]
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _word_features(words: pa.Array) -> pa.ListArray:
    """Hash the terms in each word and their stems, after lowercasing and removing punctuation."""
    terms = split_words(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN\pM]+", " ")
    )
    terminated = pc.binary_join_element_wise(terms.flatten().cast(pa.string()), "", " ")
    forms = [
        terminated,
        *(pc.utf8_slice_codeunits(terminated, 0, length) for length in _STEM_LENGTHS),
    ]
    hashes = np.column_stack([hash_strings(form).view(np.int64) for form in forms])
    return to_list_array(hashes.ravel(), list_offsets(terms) * len(forms))


def _extract_features(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the sorted ``features`` (by default, all that occur) and the indices of those present in each text."""
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    word_hashes = _word_features(encoded.dictionary)
    if features is None:
        features = np.unique(word_hashes.flatten().to_numpy())
    indices = pc.index_in(word_hashes.flatten(), pa.array(features, pa.int64()))
    valid_offsets = lengths_to_offsets(
        indices.is_valid().to_numpy(zero_copy_only=False)
    )[list_offsets(word_hashes)]
    per_token = to_list_array(indices.drop_null(), valid_offsets).take(encoded.indices)
    width = max(1, len(features))
    cells = np.sort(
        parent_indices(list_offsets(per_token)[list_offsets(words)]) * width
        + per_token.flatten().to_numpy()
    )
    cells = cells[np.diff(cells, prepend=-1) > 0]
    offsets = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
    return features, to_list_array((cells % width).astype(np.int32), offsets)


class ToxicityModel(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        matrix = Features.of(
            _extract_features(texts, self.features)[1], len(self.features)
        )
        return _sigmoid(self.bias + matrix.times(self.weights))


def generate_counterfactuals(text: str) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing identity terms with two copies: one with other terms, one with neutral terms."""

    def swap_terms(sentence: str, seed: int | None) -> str:
        def get_replacement(match: re.Match) -> str:
            candidates = [
                term
                for term in _CATEGORY_BY_TERM.get(match[0].lower(), ())
                if term != match[0].lower()
            ]
            return (
                candidates[0 if seed is None else 1 + seed % (len(candidates) - 1)]
                if candidates
                else match[0]
            )

        return _IDENTITY_TERM.sub(get_replacement, sentence)

    for sentence in filter(_IDENTITY_TERM.search, _SENTENCE_END.split(text)):
        yield sentence, swap_terms(sentence, zlib.crc32(sentence.encode()))
        yield sentence, swap_terms(sentence, None)


def _log_likelihood_ratio(
    toxic_count: Column, text_count: Column, toxic_rate: float
) -> Column:
    """Compute the log-likelihood ratio of a feature-specific toxicity rate against the base rate."""
    classes = ((toxic_count, toxic_rate), (text_count - toxic_count, 1 - toxic_rate))
    return sum(
        when(count > 0, count * log(count / text_count / rate)).otherwise(0)
        for count, rate in classes
    )


def _select_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity, sorted by hash, and their log-likelihood ratios."""

    def count_features(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            features, matrix = _extract_features(batch["text"])
            matrix = Features.of(matrix, len(features))
            toxic_counts, text_counts = map(
                matrix.transposed_times,
                (batch["toxic"].to_numpy(), np.ones(len(batch))),
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic_counts.astype(int),
                    "texts": text_counts.astype(int),
                }
            )

    partial_counts = map_batches(
        examples, count_features, "feature long, toxic long, texts long"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic_count = col("toxic")
    text_count = col("texts")
    candidates = counts.filter(
        (toxic_count >= 2) & (toxic_count > text_count * toxic_rate)
    )
    scored = candidates.select(
        "feature",
        _log_likelihood_ratio(toxic_count, text_count, toxic_rate).alias("evidence"),
    )
    top_features = (
        scored.orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _build_training_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[Features, np.ndarray]:
    def encode(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            yield batch.select(["doc_id", "toxic"]).append_column(
                "present", _extract_features(batch["text"], features)[1]
            )

    encoded = (
        map_batches(examples, encode, "doc_id long, toxic int, present array<int>")
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        Features.of(encoded["present"].combine_chunks(), len(features)),
        encoded["toxic"].to_numpy(),
    )


def _build_counterfactual_matrix(
    examples: DataFrame, features: np.ndarray, max_swaps: int
) -> tuple[Features, np.ndarray]:
    """Return the most common feature differences within counterfactual pairs and their relative frequencies."""

    def compute_differences(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            matching = batch["text"].filter(
                pc.match_substring_regex(batch["text"], _IDENTITY_TERM.pattern)
            )
            sentences = [
                side
                for text in matching.to_pylist()
                for pair in generate_counterfactuals(text)
                for side in pair
            ]
            feature_sets = list(
                map(
                    set,
                    _extract_features(pa.array(sentences, pa.string()), features)[
                        1
                    ].to_pylist(),
                )
            )
            changes = [
                sorted([*(before - after), *(~feature for feature in after - before)])
                for before, after in zip(feature_sets[::2], feature_sets[1::2])
            ]
            yield pa.record_batch({"change": pa.array(changes, pa.list_(pa.int32()))})

    change_counts = (
        map_batches(examples, compute_differences, "change array<int>")
        .groupBy("change")
        .count()
    )
    swaps = change_counts.orderBy(desc("count"), "change").limit(max_swaps).toArrow()
    counts = swaps["count"].to_numpy()
    return Features.of(swaps["change"].combine_chunks(), len(features)), counts / max(
        1, counts.sum()
    )


def _fit_coordinate_descent(
    matrix: Features,
    targets: np.ndarray,
    l1_penalties: np.ndarray,
    swaps: Features,
    swap_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by coordinate descent with damped Newton steps.

    The objective is the log loss, plus a ridge term, plus ``l1_penalties`` times the weights, plus ``swap_penalties``
    times the squared logit difference under each swap.
    """
    weights, bias = np.zeros(len(l1_penalties)), 0.0
    logits = np.zeros(len(targets))
    logit_diffs = np.zeros(len(swap_penalties))
    columns = list(zip(matrix.by_column(), swaps.by_column()))
    for _ in range(_MAX_SWEEPS):
        previous_params = np.append(weights, bias)
        # Three pseudo-observations (empty texts, one of them toxic) keep the bias finite.
        probs = _sigmoid(np.append(logits, [0, 0, 0]) + bias)
        bias -= np.clip(
            (probs.sum() - targets.sum() - 1) / (probs @ (1 - probs)), -1, 1
        )
        for feature, ((rows, _), (pairs, signs)) in enumerate(columns):
            probs = _sigmoid(logits[rows] + bias)
            weight = weights[feature]
            gradient = (
                (probs - targets[rows]).sum()
                + 2 * (swap_penalties[pairs] * signs) @ logit_diffs[pairs]
                + l1_penalties[feature]
            )
            curvature = probs @ (1 - probs) + 2 * swap_penalties[pairs].sum()
            step = max(
                -weight,
                min(1, -(gradient + _RIDGE * weight) / (curvature + _RIDGE)),
                -1,
            )
            weights[feature] += step
            logits[rows] += step
            logit_diffs[pairs] += step * signs
        if np.abs(np.append(weights, bias) - previous_params).max() < _TOLERANCE:
            break
    return weights, float(bias)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents with a ``toxic`` label of 0 or 1, sampled by the hash of ``doc_id``.

    Null ids and labels are skipped, and a document with both labels counts as toxic. Rows are deduplicated by id,
    keeping the text that sorts last. With no training examples, every text scores one third.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled = broadcast(
        doc_labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
    )
    texts = (
        documents.select(col("doc_id").cast("long"), "text")
        .join(sampled, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    with scratch_scope(documents.sparkSession):
        toxic_rate = (count_if(col("toxic") == 1) + 1) / (F.count("*") + 2)
        examples, metrics = materialize_measuring(
            texts.agg(F.max("text").alias("text")), share=toxic_rate
        )
        features, evidence = _select_features(
            examples, metrics["share"], config.max_features
        )
        matrix, targets = _build_training_matrix(examples, features)
        swaps, frequencies = _build_counterfactual_matrix(
            examples, features, config.max_examples
        )
    l1_penalties = _LASSO + (config.chance_evidence / np.maximum(evidence, 0.1)) ** 3
    weights, bias = _fit_coordinate_descent(
        matrix,
        targets,
        l1_penalties,
        swaps,
        config.pairing * len(targets) * frequencies,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` (even if null) with a ``score`` from 0 to 1 based only on its full text.

    Null and empty texts get the model's minimum score. Duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_bytes(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}
            )

    return map_batches(
        documents.select(col("doc_id").cast("long"), "text"),
        score_batches,
        "doc_id long, score double",
    )
