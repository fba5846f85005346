"""Toxicity classifier tests. The insults and sentences about identity groups are synthetic test data."""

import random

import pyarrow as pa

from relayscope.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["idiot", "moron", "scum", "stupid"]


def fit_model(spark, examples, config=TrainingConfig()):
    labels_df = spark.createDataFrame(
        enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    return fit_toxicity(
        make_documents_df(spark, enumerate(text for text, _ in examples)),
        labels_df,
        config,
    )


def test_counterfactuals_swap_identity_terms_within_category():
    (first_original, swapped), (second_original, neutral) = generate_counterfactuals(
        "No group here. Muslims cook!"
    )
    assert (first_original, second_original, neutral) == (
        " Muslims cook",
        " Muslims cook",
        " people cook",
    )
    assert swapped.endswith(" cook") and swapped.lower() not in (
        " muslims cook",
        neutral,
    )


def test_pairing_penalty_prevents_false_positives_on_identity_terms(spark):
    rng = random.Random(0)
    non_toxic = [(generate_prose(seed, 12), 0) for seed in range(300)]
    insults = [
        (f"{generate_prose(seed, 12)} {rng.choice(INSULTS)}", 1) for seed in range(60)
    ]
    identity_attacks = [
        (
            f"{generate_prose(seed, 12)}. {rng.choice(['Gay', 'Muslim'])} the {seed}slur",
            1,
        )
        for seed in range(60)
    ]
    benign_mentions = pa.array(["my gay friend", "a Muslim baker"])
    abusive_texts = pa.array(["my stupid friend", "gay SCUM!"])
    baseline_model = fit_model(
        spark, non_toxic + insults + identity_attacks, TrainingConfig(pairing=0)
    )
    paired_model = fit_model(spark, non_toxic + insults + identity_attacks)
    assert (
        baseline_model.scores(benign_mentions).min()
        > 0.5
        > paired_model.scores(benign_mentions).max()
    )
    assert paired_model.scores(abusive_texts).min() > 0.5


def test_scores_untruncated_texts_and_edge_case_rows(spark):
    examples = [
        (generate_prose(seed, 20) + " idiot" * (seed % 4 == 0), int(seed % 4 == 0))
        for seed in range(200)
    ]
    model = fit_model(
        spark,
        [*examples, (None, 0), ("", 1), ("idiot", None), ("idiot", 7)],
        TrainingConfig(max_examples=150),
    )
    rows = [
        (None, "Idiot."),
        (None, "Idiot."),
        (-1, generate_prose(0, 400_000) + " idiot"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scores = collect_sorted_rows(score_toxicity(make_documents_df(spark, rows), model))
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in rows]
    assert [round(score) for _, score in scores] == [
        1,
        1,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ]


def test_model_without_labelled_examples_predicts_non_toxic(spark):
    labels_df = with_conflicting_columns(
        spark.createDataFrame([(None, 1)], "doc_id long, toxic int")
    )
    model = fit_toxicity(make_documents_df(spark, [(None, "idiot")]), labels_df)
    assert model.scores(pa.array(["idiot", None])).round(2).tolist() == [0.33, 0.33]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
