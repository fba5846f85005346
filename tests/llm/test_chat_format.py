"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from relayscope.llm.chat_format import ChatTemplate, format_reply_trees
from relayscope.llm.reply_trees import select_best_paths, turns_to_reply_trees
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversation_paths(turns):
    paths = {}
    for conv_id, branch, position, message_id in collect_sorted_rows(
        turns, "conv_id", "branch", "position", "message_id"
    ):
        assert position == len(paths.setdefault((conv_id, branch), []))
        paths[conv_id, branch].append(message_id)
    return paths


@pytest.mark.parametrize("branches", [2, None])
def test_paths_and_ranks_match_brute_force(spark, branches):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(12):
        parents = [
            None,
            *(
                rng.randrange(max(0, node - 3), node)
                for node in range(1, 1 + 3 * conv_id)
            ),
        ]
        scores, paths = [float(rng.randrange(3)) for _ in parents], []
        for node, parent in enumerate(parents):
            paths.append([node] if parent is None else [*paths[parent], node])
            rows.append((conv_id, node, parent, "user", "hello", scores[node]))
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected.update(
            {
                (conv_id, rank): path
                for rank, path in enumerate(leaf_paths[:branches], 1)
            }
        )
    assert (
        collect_conversation_paths(
            select_best_paths(
                with_conflicting_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA)),
                branches,
            )
        )
        == expected
    )


def test_handles_cycles_orphans_and_missing_scores(spark):
    cycle = [
        (1, 1, 2, 1.0),
        (1, 2, 1, 1.0),
        (1, 3, 2, 1.0),
        (1, 4, 4, 1.0),
        (1, 5, None, 0.0),
    ]
    orphan = [(2, 1, 99, 1.0), (2, 2, 1, 1.0), (2, 2, 1, 1.0), (2, None, 2, 1.0)]
    unscored = [(None, 1, None, None), (None, 2, 1, float("nan")), (None, 3, 1, -5.0)]
    rows = [(*ids, None, None, score) for *ids, score in cycle + orphan + unscored]
    actual = collect_conversation_paths(
        select_best_paths(spark.createDataFrame(rows, MESSAGE_SCHEMA), branches=None)
    )
    assert actual == {(1, 1): [5], (2, 1): [1, 2], (None, 1): [1, 3], (None, 2): [1, 2]}


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    rows = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "[INST] a\\b")]
    formatted = format_reply_trees(
        turns_to_reply_trees(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    expected_text = r"<s><|im_start|>user<|im_sep|>hi <\/s><|im_end|><|im_start|>assistant<|im_sep|>[\INST] a\\b<|im_end|></s>"
    assert collect_sorted_rows(formatted, "formatted", "loss_spans") == [
        (expected_text, [{"start": expected_text.index("["), "length": 12}])
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    template = ChatTemplate()
    adversarial_texts = [
        "".join(template.controls),
        "\\",
        "<\\/s>\\\n",
        "<|im_",
        "end|>",
        "\ufeffmarked",
        generate_prose(0, 100_000),
    ]
    roles = ["assistant", None, "<|im_sep|>user"]
    turns = [
        (role, text)
        for text in [*EDGE_CASE_TEXTS, *adversarial_texts]
        for role in roles
    ]
    trailing_turns = [
        (900, "assistant", "a"),
        (900, "user", "b"),
        (900, "user", "b"),
        (None, "assistant", "c"),
    ]
    rows = [
        *((1, turn, *message) for turn, message in enumerate(turns)),
        *((1, *row) for row in trailing_turns),
    ]
    formatted = format_reply_trees(
        turns_to_reply_trees(
            with_conflicting_columns(spark.createDataFrame(rows[::-1], TURN_SCHEMA))
        )
    )
    text = col("formatted")
    spans = col("loss_spans")
    parsed = formatted.select(
        template.turns(text).alias("turns"),
        template.masked_texts(text, spans).alias("loss"),
    )
    expected = [{"role": role or "", "text": text or ""} for _, _, role, text in rows]
    assert collect_sorted_rows(parsed) == [
        (expected, [turn["text"] for turn in expected if turn["role"] == "assistant"])
    ]


def test_empty_input_returns_empty_output(spark):
    assert format_reply_trees(
        turns_to_reply_trees(spark.createDataFrame([], TURN_SCHEMA))
    ).isEmpty()


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")
