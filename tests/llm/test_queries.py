"""Tests for the operators on the sample tables and for the end-to-end corpus pipeline."""

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from relayscope.llm import queries
from relayscope.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from relayscope.scratch import materialize
from relayscope.sources.tables import table_path
from relayscope.specs import build_spec_sql
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    area_under_roc,
    as_pandas,
    assert_same_rows,
    collect_sorted_rows,
    get_shared_data_dir,
)


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.deduplicated_lines]
)
def test_query_matches_sql_spec(spark, query):
    data_dir = get_shared_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(build_spec_sql(query.__name__)).to_arrow_table(),
        )


def test_toxicity_is_predicted_for_held_out_documents(spark):
    data_dir = get_shared_data_dir("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    held_out = as_pandas(
        scores_df.where("held_out").join(read_labels(spark, data_dir), "doc_id")
    )
    prose_only = held_out[held_out.quality == 1]
    assert area_under_roc(prose_only.toxic == 1, prose_only.score) > 0.98
    # Some low-quality texts are labelled toxic but contain no toxic word, which caps the overall ROC AUC near 0.97.
    assert area_under_roc(held_out.toxic == 1, held_out.score) > 0.96
    assert (held_out.predicted == held_out.toxic).mean() > 0.98


def test_each_pipeline_stage_applies_its_transformation(spark):
    # The email address is synthetic.
    footer = "This footer is the same on many pages"
    email = "ann@example.com"
    duplicate_text = generate_prose(4, 200)
    texts = {
        1: "too short",
        2: None,
        3: duplicate_text,
        4: apply_random_edits(duplicate_text, 0, 2),
        5: f"{generate_prose(5, 30)} {email}",
    }
    texts.update(
        {doc_id: f"{generate_prose(doc_id, 30)}\n{footer}" for doc_id in (6, 7, 8)}
    )
    docs_df = make_documents_df(
        spark, [*texts.items(), (3, duplicate_text), (None, generate_prose(9, 3000))]
    )
    docs_df = docs_df.withColumns(
        {"lang": lit(None).cast("string"), "source": lit("web"), "n_chars": lit(0)}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), ""))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
    cleaned_texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
    assert collect_sorted_rows(docs_df, "doc_id", "n_chars") == [
        (doc_id, len(text)) for doc_id, text in cleaned_texts.items()
    ]
    assert email not in cleaned_texts.pop(5)
    assert cleaned_texts == {
        None: generate_prose(9, 3000),
        3: duplicate_text,
        6: generate_prose(6, 30),
        7: generate_prose(7, 30),
        8: texts[8],
    }
    token_totals_df = (
        corpus_pipeline.pack(spark, docs_df, "")
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    fully_packed = [
        (doc_id, doc_tokens == packed_tokens)
        for doc_id, doc_tokens, packed_tokens in collect_sorted_rows(token_totals_df)
    ]
    assert fully_packed == [(doc_id, True) for doc_id in (None, 3, 5, 6, 7, 8)]


def test_pipeline_handles_empty_table(spark, output):
    read_documents(spark, get_shared_data_dir("sf0.001")).limit(0).write.parquet(
        table_path(output, "documents")
    )
    assert corpus_pipeline.run(spark, output).isEmpty()


def test_cli_writes_pieces_and_refuses_to_overwrite(spark, tmp_path, output):
    make_documents_df(
        spark, [(1, generate_prose(1, 50)), (2, "too short")]
    ).write.parquet(table_path(str(tmp_path), "documents"))
    corpus_pipeline.main([str(tmp_path), output])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), output])
    assert collect_sorted_rows(
        spark.read.parquet(output), "doc_id", "start", "offset"
    ) == [(1, 0, 0)]
