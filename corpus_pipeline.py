"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Quality filtering runs
first, so later stages don't process low-quality documents. Line deduplication runs before near-duplicate
detection, because shared boilerplate would make unrelated pages look similar. Every stage except the last returns
only the ``documents`` columns. See each stage's operator for how it handles nulls, duplicates and empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from relayscope.files import hadoop_path
from relayscope.llm.line_dedup import dedupe_lines
from relayscope.llm.near_duplicates import drop_near_duplicates
from relayscope.llm.packing import pack_documents, explode_pieces
from relayscope.llm.quality import apply_quality_rules
from relayscope.llm.queries import PACKED_END_ID, WORD_TOKENIZER
from relayscope.llm.surrogates import replace_personal_data
from relayscope.llm.tables import DOCUMENT_COLUMNS, read_documents
from relayscope.llm.tokenizing import vocabulary_path
from relayscope.scratch import ScratchPasses, materialize, scratch_scope
from relayscope.session import get_session


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return _select_document_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return _select_document_columns(apply_quality_rules(docs))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each in only one. A document may end up empty."""
    return _recompute_n_chars(dedupe_lines(_select_document_columns(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near duplicates, linked by 80% overlap in five-word shingles."""
    return drop_near_duplicates(_select_document_columns(docs))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values."""
    return _recompute_n_chars(replace_personal_data(_select_document_columns(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2048-token sequence."""
    return explode_pieces(
        pack_documents(docs, vocabulary_path(WORD_TOKENIZER), PACKED_END_ID)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    scratch = ScratchPasses(spark)
    for _, stage in STAGES:
        with scratch.next_pass():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed chunks. Fail fast if the output directory already exists."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args(argv)
    spark = get_session()
    fs, output_path = hadoop_path(spark, args.output)
    if fs.exists(output_path):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
