"""Queries that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
)

from relayscope.llm.embedding_dedup import find_similar_vectors
from relayscope.llm.line_dedup import dedupe_lines
from relayscope.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from relayscope.llm.packing import pack_documents, explode_pieces
from relayscope.llm.piece_coding import encode_pieces
from relayscope.llm.quality import BASE_RULES, quality
from relayscope.llm.surrogates import replace_personal_data
from relayscope.llm.tables import read_documents, read_embeddings, read_labels
from relayscope.llm.token_files import read_token_files, write_token_files
from relayscope.llm.tokenizing import vocabulary_path
from relayscope.llm.toxicity import fit_toxicity, score_toxicity
from relayscope.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKED_END_ID = 1
STORED_END_ID = 2


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 20% of the ids for evaluation."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_labels(spark, data_dir).filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with a cosine similarity of at least 0.98."""
    return find_similar_vectors(read_embeddings(spark, data_dir), threshold=0.98)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs that share at least 85% of their five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and list the rules it fails."""
    evaluated = read_documents(spark, data_dir).select(
        "doc_id", inline(array(quality()))
    )
    return evaluated.select(
        "doc_id",
        *(
            f"measures.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        arrays_overlap("failed_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (size("failed_rules") == 0).alias("kept"),
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's location and token id checksum."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = explode_pieces(
        pack_documents(read_documents(spark, data_dir), tokenizer_path, PACKED_END_ID)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and report whether the ids round-trip to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir),
        vocabulary_path(PIECE_MODEL, tokenizer_dir),
        verify=True,
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids as Simple-8b files, then read back each document's offset, token count and checksum."""
    folder = output_dir or create_scratch_folder(spark)
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), folder, tokenizer_path, STORED_END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines removed from each document and checksum the remaining text."""
    checksum = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return dedupe_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", checksum
    )


def pseudonymised_documents(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the count and kinds of entities found."""
    entity_kinds = concat_ws(",", sort_array(array_distinct("entities"))).alias(
        "entity_kinds"
    )
    pseudonymised = replace_personal_data(read_documents(spark, data_dir), key)
    return pseudonymised.select(
        "doc_id",
        "text",
        size("entities").cast("long").alias("n_entities"),
        entity_kinds,
    )
