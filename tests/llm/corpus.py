"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉCOLE École école İ ß ΣΑΣ",
    "no\u00a0break\u2003space\x1cand\x85others\x00here",
    "e\u0301 \u0301 =\u0338 😀 𝒳 漢字かな 한국어 \ufeff",
    "It's   THEIR'S, isn't it?! 'tis 12,345.6\r\n\r\nend  ",
    "a<|endoftext|>b <|ENDOFTEXT|> </s> <0x0A> <unk>",
    "a" * 3001,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row kept score text_hash n_lines dropped copy words ids root registers mentions text_key node _lane".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic text in which every fourth word is a stop word."""
    rng = random.Random(seed)
    syllables = "ba ko mi lu ten ras fi do vel gu ñe zö".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if index % 4 == 0
            else "".join(rng.choices(syllables, k=3))
        )
        for index in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 2) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
            num_partitions
        )
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
