import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from relayscope.llm.line_dedup import dedupe_batch, dedupe_lines
from relayscope.llm.line_index import LineIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_prose,
)
from tests.support import collect_sorted_rows

FOOTER = "All rights reserved by nobody"


def reference_line_dedup(rows):
    def normalise_line(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)].add(-99 if doc_id is None else doc_id)
    owner_by_common_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_common_line.get(normalise_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "extra"


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(0)
    line_pool = [
        FOOTER,
        f" {FOOTER.upper()}\r",
        "😀" * 19,
        "😀" * 20,
        "É" * 20,
        "é" * 20,
        "",
    ] * 5
    line_pool += [generate_prose(seed, 6) for seed in range(90)]
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join([FOOTER, "x"] * 20_000),
        *("\n".join(rng.choices(line_pool, k=5)) for _ in range(70)),
    ]
    duplicate_text = f"{generate_prose(1000, 9)}\n{FOOTER}"
    rows = [
        (None, FOOTER),
        *enumerate(texts),
        (90, FOOTER),
        (90, duplicate_text),
        (90, duplicate_text),
        (91, duplicate_text + "\n" + duplicate_text),
    ]
    deduped_df = dedupe_lines(make_documents_df(spark, rows), batches=batches)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "n_dropped", "dropped"
    ) == list(reference_line_dedup(rows))


def test_empty_input_returns_empty_output(spark):
    assert dedupe_lines(make_documents_df(spark, [])).isEmpty()


def test_persistent_index_compacts_and_stores_common_lines_once(spark, output):
    def run_batch(batch_name, *doc_ids):
        index = LineIndex(spark, output, fanout=2)
        batch_df = make_documents_df(
            spark,
            [(doc_id, f"{FOOTER}\n{generate_prose(doc_id, 9)}") for doc_id in doc_ids],
        )
        return (
            dict(
                collect_sorted_rows(
                    dedupe_batch(batch_df, index, batch_name), "doc_id", "n_dropped"
                )
            ),
            index.levels,
        )

    assert run_batch("first", 20, 21) == ({20: 0, 21: 0}, [0])
    assert run_batch("first", 20, 21) == ({20: 0, 21: 0}, [0])
    assert run_batch("second", 10) == ({10: 1}, [1])
    existing_runs = set(Path(output, "runs").iterdir())
    assert run_batch("third", 5) == ({5: 1}, [0, 1])
    (new_run,) = set(Path(output, "runs").iterdir()) - existing_runs
    assert pq.read_table(new_run).num_rows == 1
    assert run_batch("fourth", 30, 31) == ({30: 1, 31: 0}, [2])
    assert (
        len(LineIndex(spark, output).superseded())
        == len(list(Path(output, "runs").iterdir())) - 1
    )
    for part_file in Path(output).glob("runs/*/*.parquet"):
        hashes = pq.read_table(part_file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
