"""Tests that each document operator handles null IDs, duplicate rows and conflicting column names."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import (
    byte_bpe,
    packing,
    privacy,
    quality,
    queries,
    secret_scan,
    simhash,
    suffix_dedup,
    token_files,
)
from tallyhouse.llm.documents import collect_spans_by_document
from tallyhouse.llm.tokenizing import tokenizer_path
from tallyhouse.session import create_local_df, new_work_folder
from tests.llm.corpus import (
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def stored_ids(docs):
    output_dir = new_work_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(queries.WORD_TOKENIZER), end_id=1
    )
    return token_files.read_token_files(docs.sparkSession, output_dir).drop("start")


OPERATORS = {
    "secrets": lambda docs: collect_spans_by_document(
        docs, secret_scan.find_secrets(docs)
    ),
    "token_files": stored_ids,
    "simhash": simhash.near_duplicates,
    "packing": lambda docs: packing.pack(queries.build_token_pieces(docs), 2048).drop(
        "sequence_id", "offset"
    ),
    "privacy": lambda docs: collect_spans_by_document(
        docs, privacy.find_personal_data(docs, min_documents=9)
    ),
    "quality": lambda docs: quality.assess_quality(
        docs, quality.QualityModel(np.zeros(1 << quality.FEATURE_BITS))
    ),
    "byte_bpe": lambda docs: byte_bpe.encode(docs, tokenizer_path(queries.BYTE_RANKS)),
    "suffix_dedup": suffix_dedup.remove_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_with_non_null_id(spark, name):
    # The password and email address are fictitious.
    rows = [
        (1, f"password=made-up {generate_text(1, 30)}"),
        (1, f"{generate_text(2, 30)} ida@example.test"),
        (2, None),
    ]
    docs, null_id_docs = (
        create_local_df(spark, input_rows, "doc_id int, text string")
        for input_rows in (rows, [(None, rows[0][1])])
    )
    baseline_rows = collect_sorted_rows(OPERATORS[name](docs))
    duplicated_rows = collect_sorted_rows(
        OPERATORS[name](with_conflicting_columns(docs.union(docs).union(null_id_docs)))
    )
    assert len(baseline_rows) == 3 and duplicated_rows == [
        row for row in baseline_rows for _ in range(2)
    ]
