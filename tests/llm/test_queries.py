"""Compare each corpus query with its reference implementation on sample, edge-case and empty tables."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from tallyhouse.llm import queries
from tests.llm import plain
from tests.llm.corpus import read_column_by_id, collect_sorted_rows, read_texts_by_id

pytestmark = pytest.mark.parametrize(
    "data", ["corpus", "awkward_corpus", "no_corpus"], indirect=True
)


def test_archived_pages(spark, data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL)
        assert collect_sorted_rows(
            queries.archived_pages(spark, data).select(*expected.columns)
        ) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_findings, plain.secret_spans, ["assign", "access", "hex"]),
        (
            queries.personal_data_findings,
            plain.personal_spans,
            ["email", "ip", "card", "phone"],
        ),
    ],
    ids=["secrets", "personal_data"],
)
def test_span_reports(spark, data, query, find, kinds):
    texts = read_texts_by_id(data)
    result_df = query(spark, data)
    assert result_df.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    for (doc_id, text), (*actual_summary, actual_spans) in zip(
        texts.items(), collect_sorted_rows(result_df), strict=True
    ):
        spans = find(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert actual_summary == [
            doc_id,
            *counts,
            plain.sha256(plain.format_spans(spans)),
        ]
        assert ",".join(
            span for span in actual_spans.split(",") if span.split(":")[0] in kinds
        ) == plain.format_spans(spans)


def test_stored_tokens(spark, data):
    expected, start = [], 0
    for doc_id, text in read_texts_by_id(data).items():
        ids = [*plain.token_ids(text), 1]
        expected.append((doc_id, start, len(ids), plain.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.stored_tokens(spark, data)) == expected


def test_near_duplicate_groups(spark, data):
    fingerprints = {
        doc_id: plain.fingerprint(text)
        for doc_id, text in read_texts_by_id(data).items()
    }
    component_ids = plain.connected_components(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, data)) == expected


def test_nearest_neighbours(spark, data):
    vectors = {
        vec_id: vector
        for vec_id, vector in read_column_by_id(data, "embeddings", "embedding").items()
        if vector
        and any(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in collect_sorted_rows(
        queries.nearest_neighbours(spark, data)
    ):
        hits_by_query[query_id].append((vec_id, score))
        assert rank == len(hits_by_query[query_id])
    assert set(hits_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}

    n_true_positives = 0
    for query_id, hits in hits_by_query.items():
        ground_truth = plain.nearest_neighbours(vectors, query_id, len(vectors))
        assert len(hits) == 20 and hits == [hit for hit in ground_truth if hit in hits]
        n_true_positives += len(set(hits) & set(ground_truth[:20]))
    assert n_true_positives >= 0.9 * 20 * len(hits_by_query)


def test_packed_pieces(spark, data):
    expected = []
    for doc_id, text in read_texts_by_id(data).items():
        ids = [*plain.token_ids(text), 0]
        pieces = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, i, i * 2048, len(piece), plain.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    packed = queries.packed_pieces(spark, data).collect()
    assert sorted(tuple(piece)[:5] for piece in packed) == expected
    assert plain.count_sequences(packed, 2048) <= plain.best_fit_count(
        [piece.length for piece in packed], 2048
    )


def test_quality_verdicts(spark, data):
    actual = queries.quality_verdicts(spark, data).collect()
    expected = [
        (doc_id, *plain.quality_counts(text))
        for doc_id, text in read_texts_by_id(data).items()
    ]
    assert sorted(tuple(row)[:7] for row in actual) == expected
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in actual
    )


def test_byte_bpe_round_trip(spark, data):
    expected = []
    for doc_id, text in read_texts_by_id(data).items():
        ids = plain.byte_encoding().encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                plain.sha256(" ".join(map(str, ids))),
                plain.sha256(text),
            )
        )
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, data)) == expected


def test_repeated_passages(spark, data):
    texts, expected = read_texts_by_id(data), []
    for doc_id, (spans, remaining) in plain.remove_duplicate_spans(texts, 50).items():
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                plain.sha256(remaining),
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, data)) == expected
