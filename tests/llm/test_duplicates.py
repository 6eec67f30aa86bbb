"""Tests for SimHash near-duplicate detection and suffix-array passage deduplication."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import simhash, suffix_dedup
from tallyhouse.llm.compression import compress_columns, decompress_columns
from tallyhouse.llm.suffix_sort import build_suffix_array
from tallyhouse.session import create_local_df
from tests import support
from tests.llm import plain
from tests.llm.corpus import (
    edge_case_texts,
    documents,
    generate_text,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 1024), (1, 3), (2, 1024), (2, 3), (3, 20)]
)
def test_components_match_reference_for_dense_clusters_and_chains(
    spark, max_distance, cell_size
):
    rng = random.Random(7)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for i in range(600):
        parent = fingerprints[0] if i % 3 == 0 else rng.choice(fingerprints[-3:])
        fingerprints.append(
            parent ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
    signed_rows = list(
        enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    )
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        components_df = simhash.find_duplicate_components(
            create_local_df(spark, signed_rows, "doc_id long, bits long"),
            max_distance,
            cell_size,
        )
    expected = plain.connected_components(dict(enumerate(fingerprints)), max_distance)
    assert dict(components_df.select("doc_id", "component_id").collect()) == expected


@given(st.integers(0, 2**64 - 1), st.integers(0, 2**64 - 1))
def test_pivot_differences_never_exceed_hamming_distance(left, right):
    distances = simhash.compute_pivot_distances(np.array([left, right], np.uint64))
    assert np.abs(distances[0] - distances[1]).max() <= (left ^ right).bit_count()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=7).map(str.encode), min_size=1, max_size=20),
        max_size=4,
    ),
    st.sampled_from([0, 1, 1_000_003]),
)
def test_suffix_array_is_sorted_despite_hash_collisions(groups, hash_base):
    suffixes = [suffix for group in groups for suffix in group]
    texts = np.frombuffer(
        b"".join(suffix.ljust(7, b"\0") for suffix in suffixes), np.uint8
    ).reshape(-1, 7)
    lengths, group_sizes = (
        np.array([len(item) for item in items], np.int64)
        for items in (suffixes, groups)
    )
    order, lcp = build_suffix_array(texts, lengths, group_sizes, hash_base)
    assert [suffixes[i] for i in order] == [
        suffix for group in groups for suffix in sorted(group)
    ]
    adjacent_pairs = [
        pair for group in map(sorted, groups) for pair in zip([b"", *group], group)
    ]
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


@pytest.mark.parametrize(
    "window, block_bytes, crowded_above",
    [(2, 999, 5), (13, 3000, 1), (50, 9000, 4), (77, 10**6, 99)],
)
def test_passage_dedup_matches_reference_regardless_of_partitioning(
    spark, window, block_bytes, crowded_above
):
    rng = random.Random(window)
    passages = ["".join(rng.choices("ab\0é", k=120)) for _ in range(5)] + [
        "a" * 200,
        "abc" * 70,
    ]
    snippets = (
        rng.choice(passages)[rng.randint(0, 90) :][: rng.randint(1, 150)]
        for _ in range(600)
    )
    texts = [
        "".join(parts) for parts in zip(snippets, snippets, snippets, snippets)
    ] + ["", passages[0]] * 20
    actual = suffix_dedup.remove_repeats(
        documents(spark, texts), window, block_bytes, crowded_above
    ).collect()
    expected = plain.remove_duplicate_spans(dict(enumerate(texts)), window)
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in actual
    } == expected


def test_texts_sharing_an_id_span_partitions_and_are_not_deduplicated_against_each_other(
    spark,
):
    passage = generate_text(0, 30)
    rows = [*((7, f"{i} {passage}") for i in range(200)), (8, passage)]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = suffix_dedup.remove_repeats(
            create_local_df(spark, rows, "doc_id long, text string"), block_bytes=2000
        )
        result = result.selectExpr(
            "doc_id", "n_removed", "spark_partition_id() AS task"
        ).collect()
    assert Counter((row.doc_id, row.n_removed) for row in result) == {
        (7, 0): 200,
        (8, len(passage.encode())): 1,
    }
    assert max(Counter(row.task for row in result).values()) < 150


@pytest.mark.parametrize("total_bytes", [100, 10**6, 10**9, 10**12, 10**14])
def test_block_count_bounds_bucket_skew_from_passage_in_every_block(total_bytes):
    n_blocks = suffix_dedup.count_blocks(total_bytes, min_bytes=50, block_bytes=4 << 20)
    block_bytes = total_bytes / n_blocks
    assert n_blocks <= block_bytes / 12
    assert block_bytes <= (4 << 20 if total_bytes <= 10**12 else 36 * 10**6)


def test_match_requires_full_window_within_one_earlier_document(spark):
    text = generate_text(1, 99).encode("ascii", "ignore").decode()
    texts = [text[:49], text[49:98], text[:98], text[200:250] * 2, f"<{text[200:250]}>"]
    result_df = suffix_dedup.remove_repeats(documents(spark, texts)).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_rows(result_df) == list(enumerate([0, 0, 0, 0, 50]))


def test_deduplicates_very_long_single_byte_runs(spark):
    result_df = suffix_dedup.remove_repeats(
        documents(spark, ["a" * 600_000, "b" + "a" * 600_000 + "c"])
    )
    assert collect_sorted_rows(result_df.select("doc_id", "n_removed")) == [
        (0, 0),
        (1, 600_000),
    ]


def test_passage_dedup_keeps_valid_utf8_and_drops_fully_removed_documents(spark):
    passage = generate_text(0, 60)
    docs = documents(spark, [f"é{passage}é", f"a©{passage}üb", passage, "", None])
    assert collect_sorted_rows(suffix_dedup.deduplicate_passages(docs)) == [
        (0, f"é{passage}é"),
        (1, "ab"),
        (3, ""),
        (4, None),
    ]


def test_texts_are_shuffled_once(spark, plan_of):
    result_df = suffix_dedup.remove_repeats(documents(spark, edge_case_texts()))
    result_df.collect()
    assert plan_of(result_df).count("ReusedExchange") == 2


@given(st.lists(st.none() | st.lists(st.binary(min_size=3, max_size=3)).map(b"".join)))
def test_column_compression_round_trip(values):
    table = pa.table(
        dict.fromkeys(["text", "records", "other"], pa.array(values, pa.binary()))
    )
    compressed = compress_columns(table, text=1, records=3)
    assert (
        compressed["other"] == table["other"]
        and decompress_columns(compressed, text=1, records=3) == table
    )
