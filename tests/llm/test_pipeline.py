"""Tests for the corpus pipeline and its stages. The password in the test data is fictitious."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tallyhouse.llm.queries import read_table
from tallyhouse.session import create_local_df, materialize
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    collect_sorted_rows,
    generate_substring_text,
    with_conflicting_columns,
)
from tests.support import losing_executors


def texts_in(docs) -> dict[int, str]:
    return dict(docs.select("doc_id", "text").collect())


def test_each_stage_processes_previous_stage_output(spark, corpus):
    stage_dfs = [read_table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    packed = stage_dfs.pop().collect()
    assert all(
        docs.dtypes == stage_dfs[0].dtypes
        and docs.filter("n_chars <> length(text)").isEmpty()
        for docs in stage_dfs
    )
    raw, filtered, deduped, trimmed, redacted = map(texts_in, stage_dfs)

    labels = dict(
        read_table(spark, corpus, "labels").select("doc_id", "quality").collect()
    )
    eligible_ids = [
        doc_id for doc_id in labels if not plain.quality_counts(raw[doc_id])[-1]
    ]
    assert sum(
        (doc_id in filtered) == labels[doc_id] for doc_id in eligible_ids
    ) >= 0.99 * len(eligible_ids)

    canonical_ids = set(
        plain.connected_components(
            {doc_id: plain.fingerprint(text) for doc_id, text in filtered.items()}, 2
        ).values()
    )
    assert deduped == {doc_id: raw[doc_id] for doc_id in canonical_ids} != filtered

    span_results = plain.remove_duplicate_spans(deduped, 50)
    assert (
        trimmed
        == {
            doc_id: remaining.decode(errors="ignore")
            for doc_id, (_, remaining) in span_results.items()
            if remaining
        }
        != deduped
    )

    changed_ids = {doc_id for doc_id in trimmed if redacted[doc_id] != trimmed[doc_id]}
    assert changed_ids and changed_ids == {
        doc_id for doc_id in trimmed if plain.secret_spans(trimmed[doc_id])
    }
    assert not any(map(plain.secret_spans, redacted.values()))

    n_tokens = Counter()
    for piece in packed:
        n_tokens[piece.doc_id] += piece.length
    assert n_tokens == {
        doc_id: len(plain.token_ids(text)) + 1 for doc_id, text in redacted.items()
    }
    assert plain.count_sequences(packed, 2048) <= 1.01 * n_tokens.total() / 2048 + 1

    with losing_executors(spark, after_seconds=[1, 2, 3, 4, 5, 6]):
        rerun = corpus_pipeline.run(spark, corpus).collect()
    assert sorted(tuple(piece)[:5] for piece in rerun) == sorted(
        tuple(piece)[:5] for piece in packed
    )
    assert plain.count_sequences(rerun, 2048) == plain.count_sequences(packed, 2048)


TEXT_WITH_SECRET = f"password=made-up {generate_text(1, 30)}"
LONG_TEXT = generate_text(2, 200_000)
EDGE_CASE_ROWS = [
    (1, TEXT_WITH_SECRET),
    (1, TEXT_WITH_SECRET),
    (2, TEXT_WITH_SECRET),
    (3, None),
    (4, ""),
    (5, LONG_TEXT),
]


@pytest.mark.parametrize(
    "stage, expected",
    [
        (corpus_pipeline.keep_good_documents, [*EDGE_CASE_ROWS[:3], (5, LONG_TEXT)]),
        (
            corpus_pipeline.drop_near_duplicates,
            [(1, TEXT_WITH_SECRET), (3, None), (5, LONG_TEXT)],
        ),
        (
            corpus_pipeline.cut_repeated_passages,
            EDGE_CASE_ROWS[:2] + EDGE_CASE_ROWS[3:],
        ),
        (
            corpus_pipeline.redact_secrets,
            [
                (doc_id, text and text.replace("made-up", "[SECRET]"))
                for doc_id, text in EDGE_CASE_ROWS
            ],
        ),
    ],
)
def test_stage_preserves_extra_columns_with_conflicting_names(
    spark, no_corpus, stage, expected
):
    docs = with_conflicting_columns(
        create_local_df(
            spark,
            [*EDGE_CASE_ROWS, (None, TEXT_WITH_SECRET)],
            "doc_id int, text string",
        )
    )
    result_df = stage(spark, docs, no_corpus)
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_redaction_preserves_long_corpus_and_english_words(spark, no_corpus):
    # A fake key, and words from two synthetic languages.
    key = "XKQZBWJDVGTFYPCM"
    word = "qZxKwBvTnRjLpYcHmDgW"
    foreign_text = " ".join(
        f"{a}u{b}u{c}u{d}u" for a, b, c, d in product("aeilnost", repeat=4)
    )
    texts = [
        f"{foreign_text} internationalisation",
        word,
        generate_substring_text(word),
    ]
    redacted_df = corpus_pipeline.redact_secrets(
        spark, documents(spark, [*texts, key]), no_corpus
    )
    assert collect_sorted_rows(redacted_df) == list(enumerate([*texts, "[SECRET]"]))


@pytest.mark.parametrize(
    "data, has_rows",
    [("no_corpus", False), ("awkward_corpus", True)],
    indirect=["data"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, data, has_rows):
    assert (
        bool(plain.count_sequences(corpus_pipeline.run(spark, data).collect(), 2048))
        == has_rows
    )


def test_failed_run_resumes_from_last_checkpoint(
    spark, awkward_corpus, no_corpus, tmp_path, monkeypatch
):
    call_counts = Counter()

    def make_counting_stage(name: str, *conditions: str):
        def stage(spark, docs, sf_dir):
            call_counts[name] += 1
            return docs.filter(conditions[call_counts[name] - 1])

        return name, stage

    # Force the second stage's first write to fail.
    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    stages = [
        make_counting_stage("first", "doc_id > 0"),
        make_counting_stage("second", failing_condition, "doc_id < 99"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, awkward_corpus, str(tmp_path))
    results = corpus_pipeline.run_with_checkpoints(spark, awkward_corpus, str(tmp_path))

    expected_df = read_table(spark, awkward_corpus, "documents").filter(
        "doc_id BETWEEN 1 AND 98"
    )
    assert (
        call_counts == {"first": 1, "second": 2}
        and collect_sorted_rows(results["second"])
        == collect_sorted_rows(expected_df)
        != []
    )
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_with_checkpoints(spark, no_corpus, str(tmp_path))
