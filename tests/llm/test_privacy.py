"""Tests for detecting and redacting PII and quasi-identifiers. All people, places and addresses are fictitious."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import privacy
from tests.llm import plain
from tests.llm.corpus import documents, collect_sorted_rows

PII_FRAGMENTS = [*"a@.+-( _", "1", "25", "256", "4111", "x.y", "1.2.", "5550100"]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=30).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert [
        mention[:3] for mention in privacy.find_entity_mentions(text)
    ] == plain.personal_spans(text)


def test_scans_very_long_character_runs_without_truncation():
    text = "a" * 10**6 + " " + "1" * 10**6 + ".1.1.1 @x.y ida@example.test"
    assert list(privacy.find_entity_mentions(text)) == [
        ("email", len(text) - 16, len(text), "ida@example.test")
    ]


def test_quasi_identifiers_are_generalised_when_sufficient_and_otherwise_removed(spark):
    subject_texts = [
        "The Zyxwick harpist in 94107 is ida@example.test",
        "IDA@example.test is the zyxwick harpist in 94107, "
        + "and so on " * 9
        + "in Zyxwick",
    ]
    other_texts = [f"The harpist is in 9410{n % 5} and so on" for n in range(40)] + [
        "Oneoff 10.0.0.1"
    ]
    expected = [
        "The [REMOVED] harpist in 941* is [EMAIL]",
        "[EMAIL] is the [REMOVED] harpist in 941*, "
        + "and so on " * 9
        + "in [REMOVED]",
        *other_texts[:-1],
        "Oneoff [IP]",
    ]
    assert collect_sorted_rows(
        privacy.redact_personal_data(documents(spark, subject_texts + other_texts))
    ) == list(enumerate(expected))


def test_threshold_applies_to_ratio_of_pmi_to_information_content(spark):
    # The entity is in 2 of 32 documents (4 bits). The term is in those and 2 more, so its
    # pointwise mutual information (PMI) with the entity is 3 bits.
    docs = documents(spark, ["tuba 10.0.0.1"] * 2 + ["tuba"] * 2 + [None] * 28)
    flagged_counts = [
        privacy.find_personal_data(docs, threshold).filter("kind = 'term'").count()
        for threshold in (0.74, 0.76)
    ]
    assert flagged_counts == [2, 0]


def test_redacts_term_far_from_entity_mention(spark):
    filler = "and so on " * 200
    texts = [
        f"Zyxwick {filler}ida@example.test",
        f"ida@example.test {filler}zyxwick",
        *[filler] * 30,
    ]
    expected = [f"[REMOVED] {filler}[EMAIL]", f"[EMAIL] {filler}[REMOVED]", *texts[2:]]
    assert collect_sorted_rows(
        privacy.redact_personal_data(documents(spark, texts))
    ) == list(enumerate(expected))


def test_term_inside_mention_counts_as_cooccurrence(spark):
    texts = [
        "Zyxwick is zyxwick@example.test",
        "it is zyxwick@example.test",
        *["it is"] * 30,
    ]
    expected = ["[REMOVED] is [EMAIL]", "it is [EMAIL]", *texts[2:]]
    assert collect_sorted_rows(
        privacy.redact_personal_data(documents(spark, texts))
    ) == list(enumerate(expected))


@pytest.mark.parametrize("limit, min_documents", [(0.5, 2), (0.7, 3)])
def test_pruned_scoring_matches_brute_force(spark, limit, min_documents):
    rng = random.Random(6)
    entities = [set(rng.choices(range(30), k=rng.randint(0, 2))) for _ in range(150)]
    words = [
        [f"own{n}" for n in doc_entities if rng.random() < 0.7]
        + [f"w{n}" for n in rng.choices(range(600), k=25)]
        for doc_entities in entities
    ]
    texts = [
        " ".join([*doc_words, *(f"p{n}@example.test" for n in doc_entities)])
        for doc_words, doc_entities in zip(words, entities)
    ]
    doc_freq = Counter(item for items in (*entities, *words) for item in set(items))
    pair_freq = Counter(
        (entity, word)
        for doc_words, doc_entities in zip(words, entities)
        for word in set(doc_words)
        for entity in doc_entities
    )

    def is_quasi_identifier(entity: int, word: str) -> bool:
        n_cooccurrences = pair_freq[entity, word]
        information_content = math.log2(len(texts) / doc_freq[entity])
        return (
            n_cooccurrences >= min_documents
            and 1 + math.log2(n_cooccurrences / doc_freq[word]) / information_content
            > limit
        )

    expected = [
        (doc_id, *match.span())
        for doc_id, text in enumerate(texts)
        for match in re.finditer(r"\S+", text)
        if any(is_quasi_identifier(entity, match[0]) for entity in entities[doc_id])
    ]
    findings_df = privacy.find_personal_data(
        documents(spark, texts), limit, min_documents
    ).filter("kind = 'term'")
    assert (
        expected
        and collect_sorted_rows(findings_df.select("doc_id", "start", "end"))
        == expected
    )
