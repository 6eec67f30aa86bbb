"""Tests for secret detection and redaction. All keys and passwords are fictitious or randomly generated."""

from __future__ import annotations

import math
import random
import re
from statistics import NormalDist

import pytest

from tallyhouse.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    with_randomness_flag,
)
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets
from tallyhouse.session import create_local_df
from tests.llm.corpus import documents, collect_sorted_rows, generate_substring_text

NON_SECRET_TOKENS = [
    "AbstractSingletonProxyFactoryBean2",
    "0123456789abcdefghijklmnopqrstuv",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "src/main/resources/log4j2-defaults",
    "internationalizationandlocalization101",
    "release-2026-03-08-candidate-number-1",
]


def random_tokens(count: int) -> list[str]:
    rng = random.Random(3)
    alphabets = ["".join(char_ranges) for char_ranges in ENCODINGS.values()]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(32, 90)))
        for _ in range(count)
    ]


def test_randomness_p_values_match_reference_formulas(spark):
    token = "9f3a0c17e5b2d8460ffa3c9b1d7e25a0"
    centred_values = [int(digit, 16) - 7.5 for digit in token]
    lag_products = [x * y for x, y in zip(centred_values, centred_values[1:])]
    n_sign_changes = sum(product < 0 for product in lag_products)
    half_chi2 = (
        sum((token.count(digit) - 2) ** 2 / 2 for digit in "0123456789abcdef") / 2
    )
    chi2_p_value = math.erfc(half_chi2**0.5) + math.exp(-half_chi2) * sum(
        half_chi2 ** (n + 0.5) / math.gamma(n + 1.5) for n in range(7)
    )

    (result,) = run_randomness_tests(
        create_local_df(spark, [(token,), ("no encoding!",), (None,)], "token string")
    ).collect()
    assert (result.encoding, result.bits) == ("hex", 128)
    assert result.p_symbols == pytest.approx(chi2_p_value, abs=0.005)
    assert result.p_runs == pytest.approx(
        2 * NormalDist().cdf(-abs(2 * n_sign_changes - 31) / 31**0.5), rel=0.005
    )
    assert result.p_serial == pytest.approx(
        2 * NormalDist().cdf(-abs(sum(lag_products)) / 21.25 / 31**0.5), rel=0.005
    )


def test_randomness_flag_applies_benjamini_hochberg_per_length_bucket(spark):
    rng = random.Random(2)
    rows = [
        (f"{n:0{length}d}", 10 ** -((rng.randint(0, upper_bound) + 0.01) / 200))
        for length, upper_bound in ((20, 900), (40, 420), (70, 100))
        for n in range(300)
    ]
    expected = []
    for length in (20, 40, 70):
        sorted_p_values = sorted(p for token, p in rows if len(token) == length)
        cutoff = max(
            (p for rank, p in enumerate(sorted_p_values, 1) if p <= 0.05 * rank / 300),
            default=0,
        )
        expected += [(token, p > cutoff) for token, p in rows if len(token) == length]
    flagged_df = with_randomness_flag(
        create_local_df(spark, rows, "token string, p_value double"), 0.05
    )
    assert collect_sorted_rows(flagged_df.select("token", "is_random")) == sorted(
        expected
    )


def test_detects_random_keys_and_ignores_non_secret_tokens(spark):
    texts = [
        f"😀 see {token}, then" for token in (*NON_SECRET_TOKENS, *random_tokens(1000))
    ]
    findings = find_secrets(documents(spark, texts)).where("kind = 'random'").collect()
    assert all(
        (row.start, row.end) == (6, len(texts[row.doc_id]) - 6) for row in findings
    )
    assert (
        min(row.doc_id for row in findings) >= len(NON_SECRET_TOKENS)
        and len(findings) >= 980
    )


def test_detects_short_letter_only_and_path_embedded_keys_but_not_long_words(spark):
    # Fake keys, as (prefix, key, suffix) tuples.
    keys = [
        ("see ", "qZxKwBvTnRjLpYcHmDgW", "."),
        ("see ", "XKQZBWJDVGTFYPCM", "."),
        ("see ", "k7Qx2MvB9zTd4LpW", "."),
        ("see ", "Q7XK2MZB5WJD3TGV", "."),
        (
            "😀 https://example.test/downloads/attachments/",
            "h3K-x9Qm_Zt7Lw2BvR8cYn4D",
            "?page=2",
        ),
        ("😀 internationalization-settings-", "h3K+x9Qm/Zt7Lw2BvR8cYn4D", ""),
        # Starts as base64url and ends as base64. Either match could be the key, so one span covers both.
        (
            "😀 https://example.test/downloads/attachments/",
            "h3K-x9Qm_Zt7Lw2BvR8cYn4D/index",
            "",
        ),
    ]
    words = [
        "responsibilities",
        "INTERNATIONALIZATION",
        "getElementsByTagName",
        "docs/getting-started-guide/index",
    ]
    findings_df = find_secrets(
        documents(spark, [*map("".join, keys), *words, "4111111111111111"])
    )
    expected = [
        (doc_id, "random", len(prefix), len(prefix + key))
        for doc_id, (prefix, key, _) in enumerate(keys)
    ]
    assert (
        collect_sorted_rows(findings_df.select("doc_id", "kind", "start", "end"))
        == expected
    )


def test_spelling_model_also_trains_on_texts_without_candidate_tokens(spark):
    # A long word in a synthetic language, and a text made of short words in the same language.
    word = "qZxKwBvTnRjLpYcHmDgW"
    assert find_secrets(documents(spark, [word])).count() == 1
    assert find_secrets(
        documents(spark, [word, generate_substring_text(word)])
    ).isEmpty()


def test_redaction_masks_each_value_once_and_preserves_key_names(spark):
    text_with_secrets = f'😀 token = "{"9f3a0c17e5b2d846" * 2}" é AKIA{"Q7" * 8}'
    docs = documents(
        spark, [text_with_secrets, "password: hunter22 x " * 20_000, "clean", None]
    )
    expected = [
        '😀 token = "[SECRET]" é [SECRET]',
        "password: [SECRET] x " * 20_000,
        "clean",
        None,
    ]
    assert collect_sorted_rows(redact_secrets(docs, find_secrets(docs))) == list(
        enumerate(expected)
    )


def test_scan_and_redaction_use_no_python_udfs(spark, written_plans):
    docs = documents(spark, ["secret=made-up"])
    plans = written_plans(lambda: redact_secrets(docs, find_secrets(docs)).write)
    assert "regexp_extract_all" in plans and not re.search(
        "Python|Pandas|Arrow|RDD", plans
    )
