"""Credential detection and redaction using regex patterns and randomness tests. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    TEXT_KEY,
    select_texts_with_hash,
    replace_spans,
    select_texts,
)
from tallyhouse.llm.randomness import (
    run_randomness_tests,
    with_spelling_test,
    with_randomness_flag,
)
from tallyhouse.llm.steps import CheckpointWriter
from tallyhouse.operators.joins import lookup_join, union_all

# Regex for each kind of secret. Matches of the last kind are reported only if they pass the randomness tests.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
MIN_ASSIGNED_CHARS = 6
PLACEHOLDER = "[SECRET]"

# Splitting a match on these patterns yields its base64url, base64 and alphanumeric substrings, respectively.
_SEPARATOR_PATTERNS = ["[+/]", "[_-]", "[+/_-]"]
_SHORT_WORD_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z]{2,15}+(?![A-Za-z0-9+/_-])"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return one row per secret with ``TEXT_KEY``, ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are zero-based and in code points. Each kind yields leftmost, non-overlapping matches over the full text;
    different kinds may overlap. An assignment's span includes the key name, and ``value_start`` is where the secret
    itself begins. A ``random`` token must contain a letter and not be rejected by ``randomness.with_randomness_flag``,
    which counts each distinct token in the corpus once. A match that fits no single encoding is split and tested in
    parts, and overlapping random parts are merged into one span.

    Empty text has no secrets, and duplicate rows are reported once. Null text is treated as empty. Rows with a null id
    and extra columns are ignored. Empty input returns no rows.
    """
    with CheckpointWriter(docs.sparkSession, docs.count()) as checkpoints:
        matches = checkpoints.store(_find_pattern_matches(docs))
        candidates = _extract_candidate_tokens(matches.filter("kind = 'random'"))
        scored_df = checkpoints.store(
            run_randomness_tests(candidates.select("token").distinct())
        )

        # Digit-free tokens are mostly words. Test them separately so they do not skew the threshold for the rest.
        has_digit = F.col("token").rlike("[0-9]")
        test_families = scored_df.filter(has_digit), checkpoints.store(
            with_spelling_test(scored_df.filter(~has_digit), _extract_short_words(docs))
        )
        flagged_df = union_all(
            with_randomness_flag(family, false_discovery_rate)
            for family in test_families
        )
        random_tokens = lookup_join(
            candidates,
            flagged_df.filter("is_random").select("token"),
            "token",
            "left_semi",
        )

        assigned_value = F.regexp_extract("token", PATTERNS["assign"], 2)
        value_length = F.length(
            F.when(F.col("kind") == "assign", assigned_value).otherwise(F.col("token"))
        )
        pattern_secrets = matches.filter("kind <> 'random'").filter(
            value_length >= MIN_ASSIGNED_CHARS
        )
        start_columns = {
            "start": F.col("end") - F.length("token"),
            "value_start": F.col("end") - value_length,
        }
        spans = pattern_secrets.withColumns(start_columns).select(
            *TEXT_KEY, "kind", "start", "end", "value_start"
        )
        return checkpoints.result(
            spans.unionByName(_merge_overlapping_spans(random_tokens))
        )


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return ``docs`` with the value of each secret in ``secrets`` replaced by ``PLACEHOLDER``."""
    return replace_spans(
        docs,
        secrets.withColumns(
            {"start": F.col("value_start"), "replacement": F.lit(PLACEHOLDER)}
        ),
    )


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Return each match as ``token`` with its ``end`` offset, computed as a running sum of match and gap lengths."""

    def extract_matches(kind: str, pattern: str) -> Column:
        gap_lengths = F.transform(
            F.split("text", pattern), lambda gap: F.length(gap)
        ).alias("gap")
        matches = F.arrays_zip(
            gap_lengths, F.regexp_extract_all("text", F.lit(pattern), 0).alias("token")
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.when(F.col("text").rlike(pattern), matches).alias("found"),
        )

    window = Window.partitionBy(*TEXT_KEY, "kind").orderBy("number")
    return (
        select_texts_with_hash(docs)
        .select(
            *TEXT_KEY,
            F.inline(
                F.array(
                    *(
                        extract_matches(kind, pattern)
                        for kind, pattern in PATTERNS.items()
                    )
                )
            ),
        )
        .select(*TEXT_KEY, "kind", F.posexplode("found").alias("number", "match"))
        .select(*TEXT_KEY, "kind", "number", "match.gap", "match.token")
        .filter(F.col("token").isNotNull())
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("token")).over(window).cast("int")
        )
        .drop("number", "gap")
    )


def _extract_candidate_tokens(matches: DataFrame) -> DataFrame:
    """Return each ``token`` to test with its ``end`` offset, splitting matches that mix base64 and base64url."""
    token = F.col("token")
    is_mixed = token.rlike("[+/]") & token.rlike("[_-]")
    window = Window.partitionBy(*TEXT_KEY, "start", "separator").orderBy("number")
    parts = (
        matches.filter(is_mixed)
        .withColumn("start", F.col("end") - F.length(token))
        .withColumn("separator", F.explode(F.lit(_SEPARATOR_PATTERNS)))
        .withColumn("parts", F.split(token, F.col("separator")))
        .select(
            *TEXT_KEY,
            "kind",
            "start",
            "separator",
            F.posexplode("parts").alias("number", "token"),
        )
        .withColumn(
            "end",
            (F.col("start") + F.sum(F.length(token) + 1).over(window) - 1).cast("int"),
        )
        .filter(token.rlike(PATTERNS["random"]))
    )
    return (
        matches.filter(~is_mixed)
        .unionByName(parts.select(*matches.columns))
        .filter(token.rlike("[A-Za-z]"))
    )


def _extract_short_words(docs: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the corpus that is too short to be a candidate token."""
    words = F.regexp_extract_all("text", F.lit(_SHORT_WORD_PATTERN), 0)
    return select_texts(docs).select(F.explode(words).alias("word")).distinct()


def _merge_overlapping_spans(tokens: DataFrame) -> DataFrame:
    """Merge each group of overlapping tokens into a single span."""
    window = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        tokens.withColumn("start", F.col("end") - F.length("token"))
        .withColumn("is_first", F.col("start") >= prev_max_end)
        .withColumn("group", F.count_if("is_first").over(window))
        .groupBy(*TEXT_KEY, "kind", "group")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("start").alias("value_start"),
        )
        .drop("group")
    )
