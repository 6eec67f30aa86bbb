"""Statistical tests, as Spark expressions, of whether a token was drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each encoding's alphabet, split into character classes ("bands"). A token gets the first encoding that matches it.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
P_VALUE_COLUMNS = ("p_symbols", "p_bands", "p_runs", "p_serial")

# P-values are bucketed into this many bins per power of ten, which bounds the size of their histogram.
_GRID_STEPS = 200
_MIN_P_VALUE = 1e-30

# Words are lowercased, and all separators map to a single symbol.
_WORD_SYMBOLS = "_" + ascii_lowercase
_SEPARATOR_SHARE = 0.03
# English letter frequencies per 1,000 letters, used as a prior when the corpus has few words to learn from.
_LETTER_FREQUENCIES_PER_MILLE = (
    82,
    15,
    28,
    43,
    126,
    22,
    20,
    61,
    70,
    1,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    1,
    20,
    1,
)
_BIGRAM_PRIOR_COUNT = 50


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Return the ``encoding``, maximum entropy in ``bits`` and p-values of each ``token`` of two or more characters.

    The null hypothesis is that the symbols are uniform and independent. Chi-squared tests check the symbol and
    character class frequencies, a runs test checks transitions between the two halves of the alphabet, and a serial
    test checks the correlation of adjacent symbols. ``p_value`` combines all four using Fisher's method. Tokens that
    match no encoding are dropped.
    """
    token = F.col("token")
    encoding_matches = [
        F.when(token.rlike(f"^[{re.escape(''.join(bands))}]+$"), name)
        for name, bands in ENCODINGS.items()
    ]
    bands = F.create_map(
        *(
            part
            for name, bands in ENCODINGS.items()
            for part in (F.lit(name), F.lit(list(bands)))
        )
    )
    classified_df = (
        tokens.select("token", F.coalesce(*encoding_matches).alias("encoding"))
        .filter(F.col("encoding").isNotNull() & (F.length(token) > 1))
        .withColumn("bands", bands[F.col("encoding")])
        .withColumn("alphabet", F.array_join("bands", ""))
    )
    length = F.length(token).cast("double")
    alphabet_size = F.length("alphabet")

    def chi_squared_p_value(char_classes: Column) -> Column:
        def chi_squared_term(chars: Column) -> Column:
            observed = length - F.length(
                F.call_function("translate", token, chars, F.lit(""))
            )
            expected = length * F.length(chars) / alphabet_size
            return F.pow(observed - expected, 2) / expected

        return _chi_squared_tail(
            _array_sum(F.transform(char_classes, chi_squared_term)),
            F.size(char_classes) - 1,
        )

    # Symbol values are centred on zero, so the product of adjacent values is negative at a run boundary.
    values = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, "alphabet") - (alphabet_size + 1) / 2,
    )
    n_pairs = F.length(token) - 1
    products = F.zip_with(
        F.slice("values", 1, n_pairs), F.slice("values", 2, n_pairs), lambda x, y: x * y
    )
    n_sign_changes = F.size(F.filter("products", lambda product: product < 0))
    scored_df = classified_df.withColumn("values", values).withColumn(
        "products", products
    )
    scored_df = scored_df.select(
        "token",
        "encoding",
        (length * F.log2(alphabet_size)).alias("bits"),
        chi_squared_p_value(F.split("alphabet", "")).alias("p_symbols"),
        chi_squared_p_value(F.col("bands")).alias("p_bands"),
        _two_sided_p_value((2.0 * n_sign_changes - n_pairs) / F.sqrt(n_pairs)).alias(
            "p_runs"
        ),
        _two_sided_p_value(
            _array_sum(F.col("products"))
            / ((alphabet_size * alphabet_size - 1) / 12)
            / F.sqrt(n_pairs)
        ).alias("p_serial"),
    )
    half_statistic = -reduce(
        add, (F.log(F.greatest(name, F.lit(_MIN_P_VALUE))) for name in P_VALUE_COLUMNS)
    )
    fisher_p_value = F.exp(-half_statistic) * reduce(
        add,
        (
            F.pow(half_statistic, k) / math.factorial(k)
            for k in range(len(P_VALUE_COLUMNS))
        ),
    )
    return scored_df.withColumn("p_value", fisher_p_value)


def with_spelling_test(scored_df: DataFrame, words: DataFrame) -> DataFrame:
    """Update the ``p_value`` of digit-free tokens with a test of how much they resemble the ``word`` values given.

    The randomness tests alone lack the power to distinguish a long word from a short key. This test divides a token's
    likelihood as a random string by its likelihood as a word, which is a valid p-value by Markov's inequality. The
    word model is an equal mixture of a character bigram model fitted on ``words`` and English letter frequencies, so
    English words are still distinguished from keys in a non-English corpus. The two p-values are combined with a
    Bonferroni correction.
    """
    symbols = F.split(
        F.concat(F.lit("_"), F.translate(F.lower("token"), "+/-", "___")), ""
    )
    codes = F.transform(
        symbols, lambda symbol: F.position(symbol, F.lit(_WORD_SYMBOLS)) - 1
    )
    length = F.length("token")
    prev_codes = F.slice("codes", 1, length)
    next_codes = F.slice("codes", 2, length)

    def total_surprisal(bigram_counts: Mapping[str, int]) -> Column:
        surprisals = F.expr(
            f"array({', '.join(f'{bits}D' for bits in _bigram_surprisal(bigram_counts))})"
        )
        return _array_sum(
            F.zip_with(
                prev_codes,
                next_codes,
                lambda x, y: surprisals[x * len(_WORD_SYMBOLS) + y],
            )
        )

    word_bits = F.least(total_surprisal(_count_bigrams(words)), total_surprisal({})) + 1
    # The word model ignores case, so subtract one bit per character for mixed-case alphabets.
    mixed_case_encodings = [
        name
        for name, bands in ENCODINGS.items()
        if {ascii_lowercase, ascii_uppercase} <= set(bands)
    ]
    random_bits = F.col("bits") - F.when(
        F.col("encoding").isin(mixed_case_encodings), length
    ).otherwise(0)
    p_value = F.least(
        2 * F.col("p_value"), 2 * F.pow(2, word_bits - random_bits), F.lit(1.0)
    )
    return (
        scored_df.withColumn("codes", codes)
        .withColumn("p_value", p_value)
        .drop("codes")
    )


def with_randomness_flag(
    scored_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Add ``is_random``, which is false where the Benjamini-Hochberg procedure rejects the null hypothesis.

    At most about ``false_discovery_rate`` of the rejected tokens are truly random. Test power grows with token length,
    so the procedure runs separately per power-of-two length bucket. Short words therefore never determine the
    threshold for long keys.
    """
    bucketed_df = scored_df.withColumns(
        {
            "length_class": F.floor(F.log2(F.length("token"))),
            "level": F.floor(
                -_GRID_STEPS * F.log10(F.greatest("p_value", F.lit(_MIN_P_VALUE)))
            ),
        }
    )
    window = Window.partitionBy("length_class")
    cumulative_share = F.sum("count").over(window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(window)
    cutoffs = (
        bucketed_df.groupBy("length_class", "level")
        .count()
        .withColumn("share", cumulative_share)
        .filter(
            F.pow(10, -F.col("level") / _GRID_STEPS)
            <= false_discovery_rate * F.col("share")
        )
        .groupBy("length_class")
        .agg(F.min("level").alias("cutoff"))
    )
    is_random = F.coalesce(F.col("level") < F.col("cutoff"), F.lit(True)).alias(
        "is_random"
    )
    return bucketed_df.join(F.broadcast(cutoffs), "length_class", "left").select(
        *scored_df.columns, is_random
    )


def _count_bigrams(words: DataFrame) -> dict[str, int]:
    """Count the occurrences of each ``_WORD_SYMBOLS`` bigram across all words."""
    bigrams = F.regexp_extract_all(
        F.concat(F.lit("_"), F.lower("word")), F.lit("(?=(..))")
    )
    return dict(
        words.select(F.explode(bigrams).alias("pair")).groupBy("pair").count().collect()
    )


def _bigram_surprisal(bigram_counts: Mapping[str, int]) -> list[float]:
    """Return the surprisal in bits of each ``_WORD_SYMBOLS`` transition, as a flattened row-major matrix."""
    surprisals = []
    for first in _WORD_SYMBOLS:
        smoothed_counts = [
            bigram_counts.get(first + second, 0) + _BIGRAM_PRIOR_COUNT * n / 1000
            for second, n in zip(ascii_lowercase, _LETTER_FREQUENCIES_PER_MILLE)
        ]
        probabilities = [
            _SEPARATOR_SHARE,
            *(
                (1 - _SEPARATOR_SHARE) * count / sum(smoothed_counts)
                for count in smoothed_counts
            ),
        ]
        surprisals += [-math.log2(probability) for probability in probabilities]
    return surprisals


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _two_sided_p_value(z_score: Column) -> Column:
    return F.least(2 * _normal_tail(F.abs(z_score)), F.lit(1.0))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail with the Borjesson-Sundberg formula (relative error under 0.3% everywhere)."""

    def upper_tail(z: Column) -> Column:
        tail_probability = F.exp(-z * z / 2) / (
            math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    # Bind the z-score to a lambda argument so that Spark evaluates it only once.
    return F.transform(F.array(z_score), upper_tail)[0]
