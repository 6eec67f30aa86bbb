"""Quality filtering with heuristic rules and a calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tallyhouse.llm import tasks
from tallyhouse.llm.documents import wrap_rows, select_texts, unwrap_rows
from tallyhouse.llm.ranking import sample_by_hash

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

FEATURE_BITS = 18
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3, 4)

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram weights, plus the slope and intercept that map a raw score to log-odds of good quality."""

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(
            self.slope * _SparseFeatureMatrix(texts).times(self.weights)
            + self.intercept
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Train a classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1), ignoring other values and conflicting labels.

    The training sample holds at most ``max_rows`` untruncated texts and at most ``max_bytes`` in total. A quarter of
    each class is held out for calibration. If either class has fewer than two examples, all probabilities are 0.5.
    For duplicate ids, the lexicographically smallest text is used.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("quality").alias("good"))
        .filter(F.col("good").isin(0, 1))
        .join(select_texts(docs).select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        sample_by_hash(valid_labels, "doc_id", max_rows, valid_labels.count())
    )
    examples = (
        select_texts(docs)
        .join(sampled_labels, "doc_id")
        .filter(F.octet_length("text") <= max_bytes)
    )
    examples = examples.groupBy("doc_id", "good").agg(F.min("text").alias("text"))
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.orderBy(F.xxhash64("doc_id", "text"))
    )
    sample = (
        examples.withColumn("filled", cumulative_bytes)
        .filter(F.col("filled") <= max_bytes)
        .toArrow()
    )
    sample = sample.sort_by(
        [("good", "ascending"), ("filled", "ascending"), ("doc_id", "ascending")]
    )

    targets = sample["good"].to_numpy()
    class_sizes = np.bincount(targets.astype(int), minlength=2)
    if class_sizes.min() < 2:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32))
    is_holdout = tasks.segment_positions(class_sizes) % _HOLDOUT_INTERVAL == 0
    weights = _fit_weights(
        _SparseFeatureMatrix(sample["text"].filter(~is_holdout).to_pylist()),
        targets[~is_holdout],
    )
    scores = _SparseFeatureMatrix(sample["text"].filter(is_holdout).to_pylist()).times(
        weights
    )
    return QualityModel(weights, *_calibrate(scores, targets[is_holdout]))


def assess_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``probability``, ``base_failed`` and ``kept`` for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words covered by 8-word windows that occur more than once. A text fails the base
    rules if it has fewer than 20 words (including empty text) or more than 30% repeated words. It is kept if it
    passes them and its ``probability`` of good quality is at least ``threshold``.

    Texts are not truncated, and rows with duplicate ids are scored independently. Null text is treated as empty.
    Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    return _add_quality_columns(select_texts(docs), ["doc_id"], model, threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that ``assess_quality`` marks as ``kept``, without a shuffle."""
    wrapped_df = wrap_rows(docs)
    return unwrap_rows(
        _add_quality_columns(wrapped_df, wrapped_df.columns, model, threshold).filter(
            "kept"
        )
    )


def _add_quality_columns(
    df: DataFrame, carried: list[str], model: QualityModel, threshold: float
) -> DataFrame:
    fields = [
        *(df.schema[name] for name in carried),
        *(StructField(name, LongType()) for name in COUNT_COLUMNS),
    ]
    schema = StructType([*fields, StructField("probability", DoubleType())])
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    return (
        tasks.map_slices(df, partial(_score_batch, carried, model), schema)
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))
    )


def _score_batch(
    carried: list[str], model: QualityModel, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    counts = dict(
        zip(
            COUNT_COLUMNS,
            np.array([_compute_text_stats(text) for text in texts], np.int64).T,
        )
    )
    passthrough_columns = {name: batch[name] for name in carried}
    return pa.record_batch(
        passthrough_columns | counts | {"probability": model.probabilities(texts)}
    )


def _compute_text_stats(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_spaces, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITE_SPACE, SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    window_counts = Counter(windows)
    if len(window_counts) == len(windows):
        return 0
    starts = [
        start for start, window in enumerate(windows) if window_counts[window] > 1
    ]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


class _SparseFeatureMatrix:
    """Sparse matrix of L2-normalized hashed n-gram counts, with one row per text."""

    def __init__(self, texts: list[str]):
        rows = [np.unique(_buckets(text), return_counts=True) for text in texts]
        self._lengths = np.array([len(buckets) for buckets, _ in rows])
        self._buckets = np.concatenate([buckets for buckets, _ in rows], dtype=np.intp)
        self._values = np.concatenate(
            [counts / np.sqrt(counts @ counts) for _, counts in rows], dtype=np.float32
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self._buckets) * self._values
        return np.add.reduceat(
            products, tasks.lengths_to_offsets(self._lengths)[:-1]
        ).astype(np.float64)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._buckets,
            np.repeat(row_weights, self._lengths) * self._values,
            1 << FEATURE_BITS,
        )


def _buckets(text: str) -> np.ndarray:
    """Return the hash bucket of each n-gram. Text is padded with spaces, so even an empty string has a feature."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    word_hashes = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint32)
    # Bigrams of the same word twice also share one feature, so repetition is detected for unseen words too.
    hashes = [
        np.zeros(np.count_nonzero(word_hashes[1:] == word_hashes[:-1]), np.uint32)
    ]
    for tokens, ngram_sizes in (
        (code_points, CHAR_NGRAM_SIZES),
        (word_hashes, WORD_NGRAM_SIZES),
    ):
        ngram_hashes = tokens * _HASH_MULTIPLIER
        for n in range(1, max(ngram_sizes) + 1):
            if n > 1:
                ngram_hashes = (ngram_hashes[:-1] + tokens[n - 1 :]) * _HASH_MULTIPLIER
            if n in ngram_sizes:
                hashes.append(ngram_hashes)
    return np.concatenate(hashes) >> (32 - FEATURE_BITS)


def _fit_weights(
    features: _SparseFeatureMatrix,
    labels: np.ndarray,
    n_steps: int = 60,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Fit logistic regression with Nesterov accelerated gradient. Unit-norm rows make the fixed step size safe."""
    weights = lookahead = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    for step in range(n_steps):
        errors = (
            _sigmoid(features.times(lookahead[:-1]) + lookahead[-1]) - labels
        ) / len(labels)
        gradient = np.append(
            features.transposed_times(errors) + l2_penalty * lookahead[:-1],
            errors.sum(),
        )
        prev_weights = weights
        weights = lookahead - 2 * gradient.astype(np.float32)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1]


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept with Platt scaling. Smoothed targets keep them finite when the classes are separable."""
    targets = np.where(
        labels == 1,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
