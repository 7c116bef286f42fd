"""Logistic regression text classifier using character class, word and repetition features."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from rentmill.llm import words
from rentmill.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    make_text_udf,
    to_utf8_buffers,
)

# Byte-level character classes. The last pattern is a catch-all.
_CHAR_CLASSES = [
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"[\n\r]",
    rb"[.,;:]",
    rb"[!?]",
    rb"['\"()-]",
    rb"[|/\\_]",
    rb"[#$%&*+=@^~`]",
    rb"[][{}<>]",
    rb"[\x00-\xFF]",
]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        class_id
        for class_id, pattern in enumerate(_CHAR_CLASSES)
        if re.match(pattern, bytes([code]))
    )
    for code in range(256)
)
_NUM_FEATURES = 2 * len(_CHAR_CLASSES) + 5
_NEWTON_STEPS, _TOLERANCE = 100, 1e-8


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a vector of finite features for each full text. Null text is treated as empty."""
    data, offsets = to_utf8_buffers(texts)
    counts = np.zeros((len(texts), len(_CHAR_CLASSES)))
    for row, start, stop in zip(counts, offsets, offsets[1:]):
        for slice_start in range(start, stop, SLICE_BYTES):
            class_ids = (
                data[slice_start : min(slice_start + SLICE_BYTES, stop)]
                .tobytes()
                .translate(_BYTE_TO_CHAR_CLASS)
            )
            row += np.bincount(
                np.frombuffer(class_ids, np.uint8), minlength=len(_CHAR_CLASSES)
            )
    # Smoothing constants prevent extreme feature values for very short texts.
    n_bytes = np.diff(offsets)
    class_ratios = counts / (n_bytes[:, None] + 20)
    word_hashes = words.hash_words(texts, words.PUNCTUATION_SPLIT_TABLE)
    n_words = np.diff(word_hashes.offsets)

    def compute_repetition_ratio(width: int) -> np.ndarray:
        shingles = words.hash_shingles(word_hashes, width)
        n_duplicates = np.diff(shingles.offsets) - np.diff(
            words.distinct(shingles).offsets
        )
        return n_duplicates / (n_words + 5)

    log_word_length = np.log((counts[:, :3].sum(axis=1) + 25) / (n_words + 5))
    text_stats = [
        np.log1p(n_bytes),
        log_word_length,
        *map(compute_repetition_ratio, (1, 2, 5)),
    ]
    return np.column_stack([class_ratios, np.sqrt(class_ratios), *text_stats])


class TextClassifier:
    """Fitted weights for :func:`extract_features` and the training set's positive label rate."""

    def __init__(self, weights: np.ndarray, intercept: float, base_rate: float):
        self.weights = weights
        self.intercept = intercept
        self.base_rate = base_rate

    @classmethod
    def fit(
        cls, training_df: DataFrame, max_rows: int, penalty: float = 1.0
    ) -> TextClassifier:
        """Fit on up to ``max_rows`` rows of ``text`` and ``label`` (0 to 1), with an L2 penalty.

        If the training set is empty, the model predicts a probability of 0.5 for every text.
        """

        def featurize(texts: pa.Array) -> pa.Array:
            return to_list_array(
                np.arange(len(texts) + 1) * _NUM_FEATURES,
                extract_features(texts).ravel(),
            )

        features_col = make_text_udf(featurize, "array<double>")("text").alias(
            "features"
        )
        table = training_df.select("label", features_col).limit(max_rows).toArrow()
        labels = table["label"].to_numpy()
        if not len(labels):
            return cls(np.zeros(_NUM_FEATURES), 0.0, 0.5)
        features = (
            pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
        )
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([np.ones(len(features)), (features - mean) / scale])
        coefficients = _fit_logistic_regression(design, labels, penalty)
        weights = coefficients[1:] / scale
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        return cls(weights, float(coefficients[0] - mean @ weights), float(base_rate))

    def log_odds(self, text: Column | str) -> Column:
        """Return the predicted log odds of a positive label."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                (extract_features(texts) * self.weights).sum(axis=1) + self.intercept
            )

        return make_text_udf(predict, "double")(text)


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the weights using Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - labels) + penalty * weights
        hessian = design.T * (probs * (1 - probs)) @ design + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _TOLERANCE * len(labels):
            return weights - step
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    raise ArithmeticError(f"the classifier did not converge in {_NEWTON_STEPS} steps")
