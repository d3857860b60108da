"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from datetime import datetime

import numpy as np

from holdfast.settings import MISSING_TOKENS
from holdfast.sources.feeds import COLUMN_TYPES, Feed

_CARRIAGE_RETURN_PLACEHOLDER = "\ue00d"


def auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every pair of churned and retained members."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def best_f1_threshold(labels: np.ndarray, scores: np.ndarray) -> float:
    def f1(threshold: float) -> float:
        predictions = scores >= threshold
        return (
            2
            * (predictions & (labels == 1)).sum()
            / max(predictions.sum() + labels.sum(), 1)
        )

    return max((percent / 100 for percent in range(10, 90)), key=f1)


def best_list_size(ranked_labels: np.ndarray, limit: float = 1500) -> int:
    sizes = range(50, min(limit, len(ranked_labels)), 50)
    return max(sizes, key=lambda n: 300 * ranked_labels[:n].sum() - 10 * n, default=200)


class ExactLogistic:
    """L2-regularized logistic regression on standardized inputs, fitted with Newton's method.

    Minimizes the summed log loss plus `penalty` times half the sum of squared coefficients.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        penalty: float = 1.0,
        unscaled: int = 0,
    ) -> None:
        """Fit the model. The last `unscaled` input columns are centered but not scaled."""
        inputs = np.asarray(inputs, float)
        labels = np.asarray(labels, float)
        self.mean = inputs.mean(axis=0)
        self.scale = np.where(np.ptp(inputs, axis=0) == 0, 1, inputs.std(axis=0))
        self.scale[len(self.scale) - unscaled :] = 1
        design_matrix = self._design(inputs)
        ridge = np.diag([penalty] * inputs.shape[1] + [0])
        self.weights = np.zeros(design_matrix.shape[1])
        for _ in range(50):
            p = self.score(inputs)
            hessian = (design_matrix.T * p * (1 - p)) @ design_matrix + ridge
            gradient = design_matrix.T @ (p - labels) + ridge @ self.weights
            self.weights -= np.linalg.solve(hessian, gradient)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -(self._design(inputs) * self.weights).sum(axis=1))
        )

    def _design(self, inputs: np.ndarray) -> np.ndarray:
        return np.c_[
            (np.asarray(inputs, float) - self.mean) / self.scale, np.ones(len(inputs))
        ]


def parse_delivered_file(content: bytes, feed: Feed) -> tuple[str, list[tuple], int]:
    """Parse a delivered file and return its status, accepted records and rejected record count."""
    if feed.file_name.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            (name,) = (name for name in archive.namelist() if not name.endswith("/"))
            content = archive.read(name)
            content.decode()
        except (zipfile.BadZipFile, ValueError):
            return "bad_archive", [], 0

    # Python's CSV reader treats a lone CR as a line ending, so replace it with a placeholder.
    text = re.sub("\r(?!\n)", _CARRIAGE_RETURN_PLACEHOLDER, content.decode("utf-8-sig"))
    reader = csv.reader(io.StringIO(text, newline=""))
    lines = (
        [field.replace(_CARRIAGE_RETURN_PLACEHOLDER, "\r") for field in row]
        for row in reader
    )
    header, *records = [line for line in lines if line] or [[]]
    if not set(feed.headings.values()) <= set(header):
        return "missing_column", [], 0
    accepted = []
    for record in records:
        try:
            fields = dict(zip(header, record, strict=True))
            accepted.append(
                tuple(
                    _parse_value(fields[h], COLUMN_TYPES[c])
                    for c, h in feed.headings.items()
                )
            )
        except ValueError:
            continue
    return "loaded", accepted, len(records) - len(accepted)


def _parse_value(text: str, data_type: str) -> object:
    if text in MISSING_TOKENS:
        return None
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        if not (re.fullmatch(r"[+-]?[0-9]+", text) and -limit <= int(text) < limit):
            raise ValueError(text)
        return int(text)
    parsed = datetime.strptime(
        text, "%Y-%m-%d" if data_type == "date" else "%Y-%m-%d %H:%M:%S"
    )
    value = parsed.date() if data_type == "date" else parsed
    if str(value) != text:
        raise ValueError(text)
    return value
