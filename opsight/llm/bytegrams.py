"""Byte trigrams of texts: hashed profiles and the linear models trained on them."""

from __future__ import annotations

import numpy as np

DIMENSIONS = 4096
# Bytes taken at a time, so memory doesn't follow the longest text.
BLOCK = 1 << 20


def trigrams(data: bytes):
    """Codes of all runs of three bytes, in blocks."""
    for at in range(0, max(len(data) - 2, 0), BLOCK):
        b = np.frombuffer(data[at : at + BLOCK + 2], np.uint8).astype(np.uint32)
        yield b[:-2] << 16 | b[1:-1] << 8 | b[2:]


def profile(data: bytes) -> np.ndarray:
    """Square roots of the shares of hashed trigrams: a vector of length 1, or 0 for texts under three bytes."""
    counts = np.zeros(DIMENSIONS)
    for codes in trigrams(data):
        counts += np.bincount((codes * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMENSIONS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def _fit(rows: np.ndarray, slope, steps: int, decay: float = 1e-4) -> np.ndarray:
    """Accelerated gradient descent on a mean loss with slope at most 2 per squared length, plus decay."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for n in range(steps):
        step = ahead - (rows.T @ slope(rows @ ahead) / len(rows) + decay * ahead) / 4
        ahead, weights = step + n / (n + 3) * (step - weights), step
    return weights.astype(np.float32)


def support_vector(rows: np.ndarray, positive: np.ndarray, steps: int = 300) -> np.ndarray:
    """Linear support vector machine (squared hinge, classes of equal weight); the last weight is the offset."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, positive.mean(), 1 - positive.mean()).astype(np.float32)
    return _fit(rows, lambda f: -sign * np.maximum(0, 1 - sign * f) / share, steps)


def logistic(rows: np.ndarray, chance: np.ndarray, steps: int = 2000) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the offset."""
    return _fit(rows, lambda f: 1 / (1 + np.exp(-f)) - chance, steps, decay=1e-6)
