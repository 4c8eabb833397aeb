"""Stable 64-bit hashes of words and word sequences, in arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bits of ``x`` over all bits."""
    x = (x ^ (x >> np.uint64(32))) * GOLDEN
    return x ^ (x >> np.uint64(29))


def ngram_hashes(words: list, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words are one run, none have none."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    runs = hashes[: max(1, len(words) - n + 1)]
    for k in range(1, min(n, len(words))):
        runs = mixed(runs) + hashes[k : k + len(runs)]
    return runs
