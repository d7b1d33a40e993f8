"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that
holds the period at least twice and that no neighbouring word extends.  Words that agree at a
distance ``q`` form a diagonal, and every run guarantees its diagonal a least length.  So it
is enough to index groups of about half that length, to take the places where an aligned one
occurs again at a possible distance as seeds, and to extend each seed along its diagonal.
Distances are searched in ranges that double in width, with groups that grow with them: a
text of ``n`` words has at most about ``2 n`` seeds in each range, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


def find_runs(text: Column, min_words: int = 12) -> Column:
    """All runs of at least ``min_words`` words in whole texts, and the text with each run's repeats removed.

    Words are separated by ASCII white space.  Returns a struct: ``runs`` (``start`` as word
    number from 0, ``length`` and ``period`` in words; by start, then period) and
    ``collapsed``, the words joined by single spaces without those that any run contains
    after its first period.  Null and empty texts have no runs and collapse to empty text.
    """

    @F.pandas_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                words = text.encode().split() if text else []
                runs = word_runs(words, min_words)
                keep = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                left = [word for word, stays in zip(words, keep.tolist()) if stays] if runs else words
                out.append((runs, b" ".join(left).decode()))
            yield pd.DataFrame(out, columns=["runs", "collapsed"])

    return search(text)


def word_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a list of words, sorted."""
    n = len(words)
    numbers: dict = {}
    w = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, n)
    if n < min_words or len(numbers) == n:
        return []
    found: dict[tuple[int, int], int] = {}
    # For every word, the run around it that ends last, by which seeds of multiples are known.
    end_of, period_of = np.zeros(n, np.int64), np.ones(n, np.int64)
    repeated = np.arange(n)
    for low, high, size in _distance_ranges(n, min_words):
        repeated = _occurring_again(w, repeated, size)
        if not len(repeated):
            break
        starts, lags = _seeds(w, repeated, size, low, high)
        multiple = (lags % period_of[starts] == 0) & (starts + lags + size <= end_of[starts])
        furthest: dict[int, int] = {}
        for at, lag in zip(starts[~multiple].tolist(), lags[~multiple].tolist()):
            if at < furthest.get(lag, 0):
                continue
            start, end = _extend(w, at, lag)
            furthest[lag] = max(end, at + 1)
            stretch = (start, end + lag)
            if end - start >= max(lag, min_words - lag) and stretch not in found:
                found[stretch] = lag
                inside = slice(*stretch)
                later = end_of[inside] < stretch[1]
                end_of[inside][later], period_of[inside][later] = stretch[1], lag
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def _distance_ranges(n: int, min_words: int) -> list[tuple[int, int, int]]:
    """``(low, high, size)``: distances from ``low`` to under ``high``, and words in the groups that find them.

    A diagonal of length ``m`` holds an aligned group of ``(m + 1) // 2`` words wherever it
    begins.  Sizes never shrink, so what occurs once in one range can be left out of the next.
    """
    ranges, low = [], 1
    while low <= n // 2:
        shortest = min(max(lag, min_words - lag) for lag in (low, min(2 * low - 1, max(low, min_words // 2))))
        ranges.append((low, min(2 * low, n // 2 + 1), (shortest + 1) // 2))
        low *= 2
    sizes = np.minimum.accumulate([size for *_, size in reversed(ranges)])[::-1].tolist() if ranges else []
    return [(low, high, size) for (low, high, _), size in zip(ranges, sizes)]


def _fingerprints(w: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the groups of ``size`` words that begin at the given places."""
    hashes, width = w.astype(np.uint64) * MIX, 1
    while width < size:
        step = min(width, size - width)
        hashes = (hashes[: len(hashes) - step] ^ hashes[: len(hashes) - step] >> np.uint64(29)) * MIX + hashes[step:]
        width += step
    return hashes[at]


def _occurring_again(w: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """The places whose group of words occurs more than once, in order of group and place."""
    places = np.sort(places[places <= len(w) - size])
    prints = _fingerprints(w, places, size)
    order = np.argsort(prints, kind="stable")
    same = prints[order][1:] == prints[order][:-1]
    return places[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(places) else places


def _seeds(w: np.ndarray, places: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Aligned places whose group occurs again ``low`` to ``high - 1`` words later, and these distances; in text order."""
    prints = _fingerprints(w, places, size)
    group = np.cumsum(np.concatenate([[0], prints[1:] != prints[:-1]]))
    keys = group * (2 * len(w)) + places
    aligned = places % size == 0
    first, last = np.searchsorted(keys, keys[aligned] + low), np.searchsorted(keys, keys[aligned] + high)
    counts = last - first
    starts = np.repeat(places[aligned], counts)
    within = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    lags = places[np.repeat(first, counts) + within] - starts
    order = np.argsort(starts, kind="stable")
    return starts[order], lags[order]


def _extend(w: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``lag`` later: first place and end."""
    start = at - _agreeing(w[:at][::-1], w[lag : at + lag][::-1])
    return start, at + _agreeing(w[at:-lag], w[at + lag :])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the beginning of both are equal."""
    done, step = 0, 32
    while done < len(a):
        differ = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return len(a)
