"""Find passages in which the same words come round again and again, and keep one round of each.

A run is a stretch of words that repeats with a period, at least four times over. Short periods are found by comparing
words directly. For longer ones, a hash selects positions at each scale so that equal surroundings select alike; two
neighbouring selected positions with equal surroundings propose their distance as a period. Positions inside runs with
much shorter periods are left out at larger scales, since these runs are known already.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listsmith.llm.batches import extend, texts

#: Rounds that make a run. The search relies on four.
ROUNDS = 4
#: Periods below this one are found by direct comparison.
_DIRECT = 8
_ODD, _LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(2**64 - 1)


def collapse_repetitions(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """Add the runs of each whole ``text``, and the text without its repetitions.

    Words are separated by ASCII white space. A run has a smallest period q and at least max(``min_words``, 4 q) words, and
    no neighbouring word continues it. New columns: ``n_words``, ``runs`` (``start, length, period`` in words, by start
    and period) and ``collapsed``, where every run keeps its first q words and single spaces stand between words. Input
    columns of these names are replaced. A null or empty text has no runs and an empty ``collapsed``.
    """
    def fill(batch: pa.RecordBatch) -> dict[str, list]:
        split = [(text or b"").split() for text in texts(batch)]
        runs = runs_of(split, min_words)
        collapsed = []
        for words, own in zip(split, runs, strict=True):
            if own:
                keep = np.ones(len(words), bool)
                for start, length, period in own:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            collapsed.append(b" ".join(words))
        return {"n_words": list(map(len, split)), "collapsed": collapsed,
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]}

    return extend(docs, {"n_words": "long", "runs": "array<struct<start:long,length:long,period:long>>",
                         "collapsed": "string"}, fill)


def runs_of(docs: list[list], min_words: int = 6) -> list[list[tuple[int, int, int]]]:
    """Runs of each sequence of words as ``(start, length, period)``."""
    numbers: dict = {}
    parts, starts, at = [], [], 0
    marks = count(-1, -1)
    for words in docs:
        starts.append(at)
        if len(words) >= min_words:
            # A mark that occurs nowhere else ends each document, so no run crosses it.
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            parts.append(np.array([next(marks)]))
            at += len(words) + 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in docs]
    if parts:
        runs = _runs(np.concatenate(parts), min_words)
        # Of several documents with one start, the last is the one with words.
        for doc, (start, length, period) in zip(np.searchsorted(starts, runs[:, 0], "right") - 1, runs.tolist()):
            found[doc].append((start - starts[doc], length, period))
    return found


def _runs(words: np.ndarray, min_words: int) -> np.ndarray:
    """All runs in documents that end in marks, by start and period."""
    marks = np.flatnonzero(words < 0)
    sizes = np.diff(marks, prepend=-1)
    longest = int(sizes.max()) - 1
    runs = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(_DIRECT - 1, longest // ROUNDS) + 1):
        same = np.zeros(len(words) + 2, np.int8)
        same[1:-1] = words == np.roll(words, -period)
        edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] + period >= max(min_words, ROUNDS * period)]
        runs.append(np.stack([edges[:, 0], edges[:, 1] - edges[:, 0] + period, np.full(len(edges), period)], 1))
    scale, places, hashes = 1, np.arange(len(words)), _mixed(words.astype(np.uint64))
    while ROUNDS * scale <= longest:
        if scale >= _DIRECT:
            enough = np.repeat(sizes > ROUNDS * scale, sizes)
            words, places, hashes = words[enough], places[enough], hashes[enough]
            sizes = sizes[sizes > ROUNDS * scale]
            runs.append(_runs_at(scale, words, places, hashes, np.concatenate(runs), min_words))
        hashes = _doubled(hashes, scale)
        scale *= 2
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A run also repeats with multiples of its period; the smallest counts.
    found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))] if len(found) else found
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes + _ODD) * _ODD
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _doubled(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Hashes of stretches of ``2 * scale`` words, from those of ``scale`` words."""
    return _mixed(hashes * _ODD + np.roll(hashes, -scale))


def _runs_at(scale: int, words: np.ndarray, places: np.ndarray, hashes: np.ndarray, known: np.ndarray, min_words: int) -> np.ndarray:
    """Runs with a period from ``scale`` to twice as much.

    A position is selected if the smallest hash of the stretches that start up to ``scale`` words later is that of the
    first or the last. So any ``scale`` positions in a row hold a selected one, unless a short period rules them all.
    """
    ranks = hashes.copy()
    for start, length, period in known[(known[:, 2] * 4 <= scale) & (known[:, 1] >= scale)]:
        first = np.searchsorted(places, start)
        if first < len(places) and places[first] == start:
            ranks[first:first + length - scale + 1] = _LAST
    least, width = ranks, 1
    while width < scale:
        least = np.minimum(least, np.roll(least, -width))
        width *= 2
    least = np.minimum(least, np.roll(least, -1))
    selected = np.flatnonzero((least != _LAST) & ((least == ranks) | (least == np.roll(ranks, -scale))))
    around = _doubled(hashes, scale)[selected]
    order = np.argsort(around, kind="stable")
    selected, around = selected[order], around[order]
    apart = np.diff(selected)
    proposed = np.flatnonzero((around[1:] == around[:-1]) & (apart >= scale) & (apart < 2 * scale))
    runs, last, seen = [], 0, 0
    for period, at in sorted(zip(apart[proposed].tolist(), selected[proposed].tolist())):
        if period == last and at < seen:
            continue
        start, last, seen = _same(words, at, period, -1), period, _same(words, at, period, 1)
        if (length := seen - start + period) >= max(min_words, ROUNDS * period):
            runs.append((int(places[start]), length, period))
    return np.array(runs, np.int64).reshape(-1, 3)


def _same(words: np.ndarray, at: int, period: int, way: int) -> int:
    """How far, from ``at`` on or backwards, each word equals the one a period later."""
    step = 64
    while True:
        first, last = (at, min(at + step, len(words) - period)) if way > 0 else (max(0, at - step), at)
        if first >= last:
            return at
        differ = np.flatnonzero(words[first:last] != words[first + period:last + period])
        if len(differ):
            return first + int(differ[0] if way > 0 else differ[-1] + 1)
        at, step = (last if way > 0 else first), 2 * step
