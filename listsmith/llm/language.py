"""Identify the languages of documents, mixed ones included.

A document is seen as a mixture: each of its letter trigrams comes from one of the known languages, or from noise
that favours no trigram. Expectation-maximisation estimates the proportions. Languages join the mixture one at a
time, as long as the likelihood rises by more than a penalty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import extend, small_batches, texts

#: Trigrams are hashed into this many buckets.
BUCKETS = 1 << 14
UNKNOWN = "und"
#: ASCII characters other than letters separate words.
_SPACED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities by bucket (rows) and language (columns); the last column is noise."""

    languages: tuple[str, ...]
    table: np.ndarray


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's letter trigrams and how often each occurs."""
    codes = np.frombuffer(f" {text.lower()} ".encode().translate(_SPACED), np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(40503) + codes[1:-1] * np.uint32(65599)) ^ (codes[2:] * np.uint32(2654435761))
    letters = (codes[:-2] != 32) | (codes[1:-1] != 32)
    counts = np.bincount(((mixed * np.uint32(2246822519)) >> np.uint32(18))[letters], minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets].astype(float)


def learn_languages(labelled: DataFrame, rows_per_language: int = 2_000) -> LanguageModel:
    """Learn trigram probabilities from the columns ``text`` and ``lang``.

    About ``rows_per_language`` rows of each language are used, chosen by a hash of the text; rows without a text or
    language are ignored. Without any usable row, the model knows no language.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.full((BUCKETS, 1), 1 / BUCKETS))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                buckets, n = trigrams(text)
                sums.setdefault(lang, np.zeros(BUCKETS))[buckets] += n
            for lang, n in sums.items():
                found = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n[found])],
                                                 names=["lang", "bucket", "n"])

    counts = (chosen.mapInArrow(count, "lang string, bucket long, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sizes))
    table = np.full((BUCKETS, len(languages) + 1), 0.1)
    table[counts["bucket"], counts["lang"].map({x: i for i, x in enumerate(languages)})] += counts["n"]
    table[:, -1] = 1
    return LanguageModel(languages, table / table.sum(axis=0))


def mixture(model: LanguageModel, text: str, penalty: float = 4.0) -> np.ndarray:
    """Proportions of the model's languages in a text, and of noise at the end; they add up to 1.

    Another language is taken in if it raises the log-likelihood by more than ``penalty`` times the logarithm of
    the number of trigrams.
    """
    buckets, n = trigrams(text)
    chances = model.table[buckets]
    total, least = n.sum(), penalty * np.log(n.sum() + 1)
    single = n @ np.log(chances)
    chosen, weights, best = [int(single.argmax())], np.ones(1), single.max()
    while len(chosen) < chances.shape[1]:
        # The likelihood is concave in the proportions, so its slope towards a language bounds what it can gain.
        slope = (n / (chances[:, chosen] @ weights)) @ chances - total
        slope[chosen] = 0
        new = int(slope.argmax())
        if slope[new] <= least:
            break
        wider, trial = [*chosen, new], np.append(weights * 0.8, 0.2)
        trial, reached = _maximise(chances[:, wider], n, trial)
        if reached - best <= least:
            break
        chosen, weights, best = wider, trial, reached
    shares = np.zeros(chances.shape[1])
    shares[chosen] = weights
    return shares


def _maximise(chances: np.ndarray, n: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the proportions, and the log-likelihood reached."""
    total = n.sum()
    for _ in range(50):
        after = weights * ((n / (chances @ weights)) @ chances) / total
        moved = np.abs(after - weights).max()
        weights = after
        if moved < 2e-3:
            break
    return weights, float(n @ np.log(chances @ weights))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the languages of each document's whole text.

    New columns (input columns of these names are replaced): ``lang_pred``, the language with the largest share;
    ``score``, its share of the text in 0 to 1; ``languages``, all found ones with a share over 0, largest first;
    ``noise``, the share that fits no language. A null text, one without letters, or a model without languages
    gives ``und``, score 0, no languages and noise 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def fill(batch: pa.RecordBatch) -> dict[str, list]:
        known = shared.value
        out: dict[str, list] = {"lang_pred": [], "score": [], "languages": [], "noise": []}
        for raw in texts(batch):
            text = raw.decode() if raw else ""
            if known.languages and any(map(str.isalpha, text)):
                shares = mixture(known, text)
                order = [i for i in np.argsort(-shares[:-1], kind="stable") if shares[i] > 0]
                first = order[0] if order else int((trigrams_fit(known, text)).argmax())
                row = (known.languages[first], float(min(1, shares[first])), [known.languages[i] for i in order],
                       float(shares[-1]))
            else:
                row = (UNKNOWN, 0.0, [], 1.0)
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
        return out

    return extend(docs, {"lang_pred": "string", "score": "double", "languages": "array<string>", "noise": "double"},
                  fill)


def trigrams_fit(model: LanguageModel, text: str) -> np.ndarray:
    """Log-likelihood of a text under each language alone."""
    buckets, n = trigrams(text)
    return n @ np.log(model.table[buckets, :-1])
