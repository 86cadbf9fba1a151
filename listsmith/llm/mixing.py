"""Mix documents so that the tokens of each domain reach target weights.

Documents rarely belong to one domain only. A classifier learnt from a labelled table gives each document a share in
every domain. Least squares then fit a rate to every document, zero at least: how often it is used. The rates make
the domains' expected token totals match the targets while they stay as near to 1 as that allows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import extend, hashed_words, texts

#: Word features are hashed into this many buckets; frequencies of the 256 byte values follow.
BUCKETS = 1 << 15


@dataclass(frozen=True)
class DomainModel:
    """Weights of a softmax classifier: one row per feature and the bias, one column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray


def learn_domains(labelled: DataFrame, max_rows: int = 4_000, rounds: int = 100) -> DomainModel:
    """Learn domains from the columns ``text`` and ``domain``.

    At most about ``max_rows`` rows are used, chosen by a hash of the text. Rows without a domain are ignored; a null
    text is an empty one. Without any row, everything belongs to the one domain ``other``.
    """
    labelled = labelled.where("domain is not null").select("domain", F.coalesce("text", F.lit("")).alias("text"))
    total = labelled.count()
    share = min(1.0, max_rows / max(1, total))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = (extend(chosen, {"features": "array<int>", "sizes": "array<float>"},
                   lambda batch: _columns(batch), keep=["domain"]).orderBy("domain", "features").toPandas())
    if rows.empty:
        return DomainModel(("other",), np.zeros((BUCKETS + 257, 1)))
    domains = tuple(sorted(rows["domain"].unique()))
    truth = (rows["domain"].to_numpy()[:, None] == np.array(domains)).astype(float)
    lengths = rows["features"].map(len).to_numpy()
    places = np.repeat(np.arange(len(rows)), lengths) * (BUCKETS + 257) + np.concatenate(rows["features"].to_list())
    places, same = np.unique(places, return_inverse=True)
    row, column = np.divmod(places, BUCKETS + 257)
    size = np.bincount(same, np.concatenate(rows["sizes"].to_list()))
    weights, first, second = (np.zeros((BUCKETS + 257, len(domains))) for _ in range(3))
    for t in range(1, rounds + 1):
        scores = np.stack([np.bincount(row, size * w[column], len(rows)) for w in weights.T], axis=1)
        wrong = (_softmax(scores) - truth) / len(rows)
        slope = np.stack([np.bincount(column, size * e[row], len(weights)) for e in wrong.T], axis=1) + 1e-6 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.3 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return DomainModel(domains, weights)


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their sizes: words and byte values by frequency, and the bias."""
    words = (hashed_words(text) % np.uint64(BUCKETS)).astype(np.int32)
    found = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    present = np.flatnonzero(found)
    return (np.concatenate((words, BUCKETS + present, [BUCKETS + 256])).astype(np.int32),
            np.concatenate((np.full(len(words), 10 / max(1, len(words))), 10 * found[present] / max(1, len(text)), [1])))


def _columns(batch: pa.RecordBatch) -> dict[str, list]:
    made = [_features(t or b"") for t in texts(batch)]
    return {"features": [m[0] for m in made], "sizes": [m[1].astype(np.float32) for m in made]}


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def score_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``tokens`` (words of the text) and ``domains``, the document's share in each of the model's domains.

    A null or empty text has no tokens. Input columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def fill(batch: pa.RecordBatch) -> dict[str, list]:
        weights = shared.value.weights
        made = [_features(t or b"") for t in texts(batch)]
        shares = [_softmax(size @ weights[column]) for column, size in made]
        return {"tokens": [int((column < BUCKETS).sum()) for column, _ in made], "domains": shares}

    return extend(docs, {"tokens": "long", "domains": "array<double>"}, fill)


def fit_rates(scored: DataFrame, targets: np.ndarray, most: float = np.inf, rounds: int = 30,
              tolerance: float = 1e-2) -> np.ndarray:
    """Fit rates to ``tokens`` and ``domains`` and return the steps that lead to them, a row each.

    ``targets`` are token totals by domain. The loss is the squared distance between them and the documents' expected
    totals, divided by the target, so that small domains count too without outweighing large ones. Every round takes a step
    down its slope and moves rates back into 0 to ``most``. The step follows from the domains' overlap among documents in use;
    it grows after every success and is damped when it would raise the loss. A document's rate follows from its own shares and
    the steps, so a round only adds up one small matrix over all documents. It ends when every total is within ``tolerance``
    of its target (of the corpus, for a target of zero), when nothing is gained any more, or after ``rounds``.
    """
    size = len(targets)
    scored = scored.select("tokens", "domains")

    def totals(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens by domain, and the domains' overlap among documents with a rate over zero."""
        def add(batches):
            out = np.zeros((size + 1, size))
            for batch in batches:
                tokens, shares = batch.column("tokens").to_numpy().astype(float), _matrix(batch, size)
                rates = follow(shares, steps, most)
                out[0] += (tokens * rates) @ shares
                out[1:] += (shares * (tokens * (rates > 0))[:, None]).T @ shares
            yield pa.RecordBatch.from_arrays([pa.array(range(out.size)), pa.array(out.ravel())], names=["i", "x"])

        rows = scored.mapInArrow(add, "i long, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
        out = np.zeros((size + 1) * size)
        for i, x in rows:
            out[i] = x
        return out[:size], out[size:].reshape(size, size)

    steps = np.zeros((0, size))
    have, overlap = totals(steps)
    sizes = np.where(targets > 0, targets, max(1.0, have.sum()))
    apart, reach = have - targets, 1.0
    for _ in range(rounds):
        if (np.abs(apart) <= tolerance * sizes).all():
            break
        curve = overlap / sizes @ overlap
        damped = curve + 1e-3 / min(1, reach) ** 2 * np.diag(np.diag(curve)) + (1e-12 * np.trace(curve) + 1e-300) * np.eye(size)
        trial = np.vstack((steps, np.clip(reach, 1, 4) * np.linalg.solve(damped, overlap @ (apart / sizes))))
        after, after_overlap = totals(trial)
        loss, new_loss = (apart**2 / sizes).sum(), ((after - targets) ** 2 / sizes).sum()
        if new_loss < loss:
            steps, apart, overlap, reach = trial, after - targets, after_overlap, 2 * reach
            if new_loss > 0.99 * loss:
                break
        else:
            reach /= 4
    return steps


def follow(shares: np.ndarray, steps: np.ndarray, most: float = np.inf) -> np.ndarray:
    """Rates of documents, given their shares in the domains, after all steps from a rate of 1."""
    rates = np.ones(len(shares))
    for step in steps:
        rates = np.clip(rates - shares @ step, 0, most)
    return rates


def add_rates(scored: DataFrame, steps: np.ndarray, most: float = np.inf) -> DataFrame:
    """Add ``rate``, how often each document of a scored table is to be used; ``most`` as for the fit."""
    return extend(scored, {"rate": "double"},
                  lambda batch: {"rate": follow(_matrix(batch, steps.shape[1]), steps, most)})


def targets_for(scored: DataFrame, model: DomainModel, weights: dict[str, float], at_most: Collection[str] = ()) -> np.ndarray:
    """Token totals in proportion to ``weights``, as many as the documents give without using any domain twice.

    For domains in ``at_most``, weights are upper bounds: their text never limits the others. Where it is scarce, all
    of it is wanted and the mix has less of it. Domains without a weight get none.
    """
    parts = [F.sum(F.col("tokens") * F.col("domains")[i]) for i in range(len(model.domains))]
    have = np.array([x or 0.0 for x in scored.agg(*parts).first()])
    want = np.array([max(0.0, weights.get(d, 0.0)) for d in model.domains])
    want = want / (want.sum() or 1)
    bounded = np.array([d in at_most for d in model.domains])
    sought = (want > 0) & ~bounded
    if not sought.any():
        bounded, sought = np.zeros(len(want), bool), want > 0
    fits = have[sought] / want[sought]
    targets = want * (fits.min() if len(fits) else 0)
    # Scarce domains are used up one by one, the scarcest first. Each makes the mix smaller, and so the others' bounds.
    limited = np.flatnonzero((want > 0) & bounded)
    for i in limited[np.argsort(have[limited] / want[limited], kind="stable")]:
        if have[i] >= targets[i]:
            break
        targets[i], bounded[i] = have[i], False
        targets[bounded] = want[bounded] * targets[~bounded].sum() / (1 - want[bounded].sum())
    return targets


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("domains").flatten().to_numpy().reshape(-1, size)
