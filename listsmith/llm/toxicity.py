"""Score texts for toxicity with a small convolutional network.

Words are hashed to learnt embeddings. Filters of several widths slide over the whole text, and the strongest response of
each filter decides. Thresholds are calibrated for each language, and scores are shifted so that 0.5 is the threshold
everywhere. Texts stay where they are stored: only ids, hashes, labels and raw scores are joined.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsmith.llm.batches import extend, hashed_words, texts
from listsmith.llm.language import LanguageModel, mixture

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
#: Parts of the learning sample; each is scored by a network fitted to the others.
FOLDS = 5
#: Histograms of log-odds have this many bins on each side of zero, and so many for each unit.
BINS, BINS_PER_UNIT = 1_600, 32


@dataclass(frozen=True)
class ToxicityModel:
    """Learnt arrays. ``words`` holds each word's response to every filter position; the last row is padding.

    There is a threshold for each of ``languages``, and one more for texts in none of them.
    """

    words: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    languages: LanguageModel
    thresholds: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel, max_rows: int = 4_000,
                   epochs: int = 12) -> tuple[ToxicityModel, DataFrame]:
    """Learn from the texts of ``docs`` (``doc_id, text``) and their ``labels`` (``doc_id, toxic``: 1 or 0).

    Networks are fitted to up to about ``max_rows`` different texts, half of them toxic where there are enough, chosen by a
    hash of the text. Thresholds come from all labelled rows, each scored by a network that wasn't fitted to its text.
    Documents without a label aren't learnt from. With one kind of label only, or none, every text scores alike.

    Returns the model and the ``docs`` with their raw scores, from which ``add_scores`` makes final ones without another look
    at the texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"))
    known = marked.join(labels, "doc_id").groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    share = F.lit(0)
    for kind, n in known.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == kind, int(min(1, max_rows / 2 / n) * (1 << 20)) + 1).otherwise(share)
    # Chosen by the text, so that no copy of a chosen one is left to the thresholds.
    chosen = F.pmod(F.hash("mark"), F.lit(1 << 20)) < share
    sample = docs.join(F.broadcast(known.where(chosen).select("doc_id", "toxic")), "doc_id")
    rows = extend(sample, {"words": "array<int>", "language": "int"}, lambda batch: {
        "words": [_buckets(t) for t in texts(batch)], "language": _languages(batch, languages)}, keep=["toxic"]).toPandas()
    rows["words"] = [np.asarray(w, np.int32) for w in rows["words"]]
    marks = np.array([xxhash.xxh3_64_intdigest(w.tobytes()) for w in rows["words"]], np.uint64)
    order = np.lexsort((rows["toxic"], marks))
    found, truth, folds = [rows["words"].iloc[i] for i in order], rows["toxic"].to_numpy(int)[order], marks[order] % FOLDS
    if not 0 < truth.sum() < len(truth):
        model = _fitted(found, truth, np.zeros(0, int), epochs, languages)
        return model, add_odds(docs, model).checkpoint()
    model = _fitted(found, truth, np.flatnonzero(folds != 0), epochs, languages)
    raw = add_odds(docs.withColumn("mark", F.xxhash64("text")), model).drop("text").checkpoint()
    odds = _cross_scores(docs.sparkSession, found, truth, folds, epochs, languages)
    for i in np.flatnonzero(folds == 0):
        odds[i] = score(model, found[i])[0]
    counts = np.zeros((len(model.thresholds), 2, 2 * BINS))
    np.add.at(counts, (rows["language"].to_numpy(int)[order], truth, _bins(odds)), 1)
    place = F.floor(F.col("odds") * BINS_PER_UNIT) + BINS
    others = raw.join(labels, "doc_id").where(~chosen).groupBy(
        "language", "toxic", F.least(F.greatest(place, F.lit(0)), F.lit(2 * BINS - 1)).alias("place")).count()
    for language, toxic, place, n in others.collect():
        counts[language, toxic, place] += n
    return replace(model, thresholds=_thresholds(counts)), raw


def _fitted(docs: list[np.ndarray], truth: np.ndarray, rows: np.ndarray, epochs: int, languages: LanguageModel) -> ToxicityModel:
    """A model fitted to some of the documents, with thresholds of zero."""
    network = _Network([np.append(w, [BUCKETS] * WIDTHS[-1]) for w in docs], truth)
    if len(rows):
        network.train(rows, epochs)
    return ToxicityModel(*network.arrays(), languages, np.zeros(len(languages.languages) + 1))


def _cross_scores(spark: SparkSession, docs: list[np.ndarray], truth: np.ndarray, folds: np.ndarray, epochs: int,
                  languages: LanguageModel) -> np.ndarray:
    """Log-odds of the documents of all folds but the first, by networks fitted to the other folds, each in its own task."""
    shared = spark.sparkContext.broadcast((docs, truth, folds))

    def run(batches):
        docs, truth, folds = shared.value
        for batch in batches:
            for fold in batch.column("id").to_pylist():
                model, own = _fitted(docs, truth, np.flatnonzero(folds != fold), epochs, languages), np.flatnonzero(folds == fold)
                odds = pa.array([score(model, docs[i])[0] for i in own], pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), odds], names=["i", "odds"])

    out = np.zeros(len(docs))
    for i, odds in spark.range(1, FOLDS, 1, FOLDS - 1).mapInArrow(run, "i long, odds double").collect():
        out[i] = odds
    return out


def _bins(odds: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(np.asarray(odds) * BINS_PER_UNIT) + BINS, 0, 2 * BINS - 1).astype(int)


def _buckets(text: bytes | None) -> np.ndarray:
    return (hashed_words(text or b"") % np.uint64(BUCKETS)).astype(np.int32)


def _thresholds(counts: np.ndarray) -> np.ndarray:
    """Log-odds with the fewest errors by language, given counts by language, label and bin.

    Languages with few toxic or few other texts get the overall threshold.
    """
    def best(clean: np.ndarray, toxic: np.ndarray) -> float:
        # Errors when the bins before each edge are called clean and the others toxic.
        errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
        used = np.flatnonzero(clean + toxic)
        edges = np.arange(used[0], used[-1] + 2)
        low = edges[errors[edges] == errors.min()]
        return float((low[len(low) // 2] - BINS) / BINS_PER_UNIT)

    overall = best(*counts.sum(axis=0))
    return np.array([best(*own) if own.sum(axis=1).min() >= 20 else overall for own in counts])


def _languages(batch: pa.RecordBatch, known: LanguageModel) -> list[int]:
    """Number of each text's main language, or one more than the last for a text without any."""
    found = []
    for text in batch.column("text").to_pylist():
        # Nothing to tell: no language is known, or the text has no letters.
        shares = mixture(known, text)[:-1] if known.languages and text and any(map(str.isalpha, text)) else np.zeros(1)
        found.append(int(shares.argmax()) if shares.any() else len(known.languages))
    return found


def score(model: ToxicityModel, words: np.ndarray) -> tuple[float, np.ndarray]:
    """Log-odds of a text, and the strongest response of each filter. Long texts are read in overlapping blocks."""
    longest = WIDTHS[-1]
    best = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
    padded = np.append(words, [BUCKETS] * longest)
    for start in range(0, max(1, len(words)), 1 << 15):
        part = model.words[padded[start:start + (1 << 15) + longest - 1]]
        n, column = max(1, len(part) - longest + 1), 0
        for i, width in enumerate(WIDTHS):
            response = part[:n, column:column + FILTERS]
            for j in range(1, width):
                column += FILTERS
                response = response + part[j:j + n, column:column + FILTERS]
            column += FILTERS
            best[i * FILTERS:(i + 1) * FILTERS] = np.maximum(best[i * FILTERS:(i + 1) * FILTERS], response.max(axis=0))
    pooled = np.maximum(0, best + model.biases)
    return float(pooled @ model.output[:-1] + model.output[-1]), pooled


def add_odds(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the raw log-odds ``odds`` of each whole ``text`` and the number of its ``language``. Null texts are like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return extend(docs, {"odds": "double", "language": "int"}, lambda batch: {
        "odds": [score(shared.value, _buckets(t))[0] for t in texts(batch)], "language": _languages(batch, shared.value.languages)})


def add_scores(raw: DataFrame, model: ToxicityModel) -> DataFrame:
    """Turn raw scores into ``score``, 0 to 1: 0.5 and more is toxic in the text's language."""
    threshold = F.get(F.array(*[F.lit(float(t)) for t in model.thresholds]), F.col("language"))
    return raw.withColumn("score", 1 / (1 + F.exp(threshold - F.col("odds")))).drop("odds", "language")


class _Network:
    """Training state: embeddings, filters and output weights, with Adam."""

    def __init__(self, docs: list[np.ndarray], truth: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        self.docs, self.truth, self.random = docs, truth, random
        self.p = {"E": random.normal(0, 0.1, (BUCKETS + 1, SIZE)), "b": np.zeros(len(WIDTHS) * FILTERS),
                  "o": np.append(random.normal(0, 0.3, len(WIDTHS) * FILTERS), 0)}
        for width in WIDTHS:
            self.p[f"W{width}"] = random.normal(0, 0.3, (width, SIZE, FILTERS))

    def start_from_odds(self, rows: np.ndarray) -> None:
        """Let the first embedding component begin as the word's log-odds of being in a toxic text."""
        counts = np.zeros((2, BUCKETS + 1))
        for i in rows:
            counts[int(self.truth[i]), np.unique(self.docs[i])] += 1
        size = np.bincount(self.truth[rows].astype(int), minlength=2)[:, None]
        rate = (counts + 1) / (size + 2)
        odds = np.log(rate[1] / rate[0]) * np.minimum(1, counts.sum(axis=0) / 5)
        self.p["E"][:, 0] += odds / 2
        for width in WIDTHS:
            self.p[f"W{width}"][:, 0] = np.abs(self.p[f"W{width}"][:, 0]) + 0.3
        self.p["o"][:-1] = np.abs(self.p["o"][:-1])

    def train(self, rows: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.01) -> None:
        self.start_from_odds(rows)
        self.p["E"][BUCKETS] = 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        t = 0
        for _ in range(epochs):
            self.random.shuffle(rows)
            for start in range(0, len(rows), batch):
                t += 1
                words, slopes = self._slopes(rows[start:start + batch])
                for k, slope in slopes.items():
                    at = words if k == "E" else ...
                    first[k][at] = 0.9 * first[k][at] + 0.1 * slope
                    second[k][at] = 0.99 * second[k][at] + 0.01 * slope**2
                    self.p[k][at] -= rate * (first[k][at] / (1 - 0.9**t)) / (np.sqrt(second[k][at] / (1 - 0.99**t)) + 1e-8)
                self.p["E"][BUCKETS] = 0

    def _slopes(self, rows: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Slopes of the loss over some documents. Only words behind the strongest responses have any."""
        slopes = {k: np.zeros_like(v) for k, v in self.p.items() if k != "E"}
        used, parts = [], []
        for i in rows:
            words = self.docs[i]
            vectors = self.p["E"][words]
            n = max(1, len(words) - WIDTHS[-1] + 1)
            tops, pooled = [], []
            for width in WIDTHS:
                response = sum(vectors[j:j + n] @ self.p[f"W{width}"][j] for j in range(width))
                tops.append(response.argmax(axis=0))
                pooled.append(response.max(axis=0))
            pooled = np.concatenate(pooled) + self.p["b"]
            active = np.maximum(0, pooled)
            wrong = (1 / (1 + np.exp(-(active @ self.p["o"][:-1] + self.p["o"][-1]))) - self.truth[i]) / len(rows)
            slopes["o"] += wrong * np.append(active, 1)
            back = wrong * self.p["o"][:-1] * (pooled > 0)
            slopes["b"] += back
            for w, width in enumerate(WIDTHS):
                own = back[w * FILTERS:(w + 1) * FILTERS]
                for j in range(width):
                    slopes[f"W{width}"][j] += vectors[tops[w] + j].T * own
                    used.append(words[tops[w] + j])
                    parts.append((self.p[f"W{width}"][j] * own).T)
        words, at = np.unique(np.concatenate(used), return_inverse=True)
        slopes["E"] = np.zeros((len(words), SIZE))
        np.add.at(slopes["E"], at, np.concatenate(parts))
        return words, slopes

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every word's response to each position of each filter, biases and output weights."""
        words = np.concatenate([self.p["E"] @ self.p[f"W{w}"][j] for w in WIDTHS for j in range(w)], axis=1)
        return words.astype(np.float32), self.p["b"].astype(np.float32), self.p["o"]
