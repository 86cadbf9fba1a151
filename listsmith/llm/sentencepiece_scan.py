"""Encode texts with a SentencePiece vocabulary, and decode them again, giant documents in parallel.

A merge-based (BPE) encoding is the one way to cut a text into pieces so that merging leaves every two neighbours
apart. That makes it a best path: a step from one piece to the next weighs 0 if the pair stays apart, and minus
infinity if it doesn't. Paths combine like matrices in max-plus algebra, so a giant document is cut into chunks
anywhere. Each chunk yields a matrix from the pieces that may cover its left edge to those that may cover its right
edge. The products of these matrices settle the piece at every edge, and then each chunk is encoded on its own.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import extend

SPACE = "▁"
#: A letter beside another character, spaces aside.
_MIXED = re.compile(rf"([^\W\d_])(?!{SPACE})[\W\d_]|(?!{SPACE})[\W\d_]([^\W\d_])")



class Vocabulary:
    """Pieces of a SentencePiece model of the BPE kind, with byte fallback for other characters."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int]):
        self.ids, self.scores, self.byte_ids = ids, scores, byte_ids
        self.longest = max(map(len, ids))
        # Letters that some piece joins to another kind of character count as that kind, so that no piece goes
        # beyond a part of this pattern.
        odd = re.escape("".join({x for p in ids for pair in _MIXED.findall(p) for x in pair if x}))
        letter = rf"[^\W\d_{odd}]"
        self.parts = re.compile(f"{SPACE}*{letter}+|{SPACE}*(?:(?!{letter}|{SPACE}).)+|{SPACE}+", re.DOTALL)
        if any(len(self.parts.findall(p)) > 1 for p in ids):
            self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a ``.model`` file. Only BPE models without normalisation that keep all white space fit."""
        from sentencepiece import sentencepiece_model_pb2 as pb2

        model = pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        normal = [p for p in enumerate(model.pieces) if p[1].type == p[1].NORMAL]
        bytes_of = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap or len(bytes_of) != 256
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for _, p in normal)):
            raise ValueError(f"{model_file}: not a BPE model with byte fallback that keeps texts as they are")
        return cls({p.piece: i for i, p in normal}, {p.piece: p.score for _, p in normal},
                   [bytes_of[f"<0x{b:02X}>"] for b in range(256)])

    def merged(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            if (best := max(scores)) == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


class Encoder:
    """Encodes texts of one task; remembers pairs and words up to fixed numbers of entries."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 400_000):
        self.vocabulary, self.limit = vocabulary, limit
        self.apart: dict[tuple[str, str], bool] = {}
        self.known = _Words(self)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are."""
        pair = (left, right)
        if (found := self.apart.get(pair)) is None:
            if len(self.apart) >= self.limit:
                self.apart.clear()
            found = self.apart[pair] = self.vocabulary.merged(left + right) == [left, right]
        return found

    def forward(self, text: str, start: int = 0, piece: str = "", seen: list[str] | None = None) -> list[str]:
        """For each position after ``start``, the last piece of the path that ends there, or an empty string.

        The path begins behind ``piece``. ``seen`` is the result of another beginning: once the two agree over
        the length of the longest piece, they agree to the end.
        """
        ids, longest, same = self.vocabulary.ids, self.vocabulary.longest, 0
        last = [""] * (len(text) + 1)
        last[start] = piece
        for i in range(start + 1, len(text) + 1):
            for j in range(max(start, i - longest), i):
                part = text[j:i]
                if (part in ids or j == i - 1) and (before := last[j] or j == start) and (
                        before is True or self.stay_apart(before, part)):
                    last[i] = part
                    break
            if seen is not None:
                same = same + 1 if last[i] == seen[i] else 0
                if same > longest:
                    return last[:i + 1] + seen[i + 1:]
        return last

    def word(self, text: str) -> bytes:
        """Ids of a text that no piece goes beyond, as 32-bit integers.

        The best path is searched longest piece first. Only one path leads to a position, so a position without
        a way on is never tried again.
        """
        ids, longest, apart, dead = self.vocabulary.ids, self.vocabulary.longest, self.apart, set()
        path, at, size = [], 0, min(longest, len(text))
        while at < len(text):
            while size:
                part = text[at:at + size]
                if (part in ids or size == 1) and at + size not in dead:
                    stays = apart.get((path[-1], part)) if path else True
                    if stays or (stays is None and self.stay_apart(path[-1], part)):
                        path.append(part)
                        at += size
                        size = min(longest, len(text) - at)
                        break
                size -= 1
            else:
                dead.add(at)
                size = len(path.pop())
                at -= size
                size -= 1
        found = []
        for part in path:
            found += [ids[part]] if part in ids else [self.vocabulary.byte_ids[b] for b in part.encode()]
        return np.array(found, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text in which spaces are already marked."""
        return b"".join(map(self.known.__getitem__, self.vocabulary.parts.findall(text)))

    def transfer(self, text: str, left: int, right: int, first: bool, final: bool) -> list[tuple[int, int, int, int]]:
        """Which pieces over the right edge can follow which pieces over the left edge.

        ``text`` holds the chunk between ``left`` and ``right`` and as much beyond both as a piece can reach.
        A piece covers an edge if it starts before and ends at or behind it; it is given by start and end.
        """
        ids, longest = self.vocabulary.ids, self.vocabulary.longest
        entries = [(0, 0)] if first else [
            (a, e) for a in range(max(0, left - longest), left) for e in range(left, min(a + longest, len(text)) + 1)
            if e == a + 1 or text[a:e] in ids]
        # No piece goes on from a word into the next space, so that paths through such a place are independent.
        head = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, left + longest)
        tail = max((m.start() for m in re.compile(f"(?<=[^{SPACE}]){SPACE}").finditer(text, max(0, right - 256), right)),
                   default=0)
        head = head.start() if head and head.start() <= tail else 0
        common = self.forward(text[tail:]) if head else None
        out, seen = [], None
        for a, e in entries:
            if e >= right:  # a short last chunk can lie within one piece
                out += [(a, e, a, e)] if not final or e == len(text) else []
                continue
            if head:
                reached, last, shift = bool(self.forward(text[:head], e, text[a:e])[head]), common, tail
            else:
                seen = self.forward(text, e, text[a:e], seen)
                reached, last, shift = True, seen, 0
            for end in range(right, len(text) + 1) if reached else ():
                begin = end - len(last[end - shift])
                if begin < right and end > begin and (begin >= e) and (not final or end == len(text)):
                    out.append((a, e, begin, end))
        return out


class _Words(dict):
    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.encoder.limit:
            self.clear()
        ids = self[word] = self.encoder.word(word)
        return ids


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices in max-plus algebra: the best path through any state between them."""
    return (a[:, :, None] + b[None]).max(axis=1, initial=-np.inf)


def encode(docs: DataFrame, vocabulary: Vocabulary, chunk: int = 1 << 15) -> DataFrame:
    """Add ``token_ids``, the ids of the whole ``text``, to every row.

    The ids are those of the SentencePiece library for the same model. A null text has null ids, an empty one has
    none. Texts over ``chunk`` characters are encoded in chunks that are spread over tasks; repeated ones are
    encoded once. An input column ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    own: list[Encoder] = []

    def fill(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not own:
            own.append(Encoder(shared.value))
        return {"token_ids": _lists([None if t is None else own[0].encode(marked(t))
                                     for t in batch.column("text").to_pylist()])}

    long = F.length("text") > chunk
    whole = extend(docs.where(~F.coalesce(long, F.lit(False))), {"token_ids": "array<int>"}, fill)
    large = docs.where(long).withColumn("_text", _key("text"))
    return whole.unionByName(large.join(_encode_chunks(large.select("_text", "text"), shared, chunk), "_text").drop("_text"))


def _key(column: str) -> F.Column:
    """Names a text by two independent hashes."""
    return F.concat_ws(":", F.xxhash64(column), F.xxhash64(F.lit(1), column))


def marked(text: str) -> str:
    """The text as pieces see it: spaces marked, with one before the first word."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _lists(values: list[bytes | None]) -> pa.Array:
    """Packed 32-bit integers as an Arrow array of lists."""
    ends = np.cumsum([0, *(len(v or b"") // 4 for v in values)], dtype=np.int32)
    flat = pa.array(np.frombuffer(b"".join(v or b"" for v in values), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), flat, mask=pa.array([v is None for v in values], pa.bool_()))


def _encode_chunks(texts: DataFrame, shared, chunk: int) -> DataFrame:
    """``token_ids`` of each distinct long text, by its key."""
    around = shared.value.longest

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("_text").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = marked(text)
                for n, at in enumerate(range(0, len(text), chunk)):
                    start = max(0, at - around)
                    yield pa.RecordBatch.from_pylist([{
                        "_text": key, "n": n, "start": start, "left": at - start, "right": min(at + chunk, len(text)) - start,
                        "final": at + chunk >= len(text), "part": text[start:at + chunk + around]}])

    def transfers(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            for r in batch.to_pylist():
                found = encoder.transfer(r["part"], r["left"], r["right"], r["n"] == 0, r["final"])
                steps = np.array(found, np.int64).reshape(-1, 4) + r["start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["_text"]] * len(steps), pa.string()), pa.array([r["n"]] * len(steps), pa.int64()),
                     *map(pa.array, np.ascontiguousarray(steps.T))], names=["_text", "n", "a", "e", "a2", "e2"])

    def settled(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            rows = batch.to_pylist()
            ids = [encoder.encode(r["part"][r["from"] - r["start"]:r["to"] - r["start"]]) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("_text"), batch.column("n"), _lists(ids)],
                                             names=["_text", "n", "ids"])

    chunks = (texts.dropDuplicates(["_text"])
              .mapInArrow(cut, "_text string, n long, start long, left long, right long, final boolean, part string")
              .repartition("_text", "n"))
    edges = (chunks.mapInArrow(transfers, "_text string, n long, a long, e long, a2 long, e2 long")
             .groupBy("_text").applyInPandas(settle_edges, "_text string, n long, from long, to long"))
    return (chunks.join(edges, ["_text", "n"])
            .mapInArrow(settled, "_text string, n long, ids array<int>")
            .groupBy("_text").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("n", "ids"))),
                                                        lambda x: x["ids"])).alias("token_ids")))


def settle_edges(steps: pd.DataFrame) -> pd.DataFrame:
    """Find the piece over each edge of a document's chunks from the chunks' transfer matrices."""
    matrices, states = [], [[(0, 0)]]
    for _, own in steps.sort_values("n").groupby("n"):
        into = {s: i for i, s in enumerate(states[-1])}
        ends = list(dict.fromkeys(zip(own["a2"], own["e2"], strict=True)))
        matrix = np.full((len(into), len(ends)), -np.inf)
        places = {s: i for i, s in enumerate(ends)}
        for a, e, a2, e2 in own[["a", "e", "a2", "e2"]].itertuples(index=False):
            if (a, e) in into:
                matrix[into[a, e], places[a2, e2]] = 0
        matrices.append(matrix)
        states.append(ends)
    prefixes = list(accumulate(matrices, max_plus))
    at, ends = int(prefixes[-1][0].argmax()), []
    for n in range(len(matrices) - 1, -1, -1):
        ends.append(states[n + 1][at][1])
        if n:
            at = int((prefixes[n - 1][0] + matrices[n][:, at]).argmax())
    ends = [0, *reversed(ends)]
    return pd.DataFrame({"_text": steps["_text"].iloc[0], "n": range(len(matrices)), "from": ends[:-1], "to": ends[1:]})


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; null where they are null.

    This gives back every text that was encoded, except that the mark for spaces (U+2581) in a text becomes a space.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)
    table: dict[int, bytes] = {}

    def fill(batch: pa.RecordBatch) -> dict[str, list]:
        if not table:
            table.update((i, p.replace(SPACE, " ").encode()) for p, i in shared.value.ids.items())
            table.update((i, bytes([b])) for b, i in enumerate(shared.value.byte_ids))
        lists = batch.column("token_ids")
        flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        return {"decoded": [b"".join(map(table.__getitem__, flat[a:b].tolist()))[1:] if ok else None
                            for a, b, ok in zip(ends, ends[1:], lists.is_valid().to_pylist(), strict=False)]}

    return extend(tokens, {"decoded": "string"}, fill)
