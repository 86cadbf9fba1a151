"""Line and near-duplicate removal against plain versions, on small made-up texts."""

import random
from collections import defaultdict

import numpy as np
import xxhash

from listsmith.llm import fingerprints, lines, simhash
from listsmith.functions.components import components

LONG = "a line that several of the documents share"


def key(line):
    return line.strip(" \t\n\r\v\f").translate({c: c + 32 for c in range(65, 91)})


def kept_lines(rows):
    """Each text without the lines that a plain count over all rows drops."""
    held = defaultdict(set)
    for i, text in rows:
        for x in (text or "").split("\n"):
            held[key(x)].add(i)
    keeper = {k: max(ids) for k, ids in held.items() if len(k) >= 20 and len(ids) >= 3}
    return {i: "\n".join(x for x in (t or "").split("\n") if keeper.get(key(x), i) == i) for i, t in rows}


def test_lines_equal_a_plain_version_with_broadcast_and_with_joined_arrays(docs, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 5)
    rng = random.Random(4)
    pool = [LONG, f"  {LONG.upper()}\t", "é" * 19, "é" * 20, "short", "", " ", *(f"line number {i} of the pool" for i in range(30))]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)))) for i in range(60)] + [(60, None), (61, ""), (62, "\n\n")]
    want = kept_lines(rows)
    for load in (64 << 20, 1):
        got = {r.doc_id: r for r in lines.drop_repeated_lines(docs(*rows), load_bytes=load).collect()}
        assert {i: r.text or "" for i, r in got.items()} == want
        assert got[60].text is None and got[60].n_lines == 1 and got[62].n_lines == 3
        assert all(r.n_dropped == 0 or (r.text == "" and r.n_dropped == r.n_lines)
                   or r.n_lines - r.n_dropped == want[i].count("\n") + 1 for i, r in got.items())


def test_lines_of_an_empty_table_and_with_clashing_columns(docs):
    assert lines.drop_repeated_lines(docs().limit(0)).count() == 0
    table = docs(LONG, LONG, LONG, (None, f"{LONG}\nown"), (2, f"other\n{LONG}"), (0, LONG)).selectExpr(
        "*", "'x' as n_lines", "'y' as places", "'z' as text_hash")
    for load in (64 << 20, 1):
        found = lines.drop_repeated_lines(table, load_bytes=load)
        assert found.columns == [*(c for c in table.columns if c != "n_lines"), "n_lines", "n_dropped"]
        assert sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped, r.places, r.text_hash) for r in found.collect()) == [
            (0, "", 1, 1, "y", "z"), (0, "", 1, 1, "y", "z"), (0, "own", 2, 1, "y", "z"), (1, "", 1, 1, "y", "z"),
            (2, LONG, 1, 0, "y", "z"), (2, f"other\n{LONG}", 2, 0, "y", "z")]


def test_perfect_hash_gives_every_key_its_own_place():
    keys = np.random.default_rng(1).integers(0, 2**64, (2, 5_000), np.uint64)
    bits, places = lines.perfect_hash(*keys)
    assert sorted(places) == list(range(5_000))
    prints, keepers = np.empty(5_000, np.uint64), np.empty(5_000, np.int64)
    prints[places], keepers[places] = keys[1], np.arange(5_000)
    shard = lines.Shard(bits, prints.tobytes(), keepers.tobytes())
    assert (shard.keeper(*keys) == np.arange(5_000)).all()
    assert (shard.keeper(keys[0], keys[1] + np.uint64(1)) < 0).all()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    marks = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(m >> b & 1 for m in marks) > len(marks))


def test_simhash_groups_equal_all_pairs(docs):
    rng = random.Random(2)
    base = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(400)]
    texts = [None, "", "  \n", "one", "ONE", "two words"]
    for _ in range(80):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(400)] = rng.choice("klmnop")
        texts.append(" ".join(copy))
    marks = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    for block in (20_000, 7):
        rows = simhash.group_near_duplicates(docs(*texts), block=block).orderBy("doc_id").collect()
        assert [r.fingerprint % 2**64 for r in rows] == marks
        assert [r.component_id for r in rows] == group
    assert simhash.group_near_duplicates(docs().limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in range(41)} == dict.fromkeys(range(41), 0)
    assert {found.get(n, n) for n in range(100, 130)} == {100}


def test_fingerprints_estimate_similarity_and_group_copies(docs):
    rng = random.Random(3)
    words = [f"w{rng.randrange(5000)}" for _ in range(600)]
    near = words[:300] + ["changed"] + words[301:]
    other = [f"v{rng.randrange(5000)}" for _ in range(600)]
    half = words[:300] + other[300:]
    table = docs(*map(" ".join, (other, words, near, half, words)), None, "", "!")
    assert [r.group_id for r in fingerprints.group_copies(table).orderBy("doc_id").collect()] == [0, 1, 1, 3, 1, 5, 5, 7]
    pair = table.sparkSession.createDataFrame([(" ".join(words), " ".join(half))], "a string, b string")
    row = fingerprints.add_fingerprints(pair, {"a": "x", "b": "y"}, {"alike": ("x", "y")}).first()
    assert len(row.x) == 128 and abs(row.alike - 1 / 3) < 0.2


def test_copies_are_grouped_across_half_similar_texts(docs):
    """Pairs of near copies, all with one long passage, so that other texts lie between them in most bands."""
    rng = random.Random(8)

    def some(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, own = some(600), [some(35) for _ in range(40)]
    texts = [" ".join(passage + part + some(65)) for part in own + own]
    sets = [set(fingerprints.shingles(t.encode()).tolist()) for t in texts]
    similar = [[len(a & b) / len(a | b) >= 0.8 for b in sets] for a in sets]
    assert all(row == [j % 40 == i % 40 for j in range(80)] for i, row in enumerate(similar))
    for block in (1_000, 7):
        rows = fingerprints.group_copies(docs(*texts), block=block).orderBy("doc_id").collect()
        assert [r.group_id for r in rows] == [*range(40), *range(40)]
