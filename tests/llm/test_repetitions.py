"""Runs of repeating words against a comparison of all words at all distances."""

import random

from listsmith.llm import jobs, repetitions


def plain(words, min_words=6):
    """All runs by definition: for each period, stretches whose words equal those a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(min_words, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Random words with repeated passages, some of them within longer ones."""
    words = []
    for _ in range(rng.randint(0, 5)):
        part = rng.choices(rng.choice(["ab", "abcdefgh", "a" * 20 + "b"]), k=rng.randint(1, rng.choice([4, 12, 40, 90])))
        if rng.random() < 0.4:
            part = part * rng.randint(3, 6) + ["x"]
        words += (part * 8)[:rng.randint(len(part), 7 * len(part))] + rng.choices("abcdefgh", k=rng.randint(0, 30))
    return words


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        docs = [periodic_words(rng) for _ in range(rng.randint(0, 5))]
        assert repetitions.runs_of(docs) == [plain(words) for words in docs]


def test_thue_morse_words_have_no_run_and_powers_of_them_have():
    words = [bin(i).count("1") % 2 for i in range(1 << 12)]
    assert repetitions.runs_of([words, words * 4]) == [[], plain(words * 4)]


def test_texts_keep_one_round(spark):
    texts = ["so\tit goes so it goes\nso it goes so it goes on", None, "", " a b ", "na " * 100_000 + "end", "É é É é É é É é"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, runs string")
    rows = repetitions.collapse_repetitions(table).orderBy("doc_id").collect()
    assert [r.collapsed for r in rows] == ["so it goes on", "", "", "a b", "na end", "É é", "so it goes on"]
    assert [tuple(map(tuple, r.runs)) for r in rows[:5]] == [((0, 12, 3),), (), (), (), ((0, 100_000, 1),)]
    assert rows[4].n_words == 100_001 and rows[1].text is None
    report = {r.doc_id: r for r in jobs.repeated_rounds(table).collect()}
    assert tuple(report[4])[1:6] == (1, 0, 100_000, 1, 100_000_000)
    assert tuple(report[1])[1:6] == (0, None, None, None, None)
    assert repetitions.collapse_repetitions(table.limit(0)).collect() == []


def test_the_run_with_most_rounds_is_reported_and_ties_go_to_the_first(spark):
    text = "a b " * 5 + "x " + "c d e " * 5 + "y " + "f g " * 5
    row = jobs.repeated_rounds(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 10, 2, 5_000)
    row = jobs.repeated_rounds(spark.createDataFrame([(1, text + "f ")], "doc_id long, text string")).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == (27, 11, 2, 5_500)
