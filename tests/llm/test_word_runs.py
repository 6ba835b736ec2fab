import hashlib
import random

from feedlake.llm import word_runs


def runs_word_by_word(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - start >= max(6, 4 * q):
                found.setdefault((start, stop + q - start), q)
            start = stop + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_match_a_scan_of_every_lag():
    rng, seen = random.Random(3), 0
    for _ in range(1500):
        texts = []
        for _ in range(rng.choice([1, 3])):
            words = []
            while len(words) < rng.choice([0, 5, 20, 150]):
                phrase = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(1, 7))]
                words += (phrase * rng.randint(1, 8))[:rng.randint(1, 40)]
            texts.append(words)
        want = [runs_word_by_word(words) for words in texts]
        assert word_runs.runs_of(texts) == want
        seen += sum(map(len, want))
    assert seen > 1000


def test_long_texts_take_no_quadratic_time():
    rng = random.Random(4)
    assert word_runs.runs_of([["a"] * 300_000]) == [[(0, 300_000, 1)]]
    assert len(word_runs.runs_of([[rng.choice("ab") for _ in range(300_000)]])[0]) > 1000


def test_strongest_run_is_compared_exactly():
    assert word_runs.strongest([]) is None
    assert word_runs.strongest([(9, 13, 3), (0, 26, 6), (40, 12, 2)]) == (40, 12, 2)
    assert word_runs.strongest([(7, 12, 2), (3, 18, 3), (3, 12, 2)]) == (3, 12, 2)


def test_rows_and_digests(spark):
    texts = [None, "", " \t ", "no run here", "x " + "a b " * 5 + "y", "same\nsame same same\tsame same same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "b", 1)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in word_runs.periodic_runs(docs).collect()}
    assert [rows[i].collapsed for i in range(6)] == ["", "", "", "no run here", "x a b y", "same"]
    assert rows[4].strongest.asDict() == {"start": 1, "length": 10, "period": 2} and rows[3].strongest is None
    assert rows[None].collapsed == "b" and rows[0].runs == []
    digests = {r.doc_id: r for r in word_runs.run_digests(docs).collect()}
    assert digests[5][1:6] == (1, 0, 7, 1, 7000) and digests[3][1:6] == (0, None, None, None, None)
    assert digests[4].runs_sha256 == hashlib.sha256(b"1,10,2\n").hexdigest()
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert word_runs.run_digests(docs.limit(0)).count() == 0
