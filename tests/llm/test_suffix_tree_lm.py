import math
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest

from feedlake.llm import suffix_tree_lm as lm
from feedlake.session import shared_dir


def plain_tree(texts):
    """Distributions by context, and the contexts that stay, counted symbol by symbol."""
    counts = {}
    for text in texts:
        padded = b"\n" * lm.DEPTH + b"".join(w + b" " for w in lm.words_of(text)) + b"\n"
        for at in range(lm.DEPTH, len(padded)):
            for depth in range(lm.DEPTH + 1):
                counts.setdefault(padded[at - depth:at], Counter())[padded[at]] += 1
    total = counts[b""].total()
    counts = {c: n for c, n in counts.items() if n.total() >= lm.LEAST_SHARE * total}
    chance, stay = {b"": [(counts[b""][b] + 0.5) / (total + 128) for b in range(256)]}, {b""}
    for context in sorted(counts, key=len)[1:]:
        n, parent = counts[context], chance[context[1:]]
        chance[context] = [(n[b] + lm.PRIOR * parent[b]) / (n.total() + lm.PRIOR) for b in range(256)]
        if sum(k * math.log2(k / n.total() / parent[b]) for b, k in n.items()) >= lm.LEAST_GAIN:
            stay |= {context[i:j] for i in range(len(context)) for j in range(i + 1, len(context) + 1)}
    return chance, stay


def plain_scores(training):
    """A function that scores a text: the tree of words, counted and weighed context by context."""
    split = lambda text: [w.decode() for w in lm.words_of(text)] + [""]
    counts = Counter(w for text in training for w in split(text))
    chance, stay = plain_tree([w for w in counts])
    new = (sum(n == 1 for n in counts.values()) + 1) / (counts.total() + 2)

    def root(word):
        padded, spelled = b"\n" * lm.DEPTH + (word + " " if word else "").encode() + b"\n", 1.0
        for at in range(lm.DEPTH, len(padded)):
            spelled *= chance[next(padded[i:at] for i in range(at - lm.DEPTH, at + 1) if padded[i:at] in stay)][padded[at]]
        return (1 - new) * (counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)) + new * spelled

    following = {}
    for text in training:
        words = ["", *split(text)]
        for at in range(1, len(words)):
            for depth in range(1, min(at, lm.CONTEXT) + 1):
                following.setdefault(tuple(words[at - depth:at]), Counter())[words[at]] += 1
    kept = {}

    def likely(context, word):
        if not context:
            return root(word)
        below = likely(context[1:], word)
        if context not in kept:
            return below
        own = kept[context]
        return (own[word] + len(own) * below) / (own.total() + len(own))

    for context in sorted(following, key=len):
        own, saved = following[context], 0.0
        if own.total() >= lm.LEAST_PLACES:
            for word, n in own.items():
                others, below = len(own) - (n == 1), likely(context[1:], word)
                saved += n * math.log2((n - 1 + others * below) / (own.total() - 1 + others) / below)
            if saved >= lm.LEAST_SAVING:
                kept[context] = own

    def score(text):
        words = ["", *split(text)]
        return sum(math.log10(likely(tuple(words[max(0, at - lm.CONTEXT):at]), words[at])) for at in range(1, len(words)))

    return counts, kept, score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["the", "ing", "er", "on", "Ä", "st"], k=rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(0, 300))) for _ in range(80)] + [None, "", " \n", "NEW\tWords 漢"]


def test_scores_match_a_plain_tree(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_SHARE", 0.01)
    monkeypatch.setattr(lm, "PIECE", 20_000)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "the end", 0.5)], "doc_id long, text string, score double")
    out = lm.scored(docs, lm.F.col("doc_id") % 4 == 1).collect()
    rows = {r.doc_id: r for r in out}
    assert len(out) == len(texts) + 1
    training = [t for i, t in enumerate(texts) if i % 4 != 1] + ["the end"]
    counts = Counter(w for t in training for w in [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("NEW", "new").replace("W", "w")), ""])
    plain_counts, contexts, score = plain_scores(training)
    assert plain_counts == counts and {len(c) for c in contexts} == {1, 2}
    for i, text in enumerate(texts):
        tokens = [w.decode() for w in lm.words_of(text)] + [""]
        r = rows[i]
        assert r.held_out == (i % 4 == 1) and r.train_tokens == counts.total()
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        base = sum(math.log10((counts[t] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for t in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.score, score(text), rel_tol=1e-5)
    assert lm.scored(docs.limit(0)).count() == 0


def files_of(spark):
    """Bytes in the session's own and shared folders."""
    own = [d.getPath() for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
    shared = urlparse(shared_dir(spark)).path
    return sum(os.path.getsize(os.path.join(at, f)) for top in [*own, shared] for at, _, names in os.walk(top) for f in names)


def test_scores_do_not_depend_on_how_places_are_dealt_out(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lambda: {r.doc_id: r for r in lm.scored(docs, lm.F.col("doc_id") % 4 == 1).collect()}
    together = scores()
    monkeypatch.setattr(lm, "PIECE", 5_000)
    monkeypatch.setattr(lm, "SPLIT_PLACES", 30)
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 60)
    apart = scores()
    assert together.keys() == apart.keys()
    for i, row in together.items():
        assert row[:5] == apart[i][:5]
        assert math.isclose(row.base_score, apart[i].base_score, rel_tol=1e-12)
        assert math.isclose(row.score, apart[i].score, rel_tol=1e-6)


def test_intermediate_data_stay_small(spark):
    rng = random.Random(3)
    texts = [" ".join(f"word{int(rng.paretovariate(0.7))}" for _ in range(2_000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = files_of(spark)
    assert len(lm.scored(docs).collect()) == len(texts)
    assert files_of(spark) - before < sum(map(len, texts))


def test_tree_beats_word_counts_on_held_out_documents(spark):
    rows = lm.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_word_order_counts_however_rare_the_words_are(spark):
    rng = random.Random(5)
    filler = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(1_000)) for _ in range(80)]
    # Six places among 80,000.
    texts = filler + ["w1 the quick brown fox w2"] * 6 + ["the quick brown fox", "fox brown quick the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in lm.scored(docs, lm.F.col("doc_id") >= len(texts) - 2).where("held_out").collect()}
    right, wrong = rows[len(texts) - 2], rows[len(texts) - 1]
    assert math.isclose(right.base_score, wrong.base_score)
    assert right.score > wrong.score + 6


def test_every_next_byte_shares_one_distribution():
    tree = lm.Automaton.build([(np.array([97, 98]), np.array([3, 1]))])
    assert math.isclose(sum(10.0 ** tree.cost[0, tree.symbols]), 1, rel_tol=1e-5)
