import math
import random
import re
from collections import Counter

from feedlake.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def distance(p, q):
    keys = p.keys() | q.keys()
    p, q = ({k: x.get(k, 0) / sum(x.values()) for k in keys} for x in (p, q))
    half = lambda a, b: sum(a[k] * math.log2(2 * a[k] / (a[k] + b[k])) for k in keys if a[k])
    return math.sqrt(max(0, (half(p, q) + half(q, p)) / 2))


def test_counts_distances_and_verdicts(spark):
    rng = random.Random(3)
    common = ["the", "The", "of", "and", "is", "with", "über", "naïve", "x", "y1", "(so)"]
    texts = [" ".join(rng.choices(common + [f"w{i}" for i in range(n % 90)], k=n)) for n in range(0, 400, 7)]
    texts += [None, "", " \n\t", "a b c a b c", "one\ntwo\none\n \n \none", "a\x0bb\x1cc a b", "### $$$ %%% || !! " * 60,
              "the same line again\n" * 40, "a a a a", " ".join(f"q{i}#$%&" for i in range(300))]
    docs = spark.createDataFrame([(i, t, ["en", None][i % 2], 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    rows = {r.doc_id: r for r in quality.text_quality(docs).collect()}
    assert len(rows) == len(texts)
    words = [Counter(w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "") if w.lower() in quality.COMMON_WORDS) for t in texts]
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        if sum(words[i].values()) >= quality.LEAST_COMMON_WORDS:
            usual = sum((w for j, w in enumerate(words) if i % 2 or j % 2 == 0), Counter())
            assert math.isclose(r.word_distance, distance(words[i], usual), abs_tol=1e-7)
        else:
            assert r.word_distance is None
    assert not rows[len(texts) - 1].kept and rows[40].kept
    assert quality.text_quality(docs.limit(0)).count() == 0
