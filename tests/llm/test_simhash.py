import random

import numpy as np
import pytest
import xxhash

from feedlake.llm import simhash
from feedlake.llm.simhash import fingerprint, keep_one_of_each_group, link_within, simhash_groups


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ")
             .replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(codes):
    """Smallest id reachable over codes within four bits; ``codes`` maps id to code."""
    best = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= 4:
                    best[i] = min(best[i], best[j])
    return best


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b\tc d", "é À x y z w", "to be " * 700])
def test_fingerprint_matches_plain_counting(text):
    assert fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_tree_search_finds_every_link():
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(900)]
    for _ in range(700):
        code = rng.choice(codes)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            code ^= 1 << bit
        codes.append(code)
    codes = np.array(codes, np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    forest = simhash.Forest(len(codes))
    forest.link(*np.nonzero(near))
    want = forest.roots(np.arange(len(codes)))
    got = simhash.Forest(len(codes))
    for mask in (2**21 - 1, 2**42 - 2**21, 2**64 - 2**42):
        root = link_within(codes, np.ones(len(codes), bool), np.uint64(mask), 1, 4)
        got.link(np.arange(len(codes)), root)
    assert np.array_equal(got.roots(np.arange(len(codes))), want)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 40)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(120)]
    for text in texts[:60]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[0]] * 5 + [None, "", "  "]
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    want = brute_components({i + 10: plain_fingerprint(t) for i, t in enumerate(texts)})
    rows = simhash_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want and len(rows) == len(texts)
    assert all(r.fingerprint == f"{plain_fingerprint(texts[r.doc_id - 10]):016x}" for r in rows)
    stays = keep_one_of_each_group(spark, docs, "")
    assert stays.columns == docs.columns
    assert sorted(r.doc_id for r in stays.collect()) == sorted(set(want.values()))


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "other words")], schema)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_groups(docs).collect()) == [
        (0, 0), (0, 4), (4, 4), (4, 4)]
    assert keep_one_of_each_group(spark, docs, "").count() == 3
