import math
import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from feedlake.llm import language_id, mixing

#: Syllables of four made-up languages; the first two and the last two share most of theirs.
SYLLABLES = {"aa": "ka lo mi tu ra ne", "ab": "ka lo mi tu so vy", "ba": "schr ung ei pf och zw", "bb": "schr ung ei pf ött ück"}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    make = lambda lang: " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(rng.randint(8, 40)))
    return [(i, make(lang), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]


def test_relatives_form_families_and_are_told_apart(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert sorted(sorted(model.languages[k] for k in g) for g in model.groups) == [["aa", "ab"], ["ba", "bb"]]
    truth = {i: lang for i, _, lang in texts}
    rows = [r for r in language_id.predicted_languages(docs).collect() if r.held_out]
    assert len(rows) > 40 and sum(truth[r.doc_id] == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_id.predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.9


def test_odd_texts_and_missing_labels(spark, texts):
    schema = "doc_id long, text string, lang string, score int"
    odd = [(900, None, "aa", 1), (901, "12 ++", "aa", 1), (902, "", None, 1), (None, "kalomi tu", None, 1)]
    docs = spark.createDataFrame([(*t, 1) for t in texts] + odd, schema)
    found = {r.doc_id: r.lang_pred for r in language_id.predicted_languages(docs).collect()}
    assert [found[i] for i in (900, 901, 902)] == ["und"] * 3 and found[None] in ("aa", "ab")
    left = language_id.keep_texts_in_a_language(spark, docs, "")
    assert left.columns == docs.columns and left.count() == len(texts) + 1 and left.where("lang is null").count() == 0
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang", "score")
    assert language_id.keep_texts_in_a_language(spark, unlabelled, "").count() == len(texts) + 1
    assert language_id.predicted_languages(docs.limit(0)).count() == 0


def test_exponent_meets_the_binding_limit():
    shares = [0.7, 0.2, 0.1]
    free = mixing.find_exponent(shares, 0.9, 1000)
    assert math.isclose(mixing.entropy(mixing.temper(shares, free)), 0.9 * math.log(3), abs_tol=1e-9)
    held = mixing.find_exponent(shares, 1.0, 2)
    assert math.isclose(max(mixing.repeats(shares, mixing.temper(shares, held))), 2, abs_tol=1e-9)
    assert mixing.find_exponent([1.0], 1.0, 2) == 1 and mixing.find_exponent(shares, 0, 1000) == 1


def test_mixture_uses_all_and_meets_the_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 4000)
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 20), s, 5) for i, s in enumerate(["big"] * 1500 + ["mid"] * 400 + ["small"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    used = mixing.mixture(docs, target_entropy=1.0, most_repeats=3.0).collect()
    size, source = {r[0]: len(r[1].split()) for r in rows}, {r[0]: r[2] for r in rows}
    assert {r.doc_id for r in used} == set(size)
    tokens, whole, blocks = Counter(), Counter(), defaultdict(Counter)
    for r in used:
        tokens[r.source] += size[r.doc_id]
        blocks[r.block][r.source] += size[r.doc_id]
    for i, s in source.items():
        whole[s] += size[i]
    shares = [whole[s] / sum(whole.values()) for s in sorted(whole)]
    want = mixing.repeats(shares, mixing.temper(shares, mixing.find_exponent(shares, 1.0, 3.0)))
    for s, epochs in zip(sorted(whole), want):
        assert abs(tokens[s] - epochs * whole[s]) <= 20
    copies = Counter(r.doc_id for r in used)
    assert all(abs(copies[i] - dict(zip(sorted(whole), want))[s]) < 1.000001 for i, s in source.items())
    assert len(blocks) > 3
    for found in blocks.values():
        assert all(abs(found[s] / sum(found.values()) - tokens[s] / sum(tokens.values())) < 0.1 for s in tokens)
    stage = mixing.repeat_to_weights(spark, docs, "")
    assert stage.columns == docs.columns and stage.count() >= len(rows)


def test_written_files_keep_the_training_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 500)
    docs = spark.createDataFrame([(i, "some words " * (i % 7 + 1), "ab"[i % 5 == 0]) for i in range(400)], "doc_id long, text string, source string")
    for name, stage in corpus_pipeline.STAGES[-2:]:
        path = str(tmp_path / name)
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        rows = [row for file in sorted((tmp_path / name).glob("*.parquet")) for row in spark.read.parquet(str(file)).collect()]
        order = [(r.mix_block, r.mix_place) for r in rows]
        assert order == sorted(order) and len({b for b, _ in order}) > 3 and {r.doc_id for r in rows} == set(range(400))


def test_mixture_of_odd_rows(spark):
    schema = "doc_id long, text string, source string, epochs int"
    assert mixing.mixture(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, None, 1), (2, "", "a", 1), (2, "", "a", 1), (None, "x y", "b", 1), (4, "x", None, 1)]
    docs = spark.createDataFrame(rows, schema)
    assert {r.doc_id for r in mixing.mixture(docs).collect()} == {1, 2, None, 4}
    stage = mixing.repeat_to_weights(spark, docs, "")
    assert stage.columns == docs.columns and stage.count() >= 5
