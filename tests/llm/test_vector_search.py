import numpy as np
import pytest

from feedlake.llm import vector_search


def brute(rows, query, k):
    """The nearest by cosine in double precision; ties to the smaller id."""
    vector = rows[query]
    cosine = lambda x: float((x * vector).sum() / np.sqrt((x * x).sum()) / np.sqrt((vector * vector).sum()))
    return sorted((-cosine(x), i) for i, x in rows.items() if i != query)[:k]


def frame(spark, rows):
    return spark.createDataFrame([(i, None if x is None else [None if v is None else float(v) for v in x], 1) for i, x in rows],
                                 "vec_id long, embedding array<float>, rank int")


@pytest.mark.parametrize("share, least", [(1.0, 1), (0.4, 1)])
def test_recall_and_scores(spark, monkeypatch, share, least):
    monkeypatch.setattr(vector_search, "SHARD_SIZE", 150)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[700:1000] = x[5]  # one vector with very many copies
    rows = {i: v.astype(float) for i, v in enumerate(x)}
    table = frame(spark, rows.items())
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0"), 5, share, least).collect()
    right = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        want = brute(rows, query, 5)
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        right += len({r.vec_id for r in own} & {i for _, i in want})
        if share == 1:
            assert [r.vec_id for r in own] == [i for _, i in want]
            assert np.allclose([-r.score for r in own], [s for s, _ in want], atol=1e-12)
    assert right >= 0.9 * 150


def test_queries_are_ranked_in_blocks(spark, monkeypatch):
    x = np.random.default_rng(3).normal(size=(300, 8))
    table = frame(spark, enumerate(x))
    whole = vector_search.nearest(table, table).collect()
    monkeypatch.setattr(vector_search, "BLOCK_SIZE", 40)
    found = vector_search.nearest(table, table)
    assert "FlatMapCoGroupsInPandas [shard" in (plan := found._jdf.queryExecution().toString()) and "block" in plan
    assert sorted(found.collect()) == sorted(whole) and len(whole) == 1500


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1, 0]), (1, [2, 0]), (1, [2, 0]), (2, None), (3, [0, 0]), (4, [1, None]), (5, [float("nan"), 1]),
            (6, [float("inf"), 1]), (7, [1, 1]), (8, []), (9, [1, 2, 3]), (None, [1, 0]), (50, [0, 0])]
    table = frame(spark, rows)
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 7)] and found[0].score == 1
    assert vector_search.nearest(table.limit(0), table).count() == 0
