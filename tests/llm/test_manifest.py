from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedlake.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, root int, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root over ``nodes``, and for each node its siblings from left to right."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for side, other in ((i, i + 1), (i + 1, i)):
                for at in below[side]:
                    ways[at].append(nodes[other])
        below = [sum(below[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def expected(rows):
    """The (leaf, subroot, root, digest of the proof) of every row, in order."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, lang))
    trees = []
    for lang in langs:
        leaves = [leaf(r) for r in sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]
        trees.append((leaves, *tree(leaves)))
    root, above = tree([subroot for _, subroot, _ in trees])
    return sorted((own, subroot, root, digest(*way, *branch)) for (leaves, subroot, ways), branch in zip(trees, above)
                  for own, way in zip(leaves, ways))


def rows_of(sizes):
    rows = [(i * 3 % 1000 + 1000 * n, "web", lang, i, f"text {i} é", 1, 1) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    return rows + [(None, None, "de", None, None, 1, 1), (None, "a", "de", 3, "", 1, 1), (5, "a", None, 3, "", 1, 1), (5, "a", None, 3, "", 1, 1)]


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_proofs_match_trees_built_at_once(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = rows_of({"de": 1, "en": 38, "": 9, "fr": 1})
    docs = spark.createDataFrame(rows, COLUMNS)
    found = manifest.verify(manifest.build_manifest(docs), docs).collect()
    assert all(row.verified for row in found)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)


def test_changed_and_missing_rows_fail(spark):
    docs = spark.createDataFrame(rows_of({"en": 20, "fr": 3}), COLUMNS)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 6, "other").otherwise(F.col("text"))).where("doc_id <> 9 or doc_id is null")
    found = manifest.verify(manifest.build_manifest(docs), changed).where("not verified").orderBy("doc_id").collect()
    assert [(row.doc_id, row.folded_root is None) for row in found] == [(6, False), (9, True)]


def test_a_single_row_and_no_row(spark):
    row = (1, "a", "en", 2, "ab", 1, 1)
    docs = spark.createDataFrame([row], COLUMNS)
    found = manifest.verify(manifest.build_manifest(docs), docs).collect()
    assert [(r.leaf, r.root, r.proof_sha256, r.verified) for r in found] == [(leaf(row), leaf(row), digest(), True)]
    assert manifest.build_manifest(docs.limit(0)).count() == 0
