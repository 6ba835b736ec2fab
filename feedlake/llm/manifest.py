"""A Merkle manifest of a dataset: one root that vouches for every row, and a proof for each row.

Rows are leaves of one tree for each language, and the roots of these are the leaves of a tree above. A tree is hashed
in blocks of neighbouring leaves, each by one task. Then every node points to its parent and holds the parent's other child.
Joining the nodes to themselves doubles the distance to the ancestor and strings the siblings
together, so a tree of a billion leaves has all of its proofs after five joins. A node that no later join looks up is
dropped on the way.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.llm.tables import kept, read_table

#: Levels that a task hashes at once, over blocks of ``2**BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 10
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree string, size long, level int, place long, digest binary, sibling binary"


def leaf_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; a hyphen for null."""
    texts = [F.col(column).cast("string") for column in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def as_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def with_places(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add a leaf's ``place`` in its tree by ``order``, from 0, and the tree's ``size``.

    Leaves are dealt by ranges, so a tree with most of the rows spreads over many tasks; a sum for each tree and range
    tells where the range begins.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = kept(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number")), "leaves")
    parts = ranged.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def hash_block(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Hash neighbouring nodes of one level ``levels`` times upwards, or until a single one is left of their tree.

    Returns the sibling of every node below the last level (empty if it has none), and the digest of the one left there.
    """
    block = block.sort_values("place")
    tree, size, level, place = block.iloc[0][["tree", "size", "level", "place"]]
    digests, found = block["digest"].tolist(), []
    for _ in range(levels):
        if size <= 1 << level:
            break
        siblings = [digests[i ^ 1] if i ^ 1 < len(digests) else b"" for i in range(len(digests))]
        found.append(pd.DataFrame({"level": level, "place": range(place, place + len(digests)), "sibling": siblings}))
        digests = [hashlib.sha256(b"".join(d.hex().encode() for d in digests[i:i + 2])).digest() for i in range(0, len(digests), 2)]
        level, place = level + 1, place >> 1
    found.append(pd.DataFrame({"level": [level], "place": [place], "digest": digests}))
    columns = ["tree", "size", "level", "place", "digest", "sibling"]
    return pd.concat(found).assign(tree=tree, size=size).reindex(columns=columns).astype(object).where(lambda x: x.notna(), None)


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """All nodes below the roots with their siblings, the roots as ``tree, root``, and the height of the highest tree."""
    height = max((leaves.agg(F.max("size")).first()[0] or 1) - 1, 0).bit_length()
    top = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    nodes, roots, levels = None, None, BLOCK_LEVELS
    for level in range(0, max(height, 1), levels):
        blocks = top.groupBy("tree", F.shiftright("place", levels).alias("block"))
        hashed = kept(blocks.applyInPandas(lambda block: hash_block(block, levels), NODE), "nodes")
        below, top = hashed.where("digest is null"), hashed.where("digest is not null").drop("sibling")
        ended = F.col("size") <= 1 << level + levels
        done, top = top.where(ended).select("tree", F.col("digest").alias("root")), top.where(~ended)
        nodes, roots = (below, done) if nodes is None else (nodes.unionAll(below), roots.unionAll(done))
    return nodes.select("tree", "level", "place", F.array("sibling").alias("siblings")), roots, height


def with_proofs(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the ``siblings`` on the way to the root (one for each level, empty where there is none) and ``root``.

    ``leaves`` has the columns ``tree`` and ``digest``, and those of ``order``, by which the leaves of a tree stand.
    """
    leaves = kept(with_places(leaves, order), "placed")
    nodes, roots, height = grow(leaves)
    # The leaves' own columns travel along, so that the long proofs need no join back to them.
    first = leaves.select("tree", F.lit(0).alias("level"), "place", F.struct(*leaves.columns).alias("leaf")).join(
        nodes, ["tree", "level", "place"], "left").withColumn("siblings", F.coalesce("siblings", F.array().cast("array<binary>")))
    nodes = kept(first.unionByName(nodes.where("level > 0"), allowMissingColumns=True), "proofs")
    reach = 1
    while reach < height:
        above = nodes.where(F.col("level") % (2 * reach) == reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("place").alias("ancestor"), F.col("siblings").alias("further"))
        nodes = nodes.where(F.col("level") % (2 * reach) == 0).withColumn("ancestor", F.shiftright("place", reach)).join(
            above, ["tree", "level", "ancestor"], "left")
        siblings = F.when(F.col("further").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "further"))
        nodes = kept(nodes.select("tree", "level", "place", "leaf", siblings.alias("siblings")), "proofs")
        reach *= 2
    return nodes.where("level = 0").select("leaf.*", "siblings").join(roots, "tree")


def folded(leaf: Column, place: Column, siblings: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings, both as hexadecimal text."""

    def up(node: Column, sibling: Column) -> Column:
        own, other = node.digest, as_text(sibling)
        pair = F.when(node.place % 2 == 1, F.concat(other, own)).otherwise(F.concat(own, other))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(node.place, 1).alias("place"))

    return F.aggregate(siblings, F.struct(leaf.alias("digest"), place.alias("place")), up, lambda node: node.digest)


def numbered_leaves(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, digest`` of each row, and ``copy``, which tells rows with the same id apart by their digests."""
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf_digest(FIELDS).alias("digest"))
    return digests.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("digest")))


def build_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``: a row for each of its rows, with all that is needed to verify it later.

    Returns ``doc_id, copy, leaf, place, siblings, subroot, branch_place, branch_siblings, root``: the way up the tree of the
    row's language to ``subroot``, then up the tree of all languages to ``root``. Digests are binary. A null language is one
    of its own and comes first; nulls in any other column are part of the digest. Rows with the same id, or none, stand by their
    digests. An empty table gives an empty manifest. Columns besides ``FIELDS`` are ignored.
    """
    leaves = numbered_leaves(docs).withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")))
    proofs = with_proofs(leaves.drop("lang"), ["doc_id", "copy"])
    proofs = kept(proofs.withColumnRenamed("root", "subroot"), "language-proofs")
    branches = proofs.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("branch"), F.col("subroot").alias("digest"))
    branches = with_proofs(branches, ["branch"]).select(
        F.col("branch").alias("tree"), F.col("place").alias("branch_place"), F.col("siblings").alias("branch_siblings"), "root")
    return proofs.join(branches, "tree").select(
        "doc_id", "copy", F.col("digest").alias("leaf"), "place", "siblings", "subroot", "branch_place", "branch_siblings", "root")


def verify(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute the root from each row of ``docs`` and the proof that ``manifest`` holds for its id.

    Returns a row for each row of the manifest: ``doc_id, leaf, subroot, root, proof_sha256`` as it holds them,
    ``folded_root`` (null if ``docs`` lacks the row) and ``verified``. Digests are hexadecimal text; ``proof_sha256`` is that of the
    siblings, one after the other. Rows with the same id are matched in order of their digests.
    """
    now = numbered_leaves(docs).select("copy", F.col("doc_id").alias("id"), F.col("digest").alias("now"))
    rows = manifest.join(now.withColumnRenamed("copy", "id_copy"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("id_copy")), "left")
    way = F.transform(F.concat("siblings", "branch_siblings"), as_text)
    subroot = folded(as_text(F.col("now")), F.col("place"), F.col("siblings"))
    root = folded(subroot, F.col("branch_place"), F.col("branch_siblings"))
    return rows.select(
        "doc_id", *[as_text(F.col(name)).alias(name) for name in ("leaf", "subroot", "root")],
        F.sha2(F.array_join(way, ""), 256).alias("proof_sha256"), root.alias("folded_root"),
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the manifest of all documents and verify them against it."""
    docs = read_table(spark, folder, "documents")
    return verify(build_manifest(docs), docs)
