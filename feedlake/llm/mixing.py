"""Mix sources to target weights: temperature, then block permutations within a token budget.

The weight of a source is its share of the tokens raised to an exponent between 0 (all alike) and 1 (as they
are). The exponent is the largest that reaches a target entropy, but never so small that a source would have to be
repeated more often than allowed. The budget is the smallest that uses every document once, so nothing is
dropped: small sources are repeated.

A source of ``r`` epochs yields whole permutations of its documents, and a last, partial one that stops when its
tokens are used up. The order in a permutation is a seeded hash. Copies are dealt to blocks by their
position within their source, so that each block holds all sources at their weights.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlake.llm.tables import WORD, kept, read_table

BLOCK_TOKENS = 1_000_000
KEYS = 1 << 40
CELLS = 1 << 12


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def temper(shares: list[float], exponent: float) -> list[float]:
    """Shares raised to the exponent and scaled to a sum of one."""
    raised = [s**exponent for s in shares]
    return [r / sum(raised) for r in raised]


def repeats(shares: list[float], weights: list[float]) -> list[float]:
    """Epochs for each source, when the least repeated one is used exactly once."""
    least = min(w / s for w, s in zip(weights, shares))
    return [w / s / least for w, s in zip(weights, shares)]


def find_exponent(shares: list[float], target: float, most: float) -> float:
    """The largest exponent whose entropy is at least ``target`` (a share of the greatest one).

    It is raised as far as ``most`` epochs of any source require. Both measures fall as the exponent grows,
    so each bound is found by bisection.
    """

    def largest(fits) -> float:
        low, high = 0.0, 1.0
        if fits(high):
            return high
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if fits(middle) else (low, middle)
        return low

    def smallest(fits) -> float:
        return 1 - largest(lambda x: fits(1 - x))

    wanted = largest(lambda a: entropy(temper(shares, a)) >= target * math.log(len(shares)) - 1e-12)
    return max(wanted, smallest(lambda a: max(repeats(shares, temper(shares, a))) <= most + 1e-12))


def order_key(epoch: Column, seed: int) -> Column:
    """A document's place in the permutation of an epoch, from 0 to ``KEYS``."""
    return F.pmod(F.xxhash64("doc_id", epoch.cast("long"), F.lit(seed)), F.lit(KEYS))


def source_plan(sized: DataFrame, target: float, most: float) -> DataFrame:
    """For each source its tokens, weight and epochs; one row per source, no text."""
    spark = sized.sparkSession
    rows = [(r.mix, r.tokens) for r in sized.groupBy("mix").agg(F.sum("tokens").alias("tokens")).collect() if r.tokens]
    total = sum(tokens for _, tokens in rows)
    shares = [tokens / total for _, tokens in rows]
    weights = temper(shares, find_exponent(shares, target, most)) if rows else []
    epochs = [max(1.0, round(e, 9)) for e in repeats(shares, weights)] if rows else []
    return spark.createDataFrame(
        [(m, t, w, e) for (m, t), w, e in zip(rows, weights, epochs)],
        "mix string, source_tokens long, weight double, epochs double")


def last_epoch_limits(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """For each source the order key at which its last, partial epoch stops.

    Tokens are summed by source and cell of the key range; only the cell in which a budget runs out is then
    summed document by document.
    """
    part = (F.col("epochs") - F.floor("epochs")) * F.col("source_tokens")
    keyed = sized.join(plan, "mix").select(
        "mix", "doc_id", "tokens", order_key(F.floor("epochs"), seed).alias("key"), part.alias("budget"))
    keyed = keyed.withColumn("cell", (F.col("key") / (KEYS // CELLS)).cast("int"))
    cells = keyed.groupBy("mix", "cell").agg(F.sum("tokens").alias("tokens"), F.first("budget").alias("budget"))
    so_far = F.sum("tokens").over(Window.partitionBy("mix").orderBy("cell"))
    cells = cells.withColumn("before", so_far - F.col("tokens")).withColumn("after", so_far)
    edge = cells.where("before <= budget and after > budget").select("mix", "cell", "before")
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("mix").orderBy("key"))
    inside = keyed.join(edge, ["mix", "cell"]).withColumn("running", running)
    return inside.where("running > budget").groupBy("mix").agg(F.min("key").alias("stop"))


def with_copies(docs: DataFrame, target_entropy: float, most_repeats: float, seed: int) -> DataFrame:
    """``docs`` with the struct array ``_copies`` (``epoch, block, place``), one entry for each use of a row."""
    # Source names are compared as they are; a null source is a source of its own.
    named = docs.withColumn("_mix", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    sized = kept(named.select(F.col("_mix").alias("mix"), "doc_id", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("tokens")), "sizes")
    plan = kept(source_plan(sized, target_entropy, most_repeats), "plan")
    limits = last_epoch_limits(sized, plan, seed)
    all_tokens = F.sum(F.col("source_tokens") * F.col("epochs")).over(Window.partitionBy())
    plan = kept(plan.join(limits, "mix", "left").select(F.col("mix").alias("_mix"), F.struct(
        "epochs", F.coalesce("stop", F.lit(0)).alias("stop"), F.ceil(all_tokens / BLOCK_TOKENS).alias("blocks"),
    ).alias("_plan")), "plan")
    # A source without any words has no plan: its documents are used once.
    epochs, blocks = F.coalesce("_plan.epochs", F.lit(1.0)), F.coalesce("_plan.blocks", F.lit(1))
    whole = F.floor(epochs).cast("int")
    last = F.when(order_key(whole, seed) < F.col("_plan.stop"), 1).otherwise(0)

    def copy(epoch: Column) -> Column:
        place = order_key(epoch, seed)
        block = F.least(F.floor((epoch + place / KEYS) / epochs * blocks), blocks - 1)
        return F.struct(epoch.alias("epoch"), block.cast("long").alias("block"), place.alias("place"))

    copies = F.transform(F.sequence(F.lit(0), whole + last - 1), copy)
    return named.join(plan, "_mix", "left").withColumn("_copies", copies).drop("_mix", "_plan")


def mixture(docs: DataFrame, target_entropy: float = 0.95, most_repeats: float = 2.0, seed: int = 7) -> DataFrame:
    """The training order: ``doc_id, source, epoch, block, place``, one row for each use of a document.

    Read blocks in order, and inside a block by ``place``. ``target_entropy`` is a share of the entropy of equal
    weights. Every row of ``docs`` (``doc_id, text, source``) is used at least once; tokens are counted
    as words. Null sources form one source, and texts without words take no part in the weights. An empty table
    gives an empty result; other columns are ignored.
    """
    used = with_copies(docs.select("doc_id", "source", "text"), target_entropy, most_repeats, seed)
    return used.select("doc_id", "source", F.inline("_copies"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed training order of all documents by source, each source repeated twice at most."""
    return mixture(read_table(spark, folder, "documents"))


def in_training_order(docs: DataFrame) -> DataFrame:
    """``docs`` by ``mix_block`` and ``mix_place``, so that files written from it have that order, one after the other."""
    return docs.repartitionByRange("mix_block", "mix_place").sortWithinPartitions("mix_block", "mix_place")


def repeat_in_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that their sources reach the target weights; each stays at least once.

    The rows are in training order, which the added columns ``mix_block`` and ``mix_place`` also tell; columns of
    those names in ``docs`` are replaced.
    """
    docs = docs.drop("mix_block", "mix_place")
    used = with_copies(docs, target_entropy=0.95, most_repeats=2.0, seed=7)
    return in_training_order(used.withColumn("_copy", F.explode("_copies")).select(
        *docs.columns, F.col("_copy.block").alias("mix_block"), F.col("_copy.place").alias("mix_place")))


def repeat_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As ``repeat_in_order``, with the columns of ``docs`` only."""
    return repeat_in_order(spark, docs, folder).select(*docs.columns)
