"""Connected components of a link table, by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import kept


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        links.join(least, "high").where("low <> least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return least.select("high", F.col("least").alias("low")).unionByName(moved).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``high`` and ``low`` for every linked node but the smallest of its component.

    ``links`` has the long columns ``high`` and ``low``, each pair with ``high > low``. The result names
    the smallest node of the component in ``low``. Nodes are only aggregated, never gathered, so a node
    with very many links costs no task more than its share.
    """
    links = kept(links.select("high", "low").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        links = kept(_small_star(_large_star(links)), "links")
