"""Connected components of a graph held as a table of links.

Links are rewired in rounds until every node hangs on the smallest node of its
component: first each node passes its smallest neighbour to its larger ones,
then to its smaller ones.  A round is two joins; the number of rounds grows
with the logarithm of the longest chain.  Nothing is gathered on the driver
but one checksum a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored



def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node it reaches.

    ``links`` has two long columns ``a`` and ``b``, in any direction, repeats
    allowed; a link of a node to itself says nothing and is ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()) if state["n"] else links.toDF("node", "root")
        before = state
        links = stored(_hang_smaller(_hang_larger(links)), "links")
