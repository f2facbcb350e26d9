"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``): the least node it reaches.

    Each round links the larger neighbours of every node to its least neighbour, then the
    smaller ones, until nothing changes. Rounds grow with the logarithm of the longest chain,
    links never multiply, and only their count and a checksum reach the driver. Links with a
    null end are left out, as are those of a node with itself.
    """
    ends = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")]
    links = stored(links.where("a <> b").select(*ends).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
        links = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = links.groupBy("node").agg(F.min("near").alias("least"))
        links = (
            links.join(least, "node")
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near")))).alias("link"))
            .select("link.*")
            .where("node <> near")
            .distinct()
        )
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.groupBy("node").agg(F.min("near").alias("component")).union(
        links.select("near", F.col("near").alias("component")).distinct()
    )
