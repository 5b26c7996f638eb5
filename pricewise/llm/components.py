"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.frames import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for each node of ``a, b`` pairs.

    Alternates two steps that point nodes to smaller neighbours until every
    component is a star around its smallest node; the number of rounds grows
    with the logarithm of the component size.  Nulls and self-links are ignored.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    seen = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == seen or not size[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = size
        by_node = Window.partitionBy("a")
        both = links.union(links.select("b", "a"))
        large = (both.withColumn("least", F.least("a", F.min("b").over(by_node))).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.distinct().withColumn("least", F.min("b").over(by_node))
        small = least.select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))))
        links = written(small.select("col.a", F.col("col.least").alias("b")).where("a != b").distinct(), "components")
