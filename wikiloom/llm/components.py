"""Connected components using large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, when

from wikiloom.operators.relational import lookup_join
from wikiloom.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. The edge count never grows,
    and the number of iterations is logarithmic in the length of the longest path. Each iteration is
    materialized to the shared scratch directory.
    """
    edges = stage(edges.distinct())
    while True:
        observation = Observation()
        edges = stage(
            _small_star(_shortcut_to_min_neighbour(edges))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .observe(observation, count_if("moved").alias("moved"))
            .drop("moved")
        )
        if not observation.get["moved"]:
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _shortcut_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy(col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(
        edges.withColumnRenamed("low", "via"), min_neighbours, "via", "left"
    ).select(
        "high",
        coalesce("lowest", "via").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_not_min = col("low") != col("lowest")
    return lookup_join(edges, min_neighbours, "high").select(
        when(is_not_min, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | is_not_min).alias("moved"),
    )
