"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from millrace.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `doc_id` connected to a smaller id, with the smallest as `component`.

    In each iteration, every node takes its smallest neighbour as its parent and points to its grandparent, and its
    other edges are rewired to the parents of their endpoints. This repeats until every component is a star. Long
    chains halve in each iteration, and the edge count never grows. Each iteration is materialized, so losing an
    executor only reruns its tasks and Spark can split the skewed join at the centre of a large star.
    """
    id_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    ).filter("high > low")
    edges_df = materialize(edges_df)
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "high").join(
            parents_df.toDF("low", "beyond"), "low", "left"
        )
        src = expr("if(low = parent, high, parent)")
        dst = coalesce("beyond", "low")
        is_rewired = expr("low != parent OR beyond IS NOT NULL").alias("moved")
        edges_df = joined_df.select(
            greatest(src, dst).alias("high"), least(src, dst).alias("low"), is_rewired
        )
        edges_df = materialize(edges_df.filter("high > low"))
        if edges_df.filter("moved").isEmpty():
            return parents_df.toDF("doc_id", "component")
