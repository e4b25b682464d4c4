"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlab.operators.joins import HOT_SHARE, salted_join
from textlab.session import write_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every linked node: the smallest node id it can reach.

    Alternates two steps until every component is a star around its smallest node. First every
    node passes the smallest node it knows to its larger neighbours, then every node hands that
    smallest one to its smaller neighbours. The number of rounds grows with the logarithm of a
    component's size. A node with very many links is spread over salted slices, and every round
    is written to the shared folder, so a lost executor costs one round at most. Links with a
    null end and links of a node to itself are ignored.
    """
    links = write_table(edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
                             .filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
                             .distinct(), "component-links")
    while True:
        n_links, unfinished = _progress(links)
        if not unfinished:
            break
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both, F.col("v") > F.col("u"), n_links).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = write_table(_star(larger.distinct(), n_links), "component-links")
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionByName(roots)


def _progress(links: DataFrame) -> tuple[int, int]:
    """Number of links, and of nodes that have several smaller neighbours or both smaller and larger ones."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("smaller")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("smaller")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.smaller").alias("smaller"), F.count(F.lit(1)).alias("all"))
    row = nodes.agg(F.coalesce(F.sum("smaller"), F.lit(0)),
                    F.count_if((F.col("smaller") > 0) & (F.col("all") > 1))).first()
    return row[0], row[1]


def _with_smallest(links: DataFrame, wanted: Column, n_links: int) -> DataFrame:
    """The ``wanted`` rows of ``links`` with ``m``, the smallest of ``u`` and its neighbours ``v``."""
    nodes = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count_if(wanted).alias("n"))
    # At most 1 / HOT_SHARE nodes: no more rows are wanted than there are links.
    hot = nodes.filter(F.col("n") > n_links * HOT_SHARE).select("u", F.lit(True).alias("_hot"))
    return salted_join(links.filter(wanted), nodes.select("u", "m"), "u", "inner", salt=F.xxhash64("v"), hot=hot)


def _star(links: DataFrame, n_links: int) -> DataFrame:
    """Link every node ``u`` and its smaller neighbours ``v`` to the smallest of them."""
    linked = _with_smallest(links, F.lit(True), n_links)
    # The smallest neighbour itself stands for ``u``.
    return linked.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("m").alias("v")).distinct()
