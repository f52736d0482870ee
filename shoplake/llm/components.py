"""Connected components of a graph given as links, as a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node in ``links`` (a, b).

    Every round gives each node the smallest root among itself and its
    neighbours and then follows roots one step further, so the reach of a
    root doubles and long chains take few rounds. Each round is stored in
    the shared folder; only the number of changed nodes reaches the driver.
    """
    both = materialize(links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct(), "links")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                        .select("node", F.least("node", "near").alias("root")), "roots")
    while True:
        seen = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(seen, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        nearer = materialize(nearer, "roots")
        jumps = nearer.select(F.col("node").alias("at"), F.col("root").alias("next"))
        stepped = materialize(nearer.join(jumps, F.col("root") == F.col("at"))
                              .select("node", "old", F.least("root", "next").alias("root")), "roots")
        changed = stepped.where("old != root").limit(1).count()
        roots = stepped.select("node", "root")
        if not changed:
            return roots
