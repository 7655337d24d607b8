"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., 2014, "Connected Components in MapReduce and Beyond". The number of iterations
grows logarithmically with component size. A node's neighbours are only ever aggregated to their
minimum, so no component has to be collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import store, materialize_with_stats


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (minimum reachable node).

    The minimum node of each component is omitted. ``edge_list`` is scanned multiple times.
    """
    pairs = edge_list.toDF("one", "other").where("one != other")
    edges = pairs.select(greatest("one", "other"), least("one", "other")).toDF(
        "node", "to"
    )
    while True:
        symmetric_edges = edges.union(edges.select("to", "node"))
        min_node = least(F.min("to"), col("node")).alias("least")
        node_stats = materialize_with_stats(
            symmetric_edges.groupBy("node").agg(min_node, count("*").alias("degree"))
        )
        if node_stats.rows.where("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        reversed_edges = edges.toDF("greater", "node")
        large_star = size_aware_join(
            reversed_edges, node_stats, ["node"], hot_keys=True
        )
        edges = store(large_star.select("greater", "least").toDF("node", "to"))

        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = materialize_with_stats(
            edges.groupBy("node").agg(F.min("to").alias("least"))
        )
        small_star = size_aware_join(
            edges, min_neighbours, ["node"], hot_keys=True
        ).where("to != least")
        edges = store(
            small_star.select("to", "least")
            .union(min_neighbours.rows)
            .toDF("node", "to")
            .distinct()
        )
