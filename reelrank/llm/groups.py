"""Group near duplicates using the connected components of their similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from reelrank.operators.components import label_components
from reelrank.operators.relational import skew_aware_join
from reelrank.runtime import materialise


def with_group_representative(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in the connected component of each ``node``.

    ``edges`` holds pairs of node ids in columns ``a`` and ``b``.
    """
    labels = label_components(materialise(edges))
    labelled_nodes = materialise(
        nodes.join(labels, "node", "left").withColumn(
            "group", coalesce("label", "node")
        )
    )
    representatives = materialise(
        labelled_nodes.filter(isnotnull("label"))
        .groupBy("group")
        .agg(F.min("first").alias("leader"))
    )
    return materialise(
        skew_aware_join(labelled_nodes, representatives, "group", "left")
        .withColumn("leader", coalesce("leader", "first"))
        .drop("label", "group")
    )
