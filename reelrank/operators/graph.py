"""Algorithms on the bipartite user-movie graph, where each usable rating is an edge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from reelrank.operators.components import label_components
from reelrank.operators.relational import union_by_side, skew_aware_join
from reelrank.operators.sampling import filter_usable_ratings
from reelrank.runtime import cached, checkpoint, materialise, task_count


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return each user and movie in the graph with its component's id (lowest user id) and size.

    Users only connect movies, so each user is replaced by edges from their lowest movie id (the
    *anchor*) to their other movies. Components are labelled on this much smaller movie graph.
    """
    rating_edges = _rating_edges(ratings)
    anchors = materialise(
        rating_edges.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    movie_edges = materialise(
        skew_aware_join(rating_edges, anchors, "user_id")
        .select(col("anchor").alias("a"), col("movie_id").alias("b"))
        .distinct()
    )
    movie_labels = label_components(movie_edges)
    user_labels = skew_aware_join(
        anchors, movie_labels.withColumnRenamed("node", "anchor"), "anchor"
    ).drop("anchor")
    members = union_by_side(
        user_labels, movie_labels.withColumnRenamed("node", "movie_id")
    )
    is_user = col("side") == "user"
    components = members.groupBy("label").agg(
        F.min(when(is_user, col("entity_id"))).alias("component_id"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_movies"),
    )
    return skew_aware_join(members, materialise(components), "label").drop("label")


def find_k_core(ratings: DataFrame, min_partners: int = 10) -> DataFrame:
    """Return the users and movies of the largest subgraph with all degrees >= ``min_partners``.

    Low-degree users and movies are pruned alternately until convergence. The deduplicated edges
    stay partitioned by user, and only the table of remaining movies changes between iterations.
    """
    edges = (
        _rating_edges(ratings)
        .distinct()
        .repartition(task_count(ratings.sparkSession), "user_id")
        .sortWithinPartitions("user_id")
    )
    has_min_degree = col("n_partners") >= min_partners

    def filter_nodes_by_degree(df: DataFrame, key: str) -> DataFrame:
        return (
            df.groupBy(key).agg(count("*").alias("n_partners")).filter(has_min_degree)
        )

    with cached(edges):
        remaining_edges, n_movies = edges, None
        while True:
            user_degree = count("*").over(Window.partitionBy("user_id"))
            retained_user_edges = remaining_edges.withColumn(
                "n_partners", user_degree
            ).filter(has_min_degree)
            movies = materialise(
                filter_nodes_by_degree(retained_user_edges, "movie_id")
            )
            remaining_edges = skew_aware_join(
                edges, movies.select("movie_id"), "movie_id", "left_semi"
            )
            prev_n_movies, n_movies = n_movies, movies.count()
            if n_movies in (prev_n_movies, 0):
                return union_by_side(
                    checkpoint(filter_nodes_by_degree(remaining_edges, "user_id")),
                    movies,
                )


def _rating_edges(ratings: DataFrame) -> DataFrame:
    return filter_usable_ratings(ratings).select("user_id", "movie_id")
