"""SQL equivalents of the ``reelrank.queries.training`` queries without matrix factorisation."""

from reelrank.queries.common_sql import NAMES_CTE, USABLE_CTE, build_query
from reelrank.queries.profiling_sql import MATRIX_SPARSITY

_VECTORS_CTE = """
vectors AS (
    SELECT 'user' AS side, user_id AS entity_id, features FROM user_factors
    UNION ALL SELECT 'movie', movie_id, features FROM movie_factors)"""

SPLIT_RATINGS = build_query(
    USABLE_CTE,
    "SELECT * EXCLUDE (trains), if(trains, 'train', 'test') AS split FROM usable",
)

RATINGS_WITH_FOLDS = build_query(
    USABLE_CTE,
    """
    SELECT user_id, movie_id, rating,
        (('0x' || md5('fold:9119:' || user_id || ':' || movie_id)[:8])::BIGINT % 10)::INT AS fold
    FROM usable WHERE trains""",
)

MODEL_SIZE = build_query(
    _VECTORS_CTE,
    """
    SELECT side, count(*) AS n_vectors, max(len(features))::INT AS model_rank
    FROM vectors GROUP BY side""",
)

MODEL_WEIGHTS = build_query(
    _VECTORS_CTE,
    """
    SELECT side, entity_id, (generate_subscripts(features, 1) - 1)::INT AS component,
        unnest(features) AS weight
    FROM vectors""",
)

SERVING_RUN_SUMMARY = build_query(
    NAMES_CTE,
    f"""
    SELECT 'loaded' AS action,
        (SELECT count(*) FROM user_factors) AS n_user_vectors,
        (SELECT count(*) FROM movie_factors) AS n_movie_vectors,
        (SELECT sparsity_pct FROM ({MATRIX_SPARSITY})) AS sparsity_pct,
        count(DISTINCT request_id) AS n_requests,
        count(DISTINCT request_id) FILTER (
            list_mode IN ('0', '1') AND user_id IN (SELECT user_id FROM user_factors)
            AND user_id IN (SELECT user_id FROM ratings)) AS n_answered
    FROM rec_requests LEFT JOIN names USING (user_name)""",
)

BIASES = build_query(
    USABLE_CTE,
    "centred AS (SELECT *, avg(rating::DOUBLE) OVER () AS global_mean FROM usable)",
    "user_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM usable)",
    *(
        f"""
        {side}_{step} AS MATERIALIZED (
            SELECT {side}_id, count(*) AS n_ratings, global_mean,
                sum(rating - global_mean - bias) / (count(*) + 10) AS bias
            FROM centred JOIN (SELECT {fixed_side}_id, bias FROM {fixed_side}_{fixed_step}) USING ({fixed_side}_id)
            GROUP BY {side}_id, global_mean)"""
        for step in range(1, 11)
        for side, fixed_side, fixed_step in (
            ("movie", "user", step - 1),
            ("user", "movie", step),
        )
    ),
    """
    SELECT 'user' AS side, user_id AS entity_id, n_ratings, global_mean, bias FROM user_10
    UNION ALL SELECT 'movie', * FROM movie_10""",
)
