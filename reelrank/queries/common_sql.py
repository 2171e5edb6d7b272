"""Shared SQL fragments for the reference queries, which favour clarity over performance.

Each constant is a SQL expression or one or more common table expressions, in DuckDB's dialect.
"""


def build_query(*parts: str) -> str:
    """Build a query from common table expressions followed by a final ``SELECT``."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH " + ",\n".join(ctes) + "\n" + select


SPARSITY = (
    "100 * (1 - n_ratings / nullif(n_users::DOUBLE * n_movies, 0)) AS sparsity_pct"
)

MATRIX_SIZE = """count(*) AS n_ratings, count(DISTINCT [user_id]) AS n_users,
    count(DISTINCT [movie_id]) AS n_movies"""

IS_USABLE = "(user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"

USABLE_CTE = f"""
usable AS (
    SELECT *,
        ('0x' || md5('split:9119:' || user_id || ':' || movie_id)[:8])::BIGINT % 100 < 70 AS trains
    FROM ratings WHERE {IS_USABLE})"""

HISTORY_CTE = """
events AS (SELECT DISTINCT * FROM rating_feed),
history AS (
    SELECT user_id, movie_id, rating FROM ratings
    UNION ALL SELECT user_id, movie_id, rating FROM events)"""

CATALOGUE_CTE = """
listed AS (
    SELECT movie_id, min(title) AS title FROM movies WHERE movie_id IS NOT NULL GROUP BY ALL)"""

GENRES_CTE = """
genres AS (
    SELECT DISTINCT movie_id, trim(label, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS label FROM movies)
    WHERE movie_id IS NOT NULL AND trim(label, ' ') <> '')"""

NAMES_CTE = """
names AS (
    SELECT user_name, min(user_id) AS user_id, count(DISTINCT user_id) AS n_ids
    FROM user_directory WHERE user_id IS NOT NULL AND user_name IS NOT NULL GROUP BY ALL),
askers AS (SELECT DISTINCT user_id FROM names SEMI JOIN rec_requests USING (user_name))"""

DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"

SCORES_CTE = f"""
scores AS (
    SELECT user_id, movie_id, {DOT_PRODUCT} AS predicted_rating FROM user_factors u, movie_factors m)"""

PREDICTIONS_CTE = f"""{USABLE_CTE},
predicted AS (
    SELECT usable.*, {DOT_PRODUCT} AS prediction, rating::DOUBLE - {DOT_PRODUCT} AS error
    FROM usable
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id))"""

POSITION = (
    "row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id)"
)

VECTOR_NORMS_CTE = """
user_vectors AS (
    SELECT user_id, features::DOUBLE[] AS v, list_dot_product(v, v) AS norm
    FROM user_factors WHERE norm > 0),
movie_vectors AS (
    SELECT movie_id, features::DOUBLE[] AS v, list_dot_product(v, v) AS norm
    FROM movie_factors WHERE norm > 0)"""

COSINE = "list_dot_product(a.v, b.v) / sqrt(a.norm * b.norm)"
