"""SQL equivalents of the ``reelrank.queries.recommending`` queries that do not sample or train."""

from reelrank.queries.common_sql import (
    COSINE,
    VECTOR_NORMS_CTE,
    GENRES_CTE,
    CATALOGUE_CTE,
    NAMES_CTE,
    POSITION,
    SCORES_CTE,
    build_query,
)

_UNSEEN_CTE = (
    f"{SCORES_CTE}, unseen AS (FROM scores ANTI JOIN ratings USING (user_id, movie_id))"
)

_TOP_ENTRIES_CTE = """
entries AS (
    SELECT user_id, movie_id, title, predicted_rating, row_number() OVER (
        PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id, title NULLS LAST) AS place
    FROM pools JOIN movies USING (movie_id) QUALIFY place <= 30)"""


def _build_pools_cte(users_table: str) -> str:
    return f"""{SCORES_CTE},
    pools AS (
        SELECT user_id, {POSITION} AS position, movie_id, predicted_rating
        FROM scores SEMI JOIN {users_table} USING (user_id) QUALIFY position <= 1000)"""


CANDIDATE_POOLS = build_query(
    NAMES_CTE, _build_pools_cte("askers"), "SELECT * FROM pools"
)

TITLED_POOLS = build_query(
    NAMES_CTE,
    _build_pools_cte("askers"),
    "SELECT pools.*, title FROM pools JOIN movies USING (movie_id)",
)

DISPLAY_RECOMMENDATIONS = build_query(
    NAMES_CTE,
    _build_pools_cte("askers"),
    _TOP_ENTRIES_CTE,
    "SELECT user_id, place AS position, title, predicted_rating FROM entries",
)

TOP_RECOMMENDATIONS = build_query(
    _build_pools_cte("ratings"),
    _TOP_ENTRIES_CTE,
    "SELECT user_id, place AS position, movie_id, title, predicted_rating FROM entries",
)

UNSEEN_RECOMMENDATIONS = build_query(
    _UNSEEN_CTE,
    CATALOGUE_CTE,
    f"""
    SELECT user_id, {POSITION} AS position, movie_id, title, predicted_rating
    FROM unseen JOIN listed USING (movie_id) QUALIFY position <= 30""",
)

GENRE_RECOMMENDATIONS = build_query(
    _UNSEEN_CTE,
    GENRES_CTE,
    """
    SELECT user_id, genre, row_number() OVER (
            PARTITION BY user_id, genre ORDER BY predicted_rating DESC, movie_id) AS position,
        movie_id, predicted_rating
    FROM unseen JOIN genres USING (movie_id) QUALIFY position <= 5""",
)

EXPLAINED_RECOMMENDATIONS = build_query(
    _UNSEEN_CTE,
    VECTOR_NORMS_CTE,
    f"""
    lists AS (SELECT user_id, {POSITION} AS position, movie_id FROM unseen QUALIFY position <= 30),
    likes AS (
        SELECT DISTINCT user_id, movie_id AS because_movie_id, v, norm
        FROM ratings JOIN movie_vectors USING (movie_id) WHERE isfinite(rating) AND rating >= 4),
    reasons AS (
        SELECT user_id, position, because_movie_id, {COSINE} AS similarity
        FROM lists JOIN movie_vectors a USING (movie_id) JOIN likes b USING (user_id)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, position ORDER BY similarity DESC, because_movie_id) = 1)""",
    "SELECT * FROM lists LEFT JOIN reasons USING (user_id, position)",
)

AUDIENCES = build_query(
    _UNSEEN_CTE,
    """
    SELECT movie_id, row_number() OVER (
            PARTITION BY movie_id ORDER BY predicted_rating DESC, user_id) AS position,
        user_id, predicted_rating
    FROM unseen SEMI JOIN movies USING (movie_id) QUALIFY position <= 100""",
)

POPULAR_RECOMMENDATIONS = build_query(
    CATALOGUE_CTE,
    """
    offers AS (
        FROM (SELECT DISTINCT user_id FROM user_directory ANTI JOIN user_factors USING (user_id)
              WHERE user_id IS NOT NULL),
             (SELECT movie_id, title, count(DISTINCT user_id) AS n_fans
              FROM ratings JOIN listed USING (movie_id)
              WHERE isfinite(rating) AND rating >= 4 AND user_id IS NOT NULL GROUP BY ALL))""",
    """
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY n_fans DESC, movie_id) AS position,
        movie_id, title, n_fans
    FROM offers ANTI JOIN ratings USING (user_id, movie_id) QUALIFY position <= 30""",
)
