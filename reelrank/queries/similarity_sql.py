"""SQL equivalents of the exact (non-approximate) queries in ``reelrank.queries.similarity``."""

from reelrank.queries.common_sql import (
    COSINE,
    VECTOR_NORMS_CTE,
    CATALOGUE_CTE,
    NAMES_CTE,
    build_query,
)

_NEIGHBOURS_CTE = f"""{NAMES_CTE}, {VECTOR_NORMS_CTE},
neighbours AS (
    SELECT a.user_id, b.user_id AS neighbour_id, {COSINE} AS similarity,
        row_number() OVER (PARTITION BY a.user_id ORDER BY {COSINE} DESC, b.user_id) AS place
    FROM (FROM user_vectors SEMI JOIN askers USING (user_id)) a
    JOIN user_vectors b ON a.user_id <> b.user_id)"""

NEAREST_USERS = build_query(
    _NEIGHBOURS_CTE,
    "SELECT user_id, place AS position, neighbour_id, similarity FROM neighbours WHERE place <= 10",
)

NEIGHBOUR_VOTES = build_query(
    _NEIGHBOURS_CTE,
    """
    votes AS (
        SELECT n.user_id, movie_id, count(DISTINCT neighbour_id) AS n_votes
        FROM neighbours n JOIN ratings r ON r.user_id = neighbour_id
        WHERE place <= 50 AND isfinite(rating) AND rating >= 4 GROUP BY ALL)""",
    """
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY n_votes DESC, movie_id) AS position,
        movie_id, n_votes
    FROM votes SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
    QUALIFY position <= 30""",
)

NEAREST_MOVIES = build_query(
    VECTOR_NORMS_CTE,
    CATALOGUE_CTE,
    "titled AS (FROM movie_vectors JOIN listed USING (movie_id))",
    f"""
    SELECT a.movie_id,
        row_number() OVER (PARTITION BY a.movie_id ORDER BY {COSINE} DESC, b.movie_id) AS position,
        b.movie_id AS neighbour_id, b.title AS neighbour_title, {COSINE} AS similarity
    FROM titled a JOIN titled b ON a.movie_id <> b.movie_id QUALIFY position <= 10""",
)

RATER_OVERLAP = build_query(
    """
    links AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_raters
        FROM (SELECT DISTINCT user_id, movie_id FROM ratings
              WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)),
    overlap AS (
        SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_shared,
            count(*) / (a.n_raters + b.n_raters - count(*)) AS jaccard
        FROM links a JOIN links b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.n_raters, b.n_raters)""",
    """
    SELECT movie_id,
        row_number() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, neighbour_id) AS position,
        neighbour_id, n_shared, jaccard
    FROM overlap QUALIFY position <= 10""",
)
