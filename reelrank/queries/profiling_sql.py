"""Reference SQL for ``reelrank.queries.profiling``."""

from reelrank.queries.common_sql import (
    GENRES_CTE,
    CATALOGUE_CTE,
    MATRIX_SIZE,
    SPARSITY,
    USABLE_CTE,
    build_query,
)

RATINGS_COUNT = "SELECT count(*) AS n_ratings FROM ratings"
USER_COUNT = "SELECT count(*) AS n_users FROM (SELECT DISTINCT user_id FROM ratings)"
MOVIE_COUNT = "SELECT count(*) AS n_movies FROM (SELECT DISTINCT movie_id FROM ratings)"
MATRIX_SPARSITY = f"SELECT {MATRIX_SIZE}, {SPARSITY} FROM ratings"
RATINGS_PREVIEW = "SELECT * FROM ratings ORDER BY ALL NULLS LAST LIMIT 20"

DATASET_PROFILE = f"""
    SELECT {MATRIX_SIZE}, {SPARSITY},
        (SELECT count(*) FROM movies) AS n_catalogue_rows,
        (SELECT count(*) FROM ratings LEFT JOIN movies USING (movie_id)) AS n_joined_rows,
        (SELECT count(*) FROM ratings ANTI JOIN movies USING (movie_id)) AS n_unmatched
    FROM ratings"""

ENRICHED_RATINGS = """
    SELECT movie_id, user_id, rating, rated_at, title, genres
    FROM ratings LEFT JOIN movies USING (movie_id)"""

MONTHLY_SPARSITY = build_query(
    """
    dated AS (
        SELECT *, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month
        FROM ratings WHERE rated_at IS NOT NULL)""",
    f"""
    SELECT month_start, {MATRIX_SIZE}, {SPARSITY}
    FROM (SELECT DISTINCT month AS month_start FROM dated) JOIN dated ON month <= month_start
    GROUP BY month_start""",
)

GENRE_SPARSITY = build_query(
    GENRES_CTE,
    f"""
    SELECT coalesce(genre, '(none)') AS genre, {MATRIX_SIZE}, {SPARSITY}
    FROM ratings LEFT JOIN genres USING (movie_id) GROUP BY 1""",
)

HEAVY_HITTERS = """
    SELECT side, entity_id, count(*) AS n_ratings
    FROM (SELECT 'user' AS side, user_id AS entity_id FROM ratings
          UNION ALL SELECT 'movie', movie_id FROM ratings)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM ratings)"""

USER_ACTIVITY = build_query(
    USABLE_CTE,
    """
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
        avg(rating::DOUBLE) AS mean_rating, median(rating::DOUBLE) AS median_rating,
        min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM usable GROUP BY user_id""",
)

MOVIE_SUMMARY = build_query(
    USABLE_CTE,
    CATALOGUE_CTE,
    """
    votes AS (
        SELECT *, row_number() OVER (
            PARTITION BY movie_id, user_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS age
        FROM usable)""",
    """
    SELECT movie_id, listed.movie_id IS NOT NULL AS listed, title, count(user_id) AS n_ratings,
        count(DISTINCT user_id) AS n_users, avg(rating::DOUBLE) FILTER (age = 1) AS mean_vote
    FROM listed FULL JOIN votes USING (movie_id) GROUP BY ALL""",
)

RATINGS_QUALITY_REPORT = build_query(
    """
    counts AS (
        SELECT count(*) AS n_all,
            count(*) - count(user_id) AS null_user,
            count(*) - count(movie_id) AS null_movie,
            count(*) - count(rated_at) AS null_time,
            count(*) - count(*) FILTER (isfinite(rating)) AS no_rating,
            count(*) FILTER (isfinite(rating)
                AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS off_scale,
            (SELECT count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id))
                AS unlisted_movie,
            (SELECT count(user_id) FROM ratings ANTI JOIN user_directory USING (user_id))
                AS unlisted_user,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_copy,
            (SELECT count(*) - count(DISTINCT [user_id, movie_id]) FROM ratings
             WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_pair
        FROM ratings)""",
    """
    SELECT fault, n_rows, n_rows / nullif(n_all, 0) AS share
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_all)) INTO NAME fault VALUE n_rows)""",
)
