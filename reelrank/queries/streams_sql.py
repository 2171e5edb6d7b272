"""SQL equivalents of the final output tables of ``reelrank.queries.streams``."""

from reelrank.queries.common_sql import (
    DOT_PRODUCT,
    HISTORY_CTE,
    IS_USABLE,
    MATRIX_SIZE,
    POSITION,
    SCORES_CTE,
    SPARSITY,
    build_query,
)
from reelrank.queries.ingestion_sql import RATING_LINES_CTE

_DAY = "(rated_at AT TIME ZONE 'UTC')::DATE"

LOADED_RATINGS = build_query(
    RATING_LINES_CTE,
    "SELECT * EXCLUDE (wrong_width, accepted) FROM checked WHERE accepted",
)

LATEST_RATINGS = f"""
    SELECT user_id, movie_id, event_id, rating, rated_at FROM rating_feed WHERE {IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1"""

SPARSITY_WITH_FEED = build_query(
    HISTORY_CTE, f"SELECT {MATRIX_SIZE}, {SPARSITY} FROM history"
)

DAILY_ERROR = build_query(
    HISTORY_CTE,
    f"""
    SELECT {_DAY} AS rated_on, count(*) AS n_events, count({DOT_PRODUCT}) AS n_scored,
        sqrt(avg((rating - {DOT_PRODUCT}) ** 2)) AS rmse
    FROM events LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
    WHERE {IS_USABLE} AND rated_at IS NOT NULL GROUP BY ALL""",
)

TRENDING_MOVIES = build_query(
    f"""
    fans AS (
        SELECT {_DAY} - back::INT AS window_start, movie_id, count(DISTINCT user_id) AS n_fans
        FROM rating_feed, range(7) AS days(back)
        WHERE {IS_USABLE} AND rating >= 4 AND received_at <= rated_at + INTERVAL 24 HOURS
        GROUP BY ALL)""",
    """
    SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY n_fans DESC, movie_id) AS position,
        movie_id, n_fans
    FROM fans QUALIFY position <= 30""",
)

REFRESHED_RECOMMENDATIONS = build_query(
    HISTORY_CTE,
    SCORES_CTE,
    f"""
    SELECT user_id, {POSITION} AS position, movie_id, predicted_rating
    FROM scores SEMI JOIN (FROM events WHERE movie_id IS NOT NULL) USING (user_id)
    SEMI JOIN movies USING (movie_id) ANTI JOIN history USING (user_id, movie_id)
    QUALIFY position <= 30""",
)
