"""Reference SQL for ``reelrank.queries.evaluation``."""

from reelrank.queries.common_sql import (
    DOT_PRODUCT,
    GENRES_CTE,
    HISTORY_CTE,
    IS_USABLE,
    CATALOGUE_CTE,
    NAMES_CTE,
    POSITION,
    PREDICTIONS_CTE,
    SCORES_CTE,
    USABLE_CTE,
    build_query,
)
from reelrank.queries.recommending_sql import TOP_RECOMMENDATIONS

_RMSE = "sqrt(avg(error * error)) AS rmse"
_RATER_COUNTS_CTE = """
raters AS (SELECT movie_id, count(DISTINCT user_id) AS n_raters FROM ratings GROUP BY ALL)"""

PREDICTIONS = f"""
    SELECT user_id, movie_id, rating, {DOT_PRODUCT} AS prediction
    FROM ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)"""

SCORED_TEST_SET = build_query(
    PREDICTIONS_CTE,
    "SELECT * EXCLUDE (trains, error) FROM predicted WHERE NOT trains AND prediction IS NOT NULL",
)

COLD_START_PAIRS = """
    SELECT user_id, movie_id,
        CASE WHEN u.features IS NULL AND m.features IS NULL THEN 'both'
             WHEN u.features IS NULL THEN 'user' ELSE 'movie' END AS missing,
        count(*) AS n_rows
    FROM ratings LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        AND (u.features IS NULL OR m.features IS NULL)
    GROUP BY ALL"""

OVERALL_ERROR = build_query(
    PREDICTIONS_CTE, f"SELECT count(error) AS n_scored, {_RMSE} FROM predicted"
)

HOLDOUT_ERROR = build_query(
    PREDICTIONS_CTE,
    f"SELECT count(*) AS n_test, count(error) AS n_scored, {_RMSE} FROM predicted WHERE NOT trains",
)

ERROR_BY_PREDICTOR = build_query(
    PREDICTIONS_CTE,
    """
    scored AS (
        SELECT rating, prediction, (SELECT avg(rating::DOUBLE) FROM usable WHERE trains) AS overall,
            (SELECT avg(rating::DOUBLE) FROM usable t WHERE t.trains AND t.user_id = p.user_id)
                AS by_user,
            (SELECT avg(rating::DOUBLE) FROM usable t WHERE t.trains AND t.movie_id = p.movie_id)
                AS by_movie
        FROM predicted p WHERE NOT trains AND prediction IS NOT NULL),
    errors AS (
        SELECT predictor, rating, rating - CASE predictor
            WHEN 'saved_model' THEN prediction WHEN 'global_mean' THEN overall
            WHEN 'user_mean' THEN coalesce(by_user, overall)
            ELSE coalesce(by_movie, overall) END AS error
        FROM unnest(['saved_model', 'global_mean', 'user_mean', 'movie_mean']) AS t(predictor)
        LEFT JOIN scored ON true)""",
    f"""
    SELECT predictor, count(rating) AS n_scored, {_RMSE}, avg(abs(error)) AS mae
    FROM errors GROUP BY predictor""",
)

ERROR_BY_ACTIVITY = build_query(
    PREDICTIONS_CTE,
    """
    banded AS (
        SELECT error,
            (10 ** floor(log10(count(*) OVER (PARTITION BY user_id))))::BIGINT AS user_band,
            (10 ** floor(log10(count(*) OVER (PARTITION BY movie_id))))::BIGINT AS movie_band
        FROM predicted)""",
    f"""
    SELECT user_band, movie_band, count(*) AS n_ratings, count(error) AS n_scored, {_RMSE}
    FROM banded GROUP BY ALL""",
)

CALIBRATION = build_query(
    PREDICTIONS_CTE,
    f"""
    SELECT floor(2 * prediction)::BIGINT AS half_stars, count(*) AS n_ratings,
        avg(prediction) AS mean_prediction, avg(rating::DOUBLE) AS mean_rating, {_RMSE}
    FROM predicted WHERE prediction IS NOT NULL GROUP BY ALL""",
)

COVERAGE = build_query(
    HISTORY_CTE,
    f"""
    mentions AS (
        SELECT 'user' AS side, user_id AS id, 1 AS n FROM history WHERE {IS_USABLE}
        UNION ALL SELECT 'movie', movie_id, 1 FROM history WHERE {IS_USABLE}
        UNION ALL SELECT 'user', user_id, 0 FROM user_factors
        UNION ALL SELECT 'movie', movie_id, 0 FROM movie_factors),
    ids AS (
        SELECT side, id, sum(n) AS n_rows,
            CASE WHEN min(n) = 1 THEN 'no_vector' WHEN max(n) = 0 THEN 'no_ratings'
                 ELSE 'covered' END AS coverage
        FROM mentions GROUP BY side, id)""",
    """
    SELECT side, coverage, count(id) AS n_ids, coalesce(sum(n_rows), 0)::BIGINT AS n_ratings
    FROM (FROM unnest(['user', 'movie']) AS s(side),
               unnest(['covered', 'no_vector', 'no_ratings']) AS c(coverage))
    LEFT JOIN ids USING (side, coverage) GROUP BY ALL""",
)

RANKING_METRICS = build_query(
    USABLE_CTE,
    SCORES_CTE,
    f"""
    lists AS (
        SELECT *, {POSITION} AS position
        FROM scores ANTI JOIN (FROM usable WHERE trains) USING (user_id, movie_id)
        QUALIFY position <= 30),
    judged AS (
        SELECT user_id, count(*) AS n_relevant, count(position) AS n_hits,
            coalesce(sum(1 / log2(position + 1)), 0) AS gain
        FROM (SELECT DISTINCT user_id, movie_id FROM usable WHERE NOT trains AND rating >= 4)
        SEMI JOIN user_factors USING (user_id) LEFT JOIN lists USING (user_id, movie_id)
        GROUP BY user_id)""",
    """
    SELECT user_id, n_relevant, n_hits, n_hits / 30 AS precision_at_30,
        n_hits / n_relevant AS recall_at_30,
        gain / list_sum([1 / log2(p + 2) FOR p IN range(least(30, n_relevant))]) AS ndcg_at_30
    FROM judged""",
)

EXPOSURE = build_query(
    SCORES_CTE,
    CATALOGUE_CTE,
    _RATER_COUNTS_CTE,
    f"""
    lists AS (
        SELECT movie_id, {POSITION} AS position FROM scores SEMI JOIN listed USING (movie_id)
        QUALIFY position <= 30)""",
    """
    SELECT movie_id, count(position) AS n_lists, min(position) AS best_position,
        count(position) / (SELECT nullif(count(*), 0) FROM user_factors) AS list_share,
        coalesce(max(n_raters), 0) AS n_raters
    FROM listed LEFT JOIN lists USING (movie_id) LEFT JOIN raters USING (movie_id)
    GROUP BY movie_id""",
)

RECOMMENDATION_QUALITY = build_query(
    SCORES_CTE,
    CATALOGUE_CTE,
    GENRES_CTE,
    _RATER_COUNTS_CTE,
    f"""
    lists AS (SELECT user_id, movie_id FROM scores QUALIFY {POSITION} <= 30),
    variety AS (
        SELECT user_id, count(DISTINCT genre) AS n_genres
        FROM lists JOIN genres USING (movie_id) GROUP BY ALL)""",
    """
    SELECT user_id, count(seen) AS n_seen,
        count(lists.movie_id) - count(listed.movie_id) AS n_unlisted,
        coalesce(max(n_genres), 0) AS n_genres,
        avg(coalesce(n_raters, 0)) FILTER (lists.movie_id IS NOT NULL) AS mean_raters
    FROM user_factors LEFT JOIN lists USING (user_id) LEFT JOIN variety USING (user_id)
    LEFT JOIN listed USING (movie_id) LEFT JOIN raters USING (movie_id)
    LEFT JOIN (SELECT DISTINCT user_id, movie_id, 1 AS seen FROM ratings) USING (user_id, movie_id)
    GROUP BY user_id""",
)

RECOMMENDATION_UPTAKE = build_query(
    NAMES_CTE,
    f"""
    served AS (
        SELECT DISTINCT request_id, user_id, requested_at
        FROM rec_requests JOIN names USING (user_name)
        SEMI JOIN user_factors USING (user_id) SEMI JOIN ratings USING (user_id)
        WHERE list_mode = '0'),
    offers AS (
        SELECT DISTINCT user_id, movie_id, ratings.user_id IS NULL AS is_new
        FROM ({TOP_RECOMMENDATIONS}) LEFT JOIN ratings USING (user_id, movie_id)),
    credited AS (
        SELECT request_id, user_id, movie_id, rating::DOUBLE AS stars
        FROM rating_feed JOIN served USING (user_id)
        WHERE {IS_USABLE} AND requested_at <= rated_at
            AND epoch_us(rated_at) - epoch_us(requested_at) < 168 * 3600000000
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC) = 1)""",
    """
    SELECT request_id, user_id, count(stars) AS n_events, count(is_new) AS n_hits,
        count(*) FILTER (is_new) AS n_new_hits,
        avg(stars) FILTER (is_new IS NOT NULL) AS mean_hit_rating,
        avg(stars) FILTER (is_new IS NULL) AS mean_other_rating
    FROM served LEFT JOIN credited USING (request_id, user_id)
    LEFT JOIN offers USING (user_id, movie_id) GROUP BY ALL""",
)
