"""SQL equivalents of the queries in ``reelrank.queries.users``."""

from reelrank.queries.common_sql import NAMES_CTE, build_query

RESOLVED_NAMES = build_query(
    NAMES_CTE,
    "SELECT DISTINCT user_name, user_id FROM rec_requests LEFT JOIN names USING (user_name)",
)

RESOLVED_REQUESTS = build_query(
    NAMES_CTE,
    """
    SELECT DISTINCT request_id, user_name, user_id, coalesce(n_ids, 0) AS n_matches
    FROM rec_requests LEFT JOIN names USING (user_name)""",
)

REQUESTER_HISTORY = build_query(
    NAMES_CTE, "SELECT * FROM ratings SEMI JOIN askers USING (user_id)"
)

NEW_USERS_CTE = f"""{NAMES_CTE},
new_users AS (
    SELECT user_name, row_number() OVER (ORDER BY user_name) + (
        SELECT coalesce(max(user_id), 0)
        FROM (SELECT user_id FROM user_directory UNION ALL SELECT user_id FROM ratings)) AS user_id
    FROM (SELECT DISTINCT user_name FROM signups WHERE trim(user_name, ' ') <> '')
    ANTI JOIN names USING (user_name))"""

REGISTERED_DIRECTORY = build_query(
    NEW_USERS_CTE,
    """
    SELECT user_id, user_name, false AS is_new FROM user_directory
    UNION ALL SELECT user_id, user_name, true FROM new_users""",
)

NAME_CONFLICTS = build_query(
    NAMES_CTE,
    """
    SELECT DISTINCT user_name, d.user_id, n.user_id AS resolves_to,
        d.user_id IN (SELECT user_id FROM names) AS reachable,
        (SELECT count(*) FROM ratings r WHERE r.user_id = d.user_id) AS n_ratings
    FROM user_directory d JOIN names n USING (user_name)
    WHERE d.user_id IS NOT NULL AND n_ids > 1""",
)
