"""Reference SQL for ``reelrank.queries.ingestion``."""

from reelrank.queries.common_sql import IS_USABLE, build_query


def _build_fields_cte(archive_name: str, *headers: str) -> str:
    """Build the ``fields`` CTE, which parses archive records into unquoted strings by header."""
    columns = ", ".join(
        f"cells[list_position(header, '{name}')] AS \"{name}\"" for name in headers
    )
    return rf"""
    files AS (
        SELECT file_id, regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n') AS lines
        FROM {archive_name}),
    lines AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM files),
    cells AS (
        SELECT file_id, n, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS cells
        FROM lines WHERE n = 1 OR trim(line, ' ') <> ''),
    fields AS (
        SELECT file_id, len(cells) <> len(header) AS wrong_width, {columns}
        FROM cells JOIN (SELECT file_id, cells AS header FROM cells WHERE n = 1) USING (file_id)
        WHERE n > 1)"""


def _parse_integer_sql(column_name: str) -> str:
    quoted = f'"{column_name}"'
    return f"if(regexp_full_match({quoted}, ' *[+-]?[0-9]+ *'), try_cast({quoted} AS BIGINT), NULL)"


_RATING_FIELDS_CTE = _build_fields_cte(
    "rating_files", "userId", "movieId", "rating", "timestamp"
)
_MOVIE_FIELDS_CTE = _build_fields_cte("movie_files", "movieId", "title", "genres")
_USER_FIELDS_CTE = _build_fields_cte("user_files", "id", "name")

RATING_LINES_CTE = rf"""{_RATING_FIELDS_CTE},
typed AS (
    SELECT file_id, wrong_width, {_parse_integer_sql("userId")} AS user_id, {_parse_integer_sql("movieId")} AS movie_id,
        if(regexp_full_match(rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(try_cast(rating AS FLOAT)), try_cast(rating AS FLOAT), NULL) AS rating,
        to_timestamp(if({_parse_integer_sql("timestamp")} BETWEEN 0 AND 253402300799,
                        {_parse_integer_sql("timestamp")}, NULL)) AS rated_at
    FROM fields),
checked AS (SELECT *, coalesce({IS_USABLE}, false) AS accepted FROM typed)"""

_MOVIE_LINES_CTE = f"""{_MOVIE_FIELDS_CTE},
typed AS (SELECT file_id, {_parse_integer_sql("movieId")} AS movie_id, title, genres FROM fields)"""

_USER_LINES_CTE = f"""{_USER_FIELDS_CTE},
typed AS (SELECT file_id, {_parse_integer_sql("id")} AS user_id, name AS user_name FROM fields)"""

RATING_TEXT = build_query(
    _RATING_FIELDS_CTE, "SELECT * EXCLUDE (wrong_width) FROM fields"
)
MOVIE_TEXT = build_query(
    _MOVIE_FIELDS_CTE, "SELECT * EXCLUDE (wrong_width) FROM fields"
)
USER_TEXT = build_query(_USER_FIELDS_CTE, "SELECT * EXCLUDE (wrong_width) FROM fields")

TYPED_RATINGS = build_query(
    RATING_LINES_CTE, "SELECT * EXCLUDE (wrong_width) FROM typed"
)
TYPED_MOVIES = build_query(_MOVIE_LINES_CTE, "SELECT * FROM typed")
TYPED_USERS = build_query(_USER_LINES_CTE, "SELECT * FROM typed")

INGESTED_RATINGS = build_query(
    RATING_LINES_CTE, "SELECT * EXCLUDE (wrong_width) FROM checked"
)
INGESTED_MOVIES = build_query(
    _MOVIE_LINES_CTE, "SELECT *, movie_id IS NOT NULL AS accepted FROM typed"
)
INGESTED_USERS = build_query(
    _USER_LINES_CTE,
    "SELECT *, user_id IS NOT NULL AND user_name IS NOT NULL AS accepted FROM typed",
)

FILE_VALIDATION_REPORT = build_query(
    RATING_LINES_CTE,
    """
    SELECT file_id, count(accepted) AS n_lines, count(*) FILTER (wrong_width) AS n_wrong_width,
        count(accepted) - count(user_id) AS n_bad_user,
        count(accepted) - count(movie_id) AS n_bad_movie,
        count(accepted) - count(rating) AS n_bad_rating,
        count(*) FILTER (accepted) AS n_accepted,
        count(*) FILTER (accepted AND listed IS NULL) AS n_unlisted
    FROM rating_files LEFT JOIN checked USING (file_id)
    LEFT JOIN (SELECT DISTINCT movie_id, true AS listed FROM movies) USING (movie_id)
    GROUP BY file_id""",
)

CATALOGUE_CHANGES = build_query(
    _MOVIE_LINES_CTE,
    """
    sides AS (
        SELECT * FROM (
            SELECT 'old' AS side, movie_id, title, genres FROM movies
            UNION ALL SELECT 'new', movie_id, title, genres FROM typed)
        WHERE movie_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY side, movie_id ORDER BY title NULLS LAST, genres NULLS LAST) = 1)""",
    """
    SELECT movie_id,
        CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed'
             WHEN o.title IS DISTINCT FROM n.title OR o.genres IS DISTINCT FROM n.genres
             THEN 'changed' ELSE 'same' END AS outcome,
        if(n.side IS NULL, o.title, n.title) AS title,
        if(n.side IS NULL, o.genres, n.genres) AS genres, coalesce(n_rows, 0) AS n_ratings
    FROM (FROM sides WHERE side = 'old') o
    FULL JOIN (FROM sides WHERE side = 'new') n USING (movie_id)
    LEFT JOIN (SELECT movie_id, count(*) AS n_rows FROM ratings GROUP BY ALL) USING (movie_id)""",
)

MERGED_RATINGS = build_query(
    """
    offers AS (
        SELECT user_id, movie_id, rating, rated_at, NULL::BIGINT AS event_id FROM ratings
        UNION ALL SELECT user_id, movie_id, rating, rated_at, event_id FROM rating_feed)""",
    f"""
    SELECT user_id, movie_id, rating, rated_at,
        CASE WHEN event_id IS NULL THEN 'kept'
             WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
             ELSE 'inserted' END AS outcome
    FROM offers WHERE {IS_USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1""",
)
