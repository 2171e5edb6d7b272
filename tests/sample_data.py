"""Small test datasets. All names, titles and malformed lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

GUEST_USER_ID = 1
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)

RATING_FILES = [
    "\ufeffuserId,movieId,rating,timestamp\r\n1,10,4.0,1000\r\n\r\n   \r\n2,11,.5,0\r\n3,12,5.,-1",
    'movieId,rating,"userId",timestamp\n10,3.5,007,253402300799\n11,4e0,+7,253402300800\n'
    '12,"3,5",8,5\n13, 2.5 , 9 , 6 \n"14","1","10",""\n,,,\n15\n16,2,11,7,surplus\n',
    "userId,movieId,rating,timestamp\nx,3.7,NaN,2023-05-17\n9223372036854775807,1,1e39,1\n"
    "9223372036854775808,1,Infinity,1\n-9223372036854775808,1,-1,1700000000000\n1,1,1f,1\n"
    "userId,movieId,rating,timestamp\n1,1,0x1p3,1\n٣,1,1,1\n1\t,1,1,1\n1,10,4.0,1000\n"
    "1,10,4.0,1000\nuserId,movieId,rating,timestamp\n",
    "userId,movieId,rating\n4294967297,10,2\n",
    "userId,movieId,rating,timestamp\n",
    "",
]
MOVIE_FILES = [
    'movieId,title,genres\n1,"Say ""Hi"", Bob (2001)",Comedy\n2,"Side A\\",Drama\n3, Padded ,\n'
    '4,,Drama\n4,"",\nx,Nameless,Drama\n5,"""",#1\n900,タズシ 🎞,Space,surplus\n',
    '\ufefftitle,movieId,genres\r\n"Lamp, The (1999)",6,Drama|Period\r\nFilm 7,7\r\nFilm 7,7\r\n'
    f'"{"long, " * 3000}",8,Drama',
]
USER_FILES = [
    'name,id\nguest,1\n"Lee, Ana",2\nben,7\nben,3\n ben,9\n,4\ncy,\ndee,3.7\nbig,4294967297\n',
    "id,name\r\n1,also guest\r\n77,stranger\r\n",
    "name,id",
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def model_files(users: list[tuple], movies: list[tuple], rank: int) -> list[tuple]:
    """Serialise (id, vector) rows as an MLlib ALS model, returning one row per file."""
    metadata = {"class": "org.apache.spark.ml.recommendation.ALSModel", "rank": rank}
    files = {
        "metadata/part-00000": json.dumps(metadata).encode(),
        "metadata/_SUCCESS": b"",
    }
    schema = pa.schema({"id": pa.int32(), "features": pa.list_(pa.float32())})
    for subdir, rows in (("userFactors", users), ("itemFactors", movies)):
        for partition in (0, 1):
            records = [
                {"id": key, "features": vector[:rank]}
                for key, vector in rows[partition::2]
            ]
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_pylist(records, schema), buffer)
            files[f"{subdir}/part-{partition}.parquet"] = buffer.getvalue().to_pybytes()
    return [(file_id, *file) for file_id, file in enumerate(files.items())]


def write_empty_tables(data_dir: Path) -> str:
    return write_tables(data_dir, model_files=model_files([], [], 4))


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with nulls, NaNs, duplicates, frequent ties and extreme IDs.

    The ratings are skewed: about a third belong to the guest user.
    """
    rng = random.Random(7)
    users = [*range(-2, 70), 2**32 + 1, 2**40]
    movies = [*range(-1, 60), 2**33]
    off_scale_ratings = [None, math.nan, math.inf, -math.inf, -1, 0, 3.75, 10]
    stars = [n / 2 for n in range(1, 11)] * 3 + off_scale_ratings

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_rating(start_hour: int, end_hour: int, extra_ids: list[int]) -> tuple:
        user = (
            GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice(users[4:] + extra_ids)
        )
        movie = rng.choice(movies[: rng.choice([8, 30, 62, 62])] + extra_ids)
        rated_at = NEW_YEAR + timedelta(hours=rng.randrange(start_hour, end_hour, 12))
        return (
            maybe_null(user),
            maybe_null(movie),
            rng.choice(stars),
            maybe_null(rated_at),
        )

    def make_factors(ids: list[int]) -> list[tuple]:
        rows = [[rng.choice([0, 0, 0.25, 0.5, 1, 1.5]) for _ in range(10)] for _ in ids]
        rows[3] = [0] * 10
        rows[5] = [2 * value for value in rows[4]]
        rows[10:25] = [rows[9]] * 15
        return rng.sample(list(zip(ids, rows)), len(ids))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    path_graph_ratings = [
        (500 + n // 2, 700 + (n + 1) // 2, 3.0, NEW_YEAR) for n in range(120)
    ]
    events = []
    for event_id in range(400):
        row = make_rating(-240, 240, [80, 81, 82])
        hours = rng.choice([-1, 0, 24, 24, 500])
        microseconds = rng.choice([0, 0, 1])
        delay = timedelta(hours=hours, microseconds=microseconds)
        events.append((event_id, *row, (row[3] or NEW_YEAR) + delay))
    genres = [
        "Drama",
        "Drama|Comedy",
        " Drama |drama||Space",
        "Space|Space",
        "",
        "(none)",
        None,
    ]
    titles = ["Zed", "Émile", "apple", "～", "🎞", "", None]
    names = [f"user {n}" for n in range(60)] + [
        "User 1",
        "user 1 ",
        "é",
        "e\u0301",
        "",
        None,
    ]
    signup_names = ["zoe", "Zoe", " zoe", "🎞", "～", "\t", "   ", "no id", "zoe"]
    modes = ["0", "1"] * 4 + ["2", " 0", "", None]
    return write_tables(
        data_dir,
        ratings=with_duplicates(
            [make_rating(-9000, 0, []) for _ in range(2000)] + path_graph_ratings
        ),
        movies=with_duplicates(
            [
                (maybe_null(movie), rng.choice(titles), rng.choice(genres))
                for movie in [*movies[5:], *movies[10:20], 900, 901]
            ]
        ),
        user_directory=with_duplicates(
            [
                (maybe_null(user), rng.choice(names))
                for user in users + users[:10] + [90, 91]
            ]
            + [(None, "no id"), (GUEST_USER_ID, "guest")]
        ),
        user_factors=make_factors([user for user in users if user % 9 != 8] + [95]),
        movie_factors=make_factors(
            [movie for movie in movies if movie % 11 != 10] + [901]
        ),
        rec_requests=with_duplicates(
            [
                (
                    request_id,
                    name,
                    rng.choice(modes),
                    NEW_YEAR + timedelta(hours=request_id),
                )
                for request_id, name in enumerate(
                    names + ["guest"] * 20 + ["nobody", "no id"]
                )
            ]
        ),
        rating_feed=with_duplicates(events),
        signups=[(name, NEW_YEAR) for name in signup_names + names[50:]],
        rating_files=list(enumerate(RATING_FILES, start=-1)),
        movie_files=list(enumerate(MOVIE_FILES)),
        user_files=list(enumerate(USER_FILES)),
        model_files=model_files(
            make_factors([*range(60), 77]), make_factors([*range(3, 60), 902]), 4
        ),
    )
