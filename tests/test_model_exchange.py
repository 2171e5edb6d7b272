"""Test exporting, serving and comparing models in MLlib format."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from reelrank.operators.mllib import map_ids_to_int32
from reelrank.operators.relational import create_local_dataframe
from reelrank.queries import exchange, ingestion_sql
from reelrank.sources.filesystem import write_files
from tests.helpers import (
    read_unique_events,
    read_rows,
    run_sql,
    get_usable_triples,
    read_vectors,
)
from tests.serving_rules import ServingValidator

parametrize_edge_cases = pytest.mark.parametrize(
    "data_dir", ["awkward", "awkward_as_if_huge", "empty"], indirect=True
)


def read_exported_vectors(data_dir: str) -> list[dict[int, np.ndarray]]:
    return [
        {
            row["id"]: np.array(row["features"])
            for file in read_rows(data_dir, "model_files")
            if file["path"].startswith(f"{subdir}/part")
            for row in pq.read_table(pa.BufferReader(file["content"])).to_pylist()
        }
        for subdir in ("userFactors", "itemFactors")
    ]


def test_export_contains_every_vector_with_unique_int32_id(spark, data_dir):
    rows = exchange.export_model_folder(spark, data_dir).collect()
    assert len({(row.side, row.folder_id) for row in rows}) == len(rows)
    assert {(row.side, row.entity_id): row.features for row in rows} == {
        (side, key): vector.tolist()
        for side in ("user", "movie")
        for key, vector in read_vectors(data_dir, side).items()
    }
    for row in rows:
        assert (
            row.renumbered
            == (row.entity_id != row.folder_id)
            == (row.entity_id >= 2**31)
        )
        assert row.model_rank == len(row.features)


def test_int32_mapping_avoids_collisions_with_existing_ids(spark):
    int_min = -(2**31)
    ids = [2**31, int_min + 2, int_min - 1, int_min, 2**31 - 1, 2**62]
    mapping = map_ids_to_int32(
        create_local_dataframe(spark, zip(ids), "full_id bigint")
    ).collect()
    assert sorted(mapping) == [
        (int_min + 1, int_min - 1),
        (int_min + 3, 2**31),
        (int_min + 4, 2**62),
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files = create_local_dataframe(
        spark, [("../outside", b"")], "path string, content binary"
    )
    with pytest.raises(PythonException, match="no path inside"):
        write_files(files, str(tmp_path / "model"))


@parametrize_edge_cases
def test_requests_are_served_from_imported_model(spark, data_dir):
    validator = ServingValidator(data_dir)
    validator.users, validator.movies = read_exported_vectors(data_dir)
    validator.check_answers(exchange.import_mllib_model(spark, data_dir))


def test_models_are_compared_per_user(spark, data_dir):
    saved = read_vectors(data_dir, "user"), read_vectors(data_dir, "movie")
    models = {"saved": saved, "delivered": read_exported_vectors(data_dir)}
    catalogue_ids = {row["movie_id"] for row in read_rows(data_dir, "movies")}
    errors = defaultdict(list)
    for user, movie, rating in get_usable_triples(read_unique_events(data_dir)):
        if all(user in users and movie in movies for users, movies in models.values()):
            errors[user].append(
                [
                    rating - users[user] @ movies[movie]
                    for users, movies in models.values()
                ]
            )

    def get_top_movies(user: int, users: dict, movies: dict) -> set[int]:
        return set(
            sorted(
                catalogue_ids & movies.keys(),
                key=lambda m: (-users[user] @ movies[m], m),
            )[:30]
        )

    rows = sorted(exchange.compare_models(spark, data_dir).collect())
    assert [row.user_id for row in rows] == sorted(saved[0] | models["delivered"][0])
    for user, present_in, n_overlap, n_compared, *rmses in rows:
        top_movies = {
            name: get_top_movies(user, *model)
            for name, model in models.items()
            if user in model[0]
        }
        if len(top_movies) == 2:
            assert (present_in, n_overlap) == (
                "both",
                len(top_movies["saved"] & top_movies["delivered"]),
            )
        else:
            assert (present_in, n_overlap) == (*top_movies, None)
        assert n_compared == len(errors[user])
        expected = (
            np.sqrt(np.square(errors[user]).mean(axis=0))
            if n_compared
            else [None, None]
        )
        assert rmses == pytest.approx(list(expected))


@parametrize_edge_cases
def test_application_starts_from_three_csv_inputs(spark, data_dir, capsys):
    statements = (
        ingestion_sql.TYPED_RATINGS,
        ingestion_sql.TYPED_MOVIES,
        ingestion_sql.TYPED_USERS,
    )
    ratings, movies, directory = (
        run_sql(sql, data_dir).to_pylist() for sql in statements
    )
    raters, rated_movies = (
        {row[key] for row in ratings} for key in ("user_id", "movie_id")
    )
    catalogue_counts = Counter(
        row["movie_id"] for row in movies if row["movie_id"] is not None
    )
    ids_by_name = defaultdict(list)
    for row in directory:
        if None not in row.values():
            ids_by_name[row["user_name"]].append(row["user_id"])
    servable = raters & read_exported_vectors(data_dir)[0].keys()
    sparsity = (
        100 * (1 - len(ratings) / len(raters) / len(rated_movies)) if ratings else None
    )

    assert exchange.start_from_csv_files(spark, data_dir).first().asDict() == {
        "action": "loaded",
        "model_rank": 4,
        "n_requests": 0,
        "n_ratings": len(ratings),
        "n_users": len(raters),
        "n_movies": len(rated_movies),
        "sparsity_pct": pytest.approx(sparsity),
        "n_joined_rows": sum(
            max(1, catalogue_counts[row["movie_id"]]) for row in ratings
        ),
        "n_names": len(ids_by_name),
        "n_servable": sum(
            min(user_ids) in servable for user_ids in ids_by_name.values()
        ),
    }
    assert "Joined preview" in capsys.readouterr().out
