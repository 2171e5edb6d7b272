"""Tests on a small synthetic CSV dataset with hand-calculated expected results."""

import math

import pytest
from pyspark.errors import PySparkException

from reelrank import cli
from reelrank.operators import directory, neighbours, profile, recommend
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import create_local_dataframe
from reelrank.operators.serving import ListServer
from reelrank.plans import upkeep
from reelrank.plans.profiling import profile_dataset
from reelrank.sources.csv_files import RATINGS_CSV, read_csv
from reelrank.sources.dataset import SCHEMAS, Dataset
from reelrank.sources.versions import StoredTable
from tests.helpers import collect_ranked_lists

INPUT_FILES = {
    "ratings.csv": """userId,movieId,rating,timestamp
1,10,4.0,1000
1,20,3.5,1001
2,10,5.0,1002
2,99,2.0,1003
3,30,,1004
1,10,4.5,1005
""",
    "movies.csv": """movieId,title,genres
10,Harbor Lights (1994),Drama
20,"Lamp, The (1999)",Comedy|Drama
30,"Say ""Hi"", Bob (2001)",Comedy
40,Harbor Lights (1994),Documentary
""",
    "users.csv": "name,id\nana,1\nben,2\nben,3\ncy,4\nbenny,3\n",
    "requests.csv": (
        "request_id,user_name,list_mode\n"
        "1,ben,0\n2,zed,0\n3,cy,0\n4,benny,0\n5,ana,sideways\n6,ana,1\n6,ana,1\n"
    ),
}


@pytest.fixture
def data(spark, tmp_path):
    for file_name, content in INPUT_FILES.items():
        (tmp_path / file_name).write_text(content)
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def model(spark):
    return FactorModel(
        create_local_dataframe(
            spark, [(1, [1, 0.5]), (2, [0.5, 2])], SCHEMAS["user_factors"]
        ),
        create_local_dataframe(
            spark, [(10, [3, 2]), (20, [3, 0]), (99, [0, 1])], SCHEMAS["movie_factors"]
        ),
    )


def extract_predicted_ratings(rows: list[dict]) -> list[tuple]:
    return [(row["movie_id"], row["predicted_rating"]) for row in rows]


def read_output_table(data: Dataset, table_name: str) -> list:
    return StoredTable(data.spark, f"{data.folder}/out/{table_name}").read().collect()


def test_parses_quoted_title_as_single_field(data):
    assert (30, 'Say "Hi", Bob (2001)', "Comedy") in map(tuple, data.movies.collect())


def test_strict_mode_rejects_malformed_fields_but_allows_empty_fields(
    spark, data, tmp_path
):
    ratings_df = read_csv(spark, f"{data.folder}/ratings.csv", RATINGS_CSV, strict=True)
    assert len(ratings_df.collect()) == 6
    (tmp_path / "bad.csv").write_text("userId,movieId,rating\n3.7,1,4\n")
    with pytest.raises(PySparkException, match="Unreadable userId: 3.7"):
        read_csv(spark, str(tmp_path / "bad.csv"), RATINGS_CSV, strict=True).collect()


def test_profile_computes_statistics_and_writes_previews(data):
    assert tuple(profile.compute_matrix_sparsity(data.ratings).first()) == (
        6,
        3,
        4,
        50.0,
    )
    assert tuple(profile_dataset(data, f"{data.folder}/out", 5).first()) == (
        6,
        3,
        4,
        50.0,
        4,
        6,
        1,
    )
    assert [
        len(read_output_table(data, f"{name}_preview"))
        for name in ("ratings", "movies")
    ] == [5, 4]
    assert [
        row.movie_id
        for row in read_output_table(data, "joined_preview")
        if row.title is None
    ] == [99]


def test_returns_full_and_recent_user_history(data):
    assert directory.get_user_history(data.ratings, 1).count() == 3
    recent_ratings = collect_ranked_lists(
        "user_id", directory.get_recent_history(data.ratings, 1, n=2)
    )[1]
    assert [row["rating"] for row in recent_ratings] == [4.5, 3.5]


def test_catalog_filter_applies_after_candidate_selection_and_before_top_n(data, model):
    def recommend_for_user_2(**limits):
        server = ListServer(model.movie_factors, data.movies, **limits)
        return extract_predicted_ratings(
            collect_ranked_lists("user_id", server.top(model.user_factors))[2]
        )

    candidates_by_user = collect_ranked_lists(
        "user_id",
        recommend.recommend_top_movies(model.user_factors, model.movie_factors),
    )
    assert extract_predicted_ratings(candidates_by_user[2]) == [
        (10, 5.5),
        (99, 2.0),
        (20, 1.5),
    ]
    assert recommend_for_user_2(n=2) == [(10, 5.5), (20, 1.5)]
    assert recommend_for_user_2(n=2, pool_size=2) == [(10, 5.5)]


def test_recommends_unseen_movies_and_finds_similar_users(data, model):
    unseen_by_user = collect_ranked_lists(
        "user_id", recommend.recommend_unseen_movies(model, data.ratings, data.movies)
    )
    assert {
        user_id: extract_predicted_ratings(rows)
        for user_id, rows in unseen_by_user.items()
    } == {2: [(20, 1.5)]}
    similar_users = neighbours.find_similar_users(
        model.user_factors, model.user_factors
    ).collect()
    assert [row.similarity for row in similar_users] == [
        1.5 / math.sqrt(1.25 * 4.25)
    ] * 2


def test_user_registration_is_idempotent(spark, data):
    signups_df = create_local_dataframe(
        spark, zip(["eli", "ana", "dee", " ", None]), "user_name string"
    )
    path = data.make_writable("user_directory")
    first_run, second_run = (
        upkeep.register_users(signups_df, data.ratings, path).collect()
        for _ in range(2)
    )
    assert sorted(row[:2] for row in first_run if row.is_new) == [
        (5, "dee"),
        (6, "eli"),
    ]
    assert sorted(second_run) == sorted((*row[:2], False) for row in first_run)


def test_cli_trains_model_once_and_serves_recommendations(data, capsys):
    def run_cli(command: str, *args: str) -> str:
        cli.main([command, "--data", data.folder, *args])
        return capsys.readouterr().out

    model_args = ["--model", f"{data.folder}/model"]
    job_args = [*model_args, "--output", f"{data.folder}/out"]
    grid_args = [
        "--ranks",
        "2",
        "--reg-params",
        "0.1",
        "--folds",
        "2",
        "--iterations",
        "1",
    ]
    assert "|trained" in run_cli("run", *job_args, *grid_args)
    stdout = run_cli("run", *job_args, *grid_args)
    assert all(
        text in stdout for text in ("|loaded", "Joined preview", "Lamp, The (1999)")
    )
    assert "Ratings preview" in run_cli("profile", *job_args[2:])
    run_cli("export", *model_args, "--output", f"{data.folder}/export")
    stdout = run_cli("recommend", "--model", f"{data.folder}/export", "ana")
    history, recommendations = stdout.split("Recommendations")
    assert "|4.5" in history and "Harbor Lights" in recommendations
    assert "Harbor Lights" in run_cli(
        "recommend", *model_args, "--mode", "shuffled", "ana", "ben"
    )
    assert "Harbor Lights" not in run_cli(
        "recommend", *model_args, "--mode", "unseen", "--by-id", "1", "2"
    )
    assert "|5      |dee" in run_cli("register", "dee")
    assert "|false   |1" in run_cli("ingest", "ratings", f"{data.folder}/ratings.csv")
