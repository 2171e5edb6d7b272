"""Run the recommender's jobs from the command line. Spark settings come from ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators.directory import (
    get_recent_history,
    lookup_requested_users,
    get_user_history,
)
from reelrank.operators.model import FactorModel
from reelrank.operators.recommend import recommend_unseen_movies
from reelrank.operators.relational import create_local_dataframe
from reelrank.operators.serving import SHUFFLED_MODE, TOP_MODE, answer_requests
from reelrank.operators.tuning import Grid
from reelrank.plans import application, ingest, profiling, serving, training, upkeep
from reelrank.sources.csv_files import MOVIES_CSV, RATINGS_CSV, USERS_CSV
from reelrank.sources.dataset import SCHEMAS, Dataset
from reelrank.sources.mllib_folder import MllibFolder
from reelrank.sources.model_store import ModelStore

_CSV_LAYOUTS = {
    "ratings": RATINGS_CSV,
    "movies": MOVIES_CSV,
    "user_directory": USERS_CSV,
}
_FOLDER_HELP = {
    "data": "folder with the input tables, as Parquet or CSV",
    "model": "folder of the saved model",
    "output": "folder for the job's tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("reelrank").getOrCreate()
    if (result := args.run(Dataset(spark, args.data), args)) is not None:
        result.show(args.show, truncate=False)


def _run(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Train if there is no model yet; otherwise profile the data and answer its requests."""
    summary = application.train_or_load(
        data.spark, args.data, args.model, args.output, _build_param_grid(args)
    )
    if summary.first().action == "loaded":
        profiling.show_profile(data.spark, args.output)
    return summary


def _train(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Tune a model by cross-validation, test it and save it."""
    report = training.train_and_save(
        data.ratings, args.model, args.output, _build_param_grid(args)
    )
    return report.sort("cv_rmse")


def _profile(data: Dataset, args: argparse.Namespace) -> None:
    """Preview the tables and report the sparsity of the rating matrix."""
    profiling.profile_dataset(data, args.output)
    profiling.show_profile(data.spark, args.output)


def _serve(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Answer the table of requests from the saved model."""
    return serving.serve_requests(
        data, args.model, args.output, args.length, args.pool_size
    )


def _recommend(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Show the latest ratings of some users, given by name or by id, and their recommendations."""
    spark = data.spark
    model = ModelStore(data.spark, args.model).load()
    mode = SHUFFLED_MODE if args.mode == "shuffled" else TOP_MODE
    rows = [
        (number, user, mode, None) for number, user in enumerate(args.users, start=1)
    ]
    requests = create_local_dataframe(spark, rows, SCHEMAS["rec_requests"])
    if args.by_id:
        directory = create_local_dataframe(
            spark, [(int(u), u) for u in args.users], SCHEMAS["user_directory"]
        )
    else:
        directory = data.directory
    askers = lookup_requested_users(requests, directory)
    print("Latest ratings")
    get_recent_history(data.ratings, askers).sort("user_id", "position").show(
        args.show, truncate=False
    )
    print("Recommendations")
    if args.mode == "unseen":
        own = FactorModel(
            model.user_factors.join(askers, "user_id"), model.movie_factors
        )
        seen = get_user_history(data.ratings, askers)
        lists = recommend_unseen_movies(own, seen, data.movies, args.length)
        return lists.sort("user_id", "position")
    tables = directory, data.ratings, data.movies
    answers = answer_requests(
        requests, *tables, model, args.length, args.pool_size, args.seed
    )
    return answers.sort("request_id", "position")


def _refresh(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Fit a model on all ratings and write unseen recommendations for every user."""
    return serving.refresh_recommendations(
        data, args.model, args.output, args.run_id, args.length
    )


def _export(data: Dataset, args: argparse.Namespace) -> None:
    """Write the saved model to the output folder in MLlib's format, for other Spark programs."""
    MllibFolder(data.spark, args.output).export(
        ModelStore(data.spark, args.model).load()
    )


def _ingest(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Load CSV files as a typed table of the data folder, and count the lines accepted."""
    paths = f"{data.folder}/{args.table}", f"{data.folder}/quarantine/{args.table}"
    stored = ingest.ingest_csv(data.spark, args.csv, _CSV_LAYOUTS[args.table], *paths)
    return stored.all_lines().groupBy("accepted").count()


def _register(data: Dataset, args: argparse.Namespace) -> DataFrame:
    """Add names to the data folder's directory, each with the next free id."""
    signups = create_local_dataframe(
        data.spark, [(name,) for name in args.names], "user_name string"
    )
    path = data.make_writable("user_directory")
    return upkeep.register_users(signups, data.ratings, path).filter("is_new")


def _build_param_grid(args: argparse.Namespace) -> Grid:
    return Grid(
        tuple(args.ranks),
        tuple(args.reg_params),
        args.folds,
        args.iterations,
        args.seed,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., DataFrame | None], *folders: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.set_defaults(run=run)
        for folder in ("data", *folders):
            sub.add_argument(f"--{folder}", required=True, help=_FOLDER_HELP[folder])
        sub.add_argument(
            "--show", type=int, default=100, help="rows of the result to print"
        )
        return sub

    for sub in (command(_run, "model", "output"), command(_train, "model", "output")):
        sub.add_argument("--ranks", type=int, nargs="+", default=defaults.RANKS)
        sub.add_argument(
            "--reg-params", type=float, nargs="+", default=defaults.REG_PARAMS
        )
        sub.add_argument("--folds", type=int, default=defaults.N_FOLDS)
        sub.add_argument("--iterations", type=int, default=defaults.ITERATIONS)
        sub.add_argument("--seed", type=int, default=defaults.SEED)
    command(_profile, "output")
    command(_export, "model", "output")

    serve = command(_serve, "model", "output")
    refresh = command(_refresh, "model", "output")
    recommend = command(_recommend, "model")
    for sub in (serve, refresh, recommend):
        sub.add_argument("--length", type=int, default=defaults.N_RECOMMENDATIONS)
    for sub in (serve, recommend):
        sub.add_argument("--pool-size", type=int, default=defaults.CANDIDATE_POOL_SIZE)
    refresh.add_argument(
        "--run-id", required=True, help="a restart must use the same id"
    )
    recommend.add_argument("users", nargs="+")
    recommend.add_argument(
        "--by-id", action="store_true", help="the users are ids, not names"
    )
    recommend.add_argument(
        "--mode", choices=("top", "shuffled", "unseen"), default="top"
    )
    recommend.add_argument("--seed", type=int, default=defaults.SEED)

    load = command(_ingest)
    load.add_argument("table", choices=_CSV_LAYOUTS)
    load.add_argument("csv", help="a CSV file or a folder of them")
    command(_register).add_argument("names", nargs="+")
    return parser
