"""Row-by-row reference implementation of the serving rules, used to validate responses."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame

from tests.helpers import collect_ranked_lists, read_rows, read_vectors


def entry_of(row: dict) -> tuple:
    return row["movie_id"], row["title"], row["predicted_rating"]


class ServingValidator:
    def __init__(self, data_dir: str, n: int = 30, pool_size: int = 1000):
        self.n, self.pool_size = n, pool_size
        self.users = read_vectors(data_dir, "user")
        self.movies = read_vectors(data_dir, "movie")
        self.raters = {row["user_id"] for row in read_rows(data_dir, "ratings")}
        self.requests = {
            row["request_id"]: row for row in read_rows(data_dir, "rec_requests")
        }
        self.titles = defaultdict(list)
        self.ids = defaultdict(list)
        for row in read_rows(data_dir, "movies"):
            self.titles[row["movie_id"]].append(row["title"])
        for row in read_rows(data_dir, "user_directory"):
            if None not in row.values():
                self.ids[row["user_name"]].append(row["user_id"])

    def entries(self, user_id: int) -> list[tuple]:
        scores = {
            movie: vector @ self.users[user_id] for movie, vector in self.movies.items()
        }
        candidates = sorted(scores, key=lambda movie: (-scores[movie], movie))[
            : self.pool_size
        ]
        return [
            (movie, title, scores[movie])
            for movie in candidates
            for title in sorted(
                self.titles[movie], key=lambda title: (title is None, title)
            )
        ]

    def status(self, user_id: int | None, mode: str | None) -> str:
        if user_id is None:
            return "unknown_user"
        if user_id not in self.raters:
            return "no_history"
        if user_id not in self.users:
            return "not_in_model"
        if mode not in ("0", "1"):
            return "bad_mode"
        return "ok" if self.entries(user_id) else "no_candidates"

    def check_draw(self, user_id: int, rows: list[dict]) -> None:
        candidates = self.entries(user_id)
        assert len(rows) == min(self.n, len(candidates))
        assert Counter(map(entry_of, rows)) <= Counter(candidates)

    def check_answers(self, responses: DataFrame) -> set[str]:
        """Validate the response to every request and return the distinct statuses."""
        by_request = collect_ranked_lists("request_id", responses)
        assert by_request.keys() == self.requests.keys()
        for request_id, rows in by_request.items():
            name, mode = (
                self.requests[request_id][key] for key in ("user_name", "list_mode")
            )
            user_id = min(self.ids[name], default=None)
            status = self.status(user_id, mode)
            assert {(row["user_id"], row["status"]) for row in rows} == {
                (user_id, status)
            }
            if status != "ok":
                (row,) = rows
                assert (row["position"], *entry_of(row)) == (0, None, None, None)
            elif mode == "0":
                assert list(map(entry_of, rows)) == self.entries(user_id)[: self.n]
            else:
                self.check_draw(user_id, rows)
        return {rows[0]["status"] for rows in by_request.values()}
