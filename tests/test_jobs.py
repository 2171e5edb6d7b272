"""Test batch job output and behaviour when jobs are interrupted or rerun."""

import numpy as np
import pytest
from reelrank.operators.sampling import split_ratings
from reelrank.plans import upkeep
from reelrank.queries.training import cross_validate_regularisation
from reelrank.sources.dataset import Dataset
from reelrank.sources.versions import KeyedTable
from tests.helpers import (
    assert_same_rows,
    read_unique_events,
    get_usable_triples,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_incremental_and_repeated_feed_merges_match_single_merge(spark, data, tmp_path):
    def merge_feeds(table_name: str, *feeds):
        for feed in feeds:
            paths = str(tmp_path / table_name), str(
                tmp_path / f"{table_name}-quarantine"
            )
            merged_df = upkeep.merge_rating_feed(data.ratings, feed, *paths)
        return merged_df.toArrow()

    expected = merge_feeds("table", data.feed)
    assert_same_rows(merge_feeds("table", data.feed), expected)
    incremental = merge_feeds(
        "parts", data.feed.filter("event_id >= 150"), data.feed.filter("event_id < 250")
    )
    assert_same_rows(incremental, expected)
    paths = str(tmp_path / "late"), str(tmp_path / "late-quarantine")
    upkeep.merge_rating_feed(data.ratings.filter("rating < 3"), data.feed, *paths)
    assert_same_rows(merge_feeds("late", data.feed.limit(0)), expected)
    events = read_unique_events(data.folder)
    quarantine = KeyedTable(spark, str(tmp_path / "table-quarantine"), ["event_id"])
    assert quarantine.read().count() == len(events) - len(get_usable_triples(events))
