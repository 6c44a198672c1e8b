"""The version history of a table merged from daily snapshots."""

import datetime as dt

import pytest

from shoplake.plans.versions import VersionStore
from shoplake.session import new_work_dir
from tests.conftest import rows_of

SCHEMA = "id int, name string"
SNAPSHOTS = {
    "2026-04-01": [(1, "a"), (2, None), (2, None), (3, "c")],
    "2026-04-02": [(1, "A"), (2, None)],
    "2026-04-04": [(1, "a"), (2, None), (3, "c ")],
}


def day(n):
    return dt.date(2026, 4, n)


@pytest.fixture
def store(spark):
    empty = spark.createDataFrame([], SCHEMA)
    store = VersionStore(spark, new_work_dir(spark, "versions-test"), empty.schema)
    for date, rows in SNAPSHOTS.items():
        store.merge(spark.createDataFrame(rows, SCHEMA), date)
    return store


def test_versions_hold_from_first_to_last_snapshot_of_a_run(spark, store):
    expected = sorted([
        (1, "a", day(1), day(1)), (1, "A", day(2), day(2)), (1, "a", day(4), None),
        (2, None, day(1), None), (3, "c", day(1), day(1)), (3, "c ", day(4), None),
    ], key=str)
    assert sorted(map(tuple, store.history().collect()), key=str) == expected
    for date, rows in SNAPSHOTS.items():
        assert sorted(map(tuple, store.as_of(date).collect()), key=str) == sorted(set(rows), key=str)
    store.merge(spark.createDataFrame(SNAPSHOTS["2026-04-04"], SCHEMA), "2026-04-04")
    assert sorted(map(tuple, store.history().collect()), key=str) == expected


def test_the_latest_snapshot_can_be_corrected_but_not_an_older_one(spark, store):
    store.merge(spark.createDataFrame([], SCHEMA), "2026-04-04")
    assert store.as_of("2026-04-04").isEmpty()
    assert rows_of(store.as_of("2026-04-02")) == {(1, "A"): 1, (2, None): 1}
    with pytest.raises(ValueError, match="older"):
        store.merge(spark.createDataFrame([], SCHEMA), "2026-04-02")
