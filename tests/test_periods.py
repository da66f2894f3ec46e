"""Tests that compare the interval and running aggregate operators with brute-force results."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from nightledger.operators.frames import create_local_df
from nightledger.operators.periods import (
    SKEWED_VERSIONS_SETTING,
    intersect_histories,
    join_as_of,
    merge_periods,
)
from nightledger.operators.sequences import with_running_aggregate
from nightledger.queries import fraud, fraud_sql
from nightledger.schemas import COUNT, OPEN_END, TEXT, TIME, build_schema
from tests.support import assert_matches_sql, assert_same_rows, database_of, new_session

VERSION_SCHEMA = build_schema(
    key=TEXT, version=COUNT, effective_from=TIME, effective_to=TIME
)
START = datetime(2024, 1, 1, 23, 58)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def spark_with_crowded_keys(spark):
    return new_session(
        spark,
        {SKEWED_VERSIONS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


def test_mart_matches_reference_sql_with_skew_handling(spark_with_crowded_keys, unruly):
    assert_matches_sql(
        fraud.transaction_mart(spark_with_crowded_keys, unruly),
        database_of(unruly),
        fraud_sql.MART,
    )


@pytest.mark.parametrize("session", ["spark", "spark_with_crowded_keys"])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_as_of(request, session, how):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    keys = ["many", "many", "many", "more", None]
    versions = [
        ("few", -1, timestamp_at(0), OPEN_END),
        ("more", -2, timestamp_at(9000), OPEN_END),
        ("many", -3, None, OPEN_END),
    ]
    for version_id in range(120):
        start = rng.randrange(20_000) / 2
        versions.append(
            (
                rng.choice(keys),
                version_id,
                timestamp_at(start),
                timestamp_at(start + rng.choice([-1, 0, 0.5, 63, 64, 65, 300])),
            )
        )
    bounds = [bound for version in versions[3:] for bound in version[2:]]
    timestamps = [None, *bounds, *(bound + timedelta(seconds=0.5) for bound in bounds)]
    rows = [
        (key, ts)
        for ts in timestamps
        for key in ("many", "many", rng.choice(["more", "few", "no", None]))
    ]

    expected = []
    for key, ts in rows:
        key_versions = [
            version[1:] for version in versions if key and version[0] == key
        ]
        matches = [
            version_id
            for version_id, start, end in key_versions
            if ts and start and start <= ts <= end
        ]
        results_by_join_type = {
            "left": [(version_id,) for version_id in matches or [None]],
            "inner": [(version_id,) for version_id in matches],
        }
        expected += [
            (key, ts, *result)
            for result in results_by_join_type.get(how, [] if matches else [()])
        ]
    events_df = create_local_df(spark, rows, build_schema(key=TEXT, moment=TIME))
    assert_same_rows(
        join_as_of(
            events_df,
            create_local_df(spark, versions, VERSION_SCHEMA),
            "key",
            "moment",
            how,
        ),
        expected,
    )


@pytest.mark.parametrize("session", ["spark", "spark_as_at_scale"])
def test_merges_overlapping_and_adjacent_periods(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    hour = timedelta(hours=1)
    spans = [
        (
            rng.choice(["a", None]),
            rng.randrange(2000),
            rng.choice([-2, *[0] * 20, 3, 60]),
        )
        for _ in range(900)
    ]
    expected = []
    for key in ("a", None):
        covered_hours = {
            offset
            for span_key, start, length in spans
            if span_key == key
            for offset in range(start, start + length + 1)
        }
        starts, ends = (
            sorted(
                offset for offset in covered_hours if offset + step not in covered_hours
            )
            for step in (-1, 1)
        )
        expected += [
            (key, START + start * hour, START + end * hour)
            for start, end in zip(starts, ends)
        ]
    periods = [
        (key, 0, START + start * hour, START + (start + length) * hour)
        for key, start, length in spans
    ]
    assert_same_rows(
        merge_periods(create_local_df(spark, periods, VERSION_SCHEMA), ["key"], hour),
        expected,
    )


@pytest.mark.parametrize(
    ("function", "combine", "first"), [("sum", None, 0), ("max", max, None)]
)
def test_running_aggregate_accumulates_across_days(spark, function, combine, first):
    rng, rows, expected = random.Random(0), [], []
    for key in ("a", None):
        key_rows = [
            (key, timestamp_at(second), rng.randrange(-9, 99))
            for second in sorted(rng.sample(range(2_000_000), 60))
        ]
        preceding_aggregates = [
            first,
            *accumulate((value for *_, value in key_rows), combine),
        ]
        rows += key_rows
        expected += [
            (*row, value) for row, value in zip(key_rows, preceding_aggregates)
        ]
    df = create_local_df(spark, rows, build_schema(key=TEXT, moment=TIME, value=COUNT))
    assert_same_rows(
        with_running_aggregate(df, ["key"], "moment", function, "value", "earlier"),
        expected,
    )


def test_skewed_history_intersection_matches_brute_force(spark_with_crowded_keys):
    rng = random.Random(0)
    left_rows, right_rows = (
        [
            (
                rng.choice(["a", "b", None]),
                n,
                timestamp_at(start := rng.randrange(40)),
                timestamp_at(start + n % 9 - 1),
            )
            for n in range(70)
        ]
        + [
            ("few", 0, timestamp_at(side), OPEN_END),
            ("a", -1, timestamp_at(20), OPEN_END),
        ]
        for side in (0, 1)
    )
    pairs = ((a, b) for a in left_rows for b in right_rows if a[0] and a[0] == b[0])
    expected = [(*a[:2], b[1], max(a[2], b[2]), min(a[3], b[3])) for a, b in pairs]
    left_df, right_df = (
        create_local_df(spark_with_crowded_keys, side, VERSION_SCHEMA)
        for side in (left_rows, right_rows)
    )
    result_df = intersect_histories(
        left_df, right_df.withColumnRenamed("version", "other_version"), "key"
    )
    assert_same_rows(result_df, [row for row in expected if row[3] <= row[4]])
