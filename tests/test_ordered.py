"""Tests that sliced windows and order statistics match in-memory references regardless of slice boundaries."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from cardsentry.functions.clock import epoch_micros
from cardsentry.operators.joins import join_on_keys
from cardsentry.operators.ordered import MAX, SUM, LaggedAggregate, Ordered
from cardsentry.operators.ranking import is_in_first_k, quantiles, get_values_at_ranks
from cardsentry.operators.slices import SLICE, SLICES_PER_SHUFFLE_PARTITION, Slices
from tests.builders import DST_GAP_HOUR, create_df
from tests.compare import assert_same_rows
from tests.work import measured

pytestmark = pytest.mark.usefixtures("small_slices")


def random_events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None] * 3 + ["cold"]
    return [
        (
            rng.choice(keys),
            rng.choice([7, rng.randrange(-20, 40)]),
            serial,
            rng.choice([None, *range(-3, 9)]),
        )
        for serial in range(500)
    ]


def brute_force_expected(events: list[tuple]) -> list[tuple]:
    def aggregate(agg_func, rows):
        values = [value for *_, value in rows if value is not None]
        return agg_func(values) if values else None

    expected = []
    for event in events:
        key, time, *_ = event
        group = sorted(
            (row for row in events if row[0] == key), key=lambda row: row[1:3]
        )
        index = group.index(event)
        lagged_aggs = [
            aggregate(agg_func, [row for row in group if row[1] <= time - min_age])
            for agg_func, min_age in ((sum, 0), (sum, 1), (sum, 9), (max, 0), (max, 9))
        ]
        lags = [
            group[index - offset][3] if index >= offset else None for offset in (1, 4)
        ]
        expected.append(
            (
                *event,
                *lagged_aggs,
                *lags,
                index + 1,
                aggregate(sum, group[: index + 1]),
                aggregate(min, group),
            )
        )
    return expected


@pytest.mark.parametrize("seed, tiny_slices", [(1, False), (2, True), (3, True)])
def test_window_operations_match_brute_force(spark, seed, tiny_slices):
    events = random_events(seed)
    df = create_df(spark, "key string, time long, serial long, value long", events)
    value_col = col("value")
    slices = Slices.plan(df, ["key"], ["time", "serial"])
    assert {boundary[0] for boundary in slices.cuts} == {"hot", None}
    if tiny_slices:
        slices = replace(
            slices, cuts=tuple(event[:3] for event in events[::2] if event[0] != "cold")
        )

    lagged_aggs = {
        "sum0": LaggedAggregate(SUM, value_col, 0),
        "sum1": LaggedAggregate(SUM, value_col, 1),
        "sum9": LaggedAggregate(SUM, value_col, 9),
        "max0": LaggedAggregate(MAX, value_col, 0),
        "max9": LaggedAggregate(MAX, value_col, 9),
    }
    result_df = (
        Ordered.within(df, slices.echoed([1, 9]))
        .elapsed(**lagged_aggs)
        .lags(lag1=("value", 1), lag4=("value", 4))
        .numbered("position")
        .running_sums(so_far=value_col)
        .group_totals(lowest=F.min(value_col))
        .rows.select(
            *df.columns, *lagged_aggs, "lag1", "lag4", "position", "so_far", "lowest"
        )
    )
    assert_same_rows(result_df, brute_force_expected(events))


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id) AS key", "0L AS time", "id"
    )
    slices = Slices.plan(df, ["key"], ["time", "id"])
    max_slice_size = (
        slices.assign(df).groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert len(slices.hot_groups) == 1
    assert max_slice_size < 90_000 / 16


def test_slice_boundary_count_does_not_grow_with_row_count(spark):
    n_slices = SLICES_PER_SHUFFLE_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    for n_rows in (10_000, 3_000_000):
        assert len(Slices.plan(spark.range(n_rows), [], ["id"]).cuts) == pytest.approx(
            n_slices, rel=0.1
        )


def test_values_at_ranks_with_heavy_ties(spark):
    rng = random.Random(4)
    values = [rng.choice([0.5, rng.random()]) for _ in range(1000)]
    df = create_df(spark, "x double", [(value,) for value in values])
    ranks = [1, 2, 250, 500, 777, 999, 1000]
    assert get_values_at_ranks(df, [col("x")], ranks, 1000) == {
        rank: (sorted(values)[rank - 1],) for rank in ranks
    }
    with pytest.raises(ValueError):
        get_values_at_ranks(df, [col("x")], [1001], 1000)


@pytest.mark.parametrize("n", [1, 2, 401])
def test_quantiles_interpolate_like_numpy(spark, n):
    values = np.random.default_rng(n).normal(size=n).tolist()
    probabilities = [Fraction(0), Fraction(1, 3), Fraction(39, 40), Fraction(1)]
    df = create_df(spark, "x double", [(value,) for value in [*values, None]])
    assert quantiles(df, "x", probabilities) == pytest.approx(
        np.quantile(values, [float(p) for p in probabilities])
    )


def test_quantiles_of_all_null_column_are_none(spark):
    assert quantiles(
        create_df(spark, "x double", [(None,)]), "x", [Fraction(1, 2)]
    ) == [None]


@pytest.mark.parametrize(
    "k, expected", [(0, 0), (1, 1), (137, 137), (300, 300), (301, 300)]
)
def test_is_in_first_k_selects_exact_row_count(spark, k, expected):
    df = spark.range(300)
    assert (
        df.where(is_in_first_k(df, [xxhash64("id"), col("id")], k)).count() == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits_a_broadcast, how):
    skewed_df = spark.range(900).selectExpr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 600 THEN -1 ELSE id END AS key", "id"
    )
    lookup_df = spark.range(800).selectExpr("id AS key", "id * 2 AS usual")
    assert_same_rows(
        join_on_keys(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_join_on_large_key_set_collects_few_bytes_per_key_for_broadcast(
    spark, nothing_fits_a_broadcast
):
    with measured(spark) as job_metrics:
        assert (
            join_on_keys(
                spark.range(1_000_000),
                spark.range(0, 1_000_000, 4),
                ["id"],
                "left_semi",
            ).count()
            == 250_000
        )
    assert 0 < job_metrics["results"] < 6 * 250_000


@pytest.mark.parametrize("customer", ["id % 2000", "IF(id % 4 = 0, 0, id % 2000)"])
def test_window_parallelism_scales_with_row_count_in_one_shuffle(spark, customer):
    session = spark.newSession()
    session.conf.set("spark.cardsentry.minSliceRows", "0")
    session.conf.set("spark.cardsentry.maxTaskRows", "500")
    events_df = session.range(16_000).selectExpr(f"{customer} AS customer", "id")
    ordered = Ordered.by(events_df, ["customer"], ["id"])
    windowed_df = (
        ordered.elapsed(so_far=LaggedAggregate(SUM, lit(1), 0)).numbered("nth").rows
    )
    with measured(session) as job_metrics:
        result_pdf = (
            windowed_df.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
    assert (
        result_pdf.task.value_counts().max() < 1_000
        and job_metrics["shuffled"] < 1.2 * 16_000
    )
    assert (
        list(result_pdf.so_far)
        == list(result_pdf.nth)
        == list(result_pdf.groupby("customer").cumcount() + 1)
    )


def test_epoch_micros_is_exact_without_decimal_arithmetic(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        datetime.min,
        epoch - microsecond,
        epoch,
        DST_GAP_HOUR + microsecond,
        datetime.max,
    ]
    strings_df = create_df(
        spark, "text string", [(None,), *((ts.isoformat(),) for ts in timestamps)]
    )
    micros_df = strings_df.select(
        epoch_micros(col("text").cast("timestamp_ntz")).alias("micros")
    )
    assert {row.micros for row in micros_df.collect()} == {
        None,
        *((ts - epoch) // microsecond for ts in timestamps),
    }
    assert "decimal" not in micros_df._jdf.queryExecution().analyzed().toString()
