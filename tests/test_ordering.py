"""Tests comparing partitioned ordering operators with plain Python, with one group spanning many partitions."""

import math
import random
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows, table
from tillroll.operators import ordering

COLUMNS = "name string, number int, value int"


@pytest.fixture
def values():
    rng = random.Random(1)
    names = ["hot"] * 6 + ["a", "z", ""]
    return sorted(
        (rng.choice(names), number, rng.randrange(-5, 40)) for number in range(500)
    )


def group_values_by_name(rows):
    return {
        name: [value for _, _, value in group]
        for name, group in groupby(rows, itemgetter(0))
    }


def test_running_totals_continue_across_partitions(spread_out, values):
    df = table(spread_out, COLUMNS, values).withColumn(
        "name", F.nullif("name", F.lit(""))
    )
    result_df = ordering.with_running_totals(
        df, ["number"], {"value": F.col("value")}, by=["name"]
    )
    expected = [
        (running_total, sum(group))
        for group in group_values_by_name(values).values()
        for running_total in accumulate(group)
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            result_df.select("name", "number", "running_value", "all_value")
        )
    ] == expected


def test_positions_break_ties_by_key_and_sort_nulls_last(spread_out, values):
    df = table(spread_out, COLUMNS, [*values, ("a", -1, None)])
    result_df = ordering.with_positions(df, ordering.descending_by("value", "number"))
    expected = [
        number for _, number, _ in sorted(values, key=lambda row: (-row[2], row[1]))
    ] + [-1]
    assert collect_sorted_rows(result_df.select("position", "number")) == list(
        enumerate(expected, start=1)
    )


def test_exact_percentiles_use_nearest_rank(spread_out, values):
    percents = {"low": 1, "median": 50, "high": 99, "top": 100}
    result_df = ordering.exact_percentiles(
        table(spread_out, COLUMNS, values), ["name"], "value", percents
    )
    assert collect_sorted_rows(result_df.select("name", "value_count", *percents)) == [
        (
            name,
            len(group),
            *(
                sorted(group)[math.ceil(len(group) * percent / 100) - 1]
                for percent in percents.values()
            ),
        )
        for name, group in group_values_by_name(values).items()
    ]


def test_consecutive_pairs_span_partitions_but_not_groups(spread_out, values):
    result_df = ordering.consecutive_value_pairs(
        table(spread_out, COLUMNS, values), ["name"], ["number"], "value"
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair
        for group in group_values_by_name(values).values()
        for pair in pairwise(group)
    )
