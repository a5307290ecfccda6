"""Totals of amounts of any size against Python's own exact sum."""

import math
import random

import pytest
from pyspark.sql import functions as F

from retailmart.functions import exact_sum, sum_of_sums, to_double


def total(spark, values, partitions=4):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(partitions)
    return df.agg(exact_sum("x").alias("t")).select(to_double("t")).first()[0]


@pytest.mark.parametrize("values", [
    [1e31, 1.0], [9e29] * 20, [1e-9] * 3, [1e300, 1e299], [1e-300, 2e-300], [0.1] * 10, [123456789.12] * 7, [1.000000001] * 5,
    [-1e17, 1e17, 0.01], [1e18, -5.0],
])
def test_no_value_is_lost(spark, values):
    assert total(spark, values) == pytest.approx(math.fsum(values), rel=1e-15)


def test_skipped_values(spark):
    assert total(spark, [math.nan, math.inf, None, -math.inf]) is None
    assert total(spark, [math.nan, 2.5, None]) == 2.5
    assert total(spark, []) is None


def test_any_partitioning_gives_the_same_total(spark):
    rng = random.Random(4)
    values = [round(rng.uniform(-1e9, 1e9), 4) for _ in range(3000)]
    assert {total(spark, values, n) for n in (1, 3, 8)} == {total(spark, values[::-1])}
    assert total(spark, values) == pytest.approx(math.fsum(values), rel=1e-15)


def test_sums_of_sums(spark):
    df = spark.createDataFrame([(i % 3, 0.1) for i in range(30)] + [(0, 1e20), (0, -1e20)], "k int, x double")
    parts = df.groupBy("k").agg(exact_sum("x").alias("t"))
    assert parts.agg(sum_of_sums("t").alias("t")).select(to_double("t")).first()[0] == 3.0
    assert parts.where(F.col("k") == 1).select(to_double("t")).first()[0] == 1.0
