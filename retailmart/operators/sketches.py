"""Approximate and sampled answers in one pass: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions import finite
from retailmart.session import written

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str | object, column: str, name: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL values of `column` per group, with HyperLogLog++ sketches
    merged map-side."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, rsd=rsd).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, group: str, column: str,
                        quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                        names: tuple[str, ...] = ("p50", "p90", "p99")) -> DataFrame:
    """Exact row count and approximate quantiles of the finite values of `column` per group."""
    vals = df.where(finite(column))
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.percentile_approx(column, list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(group, "line_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.0075, name: str = "est_lines",
                  error: float = 0.0005) -> DataFrame:
    """Keys holding at least `min_share` of the non-NULL-key rows, with estimated row counts.

    A frequent-items sketch tracks a fixed number of keys, however many there
    are, and is merged map-side. Its estimates are off by at most `error` of all rows.
    """
    # The sketch's error is 3.5 over its size, and it is filled to three quarters.
    tracked = int(3.5 / error)
    rows = df.where(F.col(key).isNotNull())
    found = rows.agg(F.expr(f"approx_top_k({key}, {int(1 / min_share) + 1}, {tracked})").alias("items"), F.count(F.lit(1)).alias("total"))
    items = found.select(F.inline("items").alias(key, name), "total")
    return items.where(F.col(name) >= F.col("total") * F.lit(min_share)).drop("total")


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability `fraction`, by a hash of the seed, the row and the number of its copy.

    The same seed and rows give the same sample, however the input is split.
    The rows are written once; only those that have equal copies are shuffled whole, as one row with their number.
    """
    row = F.xxhash64(*[F.col(c) for c in df.columns])

    def drawn(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.col("_row"), copy), F.lit(1 << 40)) < int(fraction * (1 << 40))

    hashed = written(df.withColumn("_row", row), "sampled-rows")
    repeated = hashed.groupBy("_row").count().where("count > 1").select("_row")
    single = hashed.where(drawn(F.lit(1).cast("long"))).join(repeated, "_row", "left_anti")
    groups = hashed.join(repeated, "_row", "left_semi").groupBy("_row", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
    # Copies are numbered in runs, so that no array holds all of a large group.
    runs = groups.withColumn("_from", F.explode(F.expr("sequence(1L, _n, 100000L)")))
    copies = runs.withColumn("_copy", F.explode(F.expr("sequence(_from, least(_n, _from + 99999L))"))).where(drawn(F.col("_copy")))
    return single.select(*df.columns).unionByName(copies.select(*df.columns))
