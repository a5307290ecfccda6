"""The whole curation job writes reports equal to the stand-alone queries and the curated rows."""

import tempfile

from retailmart import jobs
from retailmart.plans import batch
from retailmart.sources import landed as src
from tests.compare import assert_same


def test_curation_job_reports(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result = batch.curate(spark, src.landed_lines(spark, sf001), root, src.landing_files(spark, sf001))
    assert result.written_rows == result.read_rows == jobs.curated_rows(spark, sf001).count()
    for name in ("table_profile", "null_profile", "validation_report", "duplicate_profile", "uncastable_values",
                 "out_of_range_discounts", "revalidation_report"):
        got = [tuple(r) for r in spark.read.parquet(result.reports[name]).collect()]
        want = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
        assert_same(got, want)
    assert_same([tuple(r) for r in result.curated.collect()],
                [tuple(r) for r in jobs.curated_rows(spark, sf001).collect()])


def test_profile_casts_every_measure_once(spark, sf0001):
    """Several aggregates use Sales; casting it for each of them made the profile the slowest part of the job."""
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = batch.landing_profile(src.landed_lines(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert [plan.count(f"try_cast({c}#") for c in ("sales", "discount", "profit")] == [1, 1, 1]
