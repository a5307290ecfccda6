"""Release of CSV exports: which files pass, what is written, and runs that are stopped or repeated."""

import os

import pytest

from retailmart.plans import incremental
from retailmart.plans.release import release_files, released_lines
from retailmart.schema import EXPORT_HEADER
from retailmart.session import new_run_dir
from tests.builders import LINE


def csv_line(**changed):
    quoted = ['"' + (v or "").replace('"', '""') + '"' for v in {**LINE, **changed}.values()]
    return ",".join(quoted)


HEADER = ",".join(EXPORT_HEADER)
GOOD = [csv_line(row_id=str(i), product_name='Pad, 3"') for i in range(20)]
# Names with characters that paths and patterns treat in their own way.
EXPORTS = {
    "good.csv": [HEADER, *GOOD],
    "mark [1]+é %20.csv": ["\ufeff" + HEADER, *GOOD[:3], ""],
    "empty.csv": [HEADER],
    "one bad.csv": [HEADER, *GOOD[:19], csv_line(quantity="0")],
    "two bad.csv": [HEADER, *GOOD[:18], csv_line(sales="n/a"), csv_line(discount="-0.1")],
    "cut.csv": [HEADER, *GOOD[:5]],
    "short line.csv": [HEADER, *GOOD[:5], "1,2,3"],
    "unlisted.csv": [HEADER, *GOOD],
}
DECLARED = {"good.csv": 20, "mark [1]+é %20.csv": None, "empty.csv": 0, "one bad.csv": 20, "two bad.csv": 20, "cut.csv": 6,
            "short line.csv": 6, "never landed.csv": 3}
REPORT = {
    "good.csv": (20, 0, True), "mark [1]+é %20.csv": (3, 0, True), "empty.csv": (0, 0, True), "one bad.csv": (20, 1, True),
    "two bad.csv": (20, 2, False), "cut.csv": (5, 0, False), "short line.csv": (6, 1, False), "unlisted.csv": (20, 0, False),
}


def write_exports(folder, exports):
    os.makedirs(folder, exist_ok=True)
    for name, lines in exports.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")


def reported(report):
    return {r["file_name"]: (r["file_rows"], r["failing_rows"], r["released"]) for r in report.collect()}


def counts(spark, target):
    return {r["file_name"]: r["count"] for r in released_lines(spark, target).groupBy("file_name").count().collect()}


@pytest.fixture
def files(spark):
    return spark.createDataFrame(list(DECLARED.items()), "file_name string, declared_rows long")


def test_only_sound_files_are_released(spark, files, tmp_path):
    write_exports(tmp_path / "in", EXPORTS)
    target = new_run_dir(spark, "release-test")
    assert reported(release_files(spark, f"{tmp_path}/in", files, target)) == REPORT
    rows = {"good.csv": 20, "mark [1]+é %20.csv": 3, "one bad.csv": 20}
    assert counts(spark, target) == rows
    held = spark.read.parquet(f"{target}/runs/*/held").where("file_name = 'two bad.csv'").orderBy("line_no")
    assert [(r["line_no"], r["value"]) for r in held.collect()] == list(enumerate(EXPORTS["two bad.csv"], 1))[1:]

    # A file that was completed meanwhile is released by the next run, the others not again.
    write_exports(tmp_path / "in", {"cut.csv": [HEADER, *GOOD[:6]]})
    second = reported(release_files(spark, f"{tmp_path}/in", files, target))
    assert second == {k: v for k, v in REPORT.items() if not v[2]} | {"cut.csv": (6, 0, True)}
    assert counts(spark, target) == rows | {"cut.csv": 6}


def test_stopped_run_releases_nothing_twice(spark, files, tmp_path, monkeypatch):
    write_exports(tmp_path / "in", {"good.csv": EXPORTS["good.csv"]})
    target = new_run_dir(spark, "release-test")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "record", stop)
        with pytest.raises(RuntimeError):
            release_files(spark, f"{tmp_path}/in", files, target)
    assert counts(spark, target) == {}
    release_files(spark, f"{tmp_path}/in", files, target)
    assert counts(spark, target) == {"good.csv": 20}
    assert release_files(spark, f"{tmp_path}/in", files, target).count() == 0


def test_released_lines_are_not_parsed_again(spark, tmp_path, monkeypatch):
    # Blank lines and a short one, made up for the test.
    odd = [HEADER, "", *GOOD, "   ", "1,2,3"]
    write_exports(tmp_path / "in", {"odd.csv": odd, "late.csv": odd})
    files = spark.createDataFrame([("odd.csv", None), ("late.csv", 20)], "file_name string, declared_rows long")
    target, plans, write = new_run_dir(spark, "release-test"), [], incremental.write_file_partitions

    def planned(curated, *rest):
        plans.append(curated._jdf.queryExecution().optimizedPlan().toString())
        write(curated, *rest)

    monkeypatch.setattr(incremental, "write_file_partitions", planned)
    assert reported(release_files(spark, f"{tmp_path}/in", files, target)) == {"odd.csv": (21, 1, True), "late.csv": (21, 1, False)}
    assert len(plans) == 1 and "from_csv" not in plans[0]
    assert counts(spark, target) == {"odd.csv": 20}
    held = spark.read.parquet(f"{target}/runs/*/held").orderBy("line_no")
    assert held.columns == ["file_name", "line_no", "value"]
    assert [r["line_no"] for r in held.collect()] == [*range(3, 23), 24]
