"""Lenient casts agree with the written cast rule on awkward inputs, under ANSI mode on or off."""

import math
import re

import pytest

from retailmart.functions import lenient_double, lenient_int, parse_date

WS = " \t\n\r\f\v"
DOUBLE_RULE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPECIALS = {"nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"}
INT_RULE = re.compile(r"([+-]?)([0-9]*)(\.[0-9]*)?")

TEXTS = [
    None, "", " ", "12", " 12 ", "\t3\n", "3.", ".5", "-.5", "+5", "-0", "+.5", "1e2", "1E-3", "1.e5",
    ".e5", "1e", "e1", ".", "+", "-", "1d", "2f", "2.5D", "0x10", "0x1p3", "NaN", "nan", "+nan", "-NaN",
    "Infinity", "-inf", "+Infinity", "INF", "1_000", "١٢", "1,204.50", "$1", "(12.50)", "20%",
    "2147483647", "2147483648", "-2147483648", "-2147483649", "2147483647.9", "3.7", "-3.7", "0.0",
    "00012", "1e400", "-1e400", "4.9e-324", "box", "two", "n/a", "#VALUE!",
]


def expected_double(text):
    if text is None:
        return None
    t = text.strip(WS)
    if DOUBLE_RULE.fullmatch(t):
        return float(t)
    if t.lower() in SPECIALS:
        return float(t.lower().replace("infinity", "inf"))
    return None


def expected_int(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    m = INT_RULE.fullmatch(t)
    v = int((m.group(1) or "") + (m.group(2) or "0"))
    return v if -(2**31) <= v < 2**31 else None


def same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_follow_rule(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
        rows = df.select("t", lenient_double("t").alias("d"), lenient_int("t").alias("i")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for r in rows:
        assert same(r["d"], expected_double(r["t"])), (r["t"], r["d"], expected_double(r["t"]))
        assert same(r["i"], expected_int(r["t"])), (r["t"], r["i"], expected_int(r["t"]))


def test_dates(spark):
    cases = {
        "2014-01-05": "2014-01-05", "2014-1-5": None, "1/5/2014": "2014-01-05", "01/05/2014": "2014-01-05",
        "13/1/2014": None, "2/30/2016": None, "2/29/2016": "2016-02-29", "00/00/0000": None, "": None,
        " 1/5/2014": None, "2014-02-30": None, "1/5/14": None, "1/5/20145": None, "+201-01-05": None,
        "2014-01-05\n": None, "2014-01-05 ": None, "0001-01-05": "0001-01-05",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (str(r["d"]) if r["d"] else None) for r in df.select("t", parse_date("t").alias("d")).collect()}
    assert got == cases


def test_value_edge_cases_through_curation(spark):
    from tests.value_cases import CASES, landed_frame
    from retailmart.operators.cleaning import curate_sales

    out = {r["Row_ID"]: r for r in curate_sales(landed_frame(spark)).collect()}
    for case in CASES:
        row = out.get(case["id"])
        if not case["kept"]:
            assert row is None, case
            continue
        assert row is not None, case
        for col in ("Quantity", "Discount", "Revenue", "Profit_Margin"):
            want = case[col]
            got = row[col]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(got), (case, col, got)
            else:
                assert got == want, (case, col, got)
