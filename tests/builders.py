"""Small landed tables built for tests."""

import datetime

from retailmart.schema import EXPORT_FIELDS, LANDED_SCHEMA

# An invented, sound export line.
LINE = dict(zip(EXPORT_FIELDS, [
    "1", "SO-2015-000000001", "1/5/2015", "1/7/2015", "Ground", "CU-00000001", "Ana Test", "Consumer", "United States",
    "Elmdale", "Ohio", "01210", "East", "OFF-PA-0000001", "Office", "Paper", "Desk Pad", "10.5", "2", "0.2", "3.1"]))


def landed(spark, *lines):
    """landed_lines of (file_name, line_no, day of landing, changed fields)."""
    rows = []
    for name, number, day, changed in lines:
        fields = {**LINE, **changed}
        rows.append((*[fields[c] for c in EXPORT_FIELDS], name, number, datetime.datetime(2015, 1, 1) + datetime.timedelta(days=day)))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def areas(spark, *rows):
    return spark.createDataFrame(list(rows), "postal_code string, city string, state string, region string, country string")
