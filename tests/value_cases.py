"""Measure texts with the curated values they must give; the other fields are constant."""

NAN = float("nan")

# (id, sales, quantity, discount, profit, kept, Quantity, Discount, Revenue, Profit_Margin)
_TABLE = [
    (1, "10.5", "2", "0.2", "2.1", True, 2, 0.2, 21.0, 20.0),
    (2, "n/a", "2", "0", "1", False, None, None, None, None),
    (3, "10", "box", "0", "1", False, None, None, None, None),
    (4, "10", "2", None, "1", False, None, None, None, None),
    (5, "10", "1e2", "0", "1", False, None, None, None, None),
    (6, "10", "2147483648", "0", "1", False, None, None, None, None),
    (7, "10", "3.7", "0", "1", True, 3, 0.0, 30.0, 10.0),
    (8, "10", ".5", "0", "1", True, 0, 0.0, 0.0, 10.0),
    (9, "10", "1", "1", "1", True, 1, 1.0, 10.0, 10.0),
    (10, "10", "1", "20", "1", True, 1, 0.2, 10.0, 10.0),
    (11, "10", "1", "14.5", "1", True, 1, 0.15, 10.0, 10.0),
    (12, "10", "1", "250", "1", True, 1, 2.5, 10.0, 10.0),
    (13, "10", "1", "-0.1", "1", True, 1, -0.1, 10.0, 10.0),
    (14, "10", "1", "NaN", "1", True, 1, NAN, 10.0, 10.0),
    (15, "0", "1", "0", "1", True, 1, 0.0, 0.0, None),
    (16, "-5", "2", "0", "1", True, 2, 0.0, -10.0, -20.0),
    (17, "1.005", "1", "0", "0", True, 1, 0.0, 1.01, 0.0),
    (18, "10", "1", "0", None, True, 1, 0.0, 10.0, None),
    (19, " 10 ", " 2 ", "20%", "1", False, None, None, None, None),
    (20, "$1,204.50", "1", "0", "1", False, None, None, None, None),
    (21, "10", "-2", "0", "(12.50)", True, -2, 0.0, -20.0, None),
]

CASES = [
    dict(zip(("id", "sales", "quantity", "discount", "profit", "kept", "Quantity", "Discount", "Revenue",
              "Profit_Margin"), row))
    for row in _TABLE
]


def landed_frame(spark):
    from retailmart.schema import LANDED_SCHEMA

    rows = []
    for c in CASES:
        fields = {f: "x" for f in LANDED_SCHEMA.fieldNames()}
        fields.update(row_id=str(c["id"]), order_date="1/5/2016", ship_date="2016-01-07",
                      sales=c["sales"], quantity=c["quantity"], discount=c["discount"], profit=c["profit"],
                      line_no=c["id"], landed_at=None)
        rows.append(tuple(fields[f] for f in LANDED_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, LANDED_SCHEMA)
