"""Column names and schemas of the landed, curated and star tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 export fields of a landed line, in export order, under their landed names.
EXPORT_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city",
    "state", "postal_code", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
]

# Landing metadata that follows the export fields in the landed table.
LANDING_FIELDS = ["file_name", "line_no", "landed_at"]

# The export file header, in the same order as EXPORT_FIELDS.
EXPORT_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode",
    "Customer ID", "Customer Name", "Segment", "Country", "City",
    "State", "Postal Code", "Region", "Product ID", "Category",
    "Sub-Category", "Product Name", "Sales", "Quantity", "Discount", "Profit",
]

# Curated column names, in curated order; the first 21 map one to one onto EXPORT_FIELDS.
CURATED_COLUMNS = [
    "Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode",
    "Customer_ID", "Customer_Name", "Segment", "Country", "City",
    "State", "Postal_Code", "Region", "Product_ID", "Category",
    "Sub_Category", "Product_Name", "Sales", "Quantity", "Discount",
    "Profit", "Revenue", "Profit_Margin",
]

CURATED_NAME = dict(zip(EXPORT_FIELDS, CURATED_COLUMNS[:21]))

# The three measures whose cast decides whether a line is kept.
MEASURES = ["Sales", "Quantity", "Discount"]

# Text fields copied unchanged from landed to curated (curated names).
TEXT_COLUMNS = [
    "Order_ID", "Ship_Mode", "Customer_ID", "Customer_Name", "Segment",
    "Country", "City", "State", "Postal_Code", "Region", "Product_ID",
    "Category", "Sub_Category", "Product_Name",
]

CURATED_SCHEMA = T.StructType(
    [T.StructField("Row_ID", T.IntegerType())]
    + [T.StructField("Order_ID", T.StringType())]
    + [T.StructField(c, T.DateType()) for c in ("Order_Date", "Ship_Date")]
    + [T.StructField(c, T.StringType()) for c in CURATED_COLUMNS[4:17]]
    + [T.StructField("Sales", T.DoubleType()), T.StructField("Quantity", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in ("Discount", "Profit", "Revenue", "Profit_Margin")]
)

EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_FIELDS])

LANDED_SCHEMA = T.StructType(
    EXPORT_TEXT_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Star tables as the warehouse model declares them: (column, declared SQL type).
DECLARED_STAR_TABLES = {
    "fact_sales": [
        ("Row_ID", "INT"), ("Order_ID", "VARCHAR(20)"), ("Order_Date", "DATE"),
        ("Ship_Date", "DATE"), ("Customer_ID", "VARCHAR(20)"), ("Product_ID", "VARCHAR(20)"),
        ("Region", "VARCHAR(20)"), ("Sales", "FLOAT"), ("Quantity", "INT"),
        ("Discount", "FLOAT"), ("Profit", "FLOAT"), ("Revenue", "FLOAT"),
        ("Profit_Margin", "FLOAT"),
    ],
    "dim_customer": [
        ("Customer_ID", "VARCHAR(20)"), ("Customer_Name", "VARCHAR(100)"), ("Segment", "VARCHAR(50)"),
    ],
    "dim_product": [
        ("Product_ID", "VARCHAR(50)"), ("Product_Name", "VARCHAR(200)"),
        ("Category", "VARCHAR(50)"), ("Sub_Category", "VARCHAR(50)"),
    ],
    "dim_region": [
        ("Region", "VARCHAR(20)"), ("State", "VARCHAR(50)"), ("City", "VARCHAR(50)"),
        ("Country", "VARCHAR(50)"),
    ],
}


def declared_spark_type(sql_type: str) -> str:
    """Spark type name a declared warehouse type is read as.

    FLOAT is stored as 64-bit double by the curation job and VARCHAR lengths are
    not enforced by Parquet, so they map to double and string.
    """
    base = sql_type.split("(")[0].upper()
    return {"INT": "int", "VARCHAR": "string", "DATE": "date", "FLOAT": "double"}[base]


def star_columns(table: str) -> list[str]:
    return [c for c, _ in DECLARED_STAR_TABLES[table]]
