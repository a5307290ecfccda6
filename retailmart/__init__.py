"""retailmart: retail sales curation and analytics on Apache Spark.

Landed point-of-sale export lines are cast, cleaned, validated and written as
curated Parquet; a star schema is published over them; revenue, regional and
product KPIs, customer analytics, sketches and streaming jobs run on top.
Every operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
