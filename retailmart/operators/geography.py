"""One spelling of each place: sales rows conformed to the list of postal areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions import strip_space
from retailmart.operators.cleaning import CURATED_SALES_SQL, sql_strip_space
from retailmart.operators.joins import lookup_join
from retailmart.schema import CURATED_COLUMNS

PLACES = ["City", "State", "Region", "Country"]


def five_digit_code(code: str) -> Column:
    """A postal code without outer white space; ZIP+4 forms are cut to five digits, and lost leading zeros are back."""
    text = strip_space(code)
    return (F.when(text.rlike("^[0-9]{5}-[0-9]{4}$"), F.left(text, F.lit(5)))
            .when(text.rlike("^[0-9]{1,4}$"), F.lpad(text, 5, "0")).otherwise(text))


def folded(value: str) -> Column:
    """A name without outer white space and case."""
    return F.lower(strip_space(value))


def spellings(areas: DataFrame, column: str) -> DataFrame:
    """(_folded, _value): the list's own spelling of each name that has only one there."""
    names = areas.groupBy(folded(column).alias("_folded")).agg(F.min(column).alias("_value"), F.max(column).alias("_other"))
    return names.where("_folded IS NOT NULL AND _value = _other").select("_folded", "_value")


def conform_geography(sales: DataFrame, areas: DataFrame) -> DataFrame:
    """sales with the places of its postal area, and area_known.

    A row whose code is listed takes the area's code, city, state, region and
    country, whatever it held. In other rows each place takes the list's
    spelling of the same name, where case and outer white space are ignored and
    only one spelling exists. No row is added or dropped, no other column
    changes, and conforming the result again changes nothing.
    """
    # Every lookup below has at most one row per area.
    n_areas = areas.count()
    known = areas.groupBy(F.col("postal_code").alias("_code")).agg(F.min(F.struct(*[c.lower() for c in PLACES])).alias("_area"))
    rows = lookup_join(sales.withColumn("_code", five_digit_code("Postal_Code")), known, "_code", dim_rows=n_areas)
    rows = rows.withColumns({"area_known": F.col("_area").isNotNull(), "Postal_Code": F.when(F.col("_area").isNotNull(), F.col("_code"))
                             .otherwise(F.col("Postal_Code"))})
    for place in PLACES:
        unknown = F.when(~F.col("area_known"), folded(place))
        rows = lookup_join(rows.withColumn("_folded", unknown), spellings(areas, place.lower()), "_folded", dim_rows=n_areas)
        rows = rows.withColumn(place, F.coalesce(F.col("_area")[place.lower()], "_value", place)).drop("_folded", "_value")
    return rows.select(*sales.columns, "area_known")


# DuckDB reference SQL over landed_lines and postal_areas.

def sql_conformed(source: str, columns: list[str]) -> str:
    """The rows of `source` with the places of their postal area, and area_known."""
    text = sql_strip_space("Postal_Code")
    code = (f"CASE WHEN regexp_full_match({text}, '[0-9]{{5}}-[0-9]{{4}}') THEN left({text}, 5) "
            f"WHEN regexp_full_match({text}, '[0-9]{{1,4}}') THEN lpad({text}, 5, '0') ELSE {text} END")
    out = {"Postal_Code": "coalesce(a.postal_code, s.Postal_Code)"}
    for place in PLACES:
        one = (f"(SELECT min(p.{place}) FROM postal_areas p WHERE lower({sql_strip_space(f'p.{place}')}) = "
               f"lower({sql_strip_space(f's.{place}')}) HAVING count(DISTINCT p.{place}) = 1)")
        out[place] = f"CASE WHEN a.postal_code IS NOT NULL THEN a.{place} ELSE coalesce({one}, s.{place}) END"
    chosen = ", ".join(f"{out[c]} AS {c}" if c in out else f"s.{c}" for c in columns)
    return (f"SELECT {chosen}, a.postal_code IS NOT NULL AS area_known "
            f"FROM (SELECT *, {code} AS code FROM ({source}) r) s LEFT JOIN postal_areas a ON a.postal_code = s.code")


CONFORM_LINE_GEOGRAPHY_SQL = sql_conformed(CURATED_SALES_SQL, CURATED_COLUMNS)
