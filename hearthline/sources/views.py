"""SQL access: the tables with their computed columns, the two report views and the look-up functions.

Text in the views is compared without regard to case and trailing blanks, in joins, filters,
groupings and distinct counts alike. That is a property of the columns (their collation); what they
hold is what is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.derived import DEFAULT_AS_OF, with_age, with_possession_value
from hearthline.plans.reports import (CUSTOMER_SOURCE_SHARE_SQL, REPLACEMENT_COST_PIVOT_SQL,
                                      customer_source_share, replacement_cost_pivot)
from hearthline.sources.tables import MAX_TEXT, MONEY, TABLE_ORDER, TABLES

LOOSE = "UTF8_LCASE_RTRIM"
REPORT_VIEWS = ("view_customer_source", "view_avg_price_by_year_condition")


def compared_loosely(table: DataFrame, columns: list[str]) -> DataFrame:
    """The table with text columns whose values are equal if only case or trailing blanks tell them apart."""
    return table.withColumns({c: F.collate(c, LOOSE) for c in columns})


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame],
                   as_of: dt.datetime | None = DEFAULT_AS_OF) -> list[str]:
    """Register the twelve tables and both report views as temporary views.

    ``customer_info`` gains ``age`` and ``house_info`` gains
    ``internal_possession_value``; both only add columns.  Text is compared
    loosely.  View names resolve case-insensitively, as Spark SQL identifiers
    do.  Returns the names.
    """
    exposed = dict(tables)
    exposed["customer_info"] = with_age(tables["customer_info"], as_of)
    exposed["house_info"] = with_possession_value(tables["house_info"], tables["internal_possession"])
    for name in TABLE_ORDER:
        compared_loosely(exposed[name], TABLES[name].string_columns).createOrReplaceTempView(name)
    customer_source_share(tables["customer_info"], tables["customer_source"]).createOrReplaceTempView(
        "view_customer_source")
    replacement_cost_pivot(tables["house_info"]).createOrReplaceTempView("view_avg_price_by_year_condition")
    return [*TABLE_ORDER, *REPORT_VIEWS]


# The look-up functions of the insurer's database: what SQL users call, and what it returns. Each reads
# one view, so Spark turns a call on a column into a join with that view, grouped by the looked-up key.
LOOKUP_FUNCTIONS = {
    "add_email(customer BIGINT) RETURNS STRING": f"""
        SELECT CASE WHEN count(*) > 1 THEN raise_error('several directory entries for one customer')
                    ELSE coalesce(substring(max(email_address), 1, {MAX_TEXT}), '') END
        FROM email_directory WHERE business_entity_id = customer""",
    "add_age(customer BIGINT) RETURNS INT": "SELECT max(age) FROM customer_info WHERE customer_id = customer",
    f"total_Possession_value(house BIGINT) RETURNS {MONEY.simpleString()}":
        "SELECT coalesce(sum(value), 0) FROM internal_possession WHERE house_id = house",
    "CheckCrime(zip STRING) RETURNS INT": """
        SELECT max(crime_rate) FROM community_environment
        WHERE lower(rtrim(zipcode COLLATE UTF8_BINARY)) = lower(rtrim(zip COLLATE UTF8_BINARY))""",
    "house_claim_check(house BIGINT) RETURNS BIGINT": "SELECT count(claim_id) FROM claim_history WHERE house_id = house",
}


def register_lookup_functions(spark: SparkSession, directory: DataFrame) -> None:
    """Let SQL users of this session call the five look-up functions; call ``register_views`` first.

    ``directory`` (business_entity_id, email_address) becomes the view ``email_directory``.  Unknown and
    null ids give '' for ``add_email``, 0 for ``total_Possession_value`` and ``house_claim_check``, else null.
    """
    directory.createOrReplaceTempView("email_directory")
    for signature, body in LOOKUP_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN ({body})")


POLICY_LOOKUPS = """
SELECT c.case_id, add_email(c.customer_id) AS email_address, add_age(c.customer_id) AS age,
       total_Possession_value(c.house_id) AS possession_value, CheckCrime(a.zipcode) AS crime_rate,
       house_claim_check(c.house_id) AS claim_count
FROM case_portal c LEFT JOIN house_info h ON h.house_id = c.house_id LEFT JOIN address a ON a.address_id = h.address_id
"""

# Expected result of POLICY_LOOKUPS in DuckDB SQL, without the functions.
SQL_LOOKUP_FUNCTIONS_SQL = f"""
SELECT c.case_id, coalesce(substring(d.email_address, 1, {MAX_TEXT}), '') AS email_address,
       CAST(trunc(date_diff('hour', CAST(u.birth_date AS TIMESTAMP), TIMESTAMP '{DEFAULT_AS_OF}') / 8766) AS INTEGER) AS age,
       coalesce(p.total, 0) AS possession_value, e.crime_rate, coalesce(n.claims, 0) AS claim_count
FROM case_portal c
LEFT JOIN email_directory d ON d.business_entity_id = c.customer_id
LEFT JOIN customer_info u ON u.customer_id = c.customer_id
LEFT JOIN (SELECT house_id, sum(value) AS total FROM internal_possession GROUP BY 1) p ON p.house_id = c.house_id
LEFT JOIN house_info h ON h.house_id = c.house_id
LEFT JOIN address a ON a.address_id = h.address_id
LEFT JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))
LEFT JOIN (SELECT house_id, count(*) AS claims FROM claim_history GROUP BY 1) n ON n.house_id = c.house_id
"""


def text_value_counts(spark: SparkSession) -> DataFrame:
    """Filled rows and different values of each stored text column, as SQL users see them through the views."""
    parts = [spark.sql(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count({c}) AS filled_rows, "
                       f"count(DISTINCT {c}) AS distinct_values FROM {name}")
             for name in TABLE_ORDER for c in TABLES[name].string_columns]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


# The three forms of sigma are one letter.
LOOSE_TEXT_VIEWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count({c}) AS filled_rows, "
    f"count(DISTINCT replace(lower(rtrim({c}, ' ')), 'ς', 'σ')) AS distinct_values FROM {name}"
    for name in TABLE_ORDER for c in TABLES[name].string_columns)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows returned by ``SELECT *`` from each registered name, queried through SQL."""
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("row_count", F.col("row_count").cast("long"))


REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in TABLE_ORDER]
    + [f"SELECT 'view_customer_source', count(*) FROM ({CUSTOMER_SOURCE_SHARE_SQL})",
       f"SELECT 'view_avg_price_by_year_condition', count(*) FROM ({REPLACEMENT_COST_PIVOT_SQL})"])
