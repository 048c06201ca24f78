"""The two standing reports: acquisition-channel share and the replacement-cost grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.money import cents_text, mean_cents
from hearthline.functions.text import key_form
from hearthline.operators.skew import with_totals

# Expected result of customer_source_share in DuckDB SQL over the raw tables.
CUSTOMER_SOURCE_SHARE_SQL = """
SELECT min(s.source_name) AS source_name,
       count(DISTINCT c.customer_id) AS customer_count,
       CAST(100.0 * count(DISTINCT c.customer_id) AS DOUBLE)
         / (SELECT count(*) FROM customer_info) AS "Percentage"
FROM customer_info c
JOIN customer_source s ON c.customer_source_id = s.customer_source_id
GROUP BY lower(rtrim(s.source_name))
ORDER BY customer_count DESC, source_name NULLS FIRST
LIMIT 1000
"""


def customer_source_share(customers: DataFrame, sources: DataFrame, top: int = 1000) -> DataFrame:
    """Customers per acquisition channel and their share of all customers.

    Channels are grouped by name compared on lower case without trailing
    blanks and shown by the smallest stored spelling.  The denominator is every
    customer, including those without a known channel, so shares can sum to
    less than 100.  Largest channels first, ties by name, at most ``top`` rows.
    """
    src = sources.select("customer_source_id", "source_name")
    per_channel = (customers.select("customer_id", "customer_source_id")
                   .join(src, "customer_source_id")
                   .groupBy(key_form("source_name").alias("_name_key"))
                   .agg(F.min("source_name").alias("source_name"),
                        F.count("customer_id").alias("customer_count")))  # customer_id is the key
    total = customers.agg(F.count(F.lit(1)).alias("_all_customers"))
    share = (with_totals(per_channel, total)
             .select("source_name", "customer_count",
                     (F.lit(100.0) * F.col("customer_count") / F.col("_all_customers"))
                     .alias("Percentage")))
    return share.orderBy(F.desc("customer_count"), F.asc_nulls_first("source_name")).limit(top)


CONDITION_LEVELS = (1, 2, 3, 4, 5)

# Expected result of replacement_cost_pivot in DuckDB SQL over the raw tables.
REPLACEMENT_COST_PIVOT_SQL = """
WITH g AS (
  SELECT build_year,
  """ + ",\n  ".join(
    f"CAST(sum(CASE WHEN condition_level = {lv} THEN replacement_cost END) * 10000 AS HUGEINT) AS s{lv}, "
    f"count(CASE WHEN condition_level = {lv} THEN replacement_cost END) AS n{lv}"
    for lv in CONDITION_LEVELS) + """
  FROM house_info GROUP BY build_year
), c AS (
  SELECT build_year, """ + ", ".join(
    f"CASE WHEN n{lv} > 0 THEN sign(s{lv}) * ((2 * abs(s{lv}) + 100 * n{lv}) // (200 * n{lv})) END AS c{lv}"
    for lv in CONDITION_LEVELS) + """
  FROM g
)
SELECT build_year, """ + ", ".join(
    f"CASE WHEN c{lv} IS NULL THEN '' ELSE (CASE WHEN c{lv} < 0 THEN '-' ELSE '' END) "
    f"|| CAST(abs(c{lv}) // 100 AS VARCHAR) || '.' || lpad(CAST(abs(c{lv}) % 100 AS VARCHAR), 2, '0') END AS \"{lv}\""
    for lv in CONDITION_LEVELS) + """
FROM c
"""


def replacement_cost_pivot(houses: DataFrame, levels: Sequence[int] = CONDITION_LEVELS) -> DataFrame:
    """Mean replacement cost by build year (rows) and condition level (columns), as text.

    A cell is the mean of the non-null costs rounded once, half away from zero,
    to cents and written with two decimals; '' when there is none.  Every build
    year, null included, gets a row even when none of its houses has a listed
    level.  One aggregate with a conditional sum and count per level: no pivot
    value discovery and no second pass.
    """
    aggs = []
    for lv in levels:
        in_level = F.col("condition_level") == F.lit(lv)
        aggs += [F.sum(F.when(in_level, F.col("replacement_cost"))).alias(f"_s{lv}"),
                 F.count(F.when(in_level, F.col("replacement_cost"))).alias(f"_n{lv}")]
    grouped = houses.groupBy("build_year").agg(*aggs)
    cells = []
    for lv in levels:
        cents = mean_cents(F.col(f"_s{lv}"), F.col(f"_n{lv}"))
        cells.append(F.coalesce(cents_text(cents), F.lit("")).alias(str(lv)))
    return grouped.select(F.col("build_year").cast("int"), *cells)
