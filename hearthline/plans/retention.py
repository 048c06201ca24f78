"""How long customers stay insured."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.ordered import interval_islands
from hearthline.plans.policies import DEFAULT_AS_OF_DATE

CUSTOMER_RETENTION_CURVE_SQL = """
WITH v AS (SELECT customer_id, case_id, start_date, end_date FROM case_portal WHERE customer_id IS NOT NULL
           AND start_date <= end_date AND start_date <= DATE '2024-06-30'),
f AS (SELECT *, max(end_date) OVER (PARTITION BY customer_id ORDER BY start_date, case_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM v),
g AS (SELECT *, sum(CASE WHEN start_date > pm + 30 THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY start_date, case_id ROWS UNBOUNDED PRECEDING) AS breaks FROM f),
s AS (SELECT customer_id, min(start_date) AS b, max(end_date) AS l FROM g WHERE breaks = 0 GROUP BY 1),
d AS (SELECT c.customer_source_id, CAST(least(s.l, DATE '2024-06-30') - s.b + 1 AS INTEGER) AS days, s.l < DATE '2024-05-31' AS gone
      FROM s LEFT JOIN customer_info c USING (customer_id)),
k AS (SELECT x.customer_source_id, x.days, (SELECT count(*) FROM d WHERE d.customer_source_id IS NOT DISTINCT FROM x.customer_source_id AND d.days >= x.days) AS at_risk,
             count(*) AS left_customers FROM d x WHERE x.gone GROUP BY 1, 2)
SELECT *, product(1 - left_customers / at_risk) OVER (PARTITION BY customer_source_id ORDER BY days) AS staying FROM k
"""


def customer_retention_curve(policies: DataFrame, customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE,
                             grace_days: int = 30) -> DataFrame:
    """Per acquisition channel, the share of customers still insured after so many days.

    A stay runs from a customer's first policy until none follows within ``grace_days``.  Customers who
    were insured at ``as_of``, or might still renew, have not left: they count among those at risk for as
    long as they are known to have stayed (a Kaplan-Meier curve).  Stays are first counted per channel and
    day, so the curve is worked out on the calendar, not on customers.
    """
    terms = policies.where(F.col("customer_id").isNotNull() & (F.col("start_date") <= F.col("end_date"))
                           & (F.col("start_date") <= F.lit(as_of))).select("customer_id", "case_id", "start_date", "end_date")
    stays = interval_islands(terms, ["customer_id"], "start_date", "end_date", "case_id", grace_days).where("island = 1").groupBy(
        "customer_id").agg(F.min("start_date").alias("_begin"), F.max("end_date").alias("_last"))
    days = F.datediff(F.least("_last", F.lit(as_of)), "_begin") + 1
    left = F.datediff(F.lit(as_of), "_last") > grace_days
    per_day = stays.join(customers.select("customer_id", "customer_source_id"), "customer_id", "left").groupBy(
        "customer_source_id", days.alias("days")).agg(F.count("*").alias("_stays"), F.count_if(left).alias("left_customers"))
    channel = Window.partitionBy("customer_source_id")
    at_risk = F.sum("_stays").over(channel.orderBy(F.desc("days")))
    leaving = per_day.withColumn("at_risk", at_risk).where("left_customers > 0")
    staying = F.product(1 - F.col("left_customers") / F.col("at_risk")).over(channel.orderBy("days"))
    return leaving.select("customer_source_id", "days", "at_risk", "left_customers", staying.alias("staying"))
