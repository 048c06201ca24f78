"""Claims and payments over time, dated by the insurer's journal.

The journal holds an entry for each claim reported and each payment booked.
An item may be entered again later; its earliest dated entry counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import category
from hearthline.operators.ordered import totals_before
from hearthline.operators.skew import with_totals
from hearthline.plans.payments import PAYMENT_COLUMNS, TOTAL
from hearthline.plans.policies import claims_in_term


def first_entries(journal: DataFrame, item: str, name: str) -> DataFrame:
    """The earliest entry date of each ``item`` (claim_id or payment_id), as column ``name``."""
    return (journal.filter(F.col(item).isNotNull() & F.col("entry_date").isNotNull())
            .groupBy(item).agg(F.min("entry_date").alias(name)))


def booked_payouts(payments: DataFrame, journal: DataFrame) -> DataFrame:
    """Distinct completed payments with an amount and a booking date: claim_id, amount_paid, booked_date."""
    paid = (payments.filter((category("payment_status") == "completed") & F.col("amount_paid").isNotNull()
                            & F.col("claim_id").isNotNull()).select(*PAYMENT_COLUMNS).distinct())
    return (paid.join(first_entries(journal, "payment_id", "booked_date"), "payment_id")
            .select("claim_id", "amount_paid", "booked_date"))


PAYOUT_DELAY_SQL = """
WITH r AS (SELECT claim_id, min(entry_date) AS reported FROM journal WHERE claim_id IS NOT NULL GROUP BY 1),
b AS (SELECT payment_id, min(entry_date) AS booked FROM journal WHERE payment_id IS NOT NULL GROUP BY 1),
p AS (SELECT claim_id, min(booked) AS paid FROM payment JOIN b USING (payment_id)
      WHERE lower(trim(payment_status)) = 'completed' AND amount_paid > 0 GROUP BY 1),
d AS (SELECT year(c.claim_date) AS claim_year, r.reported - c.claim_date AS rd, p.paid - c.claim_date AS pd
      FROM claim_history c LEFT JOIN r ON r.claim_id = c.claim_id LEFT JOIN p ON p.claim_id = c.claim_id
      WHERE c.claim_date IS NOT NULL)
SELECT claim_year, count(*) AS claims, count(rd) AS reported, count(pd) AS paid,
       quantile_disc(rd, 0.5) AS median_report_days, quantile_disc(pd, 0.5) AS median_payout_days,
       quantile_disc(pd, 0.9) AS p90_payout_days
FROM d GROUP BY claim_year
"""


def payout_delay(claims: DataFrame, journal: DataFrame, payments: DataFrame) -> DataFrame:
    """Days from a claim to its report and to its first payout, per claim year.

    The percentiles are exact: the smallest number of days that the given
    share of claims does not exceed.  Spark counts equal values, so a year
    takes no more memory than it has different delays.
    """
    payouts = booked_payouts(payments, journal).filter(F.col("amount_paid") > 0)
    first_payout = payouts.groupBy("claim_id").agg(F.min("booked_date").alias("_paid"))
    days = (claims.filter(F.col("claim_date").isNotNull()).select("claim_id", "claim_date")
            .join(first_entries(journal, "claim_id", "_reported"), "claim_id", "left")
            .join(first_payout, "claim_id", "left")
            .select(F.year("claim_date").alias("claim_year"),
                    F.datediff("_reported", "claim_date").alias("report_days"),
                    F.datediff("_paid", "claim_date").alias("payout_days")))

    def percentile(share: float, column: str):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})").cast("int")

    return days.groupBy("claim_year").agg(
        F.count(F.lit(1)).alias("claims"), F.count("report_days").alias("reported"),
        F.count("payout_days").alias("paid"),
        percentile(0.5, "report_days").alias("median_report_days"),
        percentile(0.5, "payout_days").alias("median_payout_days"),
        percentile(0.9, "payout_days").alias("p90_payout_days"))


def payout_triangle(claims: DataFrame, payments: DataFrame, journal: DataFrame) -> DataFrame:
    """Cumulative completed payouts per claim year and age: claim_year, age, paid.

    Age is the number of calendar years from the claim to the booking.  Each
    claim year has a row for every age up to the latest booked year.  Payments
    booked in a year before their claim's are left out.
    """
    dated = claims.filter(F.col("claim_date").isNotNull()).select("claim_id", F.year("claim_date").alias("claim_year"))
    steps = (booked_payouts(payments, journal).join(dated, "claim_id")
             .withColumn("age", F.year("booked_date") - F.col("claim_year")).filter("age >= 0")
             .groupBy("claim_year", "age").agg(F.sum("amount_paid").alias("_step")))
    latest = steps.agg(F.max(F.col("claim_year") + F.col("age")).alias("_latest"))
    cells = (with_totals(steps.select("claim_year").distinct(), latest)
             .select("claim_year", F.explode(F.sequence(F.lit(0), F.col("_latest") - F.col("claim_year"))).alias("age")))
    up_to = Window.partitionBy("claim_year").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return (cells.join(steps, ["claim_year", "age"], "left")
            .select("claim_year", "age", F.coalesce(F.sum("_step").over(up_to), F.lit(0)).cast(TOTAL).alias("paid")))


CLAIMS_RESERVE_SQL = """
WITH b AS (SELECT payment_id, min(entry_date) AS booked FROM journal WHERE payment_id IS NOT NULL GROUP BY 1),
s AS (SELECT year(c.claim_date) AS i, year(b.booked) - year(c.claim_date) AS j, p.amount_paid AS a
      FROM (SELECT DISTINCT * FROM payment) p JOIN b ON b.payment_id = p.payment_id
      JOIN claim_history c ON c.claim_id = p.claim_id
      WHERE lower(trim(p.payment_status)) = 'completed' AND p.amount_paid IS NOT NULL AND c.claim_date IS NOT NULL
        AND year(b.booked) >= year(c.claim_date)),
k AS (SELECT max(i + j) AS l, min(i) AS f FROM s),
y AS (SELECT DISTINCT i FROM s),
ages AS (SELECT CAST(unnest(range(0, (SELECT l - f + 1 FROM k))) AS BIGINT) AS j),
c AS (SELECT y.i, ages.j, (SELECT coalesce(sum(a), 0) FROM s WHERE s.i = y.i AND s.j <= ages.j) AS paid
      FROM y, ages, k WHERE ages.j <= k.l - y.i),
f AS (SELECT x.j, CASE WHEN sum(x.paid) = 0 THEN 1 ELSE CAST(sum(n.paid) AS DOUBLE) / CAST(sum(x.paid) AS DOUBLE) END AS f
      FROM c x JOIN c n ON n.i = x.i AND n.j = x.j + 1 GROUP BY x.j),
u AS (SELECT c.i, c.paid, CAST(c.paid AS DOUBLE) * coalesce((SELECT product(f.f) FROM f WHERE f.j >= c.j), 1) AS ultimate
      FROM c, k WHERE c.j = k.l - c.i)
SELECT CAST(i AS INTEGER) AS claim_year, CAST(paid AS DECIMAL(38,4)) AS paid, ultimate,
       round(ultimate - CAST(paid AS DOUBLE), 2) AS reserve FROM u
"""


def claims_reserve(triangle: DataFrame) -> DataFrame:
    """Money still to be set aside per claim year, by chain ladder over ``payout_triangle``.

    Payouts of all claim years that reached the next age, divided by the same
    years' payouts one age earlier, say how payouts grow at that age.  A
    claim year's payouts so far are multiplied by the growth at every age
    still ahead.
    """
    next_age = triangle.select("claim_year", (F.col("age") - 1).alias("age"), F.col("paid").alias("_next"))
    growth = (triangle.join(next_age, ["claim_year", "age"]).groupBy("age")
              .agg(F.sum("paid").cast("double").alias("_paid"), F.sum("_next").cast("double").alias("_later"))
              .select("age", F.when(F.col("_paid") == 0, 1.0).otherwise(F.col("_later") / F.col("_paid")).alias("_growth")))
    # One row per year of age, so a single window over all of them stays tiny.
    ahead = growth.select("age", F.product("_growth").over(
        Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)).alias("_ahead"))
    now = triangle.groupBy("claim_year").agg(F.max("age").alias("age"), F.max_by("paid", "age").alias("paid"))
    ultimate = F.col("paid").cast("double") * F.coalesce("_ahead", F.lit(1.0))
    return (now.join(ahead, "age", "left").select("claim_year", "paid", ultimate.alias("ultimate"))
            .withColumn("reserve", F.round(F.col("ultimate") - F.col("paid").cast("double"), 2)))


POLICY_PRIOR_LOSSES_SQL = """
WITH r AS (SELECT claim_id, min(entry_date) AS reported FROM journal WHERE claim_id IS NOT NULL GROUP BY 1),
b AS (SELECT payment_id, min(entry_date) AS booked FROM journal WHERE payment_id IS NOT NULL GROUP BY 1),
k AS (SELECT c.*, r.reported FROM claim_history c JOIN r ON r.claim_id = c.claim_id),
m AS (SELECT c.house_id, b.booked, p.amount_paid FROM (SELECT DISTINCT * FROM payment) p
      JOIN b ON b.payment_id = p.payment_id JOIN claim_history c ON c.claim_id = p.claim_id
      WHERE lower(trim(p.payment_status)) = 'completed')
SELECT p.case_id,
  (SELECT count(*) FROM k WHERE k.house_id = p.house_id AND k.reported < p.start_date) AS prior_house_claims,
  (SELECT count(*) FROM k WHERE k.customer_id = p.customer_id AND k.reported < p.start_date) AS prior_customer_claims,
  CAST(coalesce((SELECT sum(amount_paid) FROM m WHERE m.house_id = p.house_id AND m.booked < p.start_date), 0)
       AS DECIMAL(38,4)) AS prior_payout,
  (SELECT count(*) FROM claim_history c WHERE c.house_id = p.house_id
     AND c.claim_date BETWEEN p.start_date AND p.end_date) AS claims_in_term
FROM case_portal p
"""


def policy_prior_losses(policies: DataFrame, claims: DataFrame, journal: DataFrame, payments: DataFrame) -> DataFrame:
    """Losses known when each policy began, and the claims that followed within its term.

    A claim is known from the day it is reported and a payout from the day it
    is booked; nothing entered on or after the policy's start counts as prior.
    Counts are differences of running totals per house and customer, so no
    policy is ever paired with claims.
    """
    known = claims.join(first_entries(journal, "claim_id", "day"), "claim_id")
    payouts = (booked_payouts(payments, journal).join(claims.select("claim_id", "house_id"), "claim_id")
               .select("house_id", F.col("booked_date").alias("day"), F.col("amount_paid").alias("paid")))
    house_events = known.select("house_id", "day", F.lit(1).alias("known")).unionByName(payouts, allowMissingColumns=True)
    starts = policies.select("case_id", "customer_id", "house_id", F.col("start_date").alias("day"))
    by_house = totals_before(house_events, starts, ["house_id"], "day", ["known", "paid"])
    by_customer = totals_before(known.select("customer_id", "day", F.lit(1).alias("_customer_known")), starts,
                                ["customer_id"], "day", ["_customer_known"])
    return (starts.join(by_house, ["house_id", "day"], "left").join(by_customer, ["customer_id", "day"], "left")
            .join(claims_in_term(policies, claims), "case_id", "left")
            .select("case_id", F.coalesce("known", F.lit(0)).cast("long").alias("prior_house_claims"),
                    F.coalesce("_customer_known", F.lit(0)).cast("long").alias("prior_customer_claims"),
                    F.coalesce("paid", F.lit(0)).cast(TOTAL).alias("prior_payout"),
                    F.coalesce("_claims", F.lit(0)).cast("long").alias("claims_in_term")))
