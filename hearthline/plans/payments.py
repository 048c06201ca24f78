"""Payout analyses.

Payments may be redelivered: the same row arriving more than once.  Each
analysis states whether it counts stored rows or distinct rows; distinct rows
are found with one aggregate over all five columns (null equals null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import category

PAYMENT_COLUMNS = ["payment_id", "claim_id", "coverage_id", "amount_paid", "payment_status"]
TOTAL = "decimal(38,4)"


def _sum_where(cond, value: str = "amount_paid"):
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast(TOTAL)


DEDUPE_PAYMENTS_SQL = """
SELECT payment_id, claim_id, coverage_id, amount_paid, payment_status, count(*) AS copies
FROM payment GROUP BY ALL
"""


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One row per distinct payment row with the number of stored copies."""
    return payments.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


PAYMENT_STATUS_SUMMARY_SQL = """
WITH d AS (SELECT payment_id, claim_id, coverage_id, amount_paid, payment_status, count(*) AS copies
           FROM payment GROUP BY ALL)
SELECT lower(trim(payment_status)) AS status, sum(copies) AS payment_rows,
       count(DISTINCT payment_id) AS payments,
       CAST(coalesce(sum(amount_paid), 0) AS DECIMAL(38,4)) AS total_amount,
       count(*) FILTER (WHERE amount_paid = 0) AS zero_amounts,
       count(*) FILTER (WHERE amount_paid < 0) AS negative_amounts
FROM d GROUP BY 1
"""


def payment_status_summary(payments: DataFrame) -> DataFrame:
    """Per normalized status: stored rows, distinct payment ids, total, zero and negative amounts.

    Stored rows are counted before redeliveries are collapsed; amounts and the
    zero/negative counts use distinct rows.  Both come from one pass: rows are
    first collapsed with their copy count, then grouped by status.
    """
    distinct_rows = dedupe_payments(payments)
    return (distinct_rows.groupBy(category("payment_status").alias("status"))
            .agg(F.sum("copies").cast("long").alias("payment_rows"),
                 F.countDistinct("payment_id").alias("payments"),
                 F.coalesce(F.sum("amount_paid"), F.lit(0)).cast(TOTAL).alias("total_amount"),
                 F.count(F.when(F.col("amount_paid") == 0, 1)).alias("zero_amounts"),
                 F.count(F.when(F.col("amount_paid") < 0, 1)).alias("negative_amounts")))


PAYOUT_BY_COVERAGE_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM payment),
y AS (SELECT d.*, CAST(year(c.claim_date) AS INTEGER) AS claim_year
      FROM d LEFT JOIN claim_history c ON c.claim_id = d.claim_id)
SELECT coverage_id, claim_year, count(*) AS payments,
  CAST(coalesce(sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) = 'completed'), 0) AS DECIMAL(38,4)) AS completed_amount,
  CAST(coalesce(sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) = 'pending'), 0) AS DECIMAL(38,4)) AS pending_amount,
  CAST(coalesce(sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) IS NULL
       OR lower(trim(payment_status)) NOT IN ('completed', 'pending')), 0) AS DECIMAL(38,4)) AS other_amount
FROM y GROUP BY 1, 2
"""


def payout_by_coverage_year(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct payment rows per coverage and claim year, with amounts split by status."""
    years = claims.select("claim_id", F.year("claim_date").cast("int").alias("claim_year"))
    status = category("payment_status")
    rows = payments.distinct().join(years, "claim_id", "left")
    return (rows.groupBy("coverage_id", "claim_year")
            .agg(F.count(F.lit(1)).alias("payments"),
                 _sum_where(status == "completed").alias("completed_amount"),
                 _sum_where(status == "pending").alias("pending_amount"),
                 _sum_where(status.isNull() | ~status.isin("completed", "pending"))
                 .alias("other_amount")))


def payout_quantiles_by_coverage(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct payment amounts per coverage.

    ``percentile_approx`` keeps a mergeable sketch per coverage, so a large
    coverage is summarised map-side without gathering its rows; with the
    default accuracy the returned rank is within n/10,000 of the exact one,
    and every returned value is an amount from the group.
    """
    rows = payments.distinct().filter(F.col("amount_paid").isNotNull())
    q = F.percentile_approx("amount_paid", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("coverage_id")
            .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
            .select("coverage_id", "payments",
                    *[F.col("_q")[i].cast("decimal(19,4)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def claim_severity_by_coverage_year(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Completed payout per claim by coverage and claim year, with its mean and percentiles.

    Payouts are summed per claim and coverage over distinct payment rows.
    Claims that are unknown or undated have a null year.  The percentiles are
    payouts of the group, within one ten-thousandth of their rank.
    """
    paid = (payments.filter(F.col("claim_id").isNotNull() & F.col("amount_paid").isNotNull()
                            & (category("payment_status") == "completed")).select(*PAYMENT_COLUMNS).distinct()
            .groupBy("claim_id", "coverage_id").agg(F.sum("amount_paid").cast(TOTAL).alias("payout")))
    years = claims.select("claim_id", F.year("claim_date").alias("claim_year"))
    return (paid.join(years, "claim_id", "left").groupBy("coverage_id", "claim_year")
            .agg(F.count("payout").alias("claims"), F.sum("payout").cast(TOTAL).alias("total_payout"),
                 F.percentile_approx("payout", [0.5, 0.9, 0.99], 10_000).alias("_p"))
            .select("coverage_id", "claim_year", "claims", "total_payout",
                    (F.col("total_payout").cast("double") / F.col("claims")).alias("mean_payout"),
                    *[F.col("_p")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]))
