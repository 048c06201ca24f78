"""What coverages earn, who prefers them and what else their holders might buy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.derived import DEFAULT_AS_OF
from hearthline.functions.text import category
from hearthline.plans.customers import AGE_SQL, segment_values
from hearthline.plans.payments import PAYMENT_COLUMNS, TOTAL
from hearthline.plans.policies import DEFAULT_AS_OF_DATE, in_force

COVERAGE_LOSS_RATIO_SQL = """
WITH pr AS (SELECT * FROM coverage_price WHERE valid_from IS NOT NULL AND yearly_price IS NOT NULL),
h AS (SELECT DISTINCT cc.case_id, cc.coverage_id, p.start_date, p.end_date FROM case_coverage cc
      JOIN case_portal p ON p.case_id = cc.case_id WHERE p.start_date <= p.end_date),
q AS (SELECT h.*, (SELECT arg_max(yearly_price, (valid_from, price_id)) FROM pr
                   WHERE pr.coverage_id = h.coverage_id AND pr.valid_from <= h.start_date) AS price FROM h),
e AS (SELECT coverage_id, y AS year, price, least(end_date, make_date(y, 12, 31)) - greatest(start_date, make_date(y, 1, 1)) + 1 AS days
      FROM (SELECT *, unnest(range(year(start_date), year(end_date) + 1)) AS y FROM q WHERE price IS NOT NULL)),
earned AS (SELECT coverage_id, year, CAST(sum(price * days) AS DOUBLE) / 365 AS premium FROM e GROUP BY 1, 2),
paid AS (SELECT p.coverage_id, year(c.claim_date) AS year, sum(p.amount_paid) AS payout
         FROM (SELECT DISTINCT * FROM payment) p JOIN claim_history c ON c.claim_id = p.claim_id
         WHERE p.coverage_id IS NOT NULL AND p.amount_paid IS NOT NULL AND c.claim_date IS NOT NULL
           AND lower(trim(p.payment_status)) = 'completed' GROUP BY 1, 2)
SELECT coverage_id, CAST(year AS INTEGER) AS year, coalesce(premium, 0) AS earned_premium,
       CAST(coalesce(payout, 0) AS DECIMAL(38,4)) AS payout,
       CASE WHEN premium <> 0 THEN CAST(coalesce(payout, 0) AS DOUBLE) / premium END AS loss_ratio
FROM earned FULL JOIN paid USING (coverage_id, year)
"""

DAYS_PER_YEAR = 365  # a day of cover earns this part of the yearly price, leap years included


def price_periods(prices: DataFrame) -> DataFrame:
    """Price list as periods: coverage_id, yearly_price, valid_from and valid_until (exclusive, null if open).

    Of several prices from the same day, the one with the largest price_id counts.
    """
    daily = (prices.filter(F.col("valid_from").isNotNull() & F.col("yearly_price").isNotNull())
             .groupBy("coverage_id", "valid_from").agg(F.max_by("yearly_price", "price_id").alias("yearly_price")))
    following = Window.partitionBy("coverage_id").orderBy("valid_from")
    return daily.withColumn("valid_until", F.lead("valid_from").over(following))


def coverage_loss_ratio(case_coverage: DataFrame, policies: DataFrame, prices: DataFrame,
                        payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Earned premium against completed payouts per coverage and year.

    A policy keeps the price that was valid on its first day and earns it day
    by day.  Policies with the same coverage and term are counted together
    before they are priced, so that step depends on the calendar, not on the
    number of policies.
    """
    held = (case_coverage.select("case_id", "coverage_id").distinct()
            .join(policies.filter("start_date <= end_date").select("case_id", "start_date", "end_date"), "case_id")
            .groupBy("coverage_id", "start_date", "end_date").agg(F.count(F.lit(1)).alias("_policies")))
    valid = ((F.col("valid_from") <= F.col("start_date"))
             & (F.col("valid_until").isNull() | (F.col("start_date") < F.col("valid_until"))))
    priced = (held.join(price_periods(prices).withColumnRenamed("coverage_id", "_coverage"),
                        (F.col("coverage_id") == F.col("_coverage")) & valid)
              .withColumn("year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))))
    days = F.datediff(F.least("end_date", F.make_date("year", F.lit(12), F.lit(31))),
                      F.greatest("start_date", F.make_date("year", F.lit(1), F.lit(1)))) + 1
    earned = (priced.groupBy("coverage_id", "year")
              .agg((F.sum(F.col("yearly_price") * (F.col("_policies") * days)).cast("double") / DAYS_PER_YEAR)
                   .alias("_earned")))
    paid = (payments.filter((category("payment_status") == "completed") & F.col("amount_paid").isNotNull()
                            & F.col("coverage_id").isNotNull()).select(*PAYMENT_COLUMNS).distinct()
            .join(claims.filter(F.col("claim_date").isNotNull()).select("claim_id", F.year("claim_date").alias("year")),
                  "claim_id")
            .groupBy("coverage_id", "year").agg(F.sum("amount_paid").cast(TOTAL).alias("_payout")))
    return (earned.join(paid, ["coverage_id", "year"], "full")
            .select("coverage_id", "year", F.coalesce("_earned", F.lit(0.0)).alias("earned_premium"),
                    F.coalesce("_payout", F.lit(0)).cast(TOTAL).alias("payout"))
            .withColumn("loss_ratio", F.when(F.col("earned_premium") != 0,
                                             F.col("payout").cast("double") / F.col("earned_premium"))))


def bundles(case_coverage: DataFrame, coverages: DataFrame) -> DataFrame:
    """Each case with the sorted list of its known coverages, as column ``held``."""
    return (case_coverage.join(coverages.select("coverage_id"), "coverage_id", "left_semi")
            .groupBy("case_id").agg(F.array_sort(F.collect_set("coverage_id")).alias("held")))


COVERAGE_OFFERS_SQL = """
WITH p AS (SELECT DISTINCT case_id, coverage_id FROM case_coverage WHERE coverage_id IN (SELECT coverage_id FROM coverage_options)),
n AS (SELECT coverage_id, count(*) AS n FROM p GROUP BY 1),
f AS (SELECT x.coverage_id AS a, y.coverage_id AS b, CAST(count(*) AS DOUBLE) / any_value(n.n) AS affinity
      FROM p x JOIN p y ON y.case_id = x.case_id AND y.coverage_id <> x.coverage_id
      JOIN n ON n.coverage_id = x.coverage_id GROUP BY 1, 2),
o AS (SELECT c.case_id, f.b, f.a, f.affinity,
             row_number() OVER (PARTITION BY c.case_id ORDER BY f.affinity DESC, f.b, f.a) AS r
      FROM case_portal c JOIN p ON p.case_id = c.case_id JOIN f ON f.a = p.coverage_id
      WHERE c.start_date <= DATE '2024-06-30' AND c.end_date >= DATE '2024-06-30'
        AND NOT EXISTS (SELECT 1 FROM p q WHERE q.case_id = c.case_id AND q.coverage_id = f.b))
SELECT case_id, b AS offered_coverage_id, a AS because_of_coverage_id, affinity AS score FROM o WHERE r = 1
"""


def coverage_offers(case_coverage: DataFrame, policies: DataFrame, coverages: DataFrame,
                    as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """For each policy in force, the coverage it lacks that holders of its coverages most often have.

    The score is the share of a held coverage's policies that also hold the
    offered one.  Offers are worked out once per distinct set of coverages,
    then looked up by policy.
    """
    held = bundles(case_coverage, coverages)
    sets = held.groupBy("held").agg(F.count(F.lit(1)).alias("_cases"))
    one = sets.select("held", "_cases", F.explode("held").alias("a"))
    both = one.select("a", "_cases", F.explode("held").alias("b")).groupBy("a", "b").agg(F.sum("_cases").alias("_both"))
    holders = both.filter("a = b").select("a", F.col("_both").alias("_holders"))
    affinity = both.filter("a <> b").join(holders, "a").select("a", "b", (F.col("_both") / F.col("_holders")).alias("score"))
    # Highest score first, then the smaller offered id, then the smaller id behind it.
    best = F.max(F.struct("score", (-F.col("b")).alias("b"), (-F.col("a")).alias("a")))
    offers = (one.join(affinity, "a").filter(~F.array_contains("held", F.col("b")))
              .groupBy("held").agg(best.alias("_best")))
    return (in_force(policies, as_of).select("case_id").join(held, "case_id").join(offers, "held")
            .select("case_id", (-F.col("_best.b")).alias("offered_coverage_id"),
                    (-F.col("_best.a")).alias("because_of_coverage_id"), "_best.score"))


COVERAGE_PREFERENCE_BY_SEGMENT_SQL = f"""
WITH h AS (SELECT DISTINCT cc.case_id, cc.coverage_id, p.customer_id FROM case_coverage cc
           JOIN coverage_options o ON o.coverage_id = cc.coverage_id JOIN case_portal p ON p.case_id = cc.case_id
           JOIN customer_info c ON c.customer_id = p.customer_id),
c AS (SELECT ci.customer_id, lower(trim(a.city)) AS city,
             CAST(CAST(10 * floor({AGE_SQL.replace('birth_date', 'ci.birth_date')} / 10) AS BIGINT) AS VARCHAR) AS age_decade,
             lower(trim(ci.highest_education)) AS education,
             CAST(CAST(50 * floor(ci.credit_score / 50) AS BIGINT) AS VARCHAR) AS credit_band
      FROM customer_info ci LEFT JOIN address a ON a.address_id = ci.address_id),
s AS (SELECT customer_id, 'city' AS dimension, city AS value FROM c
      UNION ALL SELECT customer_id, 'age_decade', age_decade FROM c
      UNION ALL SELECT customer_id, 'education', education FROM c
      UNION ALL SELECT customer_id, 'credit_band', credit_band FROM c),
t AS (SELECT dimension, value, count(DISTINCT case_id) AS n FROM h JOIN s USING (customer_id) GROUP BY 1, 2),
g AS (SELECT dimension, value, coverage_id, count(*) AS k FROM h JOIN s USING (customer_id) GROUP BY 1, 2, 3),
w AS (SELECT coverage_id, CAST(count(*) AS DOUBLE) / (SELECT count(DISTINCT case_id) FROM h) AS share FROM h GROUP BY 1)
SELECT g.dimension, g.value,
       CAST(row_number() OVER (PARTITION BY g.dimension, g.value ORDER BY g.k DESC, g.coverage_id) AS INTEGER) AS rank,
       g.coverage_id, o.coverage_name, g.k AS policies, CAST(g.k AS DOUBLE) / t.n AS share,
       CAST(g.k AS DOUBLE) / t.n / w.share AS preference
FROM g JOIN t ON t.dimension = g.dimension AND t.value IS NOT DISTINCT FROM g.value
JOIN w ON w.coverage_id = g.coverage_id JOIN coverage_options o ON o.coverage_id = g.coverage_id
"""


def coverage_preference_by_segment(customers: DataFrame, addresses: DataFrame, policies: DataFrame,
                                   case_coverage: DataFrame, coverages: DataFrame,
                                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Which coverages each customer segment prefers, compared with all policyholders.

    Segments are those of ``customers.customer_segments``.  A preference above
    1 means that the segment's policies hold the coverage more often than
    policies do overall.
    """
    people = (customers.select("customer_id", "birth_date", "highest_education", "credit_score", "address_id")
              .join(addresses.select("address_id", "city"), "address_id", "left")
              .select("customer_id", segment_values(as_of).alias("_segments")))
    # A null coverage stands for the policy itself and counts the segment's policies.
    members = F.concat(F.array(F.lit(None).cast("long")), F.col("held"))
    counted = (bundles(case_coverage, coverages).join(policies.select("case_id", "customer_id"), "case_id")
               .join(people, "customer_id")
               .groupBy("_segments", "held").agg(F.count(F.lit(1)).alias("_cases"))
               .select(F.explode("_segments").alias("_segment"), "held", "_cases")
               .select("_segment.*", "_cases", F.explode(members).alias("coverage_id"))
               .groupBy("dimension", "value", "coverage_id").agg(F.sum("_cases").alias("policies")))
    # From here on there is one row per segment and coverage.
    segment = Window.partitionBy("dimension", "value")
    shares = (counted.withColumn("_all", F.max(F.when(F.col("coverage_id").isNull(), F.col("policies"))).over(segment))
              .filter(F.col("coverage_id").isNotNull()).withColumn("share", F.col("policies") / F.col("_all")))
    overall = shares.filter("dimension = 'total'").select("coverage_id", F.col("share").alias("_usual"))
    rank = F.row_number().over(segment.orderBy(F.desc("policies"), "coverage_id")).cast("int")
    return (shares.filter("dimension <> 'total'").withColumn("rank", rank)
            .join(overall, "coverage_id").join(coverages.select("coverage_id", "coverage_name"), "coverage_id")
            .select("dimension", "value", "rank", "coverage_id", "coverage_name", "policies", "share",
                    (F.col("share") / F.col("_usual")).alias("preference")))
