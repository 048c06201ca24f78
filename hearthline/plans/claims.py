"""Claim history analyses: series, gaps, policy matching, duplicates, zips.

Claims point to a house, not to a policy, and one house may hold a large share
of all claims.  Claims are therefore aggregated to the house (or house and
month) before they meet houses and addresses, policy matching goes through
``date_in_range_join`` (house and claim year as join key, hot keys salted), and
ordered scans go through ``operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.derived import claim_counts, house_zip, zip_hazards
from hearthline.functions.text import category, key_form
from hearthline.operators.ordered import previous_row
from hearthline.operators.skew import DEFAULT_HOT_ROWS, date_in_range_join

def _dated():
    return F.col("claim_date").isNotNull()


def _housed():
    return F.col("house_id").isNotNull()


def _valid_terms(policies: DataFrame, *extra: str) -> DataFrame:
    cols = ["case_id", "house_id", "start_date", "end_date", *extra]
    return (policies.filter(_housed() & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
            .select(*cols))


CLAIMS_MONTHLY_SERIES_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, house_id
           FROM claim_history WHERE claim_date IS NOT NULL),
m AS (SELECT month, count(*) AS claims, count(DISTINCT house_id) AS houses FROM d GROUP BY month),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM d HAVING count(*) > 0)
SELECT s.month, coalesce(m.claims, 0) AS claims, coalesce(m.houses, 0) AS houses
FROM s LEFT JOIN m USING (month)
"""


def claims_monthly_series(claims: DataFrame) -> DataFrame:
    """Claims and distinct houses per calendar month, with empty months filled with 0."""
    dated = claims.filter(_dated()).select(F.trunc("claim_date", "month").alias("month"), "house_id")
    monthly = dated.groupBy("month").agg(F.count(F.lit(1)).alias("claims"),
                                         F.countDistinct("house_id").alias("houses"))
    months = (dated.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
              .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return (months.join(monthly, "month", "left")
            .select("month", F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
                    F.coalesce("houses", F.lit(0)).cast("long").alias("houses")))


CLAIM_GAP_DAYS_SQL = """
SELECT claim_id, house_id, claim_date,
       lag(claim_id) OVER w AS previous_claim_id,
       lag(claim_date) OVER w AS previous_claim_date,
       CAST(datediff('day', lag(claim_date) OVER w, claim_date) AS INTEGER) AS gap_days
FROM claim_history
WHERE house_id IS NOT NULL AND claim_date IS NOT NULL
WINDOW w AS (PARTITION BY house_id ORDER BY claim_date, claim_id)
"""


def claim_gap_days(claims: DataFrame) -> DataFrame:
    """Each dated claim with the previous claim on its house and the days between them.

    Claims are ordered per house by date, then id.  The scan is split by claim
    day, so a house with a huge claim count is still spread over many tasks.
    """
    base = claims.filter(_housed() & _dated()).select("claim_id", "house_id", "claim_date")
    scanned = previous_row(base, ["house_id"], ["claim_date", "claim_id"], "claim_date", "_prev")
    return scanned.select(
        "claim_id", "house_id", "claim_date",
        F.col("_prev.claim_id").alias("previous_claim_id"),
        F.col("_prev.claim_date").alias("previous_claim_date"),
        F.datediff("claim_date", F.col("_prev.claim_date")).cast("int").alias("gap_days"))


CLAIMS_WITHIN_POLICY_TERM_SQL = """
SELECT c.claim_id, p.case_id, c.house_id, c.claim_date, c.customer_id
FROM claim_history c
JOIN case_portal p ON p.house_id = c.house_id
 AND p.start_date <= c.claim_date AND c.claim_date <= p.end_date
"""


def claims_within_policy_term(claims: DataFrame, policies: DataFrame,
                              hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every (claim, policy) pair on the same house whose term contains the claim date."""
    cl = claims.filter(_housed() & _dated()).select("claim_id", "house_id", "claim_date", "customer_id")
    matched = date_in_range_join(cl, _valid_terms(policies), ["house_id"], "claim_date", "start_date",
                                 "end_date", spread_by=["claim_id"], hot_rows=hot_rows)
    return matched.select("claim_id", "case_id", "house_id", "claim_date", "customer_id")


UNCOVERED_CLAIMS_SQL = """
SELECT c.claim_id, c.house_id, c.claim_date,
       CASE WHEN c.house_id IS NULL THEN 'no_house'
            WHEN c.claim_date IS NULL THEN 'no_date'
            WHEN NOT EXISTS (SELECT 1 FROM case_portal p WHERE p.house_id = c.house_id)
              THEN 'no_policy_on_house'
            ELSE 'outside_term' END AS reason
FROM claim_history c
WHERE NOT EXISTS (SELECT 1 FROM case_portal p WHERE p.house_id = c.house_id
                  AND p.start_date <= c.claim_date AND c.claim_date <= p.end_date)
"""


def uncovered_claims(claims: DataFrame, policies: DataFrame,
                     hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Claims that no policy in force on the claim date covers, with the reason."""
    cl = claims.select("claim_id", "house_id", "claim_date")
    matchable = cl.filter(_housed() & _dated())
    unmatched = date_in_range_join(matchable, _valid_terms(policies), ["house_id"], "claim_date",
                                   "start_date", "end_date", how="left_anti", spread_by=["claim_id"],
                                   hot_rows=hot_rows)
    unmatched = unmatched.unionByName(cl.filter(~(_housed() & _dated())))
    policy_houses = (policies.filter(_housed()).select("house_id").distinct()
                     .withColumn("_has_policy", F.lit(True)))
    reason = (F.when(F.col("house_id").isNull(), "no_house")
              .when(F.col("claim_date").isNull(), "no_date")
              .when(F.col("_has_policy").isNull(), "no_policy_on_house")
              .otherwise("outside_term"))
    return (unmatched.join(policy_houses, "house_id", "left")
            .select("claim_id", "house_id", "claim_date", reason.alias("reason")))


DUPLICATE_CLAIMS_SQL = """
SELECT house_id, customer_id, claim_date,
       list_sort(list(DISTINCT claim_id)) AS claim_ids,
       count(DISTINCT claim_id) AS claims, min(claim_id) AS keep_id
FROM claim_history
WHERE house_id IS NOT NULL AND customer_id IS NOT NULL AND claim_date IS NOT NULL
GROUP BY house_id, customer_id, claim_date
HAVING count(DISTINCT claim_id) >= 2
"""


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Groups of claims with the same house, customer and date under different ids."""
    keys = ["house_id", "customer_id", "claim_date"]
    complete = claims.filter(_housed() & F.col("customer_id").isNotNull() & _dated())
    groups = (complete.groupBy(*keys)
              .agg(F.array_sort(F.collect_set("claim_id")).alias("claim_ids")))
    return (groups.filter(F.size("claim_ids") >= 2)
            .select(*keys, "claim_ids", F.size("claim_ids").cast("long").alias("claims"),
                    F.col("claim_ids")[0].alias("keep_id")))


REPEAT_CLAIM_HOUSES_SQL = """
SELECT house_id, CAST(count(DISTINCT year(claim_date)) AS INTEGER) AS claim_years,
       count(DISTINCT claim_id) AS claims,
       min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM claim_history WHERE house_id IS NOT NULL AND claim_date IS NOT NULL
GROUP BY house_id HAVING count(DISTINCT year(claim_date)) >= 3
"""


def repeat_claim_houses(claims: DataFrame, min_years: int = 3) -> DataFrame:
    """Houses with claims in at least ``min_years`` distinct calendar years.

    Claims are first reduced to (house, year) so that the per-house step sees
    at most one row per year.
    """
    per_year = (claims.filter(_housed() & _dated())
                .groupBy("house_id", F.year("claim_date").alias("_year"))
                .agg(F.count("claim_id").alias("_claims"),  # claim_id is the key
                     F.min("claim_date").alias("_first"), F.max("claim_date").alias("_last")))
    per_house = per_year.groupBy("house_id").agg(
        F.count(F.lit(1)).cast("int").alias("claim_years"),
        F.sum("_claims").cast("long").alias("claims"),
        F.min("_first").alias("first_claim_date"), F.max("_last").alias("last_claim_date"))
    return per_house.filter(F.col("claim_years") >= min_years)


def _claim_zips(claims: DataFrame, houses: DataFrame, addresses: DataFrame,
                grain: list) -> DataFrame:
    """Claim counts per (house, grain...) joined to the house's address zip (category form)."""
    per_house = claims.groupBy("house_id", *grain).agg(F.count(F.lit(1)).alias("_n"))
    hz = house_zip(houses.select("house_id", "address_id"), addresses)
    return (per_house.join(hz, "house_id")
            .withColumn("zipcode", category("address_zipcode"))
            .filter(F.col("zipcode").isNotNull()))


ROLLING_CLAIMS_BY_ZIP_SQL = """
WITH z AS (
  SELECT lower(trim(a.zipcode)) AS zipcode, CAST(date_trunc('month', c.claim_date) AS DATE) AS month
  FROM claim_history c JOIN house_info h ON h.house_id = c.house_id
  JOIN address a ON a.address_id = h.address_id
  WHERE c.claim_date IS NOT NULL AND a.zipcode IS NOT NULL),
m AS (SELECT zipcode, month, count(*) AS claims_in_month FROM z GROUP BY 1, 2)
SELECT m.zipcode, m.month, m.claims_in_month,
       (SELECT sum(p.claims_in_month) FROM m p WHERE p.zipcode = m.zipcode
          AND p.month > m.month - INTERVAL 12 MONTH AND p.month <= m.month) AS claims_12m
FROM m
"""


def rolling_claims_by_zip(claims: DataFrame, houses: DataFrame, addresses: DataFrame) -> DataFrame:
    """Claims per zip and month, with the count over that month and the eleven before it.

    Claims are reduced to (house, month) counts before they meet houses and
    addresses; the trailing window runs over at most one row per month per zip.
    """
    dated = claims.filter(_dated()).withColumn("month", F.trunc("claim_date", "month"))
    monthly = (_claim_zips(dated, houses, addresses, ["month"])
               .groupBy("zipcode", "month").agg(F.sum("_n").cast("long").alias("claims_in_month")))
    month_no = F.year("month") * 12 + F.month("month")
    trailing = Window.partitionBy("zipcode").orderBy(month_no).rangeBetween(-11, 0)
    return monthly.select("zipcode", "month", "claims_in_month",
                          F.sum("claims_in_month").over(trailing).cast("long").alias("claims_12m"))


CLAIM_FREQUENCY_BY_ZIP_SQL = """
WITH hz AS (
  SELECT h.house_id, e.zipcode, e.crime_rate, e.flood_freq
  FROM house_info h JOIN address a ON a.address_id = h.address_id
  JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode)))
SELECT hz.zipcode, count(*) AS houses,
       coalesce(sum(cc.n), 0) AS claims,
       coalesce(sum(cc.n), 0) / count(*) AS claims_per_house,
       any_value(hz.crime_rate) AS crime_rate, any_value(hz.flood_freq) AS flood_freq
FROM hz LEFT JOIN (SELECT house_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY house_id) cc
  ON cc.house_id = hz.house_id
GROUP BY hz.zipcode
"""


def claim_frequency_by_zip(claims: DataFrame, houses: DataFrame, addresses: DataFrame,
                           community: DataFrame) -> DataFrame:
    """Houses, claims and claims per house for each zip, next to its crime and flood rates."""
    counts = claim_counts(claims)
    hz = zip_hazards(community, ("crime_rate", "flood_freq"))
    housed = (house_zip(houses.select("house_id", "address_id"), addresses)
              .join(hz, key_form("address_zipcode") == hz["_zip_key"])
              .join(counts, "house_id", "left"))
    return (housed.groupBy(F.col("_zip_stored").alias("zipcode"))
            .agg(F.count(F.lit(1)).alias("houses"),
                 F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("claims"),
                 F.first("crime_rate").alias("crime_rate"), F.first("flood_freq").alias("flood_freq"))
            .select("zipcode", "houses", "claims",
                    (F.col("claims") / F.col("houses")).alias("claims_per_house"),
                    "crime_rate", "flood_freq"))


CLAIMS_EXCEEDING_LIMIT_SQL = """
WITH m AS (
  SELECT c.claim_id, c.house_id, c.claim_date, max(p."limit") AS max_limit
  FROM claim_history c JOIN case_portal p ON p.house_id = c.house_id
   AND p.start_date <= c.claim_date AND c.claim_date <= p.end_date
  WHERE p."limit" IS NOT NULL GROUP BY 1, 2, 3),
pay AS (
  SELECT claim_id, CAST(sum(amount_paid) AS DECIMAL(38,4)) AS completed_total
  FROM (SELECT DISTINCT * FROM payment)
  WHERE lower(trim(payment_status)) = 'completed' AND amount_paid IS NOT NULL
  GROUP BY claim_id)
SELECT m.claim_id, m.house_id, m.claim_date, pay.completed_total, m.max_limit
FROM m JOIN pay USING (claim_id) WHERE pay.completed_total > m.max_limit
"""


def claims_exceeding_limit(claims: DataFrame, policies: DataFrame, payments: DataFrame,
                           hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Claims whose completed payouts exceed the largest limit in force on the house that day."""
    cl = claims.filter(_housed() & _dated()).select("claim_id", "house_id", "claim_date")
    terms = _valid_terms(policies, "limit").filter(F.col("limit").isNotNull())
    in_force = (date_in_range_join(cl, terms, ["house_id"], "claim_date", "start_date", "end_date",
                                   spread_by=["claim_id"], hot_rows=hot_rows)
                .groupBy("claim_id", "house_id", "claim_date")
                .agg(F.max("limit").alias("max_limit")))
    completed = (payments.distinct()
                 .filter((category("payment_status") == "completed") & F.col("amount_paid").isNotNull())
                 .groupBy("claim_id")
                 .agg(F.sum("amount_paid").cast("decimal(38,4)").alias("completed_total")))
    return (in_force.join(completed, "claim_id")
            .filter(F.col("completed_total") > F.col("max_limit"))
            .select("claim_id", "house_id", "claim_date", "completed_total", "max_limit"))


def approx_distinct_claimants_by_zip(claims: DataFrame, houses: DataFrame, addresses: DataFrame,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers filing claims per zip (HyperLogLog++, relative error ``rsd``).

    Claims are first reduced to distinct (house, customer) pairs, so a house
    with many claims adds one row per claimant; the sketch merges map-side,
    so a zip with many claimants never gathers its ids in one place.
    """
    pairs = (claims.filter(F.col("customer_id").isNotNull()).select("house_id", "customer_id").distinct())
    hz = house_zip(houses.select("house_id", "address_id"), addresses)
    zipped = (pairs.join(hz, "house_id").withColumn("zipcode", category("address_zipcode"))
              .filter(F.col("zipcode").isNotNull()))
    return zipped.groupBy("zipcode").agg(F.approx_count_distinct("customer_id", rsd).alias("claimants"))
