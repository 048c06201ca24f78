"""Policy ("case") analyses: terms in force, overlaps, renewals, coverages, anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.derived import house_zip, possession_totals, zip_hazards
from hearthline.functions.text import category, key_form
from hearthline.operators.ordered import totals_before
from hearthline.operators.skew import DEFAULT_HOT_ROWS, split_hot_join, with_totals
from hearthline.sources.tables import MONEY

DEFAULT_AS_OF_DATE = dt.date(2024, 6, 30)


def _valid_term():
    return (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
            & (F.col("start_date") <= F.col("end_date")))


def in_force(policies: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    day = F.lit(as_of)
    return policies.filter((F.col("start_date") <= day) & (day <= F.col("end_date")))


ACTIVE_POLICIES_AS_OF_SQL = """
WITH f AS (SELECT case_id, "limit" FROM case_portal WHERE start_date <= DATE '2024-06-30' AND DATE '2024-06-30' <= end_date),
p AS (SELECT DISTINCT cc.case_id, cc.coverage_id, f."limit" FROM case_coverage cc JOIN f ON f.case_id = cc.case_id),
a AS (SELECT coverage_id, count(DISTINCT case_id) AS n, sum("limit") AS l FROM p GROUP BY coverage_id)
SELECT o.coverage_id, o.coverage_name, coalesce(a.n, 0) AS in_force_policies,
       CAST(coalesce(a.l, 0) AS BIGINT) AS insured_limit
FROM coverage_options o LEFT JOIN a ON a.coverage_id = o.coverage_id
"""


def active_policies_as_of(policies: DataFrame, case_coverage: DataFrame, coverages: DataFrame,
                          as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Per coverage: policies in force on ``as_of`` and the total limit they insure."""
    live = in_force(policies, as_of).select("case_id", "limit")
    held = case_coverage.select("case_id", "coverage_id").distinct().join(live, "case_id")
    per = held.groupBy("coverage_id").agg(F.countDistinct("case_id").alias("_n"),
                                          F.sum("limit").alias("_limit"))
    return (coverages.select("coverage_id", "coverage_name").join(per, "coverage_id", "left")
            .select("coverage_id", "coverage_name",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("in_force_policies"),
                    F.coalesce("_limit", F.lit(0)).cast("long").alias("insured_limit")))


POLICY_OVERLAP_SQL = """
WITH v AS (SELECT case_id, house_id, start_date, end_date FROM case_portal
           WHERE house_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT a.case_id AS case_id_a, b.case_id AS case_id_b, a.house_id,
       CAST(datediff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS INTEGER) AS overlap_days
FROM v a JOIN v b ON a.house_id = b.house_id AND a.case_id < b.case_id
 AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
"""


def policy_overlap(policies: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pairs of policies on the same house whose terms share at least one day.

    Of two overlapping terms, the one that starts later (by start date, then
    case id) starts inside the other.  So each policy is matched only against
    policies of its house that cover the month of its own start: the earlier
    side is expanded to the months of its term and joined on (house, month).
    That keeps the candidates close to the true overlaps and spreads a house
    with many policies over its months, instead of pairing every policy of a
    house with every other.  No policy starts after the last start, so terms
    are expanded no further than that.
    """
    v = policies.filter(F.col("house_id").isNotNull() & _valid_term()).select(
        "case_id", "house_id", "start_date", "end_date")
    later = v.select(F.col("case_id").alias("x_case"), "house_id",
                     F.col("start_date").alias("x_start"), F.col("end_date").alias("x_end"),
                     F.trunc("start_date", "month").alias("month"))
    last_start = v.agg(F.max("start_date").alias("_last_start"))
    earlier = with_totals(v, last_start).select(F.col("case_id").alias("y_case"), "house_id",
                       F.col("start_date").alias("y_start"), F.col("end_date").alias("y_end"),
                       F.explode(F.sequence(F.trunc("start_date", "month"),
                                            F.trunc(F.least("end_date", "_last_start"), "month"),
                                            F.expr("INTERVAL 1 MONTH"))).alias("month"))
    starts_before = ((F.col("y_start") < F.col("x_start"))
                     | ((F.col("y_start") == F.col("x_start")) & (F.col("y_case") < F.col("x_case"))))
    pairs = split_hot_join(later, earlier, ["house_id", "month"],
                           starts_before & (F.col("y_end") >= F.col("x_start")),
                           spread_by=["x_case"], hot_rows=hot_rows)
    return pairs.select(
        F.least("x_case", "y_case").alias("case_id_a"), F.greatest("x_case", "y_case").alias("case_id_b"),
        "house_id",
        (F.datediff(F.least("x_end", "y_end"), F.col("x_start")) + 1).cast("int").alias("overlap_days"))


RENEWAL_CHAINS_SQL = """
WITH v AS (SELECT * FROM case_portal WHERE customer_id IS NOT NULL AND house_id IS NOT NULL
           AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
f AS (SELECT *, max(end_date) OVER (PARTITION BY customer_id, house_id ORDER BY start_date, case_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM v),
g AS (SELECT *, sum(CASE WHEN pm IS NULL OR start_date > pm + 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id, house_id ORDER BY start_date, case_id ROWS UNBOUNDED PRECEDING) AS chain FROM f)
SELECT customer_id, house_id, arg_min(case_id, (start_date, case_id)) AS first_case_id, count(*) AS policies,
       min(start_date) AS chain_start, max(end_date) AS chain_end
FROM g GROUP BY customer_id, house_id, chain
"""


def renewal_chains(policies: DataFrame) -> DataFrame:
    """Chains of a customer's consecutive policies on one house with continuous cover.

    A policy continues the chain when it starts at most one day after the
    latest end so far.  One shuffle by customer and house, who share a
    handful of policies, serves both windows and the grouping.
    """
    keys = ["customer_id", "house_id"]
    v = (policies.filter(F.col("customer_id").isNotNull() & F.col("house_id").isNotNull() & _valid_term())
         .select("case_id", *keys, "start_date", "end_date"))
    in_order = Window.partitionBy(*keys).orderBy("start_date", "case_id")
    so_far = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    chained = (v.withColumn("_opens", so_far.isNull() | (F.col("start_date") > F.date_add(so_far, 1)))
               .withColumn("_chain", F.count_if("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return (chained.groupBy(*keys, "_chain")
            .agg(F.min(F.struct("start_date", "case_id")).alias("_first"), F.count(F.lit(1)).alias("policies"),
                 F.max("end_date").alias("chain_end"))
            .select(*keys, F.col("_first.case_id").alias("first_case_id"), "policies",
                    F.col("_first.start_date").alias("chain_start"), "chain_end"))


CUSTOMER_TENURE_SQL = """
WITH v AS (SELECT customer_id, start_date, end_date FROM case_portal WHERE customer_id IS NOT NULL
           AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
d AS (SELECT customer_id, count(DISTINCT t.d) AS covered_days
      FROM v, unnest(generate_series(v.start_date, v.end_date, INTERVAL 1 DAY)) AS t(d) GROUP BY customer_id),
b AS (SELECT customer_id, count(*) AS policies, count(DISTINCT house_id) AS houses,
             min(start_date) AS first_start, max(end_date) AS last_end
      FROM case_portal WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT b.*, coalesce(d.covered_days, 0) AS covered_days FROM b LEFT JOIN d USING (customer_id)
"""


def customer_tenure(policies: DataFrame) -> DataFrame:
    """Per customer: first and last policy dates, policies, houses and days covered.

    Taken in order of their start, each valid term adds the days after the
    latest end so far, so a day in several terms counts once.
    """
    valid_end = F.when(_valid_term(), F.col("end_date"))
    before = Window.partitionBy("customer_id").orderBy("start_date", "case_id").rowsBetween(Window.unboundedPreceding, -1)
    p = (policies.filter(F.col("customer_id").isNotNull())
         .select("customer_id", "house_id", "case_id", "start_date", "end_date", valid_end.alias("_end"))
         .withColumn("_covered_to", F.greatest(F.date_sub("start_date", 1), F.max("_end").over(before))))
    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policies"), F.countDistinct("house_id").alias("houses"),
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"),
        F.coalesce(F.sum(F.greatest(F.datediff("_end", "_covered_to"), F.lit(0))), F.lit(0)).cast("long")
        .alias("covered_days"))


HIGH_CRIME_POLICIES_SQL = """
SELECT p.case_id, p.house_id, e.zipcode, e.crime_rate
FROM case_portal p JOIN house_info h ON h.house_id = p.house_id
JOIN address a ON a.address_id = h.address_id
JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))
WHERE p.start_date <= DATE '2024-06-30' AND DATE '2024-06-30' <= p.end_date AND e.crime_rate >= 65
"""


def high_crime_policies(policies: DataFrame, houses: DataFrame, addresses: DataFrame,
                        community: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE,
                        crime_limit: int = 65) -> DataFrame:
    """Policies in force on ``as_of`` on houses in zips at or above the crime limit."""
    hz = zip_hazards(community, ("crime_rate",))
    risky = (house_zip(houses.select("house_id", "address_id"), addresses)
             .join(hz, key_form("address_zipcode") == hz["_zip_key"])
             .filter(F.col("crime_rate") >= crime_limit)
             .select("house_id", F.col("_zip_stored").alias("zipcode"), "crime_rate"))
    return (in_force(policies, as_of).select("case_id", "house_id")
            .join(risky, "house_id").select("case_id", "house_id", "zipcode", "crime_rate"))


POLICY_ANOMALIES_SQL = """
SELECT case_id, problem FROM (
  SELECT case_id, 'missing_date' AS problem FROM case_portal WHERE start_date IS NULL OR end_date IS NULL
  UNION ALL SELECT case_id, 'end_before_start' FROM case_portal WHERE end_date < start_date
  UNION ALL SELECT case_id, 'missing_customer' FROM case_portal WHERE customer_id IS NULL
  UNION ALL SELECT case_id, 'unknown_customer' FROM case_portal p WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_info c WHERE c.customer_id = p.customer_id)
  UNION ALL SELECT case_id, 'missing_house' FROM case_portal WHERE house_id IS NULL
  UNION ALL SELECT case_id, 'unknown_house' FROM case_portal p WHERE house_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM house_info h WHERE h.house_id = p.house_id))
"""


def policy_anomalies(policies: DataFrame, customers: DataFrame, houses: DataFrame) -> DataFrame:
    """One row per policy and problem found in its fields or references."""
    known_c = customers.select("customer_id").distinct().withColumn("_known_c", F.lit(True))
    known_h = houses.select("house_id").distinct().withColumn("_known_h", F.lit(True))
    p = (policies.select("case_id", "customer_id", "house_id", "start_date", "end_date")
         .join(known_c, "customer_id", "left").join(known_h, "house_id", "left"))
    checks = [
        ("missing_date", F.col("start_date").isNull() | F.col("end_date").isNull()),
        ("end_before_start", F.col("end_date") < F.col("start_date")),
        ("missing_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known_c").isNull()),
        ("missing_house", F.col("house_id").isNull()),
        ("unknown_house", F.col("house_id").isNotNull() & F.col("_known_h").isNull()),
    ]
    problems = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (p.select("case_id", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem")))


CASE_DETAIL_SQL = """
WITH names AS (
  SELECT cc.case_id, list_sort(list(DISTINCT o.coverage_name) FILTER (WHERE o.coverage_name IS NOT NULL)) AS names
  FROM case_coverage cc JOIN coverage_options o ON o.coverage_id = cc.coverage_id GROUP BY cc.case_id),
pv AS (SELECT h.house_id, CAST(coalesce(sum(ip.value), 0) AS DECIMAL(19,4)) AS v
       FROM house_info h LEFT JOIN internal_possession ip ON ip.house_id = h.house_id GROUP BY h.house_id),
ct AS (SELECT p.case_id, count(DISTINCT c.claim_id) AS n FROM case_portal p JOIN claim_history c
       ON c.house_id = p.house_id AND p.start_date <= c.claim_date AND c.claim_date <= p.end_date GROUP BY p.case_id)
SELECT p.case_id, p.customer_id, trim(ci.first_name) || ' ' || trim(ci.last_name) AS customer_name,
  p.house_id, a.city, a.zipcode, coalesce(names.names, []) AS coverage_names,
  coalesce(pv.v, CAST(0 AS DECIMAL(19,4))) AS possession_value, coalesce(ct.n, 0) AS claims_in_term
FROM case_portal p LEFT JOIN customer_info ci ON ci.customer_id = p.customer_id
LEFT JOIN house_info h ON h.house_id = p.house_id LEFT JOIN address a ON a.address_id = h.address_id
LEFT JOIN names ON names.case_id = p.case_id LEFT JOIN pv ON pv.house_id = p.house_id
LEFT JOIN ct ON ct.case_id = p.case_id
"""


def claims_in_term(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """case_id and ``_claims``, the claims on the policy's house within its term; valid terms only.

    This is the house's running count of claims at the end of the term less
    that before its start, so policies are never paired with claims.
    """
    terms = policies.filter(F.col("house_id").isNotNull() & _valid_term()).select(
        "case_id", "house_id", F.col("start_date").alias("day"), F.date_add("end_date", 1).alias("_after"))
    asked = terms.select("house_id", "day").unionByName(terms.select("house_id", F.col("_after").alias("day")))
    filed = totals_before(claims.select("house_id", F.col("claim_date").alias("day"), F.lit(1).alias("_filed")),
                          asked, ["house_id"], "day", ["_filed"])
    by_end = filed.select("house_id", F.col("day").alias("_after"), F.col("_filed").alias("_by_end"))
    return (terms.join(filed, ["house_id", "day"]).join(by_end, ["house_id", "_after"])
            .select("case_id", (F.col("_by_end") - F.col("_filed")).alias("_claims")))


def case_detail(policies: DataFrame, customers: DataFrame, houses: DataFrame, addresses: DataFrame,
                case_coverage: DataFrame, coverages: DataFrame, possessions: DataFrame,
                claims: DataFrame) -> DataFrame:
    """One row per policy with customer, place, coverage names, valuables and claims in term."""
    names = (case_coverage.select("case_id", "coverage_id").distinct()
             .join(coverages.select("coverage_id", "coverage_name"), "coverage_id")
             .filter(F.col("coverage_name").isNotNull())
             .groupBy("case_id").agg(F.array_sort(F.collect_set("coverage_name")).alias("_names")))
    place = addresses.select("address_id", "city", "zipcode")
    house_place = (houses.select("house_id", "address_id").join(place, "address_id", "left")
                   .join(possession_totals(possessions), "house_id", "left")
                   .select("house_id", "city", "zipcode",
                           F.coalesce("_possession_sum", F.lit(0)).cast(MONEY).alias("_value")))
    counts = claims_in_term(policies, claims)
    who = customers.select("customer_id", F.concat(F.trim("first_name"), F.lit(" "),
                                                   F.trim("last_name")).alias("customer_name"))
    return (policies.select("case_id", "customer_id", "house_id")
            .join(who, "customer_id", "left").join(house_place, "house_id", "left")
            .join(names, "case_id", "left").join(counts, "case_id", "left")
            .select("case_id", "customer_id", "customer_name", "house_id", "city", "zipcode",
                    F.coalesce("_names", F.array().cast("array<string>")).alias("coverage_names"),
                    F.coalesce("_value", F.lit(0).cast(MONEY)).alias("possession_value"),
                    F.coalesce("_claims", F.lit(0)).cast("long").alias("claims_in_term")))


COVERAGE_POPULARITY_SQL = """
WITH j AS (SELECT lower(trim(ci.highest_education)) AS education, o.coverage_id, o.coverage_name, cc.case_id
           FROM case_coverage cc JOIN case_portal p ON p.case_id = cc.case_id
           JOIN customer_info ci ON ci.customer_id = p.customer_id
           JOIN coverage_options o ON o.coverage_id = cc.coverage_id),
g AS (SELECT education, coverage_id, any_value(coverage_name) AS coverage_name, count(DISTINCT case_id) AS policies
      FROM j GROUP BY education, coverage_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY education ORDER BY policies DESC, coverage_id) AS INTEGER) AS rank FROM g)
SELECT education, rank, coverage_id, coverage_name, policies FROM r WHERE rank <= 3
"""


def coverage_popularity(case_coverage: DataFrame, policies: DataFrame, customers: DataFrame,
                        coverages: DataFrame, top: int = 3, by: Column | None = None,
                        name: str = "education") -> DataFrame:
    """The ``top`` coverages by distinct policies within each group of policyholders.

    ``by`` is an expression over the customers (an age band, a city joined to
    them, a credit band), returned as column ``name``; by default customers
    are grouped by their education.
    """
    group = category("highest_education") if by is None else by
    edu = customers.select("customer_id", group.alias(name))
    held = (case_coverage.select("case_id", "coverage_id")
            .join(policies.select("case_id", "customer_id"), "case_id")
            .join(edu, "customer_id")
            .join(coverages.select("coverage_id", "coverage_name"), "coverage_id"))
    per = held.groupBy(name, "coverage_id", "coverage_name").agg(
        F.countDistinct("case_id").alias("policies"))
    # One window partition per group, holding one row per coverage.
    ranked = per.withColumn("rank", F.row_number().over(
        Window.partitionBy(name).orderBy(F.desc("policies"), F.asc("coverage_id"))).cast("int"))
    return ranked.filter(F.col("rank") <= top).select(name, "rank", "coverage_id",
                                                      "coverage_name", "policies")


COVERAGE_MARGIN_SQL = """
WITH pol AS (SELECT coverage_id, count(DISTINCT case_id) AS n FROM case_coverage GROUP BY coverage_id),
hold AS (SELECT cc.coverage_id, count(DISTINCT p.customer_id) AS n FROM case_coverage cc
         JOIN case_portal p ON p.case_id = cc.case_id GROUP BY cc.coverage_id),
tot AS (SELECT count(DISTINCT customer_id) AS n FROM customer_info),
pay AS (SELECT coverage_id,
          sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) = 'completed') AS cp,
          sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) = 'pending') AS pp
        FROM (SELECT DISTINCT * FROM payment) GROUP BY coverage_id),
b AS (SELECT o.coverage_id, o.coverage_name, coalesce(pol.n, 0) AS policies,
        CAST(coalesce(hold.n, 0) AS DOUBLE) / nullif(tot.n, 0) AS customer_share,
        CAST(coalesce(pay.cp, 0) AS DECIMAL(38,4)) AS completed_payout,
        CAST(coalesce(pay.pp, 0) AS DECIMAL(38,4)) AS pending_payout,
        CAST(coalesce(pol.n, 0) * 100 * o.coverage_id AS DECIMAL(38,4)) AS revenue
      FROM coverage_options o CROSS JOIN tot LEFT JOIN pol ON pol.coverage_id = o.coverage_id
      LEFT JOIN hold ON hold.coverage_id = o.coverage_id LEFT JOIN pay ON pay.coverage_id = o.coverage_id)
SELECT *, CASE WHEN revenue = 0 THEN NULL
  ELSE CAST(revenue - completed_payout - pending_payout AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM b
"""

PRICE_PER_COVERAGE_ID = 100  # default yearly price of a coverage: 100 times its id


def coverage_margin(coverages: DataFrame, case_coverage: DataFrame, policies: DataFrame,
                    customers: DataFrame, payments: DataFrame,
                    price_per_id: int = PRICE_PER_COVERAGE_ID, prices: DataFrame | None = None) -> DataFrame:
    """Per coverage: policies, share of customers holding it, payouts, revenue and margin.

    ``prices`` (coverage_id, price; one row each) gives the yearly price per
    policy; a coverage without a price has no revenue and no margin.  Without
    the table, a coverage costs ``price_per_id`` times its id.
    """
    pairs = case_coverage.select("case_id", "coverage_id")
    pol = pairs.groupBy("coverage_id").agg(F.countDistinct("case_id").alias("_policies"))
    hold = (pairs.distinct().join(policies.select("case_id", "customer_id"), "case_id")
            .groupBy("coverage_id").agg(F.countDistinct("customer_id").alias("_holders")))
    status = category("payment_status")
    pay = (payments.distinct().groupBy("coverage_id")
           .agg(F.sum(F.when(status == "completed", F.col("amount_paid"))).alias("_cp"),
                F.sum(F.when(status == "pending", F.col("amount_paid"))).alias("_pp")))
    total = customers.agg(F.count("customer_id").alias("_customers"))  # customer_id is the key
    base = (coverages.select("coverage_id", "coverage_name")
            .join(pol, "coverage_id", "left").join(hold, "coverage_id", "left")
            .join(pay, "coverage_id", "left"))
    if prices is None:
        base = base.withColumn("_price", F.lit(price_per_id) * F.col("coverage_id"))
    else:
        base = base.join(prices.select("coverage_id", F.col("price").alias("_price")), "coverage_id", "left")
    base = with_totals(base, total)
    policies_n = F.coalesce("_policies", F.lit(0)).cast("long")
    revenue = (policies_n * F.col("_price")).cast("decimal(38,4)")
    cp = F.coalesce("_cp", F.lit(0)).cast("decimal(38,4)")
    pp = F.coalesce("_pp", F.lit(0)).cast("decimal(38,4)")
    out = base.select(
        "coverage_id", "coverage_name", policies_n.alias("policies"),
        F.when(F.col("_customers") > 0, F.coalesce("_holders", F.lit(0)) / F.col("_customers"))
        .alias("customer_share"),
        cp.alias("completed_payout"), pp.alias("pending_payout"), revenue.alias("revenue"))
    margin = F.when(F.col("revenue") != 0,
                    (F.col("revenue") - F.col("completed_payout") - F.col("pending_payout")).cast("double")
                    / F.col("revenue").cast("double"))
    return out.withColumn("margin", margin)


COVERAGE_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT case_id, coverage_id FROM case_coverage),
n AS (SELECT count(DISTINCT case_id) AS n FROM p),
c AS (SELECT coverage_id, count(*) AS k FROM p GROUP BY coverage_id),
b AS (SELECT x.coverage_id AS coverage_a, y.coverage_id AS coverage_b, count(*) AS policies_both
      FROM p x JOIN p y ON x.case_id = y.case_id AND x.coverage_id < y.coverage_id GROUP BY 1, 2)
SELECT b.coverage_a, b.coverage_b, b.policies_both,
       CAST(b.policies_both AS DOUBLE) / n.n AS support,
       (CAST(b.policies_both AS DOUBLE) / n.n) / ((CAST(ca.k AS DOUBLE) / n.n) * (CAST(cb.k AS DOUBLE) / n.n)) AS lift
FROM b, n, c ca, c cb WHERE ca.coverage_id = b.coverage_a AND cb.coverage_id = b.coverage_b
"""


def coverage_pairs(case_coverage: DataFrame) -> DataFrame:
    """Coverages bought together: policies holding both of a pair, support and lift.

    Policies are first collapsed by their exact set of coverages, so the pairs
    are expanded once per distinct bundle (a few hundred) instead of once per
    policy, and no policy's coverages are ever paired row by row.
    """
    pairs = case_coverage.select("case_id", "coverage_id").distinct()
    n_cases = pairs.agg(F.countDistinct("case_id").alias("_n"))
    per_cov = pairs.groupBy("coverage_id").agg(F.count(F.lit(1)).alias("_k"))
    bundles = (pairs.groupBy("case_id").agg(F.array_sort(F.collect_list("coverage_id")).alias("covs"))
               .groupBy("covs").agg(F.count(F.lit(1)).alias("cases"))
               .filter(F.size("covs") >= 2))
    expand = F.expr("flatten(transform(sequence(0, size(covs) - 2), i -> "
                    "transform(sequence(i + 1, size(covs) - 1), j -> "
                    "named_struct('a', covs[i], 'b', covs[j]))))")
    both = (bundles.select("cases", F.explode(expand).alias("p"))
            .groupBy(F.col("p.a").alias("coverage_a"), F.col("p.b").alias("coverage_b"))
            .agg(F.sum("cases").cast("long").alias("policies_both")))
    ka = per_cov.select(F.col("coverage_id").alias("coverage_a"), F.col("_k").alias("_ka"))
    kb = per_cov.select(F.col("coverage_id").alias("coverage_b"), F.col("_k").alias("_kb"))
    joined = with_totals(both.join(ka, "coverage_a").join(kb, "coverage_b"), n_cases)
    support = F.col("policies_both") / F.col("_n")
    lift = support / ((F.col("_ka") / F.col("_n")) * (F.col("_kb") / F.col("_n")))
    return joined.select("coverage_a", "coverage_b", "policies_both", support.alias("support"),
                         lift.alias("lift"))


def sample_policies_for_audit(case_coverage: DataFrame, fraction: float = 0.01,
                              seed: int = 20240630) -> DataFrame:
    """A Bernoulli sample of distinct (case, coverage) pairs, stratified by coverage.

    Each pair is kept independently with probability ``fraction``, decided by
    a seeded hash of the pair, so the sample is the same for the same seed
    however the data is partitioned, and every coverage is sampled at the same
    rate.
    """
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), "case_id", "coverage_id"), F.lit(scale))
    return (case_coverage.select("case_id", "coverage_id").distinct()
            .filter(draw < F.lit(int(round(fraction * scale)))))
