"""Coverages that are bought together, and coverages that others beat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.operators.skew import with_totals
from hearthline.plans.coverages import COVERAGE_LOSS_RATIO_SQL, coverage_loss_ratio, price_periods
from hearthline.session import ensure_checkpoint_dir

# All subsets of every distinct bundle: exact, but only fit for small bundles.
COVERAGE_BUNDLES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT case_id, coverage_id FROM case_coverage),
b AS (SELECT held, count(*) AS k FROM (SELECT list(coverage_id ORDER BY coverage_id) AS held FROM p GROUP BY case_id) GROUP BY held),
s AS (SELECT held, k, 0 AS i, CAST([] AS BIGINT[]) AS chosen FROM b
      UNION ALL SELECT held, k, i + 1, CASE WHEN t.take THEN list_append(chosen, held[i + 1]) ELSE chosen END
      FROM s, (VALUES (true), (false)) AS t(take) WHERE i < len(held)),
n AS (SELECT count(DISTINCT case_id) AS n FROM p),
f AS (SELECT chosen, CAST(sum(k) AS BIGINT) AS policies FROM s WHERE i = len(held) AND len(chosen) >= 2 GROUP BY chosen),
c AS (SELECT coverage_id, count(*) / any_value(n.n) AS share FROM p, n GROUP BY 1)
SELECT chosen AS coverage_ids, policies, policies / n AS share,
       policies / n / (SELECT product(c.share) FROM c WHERE list_contains(chosen, c.coverage_id)) AS lift
FROM f, n WHERE policies * 100 >= n
"""


def coverage_bundles(case_coverage: DataFrame, per_policies: int = 100) -> DataFrame:
    """Sets of two or more coverages that at least one in ``per_policies`` policies holds, with share and lift.

    Policies are first counted by their exact set of coverages. From then on, sets grow by one coverage
    at a time, in the order of their ids: each row is a distinct bundle that holds the set, with those of
    its coverages that may still follow. Only frequent sets grow, so long bundles cost no more than the
    frequent sets within them.
    """
    ensure_checkpoint_dir(case_coverage.sparkSession)
    pairs = case_coverage.select("case_id", "coverage_id").distinct()
    held = pairs.groupBy("case_id").agg(F.array_sort(F.collect_list("coverage_id")).alias("held"))
    bundles = held.groupBy("held").agg(F.count("*").alias("cases")).checkpoint()
    total = bundles.agg(F.sum("cases")).first()[0] or 0
    grown = bundles.select(F.array().cast("array<bigint>").alias("coverage_ids"), F.col("held").alias("rest"), "cases")
    shares, found = None, None
    while True:
        grown = grown.select("coverage_ids", "cases", F.posexplode("rest").alias("at", "next"), "rest").select(
            F.array_append("coverage_ids", F.col("next")).alias("coverage_ids"),
            F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "cases")
        frequent = grown.groupBy("coverage_ids").agg(F.sum("cases").alias("policies")).where(
            F.col("policies") * per_policies >= total).checkpoint()
        if shares is None:
            shares = frequent.select(F.col("coverage_ids")[0].alias("next"), (F.col("policies") / total).alias("_share"))
        else:
            found = frequent if found is None else found.union(frequent)
            if frequent.isEmpty():
                break
        grown = grown.join(frequent.select("coverage_ids"), "coverage_ids")
    chance = found.select("coverage_ids", "policies", F.explode("coverage_ids").alias("next")).join(shares, "next").groupBy(
        "coverage_ids", "policies").agg(F.product("_share").alias("by_chance"))
    share = F.col("policies") / total
    return chance.select("coverage_ids", "policies", share.alias("share"), (share / F.col("by_chance")).alias("lift"))


COVERAGE_PRICE_BALANCE_SQL = f"""
WITH lr AS ({COVERAGE_LOSS_RATIO_SQL}),
pr AS (SELECT * FROM coverage_price WHERE valid_from IS NOT NULL AND yearly_price IS NOT NULL),
q AS (SELECT DISTINCT cc.coverage_id, p.customer_id, unnest(range(year(p.start_date), year(p.end_date) + 1)) AS year
      FROM case_coverage cc JOIN case_portal p ON p.case_id = cc.case_id WHERE p.start_date <= p.end_date AND p.customer_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM pr WHERE pr.coverage_id = cc.coverage_id AND pr.valid_from <= p.start_date)),
o AS (SELECT coverage_id, year, count(DISTINCT customer_id) AS c FROM q GROUP BY 1, 2),
a AS (SELECT year, count(DISTINCT customer_id) AS c FROM q GROUP BY 1),
m AS (SELECT lr.coverage_id, lr.year, 1 - lr.loss_ratio AS margin, coalesce(o.c, 0) / a.c AS share
      FROM lr LEFT JOIN o ON o.coverage_id = lr.coverage_id AND o.year = lr.year LEFT JOIN a ON a.year = lr.year WHERE lr.earned_premium > 0)
SELECT coverage_id, year, margin, share AS customer_share,
       (SELECT count(*) FROM m x WHERE x.year = m.year AND x.margin >= m.margin AND coalesce(x.share, 0) >= coalesce(m.share, 0)
        AND (x.margin > m.margin OR coalesce(x.share, 0) > coalesce(m.share, 0))) AS beaten_by
FROM m
"""


def coverage_price_balance(case_coverage: DataFrame, policies: DataFrame, prices: DataFrame, payments: DataFrame,
                           claims: DataFrame) -> DataFrame:
    """Per coverage and year: profit margin, share of customers, and how many coverages beat it on both.

    0 marks the coverages that strike the best balance in some way; the others are worth repricing.
    A coverage counts for a customer from the policy's first to its last year if it had a price when the
    policy began. Coverages are compared within their year only, once each is a single row.
    """
    ratios = coverage_loss_ratio(case_coverage, policies, prices, payments, claims).where("earned_premium > 0")
    priced_from = price_periods(prices).groupBy("coverage_id").agg(F.min("valid_from").alias("_priced_from"))
    held = (case_coverage.join(policies.where("start_date <= end_date AND customer_id IS NOT NULL")
                               .select("case_id", "customer_id", "start_date", "end_date"), "case_id")
            .join(priced_from, "coverage_id").where("_priced_from <= start_date")
            .select("coverage_id", "customer_id", F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("year"))
            .distinct())
    holders = held.groupBy("coverage_id", "year").agg(F.count("*").alias("_holders"))
    everyone = held.select("year", "customer_id").distinct().groupBy("year").agg(F.count("*").alias("_customers"))
    rated = (ratios.join(holders, ["coverage_id", "year"], "left").join(everyone, "year", "left")
             .select("coverage_id", "year", (1 - F.col("loss_ratio")).alias("margin"),
                     (F.coalesce("_holders", F.lit(0)) / F.col("_customers")).alias("customer_share")))
    share, other_share = F.coalesce("customer_share", F.lit(0.0)), F.coalesce("_share", F.lit(0.0))
    others = rated.select("year", F.col("margin").alias("_margin"), F.col("customer_share").alias("_share"))
    beats = ((F.col("_margin") >= F.col("margin")) & (other_share >= share)
             & ((F.col("_margin") > F.col("margin")) | (other_share > share)))
    return (rated.join(others, "year").groupBy("coverage_id", "year", "margin", "customer_share")
            .agg(F.count_if(beats).cast("int").alias("beaten_by")))
