"""Claim rates as a basis for prices: by kind of house, and by zip code."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.derived import house_zip, with_crime_rate, zip_hazards
from hearthline.functions.text import key_form
from hearthline.operators.ordered import interval_islands
from hearthline.operators.skew import date_in_range_join, with_totals
from hearthline.plans.policies import DEFAULT_AS_OF_DATE

DAYS_PER_YEAR = 365

# Insured time and claims of each house; the fitted rates are checked against their totals instead.
INSURED_CLAIMS_BY_HOUSE_SQL = """
WITH d AS (SELECT DISTINCT house_id, CAST(t.d AS DATE) AS day FROM case_portal,
           unnest(generate_series(start_date, least(end_date, DATE '2024-06-30'), INTERVAL 1 DAY)) AS t(d)
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL),
y AS (SELECT house_id, count(*) / 365 AS years FROM d GROUP BY 1),
n AS (SELECT c.house_id, count(*) AS claims FROM claim_history c JOIN d ON d.house_id = c.house_id AND d.day = c.claim_date GROUP BY 1)
SELECT h.house_id, coalesce(y.years, 0.0) AS insured_years, coalesce(n.claims, 0) AS claims
FROM house_info h LEFT JOIN y USING (house_id) LEFT JOIN n USING (house_id)
"""


def insured_claims(houses: DataFrame, policies: DataFrame, claims: DataFrame, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Each house with its insured days up to ``as_of``, each counted once, and the claims dated on them."""
    terms = policies.select("case_id", "house_id", "start_date", F.least("end_date", F.lit(as_of)).alias("end_date")).where(
        F.col("house_id").isNotNull() & policies["end_date"].isNotNull() & (F.col("start_date") <= F.col("end_date")))
    runs = interval_islands(terms, ["house_id"], "start_date", "end_date", "case_id", max_gap_days=1).groupBy(
        "house_id", "island").agg(F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day"))
    days = runs.groupBy("house_id").agg(F.sum(F.datediff("last_day", "first_day") + 1).alias("insured_days"))
    insured = date_in_range_join(claims.where("house_id IS NOT NULL").select("claim_id", "house_id", "claim_date"),
                                 runs.drop("island"), ["house_id"], "claim_date", "first_day", "last_day")
    counts = insured.groupBy("house_id").agg(F.count("*").alias("claims"))
    return houses.join(days, "house_id", "left").join(counts, "house_id", "left").fillna(0, ["insured_days", "claims"])


#: How houses are told apart: a class in each group, as a SQL expression.
HOUSE_CLASSES = {
    "condition": "CASE WHEN condition_level BETWEEN 1 AND 5 THEN string(condition_level) ELSE 'other' END",
    "built": "CASE WHEN build_year < 1970 THEN 'to 1969' WHEN build_year < 2000 THEN '1970 to 1999' "
             "WHEN build_year >= 2000 THEN 'from 2000' ELSE 'unknown' END",
    "crime": "CASE WHEN crime_rate < 25 THEN 'to 24' WHEN crime_rate < 65 THEN '25 to 64' "
             "WHEN crime_rate >= 65 THEN 'from 65' ELSE 'unknown' END",
    "protected": "CASE WHEN protected THEN 'yes' ELSE 'no' END",
}


def fit_factors(classes: Sequence[Sequence[str]], exposure: np.ndarray, events: np.ndarray,
                rounds: int = 100_000) -> list[dict[str, float]]:
    """One factor per class of each group, such that expected events equal the events in every class.

    classes holds, per group, the class of each cell. The expected events of a cell are its exposure times
    the product of its classes' factors. This is the maximum-likelihood fit of Poisson counts. Each round
    balances one group after the other. A class without exposure has no factor.
    """
    names, at = zip(*(np.unique(np.asarray(c, dtype=str), return_inverse=True) for c in classes))
    factors = [np.ones(len(n)) for n in names]
    seen = [np.bincount(a, events, len(n)) for a, n in zip(at, names)]
    for _ in range(rounds):
        worst = 0.0
        for g, own in enumerate(at):
            others = exposure * np.prod([factors[k][a] for k, a in enumerate(at) if k != g], axis=0)
            due = np.bincount(own, others, len(names[g]))
            fitted = np.divide(seen[g], due, out=np.zeros_like(due), where=due > 0)
            worst = max(worst, np.abs(fitted - factors[g]).max(initial=0) / max(fitted.max(initial=0), 1e-300))
            factors[g] = fitted
        if worst < 1e-13:
            break
    exposed = [np.bincount(a, exposure, len(n)) > 0 for a, n in zip(at, names)]
    return [{str(n): float(f) for n, f, e in zip(*group) if e} for group in zip(names, factors, exposed)]


def expected_claims_by_house(tables: Mapping[str, DataFrame], factors_path: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Yearly claims to expect from each house, as a product of factors for its condition, age, crime rate and protection.

    The factors are fitted to the claims of insured houses, so that in every class the expected claims
    over the insured years equal those that happened. All houses of the same classes are one cell, and
    only the cells, fewer than 200, reach the driver. The factors are written to ``factors_path``
    (factor_group, class, factor), for pricing new houses. A house with a class that no insured house has
    gets null.
    """
    protected = tables["security_system"].select("house_id", F.lit(True).alias("protected")).distinct()
    houses = insured_claims(tables["house_info"].select("house_id", "address_id", "condition_level", "build_year"),
                            tables["case_portal"], tables["claim_history"], as_of)
    houses = with_crime_rate(house_zip(houses, tables["address"]), tables["community_environment"], "address_zipcode").join(
        protected, "house_id", "left")
    houses = houses.select("house_id", (F.col("insured_days") / DAYS_PER_YEAR).alias("insured_years"), "claims",
                           *[F.expr(kind).alias(f"_{group}") for group, kind in HOUSE_CLASSES.items()])
    cells = houses.groupBy(*[f"_{g}" for g in HOUSE_CLASSES]).agg(
        F.sum("insured_years").alias("exposure"), F.sum("claims").alias("claims")).collect()
    factors = fit_factors([[c[f"_{g}"] for c in cells] for g in HOUSE_CLASSES], np.array([c.exposure for c in cells], float),
                          np.array([c.claims for c in cells], float)) if cells else [{} for _ in HOUSE_CLASSES]
    rows = [(g, name, factor) for g, own in zip(HOUSE_CLASSES, factors) for name, factor in own.items()]
    houses.sparkSession.createDataFrame(rows, "factor_group string, class string, factor double").coalesce(1).write.parquet(factors_path)
    expected = F.lit(1.0)
    for group, own in zip(HOUSE_CLASSES, factors):
        factor = F.lit(None).cast("double")
        for name, value in own.items():
            factor = F.when(F.col(f"_{group}") == name, value).otherwise(factor)
        expected = expected * factor
    return houses.select("house_id", "insured_years", "claims", expected.alias("expected_claims"))


CREDIBLE_CLAIM_RATE_BY_ZIP_SQL = """
WITH hz AS (SELECT h.house_id, e.zipcode FROM house_info h JOIN address a ON a.address_id = h.address_id
            JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))),
z AS (SELECT zipcode, count(*) AS h FROM hz GROUP BY 1),
r AS (SELECT z.zipcode, z.h, t.y, (SELECT count(*) FROM claim_history c JOIN hz USING (house_id)
             WHERE hz.zipcode = z.zipcode AND year(c.claim_date) = t.y) / z.h AS rate FROM z, range(2004, 2024) AS t(y)),
o AS (SELECT zipcode, any_value(h) AS h, avg(rate) AS own FROM r GROUP BY 1),
s AS (SELECT sum(h) AS hh, sum(h * own) / sum(h) AS overall, count(*) AS n, sum(h * h) AS h2 FROM o),
w AS (SELECT sum(r.h * (r.rate - o.own) ** 2) / (19 * any_value(s.n)) AS within FROM r JOIN o USING (zipcode), s),
b AS (SELECT CASE WHEN s.hh - s.h2 / s.hh > 0 THEN
             ((SELECT sum(o.h * (o.own - s.overall) ** 2) FROM o) - (s.n - 1) * w.within / 20) / (s.hh - s.h2 / s.hh) END AS between_ FROM s, w),
c AS (SELECT o.*, s.overall, CASE WHEN b.between_ > 0 THEN o.h * b.between_ / (o.h * b.between_ + w.within / 20) ELSE 0 END AS credibility
      FROM o, s, w, b)
SELECT zipcode, h AS houses, own AS own_rate, credibility, credibility * own + (1 - credibility) * overall AS credible_rate FROM c
"""


def credible_claim_rate_by_zip(claims: DataFrame, houses: DataFrame, addresses: DataFrame, community: DataFrame,
                               first_year: int = 2004, last_year: int = 2023) -> DataFrame:
    """Yearly claims per house of each zip, drawn towards the overall rate by how far the zip's own can be trusted.

    Credibility weighs the variance between zips against that within a zip from year to year: the more
    houses a zip has, the more its own rate counts. Claims are first counted per house and year, so a house
    with many claims is one row; totals over all zips are scalar subqueries.
    """
    years = last_year - first_year + 1
    zips = zip_hazards(community, ())
    housed = house_zip(houses.select("house_id", "address_id"), addresses).join(
        zips, key_form("address_zipcode") == zips["_zip_key"]).select("house_id", F.col("_zip_stored").alias("zipcode"))
    yearly = claims.withColumn("_year", F.year("claim_date")).where(F.col("_year").between(first_year, last_year)).groupBy(
        "house_id", "_year").agg(F.count("*").alias("_claims"))
    per_year = housed.join(yearly, "house_id").groupBy("zipcode", "_year").agg(F.sum("_claims").cast("double").alias("_claims"))
    seen = per_year.groupBy("zipcode").agg(F.sum("_claims").alias("_sum"), F.sum(F.col("_claims") ** 2).alias("_squares"))
    own = housed.groupBy("zipcode").agg(F.count("*").alias("houses")).join(seen, "zipcode", "left").fillna(0.0, ["_sum", "_squares"])
    own = own.select("zipcode", "houses", (F.col("_sum") / years / F.col("houses")).alias("own_rate"),
                     ((F.col("_squares") - F.col("_sum") ** 2 / years) / F.col("houses")).alias("_spread"))
    h = F.col("houses").cast("double")
    totals = own.agg(F.sum(h).alias("_h"), F.sum(h * h).alias("_h2"), F.count("*").alias("_n"), F.sum(h * F.col("own_rate")).alias("_hr"),
                     F.sum(h * F.col("own_rate") ** 2).alias("_hr2"), F.sum("_spread").alias("_spreads"))
    overall, n = F.col("_hr") / F.col("_h"), F.col("_n")
    within = F.col("_spreads") / ((years - 1) * n)
    between = F.try_divide(F.col("_hr2") - overall * F.col("_hr") - (n - 1) * within / years, F.col("_h") - F.col("_h2") / F.col("_h"))
    rated = with_totals(own, totals.select(overall.alias("_overall"), within.alias("_within"), between.alias("_between")))
    trust = F.when(F.col("_between") > 0, h * F.col("_between") / (h * F.col("_between") + F.col("_within") / years)).otherwise(0.0)
    return rated.withColumn("credibility", trust).select(
        "zipcode", "houses", "own_rate", "credibility",
        (F.col("credibility") * F.col("own_rate") + (1 - F.col("credibility")) * F.col("_overall")).alias("credible_rate"))
