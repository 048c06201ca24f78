"""House-level underwriting views: profile, risk score, price and exposure.

Every child table (valuables, security systems, claims, policies) is reduced
to one row per house before it is joined, so a house with many children
never multiplies rows and a hot house is summarised by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.derived import (claim_counts, house_zip, possession_totals,
                                          with_possession_value, zip_hazards)
from hearthline.functions.text import category, key_form
from hearthline.operators.skew import with_totals
from hearthline.sources.tables import MONEY

HAZARDS = ("crime_rate", "earthquake_rate", "fire_rate", "flood_freq")
RATING_YEAR = 2024

# Default weights of the internal risk rating, one per factor.
RISK_WEIGHTS = {
    "crime_rate": 1.0, "earthquake_rate": 2.0, "fire_rate": 2.0, "flood_freq": 2.0,
    "condition_level": 3.0, "building_age": 0.1, "main_road_distance": 0.5,
    "fire_station_distance": 1.0, "river_distance": -1.0, "systems": -2.0, "claim_count": 5.0,
}
PRICE_RATE = 0.004  # yearly base price as a share of insured value
CRIME_LIMIT = 65    # addresses in zips at or above this crime rate are refused
CLAIM_CAP = 5       # houses with more distinct claims than this get no new policy


def _system_kinds(systems: DataFrame) -> DataFrame:
    return (systems.filter(F.col("system_type").isNotNull())
            .select("house_id", category("system_type").alias("system")).distinct())


def house_hazards(houses: DataFrame, addresses: DataFrame, community: DataFrame) -> DataFrame:
    """Houses with their address zip as stored, and the matching zip (``known_zip``) with its hazard rates."""
    hz = zip_hazards(community, HAZARDS)
    return (house_zip(houses, addresses)
            .join(hz, key_form("address_zipcode") == hz["_zip_key"], "left")
            .drop("_zip_key").withColumnRenamed("_zip_stored", "known_zip"))


def house_features(houses: DataFrame, addresses: DataFrame, community: DataFrame,
                   systems: DataFrame, claims: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per house with every risk factor, nulls and missing values as 0.

    ``crime_rate_known`` tells a zip rated 0 from a house without a rated zip.
    ``keep`` names columns of ``house_hazards`` to carry along unchanged.
    """
    sys_count = _system_kinds(systems).groupBy("house_id").agg(F.count(F.lit(1)).alias("systems"))
    base = (house_hazards(houses, addresses, community)
            .join(sys_count, "house_id", "left")
            .join(claim_counts(claims), "house_id", "left"))
    age = F.lit(RATING_YEAR) - F.coalesce("renovated_year", "build_year")
    feats = {**{h: F.col(h) for h in HAZARDS},
             "condition_level": F.col("condition_level"), "building_age": age,
             "main_road_distance": F.col("main_road_distance"),
             "fire_station_distance": F.col("fire_station_distance"),
             "river_distance": F.col("river_distance"),
             "systems": F.col("systems"), "claim_count": F.col("claim_count")}
    return base.select("house_id", *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k)
                                     for k, v in feats.items()],
                       F.col("crime_rate").isNotNull().alias("crime_rate_known"), *keep)


def risk_score_expr(weights: dict[str, float] = RISK_WEIGHTS):
    terms = [F.lit(float(w)) * F.col(k) for k, w in weights.items()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


HOUSE_RISK_SCORE_SQL = """
WITH hz AS (
  SELECT h.*, e.crime_rate, e.earthquake_rate, e.fire_rate, e.flood_freq
  FROM house_info h LEFT JOIN address a ON a.address_id = h.address_id
  LEFT JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))),
s AS (SELECT house_id, count(DISTINCT lower(trim(system_type))) AS n FROM security_system GROUP BY house_id),
c AS (SELECT house_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY house_id)
SELECT hz.house_id,
  CAST(1.0 AS DOUBLE) * coalesce(CAST(crime_rate AS DOUBLE), 0.0)
  + CAST(2.0 AS DOUBLE) * coalesce(CAST(earthquake_rate AS DOUBLE), 0.0)
  + CAST(2.0 AS DOUBLE) * coalesce(CAST(fire_rate AS DOUBLE), 0.0)
  + CAST(2.0 AS DOUBLE) * coalesce(CAST(flood_freq AS DOUBLE), 0.0)
  + CAST(3.0 AS DOUBLE) * coalesce(CAST(condition_level AS DOUBLE), 0.0)
  + CAST(0.1 AS DOUBLE) * coalesce(CAST(2024 - coalesce(renovated_year, build_year) AS DOUBLE), 0.0)
  + CAST(0.5 AS DOUBLE) * coalesce(CAST(main_road_distance AS DOUBLE), 0.0)
  + CAST(1.0 AS DOUBLE) * coalesce(CAST(fire_station_distance AS DOUBLE), 0.0)
  + CAST(-1.0 AS DOUBLE) * coalesce(CAST(river_distance AS DOUBLE), 0.0)
  + CAST(-2.0 AS DOUBLE) * coalesce(CAST(s.n AS DOUBLE), 0.0)
  + CAST(5.0 AS DOUBLE) * coalesce(CAST(c.n AS DOUBLE), 0.0) AS risk_score
FROM hz LEFT JOIN s ON s.house_id = hz.house_id LEFT JOIN c ON c.house_id = hz.house_id
"""


def house_risk_score(houses: DataFrame, addresses: DataFrame, community: DataFrame,
                     systems: DataFrame, claims: DataFrame,
                     weights: dict[str, float] = RISK_WEIGHTS) -> DataFrame:
    """Internal risk rating per house: a weighted sum of its factors."""
    feats = house_features(houses, addresses, community, systems, claims)
    return feats.select("house_id", risk_score_expr(weights).alias("risk_score"))


INITIAL_PRICE_SQL = """
WITH r AS (""" + HOUSE_RISK_SCORE_SQL + """),
p AS (SELECT house_id, CAST(sum(value) AS DECIMAL(38,4)) AS pv FROM internal_possession GROUP BY house_id),
z AS (SELECT h.house_id, e.crime_rate FROM house_info h LEFT JOIN address a ON a.address_id = h.address_id
      LEFT JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))),
c AS (SELECT house_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY house_id)
SELECT h.house_id,
  round(CAST(coalesce(h.replacement_cost, 0) + coalesce(p.pv, 0) AS DOUBLE) * 0.004 * (1 + r.risk_score / 100), 2)
    AS initial_price,
  NOT (coalesce(z.crime_rate >= 65, false) OR coalesce(c.n, 0) > 5) AS eligible
FROM house_info h JOIN r ON r.house_id = h.house_id LEFT JOIN p ON p.house_id = h.house_id
LEFT JOIN z ON z.house_id = h.house_id LEFT JOIN c ON c.house_id = h.house_id
"""


def priced_houses(houses: DataFrame, possessions: DataFrame, addresses: DataFrame,
                  community: DataFrame, systems: DataFrame, claims: DataFrame,
                  weights: dict[str, float] = RISK_WEIGHTS, rate: float = PRICE_RATE,
                  crime_limit: int = CRIME_LIMIT, claim_cap: int = CLAIM_CAP) -> DataFrame:
    """Houses with known_zip, crime_rate, insured_value, initial_price and eligible, reading each table once."""
    feats = with_possession_value(
        house_features(houses, addresses, community, systems, claims, keep=("replacement_cost", "known_zip")),
        possessions)
    insured = F.coalesce("replacement_cost", F.lit(0)).cast(MONEY) + F.col("internal_possession_value")
    price = F.round(insured.cast("double") * F.lit(rate) * (F.lit(1.0) + risk_score_expr(weights) / 100.0), 2)
    eligible = ~((F.col("crime_rate_known") & (F.col("crime_rate") >= crime_limit))
                 | (F.col("claim_count") > claim_cap))
    return feats.select("house_id", "known_zip", F.when(F.col("crime_rate_known"), F.col("crime_rate").cast("int"))
                        .alias("crime_rate"), insured.alias("insured_value"), price.alias("initial_price"),
                        eligible.alias("eligible"))


def initial_price(houses: DataFrame, possessions: DataFrame, addresses: DataFrame,
                  community: DataFrame, systems: DataFrame, claims: DataFrame,
                  weights: dict[str, float] = RISK_WEIGHTS, rate: float = PRICE_RATE,
                  crime_limit: int = CRIME_LIMIT, claim_cap: int = CLAIM_CAP) -> DataFrame:
    """Initial yearly price per house and whether the crime and claim rules allow a policy.

    price = (replacement cost + valuables) x rate x (1 + risk score / 100),
    rounded half away from zero to cents.
    """
    return priced_houses(houses, possessions, addresses, community, systems, claims, weights, rate,
                         crime_limit, claim_cap).select("house_id", "initial_price", "eligible")


HOUSE_PROFILE_SQL = """
WITH p AS (SELECT house_id, CAST(sum(value) AS DECIMAL(38,4)) AS pv FROM internal_possession GROUP BY house_id),
s AS (SELECT house_id, list_sort(list(DISTINCT lower(trim(system_type)))) AS systems
      FROM security_system WHERE system_type IS NOT NULL GROUP BY house_id),
c AS (SELECT house_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY house_id),
k AS (SELECT house_id, count(*) AS n FROM case_portal GROUP BY house_id)
SELECT h.house_id, CAST(coalesce(p.pv, 0) AS DECIMAL(19,4)) AS internal_possession_value,
  coalesce(s.systems, []) AS security_systems, coalesce(c.n, 0) AS claim_count,
  coalesce(k.n, 0) AS policies, a.zipcode, e.crime_rate, e.earthquake_rate, e.fire_rate, e.flood_freq
FROM house_info h LEFT JOIN p ON p.house_id = h.house_id LEFT JOIN s ON s.house_id = h.house_id
LEFT JOIN c ON c.house_id = h.house_id LEFT JOIN k ON k.house_id = h.house_id
LEFT JOIN address a ON a.address_id = h.address_id
LEFT JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))
"""


def house_profile(houses: DataFrame, possessions: DataFrame, systems: DataFrame,
                  claims: DataFrame, policies: DataFrame, addresses: DataFrame,
                  community: DataFrame) -> DataFrame:
    """One wide row per house: valuables, protections, claims, policies and zip hazards."""
    kinds = (_system_kinds(systems).groupBy("house_id")
             .agg(F.array_sort(F.collect_list("system")).alias("_systems")))
    per_house_policies = (policies.filter(F.col("house_id").isNotNull())
                          .groupBy("house_id").agg(F.count(F.lit(1)).alias("_policies")))
    totals = possession_totals(possessions)
    base = (house_hazards(houses.select("house_id", "address_id"), addresses, community)
            .join(totals, "house_id", "left").join(kinds, "house_id", "left")
            .join(claim_counts(claims), "house_id", "left")
            .join(per_house_policies, "house_id", "left"))
    return base.select(
        "house_id",
        F.coalesce("_possession_sum", F.lit(0)).cast(MONEY).alias("internal_possession_value"),
        F.coalesce("_systems", F.array().cast("array<string>")).alias("security_systems"),
        F.coalesce("claim_count", F.lit(0)).cast("long").alias("claim_count"),
        F.coalesce("_policies", F.lit(0)).cast("long").alias("policies"),
        F.col("address_zipcode").alias("zipcode"), *HAZARDS)


ZIP_EXPOSURE_TOP_SQL = """
WITH z AS (
  SELECT e.zipcode, count(*) AS houses,
         CAST(coalesce(sum(h.replacement_cost), 0) AS DECIMAL(38,4)) AS total_replacement_cost,
         any_value(e.crime_rate) AS crime_rate, any_value(e.flood_freq) AS flood_freq
  FROM house_info h JOIN address a ON a.address_id = h.address_id
  JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))
  GROUP BY e.zipcode)
SELECT CAST(row_number() OVER (ORDER BY total_replacement_cost DESC, zipcode) AS INTEGER) AS rank,
       zipcode, houses, total_replacement_cost, crime_rate, flood_freq
FROM z ORDER BY total_replacement_cost DESC, zipcode LIMIT 20
"""


def zip_exposure_top(houses: DataFrame, addresses: DataFrame, community: DataFrame,
                     top: int = 20) -> DataFrame:
    """The ``top`` zips by total replacement cost of their houses, with hazard rates."""
    hz = zip_hazards(community, ("crime_rate", "flood_freq"))
    per_zip = (house_zip(houses.select("house_id", "address_id", "replacement_cost"), addresses)
               .join(hz, key_form("address_zipcode") == hz["_zip_key"])
               .groupBy(F.col("_zip_stored").alias("zipcode"))
               .agg(F.count(F.lit(1)).alias("houses"),
                    F.coalesce(F.sum("replacement_cost"), F.lit(0)).cast("decimal(38,4)")
                    .alias("total_replacement_cost"),
                    F.first("crime_rate").alias("crime_rate"),
                    F.first("flood_freq").alias("flood_freq")))
    order = [F.desc("total_replacement_cost"), F.asc("zipcode")]
    leaders = per_zip.orderBy(*order).limit(top)
    # The window runs over the ``top`` rows left after the limit.
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "zipcode", "houses", "total_replacement_cost", "crime_rate", "flood_freq")


SECURITY_SYSTEM_EFFECT_SQL = """
WITH hc AS (SELECT h.house_id, coalesce(c.n, 0) AS n FROM house_info h
            LEFT JOIN (SELECT house_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY house_id) c
            ON c.house_id = h.house_id),
t AS (SELECT count(*) AS houses, sum(n) AS claims FROM hc),
s AS (SELECT DISTINCT house_id, lower(trim(system_type)) AS system FROM security_system WHERE system_type IS NOT NULL),
w AS (SELECT s.system, count(*) AS houses_with, sum(hc.n) AS claims_with FROM s JOIN hc ON hc.house_id = s.house_id GROUP BY s.system)
SELECT w.system, w.houses_with, t.houses - w.houses_with AS houses_without,
  CAST(w.claims_with AS DOUBLE) / w.houses_with AS claims_per_house_with,
  CASE WHEN t.houses - w.houses_with = 0 THEN NULL
       ELSE CAST(t.claims - w.claims_with AS DOUBLE) / (t.houses - w.houses_with) END AS claims_per_house_without
FROM w, t
"""


def security_system_effect(systems: DataFrame, houses: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims per house among houses with each kind of security system, and among the rest."""
    per_house = (houses.select("house_id").join(claim_counts(claims), "house_id", "left")
                 .select("house_id", F.coalesce("claim_count", F.lit(0)).alias("claims")))
    totals = per_house.agg(F.count(F.lit(1)).alias("_houses"), F.sum("claims").alias("_claims"))
    per_system = (_system_kinds(systems).join(per_house, "house_id")
                  .groupBy("system").agg(F.count(F.lit(1)).alias("houses_with"),
                                         F.sum("claims").alias("_claims_with")))
    joined = with_totals(per_system, totals)
    without = F.col("_houses") - F.col("houses_with")
    return joined.select(
        "system", "houses_with", without.alias("houses_without"),
        (F.col("_claims_with") / F.col("houses_with")).alias("claims_per_house_with"),
        F.when(without > 0, (F.col("_claims") - F.col("_claims_with")) / without)
        .alias("claims_per_house_without"))


LOSS_FREQUENCY_BY_CONSTRUCTION_SQL = """
SELECT lower(trim(h.construction_type)) AS construction,
       CAST(10 * floor(h.build_year / 10) AS INTEGER) AS build_decade,
       count(*) AS houses, coalesce(sum(c.n), 0) AS claims,
       CAST(coalesce(sum(c.n), 0) AS DOUBLE) / count(*) AS claims_per_house
FROM house_info h
LEFT JOIN (SELECT house_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY house_id) c
  ON c.house_id = h.house_id
GROUP BY 1, 2
"""


def loss_frequency_by_construction(houses: DataFrame, claims: DataFrame) -> DataFrame:
    """Houses, claims and claims per house by construction type and build decade."""
    decade = (F.floor(F.col("build_year") / 10) * 10).cast("int")
    h = (houses.select("house_id", category("construction_type").alias("construction"),
                       decade.alias("build_decade"))
         .join(claim_counts(claims), "house_id", "left"))
    return (h.groupBy("construction", "build_decade")
            .agg(F.count(F.lit(1)).alias("houses"),
                 F.coalesce(F.sum("claim_count"), F.lit(0)).cast("long").alias("claims"))
            .withColumn("claims_per_house", F.col("claims") / F.col("houses")))


PREMIUM_EXPOSURE_BY_ZIP_SQL = """
WITH price AS (""" + INITIAL_PRICE_SQL + """),
p AS (SELECT house_id, sum(value) AS pv FROM internal_possession GROUP BY house_id),
hz AS (SELECT h.house_id, h.replacement_cost, e.zipcode, e.crime_rate
       FROM house_info h JOIN address a ON a.address_id = h.address_id
       JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode)))
SELECT hz.zipcode, count(*) AS houses,
       CAST(sum(coalesce(hz.replacement_cost, 0) + coalesce(p.pv, 0)) AS DECIMAL(38,4)) AS insured_value,
       sum(CAST(price.initial_price AS DECIMAL(38,2))) AS total_initial_price,
       count(*) FILTER (WHERE price.eligible) AS eligible_houses,
       any_value(hz.crime_rate) AS crime_rate
FROM hz JOIN price ON price.house_id = hz.house_id LEFT JOIN p ON p.house_id = hz.house_id
GROUP BY hz.zipcode
"""


def premium_exposure_by_zip(houses: DataFrame, possessions: DataFrame, addresses: DataFrame,
                            community: DataFrame, systems: DataFrame, claims: DataFrame) -> DataFrame:
    """Per zip: houses, insured value (replacement cost plus valuables), total initial
    yearly price and houses eligible for a policy, next to the zip's crime rate.

    Exposure reporting for pricing and reinsurance: where the insured value and
    the premium it would earn are concentrated.  Prices are whole cents, so
    they are summed as decimals, exactly and in any order.
    """
    priced = priced_houses(houses, possessions, addresses, community, systems, claims)
    return (priced.filter(F.col("known_zip").isNotNull()).groupBy(F.col("known_zip").alias("zipcode"))
            .agg(F.count(F.lit(1)).alias("houses"),
                 F.sum("insured_value").cast("decimal(38,4)").alias("insured_value"),
                 F.sum(F.col("initial_price").cast("decimal(38,2)")).cast("decimal(38,2)")
                 .alias("total_initial_price"),
                 F.count(F.when(F.col("eligible"), 1)).alias("eligible_houses"),
                 F.first("crime_rate").alias("crime_rate")))
