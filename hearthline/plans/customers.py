"""Customer-level views: derived columns, profile, segments, channel efficiency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.derived import DEFAULT_AS_OF, age_expr, with_age, with_crime_rate
from hearthline.functions.text import category

AGE_SQL = ("CAST(trunc(datediff('hour', CAST(birth_date AS TIMESTAMP), "
           "TIMESTAMP '2024-06-30 12:00:00') / 8766) AS INTEGER)")

WITH_AGE_SQL = f"SELECT customer_id, birth_date, {AGE_SQL} AS age FROM customer_info"


def customer_ages(customers: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """customer_id, birth_date and age in years of 8766 hours as of ``as_of``."""
    return with_age(customers.select("customer_id", "birth_date"), as_of)


CUSTOMER_PROFILE_SQL = f"""
WITH pc AS (SELECT customer_id, count(*) AS n FROM case_portal GROUP BY customer_id),
cc AS (SELECT customer_id, count(DISTINCT claim_id) AS n FROM claim_history GROUP BY customer_id)
SELECT c.customer_id, {AGE_SQL.replace('birth_date', 'c.birth_date')} AS age, a.city, a.state, a.zipcode, e.crime_rate,
       s.source_name, coalesce(pc.n, 0) AS policies, coalesce(cc.n, 0) AS claims
FROM customer_info c LEFT JOIN address a ON a.address_id = c.address_id
LEFT JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))
LEFT JOIN customer_source s ON s.customer_source_id = c.customer_source_id
LEFT JOIN pc ON pc.customer_id = c.customer_id LEFT JOIN cc ON cc.customer_id = c.customer_id
"""


def customer_profile(customers: DataFrame, addresses: DataFrame, community: DataFrame,
                     sources: DataFrame, policies: DataFrame, claims: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One wide row per customer for underwriting look-ups."""
    place = with_crime_rate(addresses.select("address_id", "city", "state", "zipcode"), community)
    pol = (policies.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_policies")))
    clm = (claims.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.count("claim_id").alias("_claims")))  # claim_id is the key
    return (customers.select("customer_id", "birth_date", "address_id", "customer_source_id")
            .join(place, "address_id", "left")
            .join(sources.select("customer_source_id", "source_name"), "customer_source_id", "left")
            .join(pol, "customer_id", "left").join(clm, "customer_id", "left")
            .select("customer_id", age_expr("birth_date", as_of).alias("age"), "city", "state",
                    "zipcode", "crime_rate", "source_name",
                    F.coalesce("_policies", F.lit(0)).cast("long").alias("policies"),
                    F.coalesce("_claims", F.lit(0)).cast("long").alias("claims")))


CUSTOMER_SEGMENTS_SQL = f"""
WITH pc AS (SELECT customer_id, count(*) AS np, sum(deductible_amount) AS sd, count(deductible_amount) AS nd,
                   sum("limit") AS sl, count("limit") AS nl
            FROM case_portal WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT ci.customer_id, lower(trim(a.city)) AS city,
             CAST(CAST(10 * floor({AGE_SQL.replace('birth_date', 'ci.birth_date')} / 10) AS BIGINT) AS VARCHAR) AS age_decade,
             lower(trim(ci.highest_education)) AS education,
             CAST(CAST(50 * floor(ci.credit_score / 50) AS BIGINT) AS VARCHAR) AS credit_band,
             coalesce(pc.np, 0) AS np, pc.sd, pc.nd, pc.sl, pc.nl
      FROM customer_info ci LEFT JOIN address a ON a.address_id = ci.address_id
      LEFT JOIN pc ON pc.customer_id = ci.customer_id),
u AS (SELECT 'city' AS dimension, city AS value, * FROM c
      UNION ALL SELECT 'age_decade', age_decade, * FROM c
      UNION ALL SELECT 'education', education, * FROM c
      UNION ALL SELECT 'credit_band', credit_band, * FROM c
      UNION ALL SELECT 'total', NULL, * FROM c)
SELECT dimension, value, count(DISTINCT customer_id) AS customers, sum(np) AS policies,
       CAST(sum(sd) AS DOUBLE) / nullif(sum(nd), 0) AS mean_deductible,
       CAST(sum(sl) AS DOUBLE) / nullif(sum(nl), 0) AS mean_limit
FROM u GROUP BY dimension, value
"""


def segment_values(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """The segments of a customer row (with its city) as (dimension, value) pairs, ending with the total."""
    dims = {
        "city": category("city"),
        "age_decade": (F.floor(age_expr("birth_date", as_of) / 10) * 10).cast("long").cast("string"),
        "education": category("highest_education"),
        "credit_band": (F.floor(F.col("credit_score") / 50) * 50).cast("long").cast("string"),
        "total": F.lit(None).cast("string"),
    }
    return F.array(*[F.struct(F.lit(name).alias("dimension"), expr.alias("value")) for name, expr in dims.items()])


def customer_segments(customers: DataFrame, addresses: DataFrame, policies: DataFrame,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers, policies and mean deductible and limit per segment value, plus a total.

    Policies are reduced to one row per customer first; each customer row is
    then emitted once per dimension (and once for the total) and grouped in a
    single aggregate, the same work a grouping-sets plan does.
    """
    pc = (policies.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
          .agg(F.count(F.lit(1)).alias("np"), F.sum("deductible_amount").alias("sd"),
               F.count("deductible_amount").alias("nd"), F.sum("limit").alias("sl"),
               F.count("limit").alias("nl")))
    c = (customers.select("customer_id", "birth_date", "highest_education", "credit_score", "address_id")
         .join(addresses.select("address_id", "city"), "address_id", "left")
         .join(pc, "customer_id", "left"))
    exploded = c.select("customer_id", "np", "sd", "nd", "sl", "nl",
                        F.explode(segment_values(as_of)).alias("_seg"))
    return (exploded.groupBy(F.col("_seg.dimension").alias("dimension"), F.col("_seg.value").alias("value"))
            .agg(F.count("customer_id").alias("customers"),  # one row per customer and dimension
                 F.coalesce(F.sum("np"), F.lit(0)).cast("long").alias("policies"),
                 (F.sum("sd") / F.sum("nd")).alias("mean_deductible"),
                 (F.sum("sl") / F.sum("nl")).alias("mean_limit")))


SOURCE_EFFICIENCY_SQL = """
WITH conv AS (SELECT DISTINCT customer_id FROM case_portal WHERE customer_id IS NOT NULL),
per AS (SELECT c.customer_source_id, count(DISTINCT c.customer_id) AS customers,
               count(DISTINCT CASE WHEN v.customer_id IS NOT NULL THEN c.customer_id END) AS converted
        FROM customer_info c LEFT JOIN conv v ON v.customer_id = c.customer_id GROUP BY 1)
SELECT s.customer_source_id, s.source_name, coalesce(per.customers, 0) AS customers,
       coalesce(per.converted, 0) AS converted,
       CAST(per.converted AS DOUBLE) / nullif(per.customers, 0) AS conversion_rate,
       CAST(1000 * s.customer_source_id AS DOUBLE) / nullif(per.converted, 0) AS spend_per_converted
FROM customer_source s LEFT JOIN per ON per.customer_source_id = s.customer_source_id
"""

SPEND_PER_SOURCE_ID = 1000  # default advertising spend of a channel: 1000 times its id


def source_efficiency(sources: DataFrame, customers: DataFrame, policies: DataFrame,
                      spend_per_id: int = SPEND_PER_SOURCE_ID, spend: DataFrame | None = None) -> DataFrame:
    """Per acquisition channel: customers, converted customers, conversion and spend per conversion.

    ``spend`` (customer_source_id, spend) gives the money spent on each
    channel; a channel without a row has no spend per conversion.  Without
    the table, a channel costs ``spend_per_id`` times its id.
    """
    converted = (policies.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
                 .withColumn("_bought", F.lit(True)))
    per = (customers.select("customer_id", "customer_source_id").join(converted, "customer_id", "left")
           .groupBy("customer_source_id")
           .agg(F.count("customer_id").alias("_customers"),  # customer_id is the key
                F.count(F.when(F.col("_bought"), F.col("customer_id"))).alias("_converted")))
    customers_n = F.coalesce("_customers", F.lit(0)).cast("long")
    converted_n = F.coalesce("_converted", F.lit(0)).cast("long")
    listed = sources.select("customer_source_id", "source_name")
    if spend is None:
        listed = listed.withColumn("_spend", F.col("customer_source_id") * F.lit(spend_per_id))
    else:
        listed = listed.join(spend.groupBy("customer_source_id").agg(F.sum("spend").alias("_spend")),
                             "customer_source_id", "left")
    cost = F.col("_spend").cast("double")
    return (listed.join(per, "customer_source_id", "left")
            .select("customer_source_id", "source_name", customers_n.alias("customers"),
                    converted_n.alias("converted"),
                    F.when(customers_n > 0, converted_n / customers_n).alias("conversion_rate"),
                    F.when(converted_n > 0, cost / converted_n).alias("spend_per_converted")))


CHANNEL_ACQUISITION_COST_SQL = """
WITH won AS (SELECT c.customer_source_id, year(p.first_start) AS year, count(*) AS n
             FROM customer_info c JOIN (SELECT customer_id, min(start_date) AS first_start FROM case_portal
                                        GROUP BY customer_id) p ON p.customer_id = c.customer_id
             WHERE p.first_start IS NOT NULL GROUP BY 1, 2),
spent AS (SELECT customer_source_id, year(entry_date) AS year, coalesce(sum(amount), 0) AS spend
          FROM journal WHERE customer_source_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY 1, 2)
SELECT s.customer_source_id, s.source_name, CAST(y.year AS INTEGER) AS year,
       CAST(coalesce(spent.spend, 0) AS DECIMAL(38,4)) AS spend, coalesce(won.n, 0) AS new_customers,
       CAST(coalesce(spent.spend, 0) AS DOUBLE) / won.n AS cost_per_customer
FROM customer_source s
JOIN (SELECT customer_source_id, year FROM won UNION SELECT customer_source_id, year FROM spent) y
  ON y.customer_source_id = s.customer_source_id
LEFT JOIN won ON won.customer_source_id = y.customer_source_id AND won.year = y.year
LEFT JOIN spent ON spent.customer_source_id = y.customer_source_id AND spent.year = y.year
"""


def channel_acquisition_cost(sources: DataFrame, customers: DataFrame, policies: DataFrame,
                             journal: DataFrame) -> DataFrame:
    """Advertising spend per newly won policyholder, by acquisition channel and year.

    A customer is won in the year their first policy starts.  Spend is the sum
    of the channel's bills entered that year, credits included.  Unknown
    channels and undated bills are left out.
    """
    first = policies.groupBy("customer_id").agg(F.year(F.min("start_date")).alias("year")).dropna()
    won = (customers.select("customer_id", "customer_source_id").join(first, "customer_id")
           .select("customer_source_id", "year", F.lit(1).alias("_won"), F.lit(None).cast("decimal(19,4)").alias("amount")))
    bills = (journal.filter(F.col("customer_source_id").isNotNull() & F.col("entry_date").isNotNull())
             .select("customer_source_id", F.year("entry_date").alias("year"), F.lit(0).alias("_won"), "amount"))
    per_year = (won.unionByName(bills).groupBy("customer_source_id", "year")
                .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("spend"),
                     F.sum("_won").alias("new_customers")))
    return (sources.select("customer_source_id", "source_name").join(per_year, "customer_source_id")
            .withColumn("cost_per_customer", F.when(F.col("new_customers") > 0,
                                                    F.col("spend").cast("double") / F.col("new_customers"))))


POLICY_LAPSE_BY_SOURCE_SQL = """
WITH v AS (SELECT * FROM case_portal WHERE customer_id IS NOT NULL AND house_id IS NOT NULL
           AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
j AS (SELECT v.case_id, v.customer_id,
             EXISTS (SELECT 1 FROM v q WHERE q.customer_id = v.customer_id AND q.house_id = v.house_id
                     AND q.start_date > v.start_date AND q.start_date <= v.end_date + INTERVAL 30 DAY
                     AND q.end_date > v.end_date) AS renewed
      FROM v WHERE v.end_date + INTERVAL 30 DAY <= DATE '2024-06-30')
SELECT c.customer_source_id, count(*) AS judged_policies,
       count(*) FILTER (WHERE NOT j.renewed) AS lapsed_policies,
       CAST(count(*) FILTER (WHERE NOT j.renewed) AS DOUBLE) / count(*) AS lapse_rate
FROM j LEFT JOIN customer_info c ON c.customer_id = j.customer_id
GROUP BY c.customer_source_id
"""

RENEWAL_WINDOW_DAYS = 30


def policy_lapse_by_source(policies: DataFrame, customers: DataFrame,
                           as_of: dt.date = dt.date(2024, 6, 30),
                           window_days: int = RENEWAL_WINDOW_DAYS) -> DataFrame:
    """Share of policies per acquisition channel that were not renewed.

    A policy (with customer, house and a valid term) is renewed when another
    policy of the same customer and house starts after it, no later than
    ``window_days`` after its end, and ends after it.  Only policies whose
    window closed by ``as_of`` are judged.
    """
    v = policies.filter(F.col("customer_id").isNotNull() & F.col("house_id").isNotNull()
                        & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                        & (F.col("start_date") <= F.col("end_date")))
    closed = v.filter(F.date_add("end_date", window_days) <= F.lit(as_of)).select(
        "customer_id", "house_id", "start_date", "end_date")
    other = v.select(*[F.col(c).alias(f"_{c}") for c in closed.columns])
    follows = ((F.col("customer_id") == F.col("_customer_id")) & (F.col("house_id") == F.col("_house_id"))
               & (F.col("_start_date") > F.col("start_date")) & (F.col("_end_date") > F.col("end_date"))
               & (F.col("_start_date") <= F.date_add("end_date", window_days)))
    judged = (closed.join(other, follows, "left_semi").withColumn("_renewed", F.lit(True))
              .unionByName(closed.join(other, follows, "left_anti").withColumn("_renewed", F.lit(False))))
    channel = customers.select("customer_id", "customer_source_id")
    return (judged.join(channel, "customer_id", "left")
            .groupBy("customer_source_id")
            .agg(F.count(F.lit(1)).alias("judged_policies"),
                 F.count(F.when(~F.col("_renewed"), 1)).alias("lapsed_policies"))
            .withColumn("lapse_rate", F.col("lapsed_policies") / F.col("judged_policies")))
