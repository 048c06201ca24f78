"""Computed columns of the customer, house and address tables.

Each function takes a whole table and returns it with one column added; the
row count never changes.  Lookups into other tables are written as joins to
pre-aggregated, keyed sides, so a house with many claims or valuables never
multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import key_form
from hearthline.sources.tables import MAX_TEXT, MONEY

HOURS_PER_YEAR = 8766  # an age year is 365.25 days of 24 hours
DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 12, 0, 0)


def age_expr(birth_date: str | Column, as_of: dt.datetime | None = DEFAULT_AS_OF) -> Column:
    """Whole years of 8766 hours from midnight of ``birth_date`` to ``as_of`` (None: now), truncated toward zero."""
    born = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    moment = F.localtimestamp() if as_of is None else F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hours = F.timestamp_diff("HOUR", born.cast("timestamp_ntz"), moment)
    # Integral division truncates toward zero, so a future birth date gives 0 or a negative age.
    return (hours.cast("long") / F.lit(HOURS_PER_YEAR)).cast("int")


def with_age(customers: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF,
             column: str = "age") -> DataFrame:
    """Add the customer's age in years of 8766 hours as of ``as_of`` (no time zone; None: the current time)."""
    return customers.withColumn(column, age_expr("birth_date", as_of))


WITH_EMAIL_ADDRESS_SQL = f"""
SELECT c.customer_id, coalesce(substring(d.email_address, 1, {MAX_TEXT}), '') AS email_address
FROM customer_info c LEFT JOIN email_directory d ON d.business_entity_id = c.customer_id
"""


def with_email_address(customers: DataFrame, directory: DataFrame,
                       id_column: str = "business_entity_id",
                       email_column: str = "email_address") -> DataFrame:
    """Add ``email_address`` looked up by customer id in an outside directory.

    A missing entry or a null address gives ''; the value is cut to 40
    characters.  A directory id listed more than once is an error, raised only
    for ids that a customer uses.
    """
    per_id = (directory.groupBy(F.col(id_column).alias("_dir_id"))
              .agg(F.count(F.lit(1)).alias("_entries"), F.first(email_column).alias("_email")))
    joined = customers.join(per_id, customers["customer_id"] == per_id["_dir_id"], "left")
    email = F.when(F.col("_entries") > 1,
                   F.raise_error(F.concat(F.lit("several directory entries for customer "),
                                          F.col("customer_id").cast("string"))))
    email = email.otherwise(F.coalesce(F.substring(F.col("_email"), 1, MAX_TEXT), F.lit("")))
    return joined.withColumn("email_address", email.cast("string")).drop("_dir_id", "_entries", "_email")


def possession_totals(possessions: DataFrame) -> DataFrame:
    """Total value of the valuables per house_id (nulls skipped)."""
    return possessions.groupBy("house_id").agg(F.sum("value").alias("_possession_sum"))


def with_possession_value(houses: DataFrame, possessions: DataFrame,
                          column: str = "internal_possession_value") -> DataFrame:
    """Add the summed value of the house's valuables; 0 when it has none or only nulls."""
    totals = possession_totals(possessions)
    return (houses.join(totals, "house_id", "left")
            .withColumn(column, F.coalesce(F.col("_possession_sum"), F.lit(0)).cast(MONEY))
            .drop("_possession_sum"))


def zip_hazards(community: DataFrame, columns: tuple[str, ...] = (
        "crime_rate", "earthquake_rate", "fire_rate", "flood_freq")) -> DataFrame:
    """The community table keyed by the comparison form of its zip code."""
    return community.select(key_form("zipcode").alias("_zip_key"),
                            F.col("zipcode").alias("_zip_stored"), *columns)


def with_crime_rate(rows: DataFrame, community: DataFrame, zip_column: str = "zipcode",
                    column: str = "crime_rate") -> DataFrame:
    """Add the crime rate of the row's zip code; null for a null, unknown or unrated zip."""
    hz = zip_hazards(community, ("crime_rate",)).withColumnRenamed("crime_rate", "_rate")
    joined = rows.join(hz, key_form(rows[zip_column]) == hz["_zip_key"], "left")
    return joined.withColumn(column, F.col("_rate")).drop("_zip_key", "_zip_stored", "_rate")


def claim_counts(claims: DataFrame) -> DataFrame:
    """Distinct non-null claim ids per house.

    claim_id is the key of claim_history (unique, never null), so counting the
    house's claim rows counts its distinct claims in a single shuffle.
    """
    return (claims.filter(F.col("house_id").isNotNull())
            .groupBy("house_id").agg(F.count("claim_id").alias("claim_count")))


def with_claim_count(houses: DataFrame, claims: DataFrame, column: str = "claim_count") -> DataFrame:
    """Add the number of distinct claims filed on the house, whatever their date; 0 if none."""
    counts = claim_counts(claims).withColumnRenamed("claim_count", "_claims")
    return (houses.join(counts, "house_id", "left")
            .withColumn(column, F.coalesce(F.col("_claims"), F.lit(0)).cast("long"))
            .drop("_claims"))


def house_zip(houses: DataFrame, addresses: DataFrame) -> DataFrame:
    """Houses with the zip code stored on their address (null when there is none)."""
    addr = addresses.select(F.col("address_id").alias("_addr_id"), F.col("zipcode").alias("_addr_zip"))
    return (houses.join(addr, houses["address_id"] == addr["_addr_id"], "left")
            .drop("_addr_id").withColumnRenamed("_addr_zip", "address_zipcode"))
