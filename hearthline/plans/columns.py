"""The computed columns shown on their own: one row per base row, key plus value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearthline.functions.derived import with_claim_count, with_crime_rate, with_possession_value

WITH_POSSESSION_VALUE_SQL = """
SELECT h.house_id, CAST(coalesce(sum(p.value), 0) AS DECIMAL(19,4)) AS internal_possession_value
FROM house_info h LEFT JOIN internal_possession p ON p.house_id = h.house_id GROUP BY h.house_id
"""

WITH_CRIME_RATE_SQL = """
SELECT a.address_id, a.zipcode, e.crime_rate
FROM address a LEFT JOIN community_environment e ON lower(rtrim(e.zipcode)) = lower(rtrim(a.zipcode))
"""

WITH_CLAIM_COUNT_SQL = """
SELECT h.house_id, count(DISTINCT c.claim_id) AS claim_count
FROM house_info h LEFT JOIN claim_history c ON c.house_id = h.house_id GROUP BY h.house_id
"""


def possession_value(houses: DataFrame, possessions: DataFrame) -> DataFrame:
    """house_id and the summed value of the house's valuables (0 when none)."""
    return with_possession_value(houses.select("house_id"), possessions)


def crime_rate(addresses: DataFrame, community: DataFrame) -> DataFrame:
    """address_id, zipcode and the crime rate of the matching zip (null when unknown)."""
    return with_crime_rate(addresses.select("address_id", "zipcode"), community)


def claim_count(houses: DataFrame, claims: DataFrame) -> DataFrame:
    """house_id and the number of distinct claims filed on the house (0 when none)."""
    return with_claim_count(houses.select("house_id"), claims)
