"""Data-steward views: repeated customers, addresses and their merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import loose_text

DUPLICATE_CUSTOMERS_SQL = """
SELECT trim(ssn) AS ssn, birth_date, list_sort(list(DISTINCT customer_id)) AS customer_ids,
       count(DISTINCT customer_id) AS customers, min(customer_id) AS survivor_id
FROM customer_info WHERE trim(ssn) IS NOT NULL AND birth_date IS NOT NULL
GROUP BY trim(ssn), birth_date HAVING count(DISTINCT customer_id) >= 2
"""


def _identified(customers: DataFrame) -> DataFrame:
    """Customers with an SSN (without surrounding blanks) and a birth date."""
    return (customers.select(F.trim("ssn").alias("ssn"), "birth_date", "customer_id")
            .filter(F.col("ssn").isNotNull() & F.col("birth_date").isNotNull()))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers entered more than once: same SSN (without surrounding blanks) and birth date."""
    groups = _identified(customers).groupBy("ssn", "birth_date").agg(
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    return (groups.filter(F.size("customer_ids") >= 2)
            .select("ssn", "birth_date", "customer_ids",
                    F.size("customer_ids").cast("long").alias("customers"),
                    F.col("customer_ids")[0].alias("survivor_id")))


def survivor_map(customers: DataFrame) -> DataFrame:
    """(customer_id, survivor_id) for every duplicate customer that is not its group's survivor.

    A group is never gathered, however many customers share a placeholder number and date.
    """
    keyed = _identified(customers)
    survivors = keyed.groupBy("ssn", "birth_date").agg(F.min("customer_id").alias("survivor_id"))
    return (keyed.join(survivors, ["ssn", "birth_date"]).filter(F.col("customer_id") != F.col("survivor_id"))
            .select("customer_id", "survivor_id").distinct())


MERGE_CUSTOMER_DUPLICATES_SQL = """
WITH g AS (""" + DUPLICATE_CUSTOMERS_SQL + """),
m AS (SELECT unnest(customer_ids) AS customer_id, survivor_id FROM g)
SELECT 'case_portal' AS table_name, p.case_id AS row_id, p.customer_id AS old_customer_id, m.survivor_id AS new_customer_id
FROM case_portal p JOIN m ON m.customer_id = p.customer_id WHERE m.customer_id <> m.survivor_id
UNION ALL
SELECT 'claim_history', c.claim_id, c.customer_id, m.survivor_id
FROM claim_history c JOIN m ON m.customer_id = c.customer_id WHERE m.customer_id <> m.survivor_id
"""


def merge_customer_duplicates(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Policies and claims to repoint from a duplicate customer to its group's survivor."""
    moves = survivor_map(customers).withColumnRenamed("customer_id", "old_customer_id")

    def repoint(rows: DataFrame, table: str, id_col: str) -> DataFrame:
        return (rows.select(F.col(id_col).alias("row_id"), F.col("customer_id").alias("old_customer_id"))
                .join(moves, "old_customer_id")
                .select(F.lit(table).alias("table_name"), "row_id", "old_customer_id",
                        F.col("survivor_id").alias("new_customer_id")))

    return repoint(policies, "case_portal", "case_id").unionByName(
        repoint(claims, "claim_history", "claim_id"))


def apply_customer_merge(customers: DataFrame, policies: DataFrame,
                         claims: DataFrame) -> dict[str, DataFrame]:
    """The three tables after the merge: references repointed, merged customers removed.

    Running the merge again on its own output changes nothing, because no
    duplicate group is left.
    """
    moves = survivor_map(customers)

    def repoint(rows: DataFrame) -> DataFrame:
        cols = rows.columns
        return (rows.join(moves, "customer_id", "left")
                .withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
                .select(*cols))

    return {
        "customer_info": customers.join(moves.select("customer_id"), "customer_id", "left_anti")
                                  .select(*customers.columns),
        "case_portal": repoint(policies),
        "claim_history": repoint(claims),
    }


DUPLICATE_ADDRESSES_SQL = """
WITH n AS (SELECT address_id,
  regexp_replace(lower(trim(address_line1)), ' +', ' ', 'g') AS l1,
  regexp_replace(lower(trim(address_line2)), ' +', ' ', 'g') AS l2,
  regexp_replace(lower(trim(city)), ' +', ' ', 'g') AS ct,
  regexp_replace(lower(trim(zipcode)), ' +', ' ', 'g') AS zp FROM address)
SELECT l1 AS line1, zp AS zipcode, list_sort(list(DISTINCT address_id)) AS address_ids,
       count(DISTINCT address_id) AS addresses, min(address_id) AS survivor_id
FROM n GROUP BY l1, l2, ct, zp HAVING count(DISTINCT address_id) >= 2
"""


def duplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses stored more than once under different ids, compared loosely (state ignored)."""
    keyed = addresses.select("address_id", loose_text("address_line1").alias("line1"),
                             loose_text("address_line2").alias("_line2"),
                             loose_text("city").alias("_city"), loose_text("zipcode").alias("zipcode"))
    groups = keyed.groupBy("line1", "_line2", "_city", "zipcode").agg(
        F.array_sort(F.collect_set("address_id")).alias("address_ids"))
    return (groups.filter(F.size("address_ids") >= 2)
            .select("line1", "zipcode", "address_ids",
                    F.size("address_ids").cast("long").alias("addresses"),
                    F.col("address_ids")[0].alias("survivor_id")))
