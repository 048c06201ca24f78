"""Connected components of members linked through shared hubs.

Members (customers) are linked when they share a hub (an address or a
house).  Instead of pairing every two members of a hub, which would be
quadratic in a busy hub, labels flow through the hubs: each hub takes the
smallest label of its members, each member takes the smallest label of its
hubs, and each member then also adopts the label of its label (pointer
jumping), which shortens long chains.  Every step is a partial aggregate or
an equi-join; the loop stops when no label changes, and lineage is cut with
a reliable checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.operators.skew import DEFAULT_HOT_ROWS, hot_keys
from hearthline.session import ensure_checkpoint_dir

LOOKUP_COPIES = 64  # most members may share one label; its lookup is spread over this many parts


def hub_components(members: DataFrame, memberships: DataFrame, member: str = "member",
                   hub: str = "hub", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Label each member with the smallest member id of its connected group.

    ``members`` has one column ``member`` (ids, any number of rows);
    ``memberships`` has (``member``, ``hub``) pairs.  Memberships of unknown
    members are ignored; a member without hubs is its own group.  Returns
    (``member``, ``component``).
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = members.select(F.col(member).alias("m")).filter(F.col("m").isNotNull()).distinct()
    raw_links = (memberships.select(F.col(member).alias("m"), F.col(hub).alias("h"))
                 .filter(F.col("m").isNotNull() & F.col("h").isNotNull())
                 .join(nodes, "m", "left_semi").distinct())
    # Busy hubs are found once; their links are spread over salt buckets and each
    # round copies the hub's label to every bucket, so no task holds a whole busy hub.
    busy = hot_keys(raw_links, ["h"], hot_rows).checkpoint()
    links = (raw_links.join(busy, "h", "left")
             .withColumn("_salt", F.pmod(F.xxhash64("m"), F.coalesce("_splits", F.lit(1))).cast("int"))
             .drop("_splits").checkpoint())
    labels = nodes.select("m", F.col("m").alias("label")).checkpoint()
    while True:
        hub_min = (links.join(labels, "m").groupBy("h").agg(F.min("label").alias("hub_label"))
                   .join(busy, "h", "left")
                   .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_splits", F.lit(1)) - 1)))
                   .drop("_splits"))
        via_hubs = links.join(hub_min, ["h", "_salt"]).groupBy("m").agg(F.min("hub_label").alias("cand"))
        stepped = (labels.join(via_hubs, "m", "left")
                   .select("m", F.least("label", F.coalesce("cand", "label")).alias("label")))
        # Only labels in use that have a smaller label themselves are worth looking up: few, and soon none.
        parent = (stepped.filter("label < m").select(F.col("m").alias("label"), F.col("label").alias("grand"))
                  .join(stepped.select("label").distinct(), "label", "left_semi")
                  .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_COPIES - 1)))))
        jumped = (stepped.withColumn("_part", F.pmod(F.xxhash64("m"), F.lit(LOOKUP_COPIES)).cast("int"))
                  .join(parent, ["label", "_part"], "left")
                  .select("m", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "m")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("m").alias(member), F.col("label").alias("component"))


HUB_ADDRESS, HUB_HOUSE = 1, 2


def household_components(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Households: customers linked through a shared address or a shared house.

    A customer's address comes from customer_info; a customer is on a house
    when a policy or a claim names both.  Returns (customer_id, component_id).
    """
    on_address = customers.select(
        "customer_id", F.struct(F.lit(HUB_ADDRESS).alias("kind"), F.col("address_id").alias("id")).alias("hub")
    ).filter(F.col("hub.id").isNotNull())
    on_house = (policies.select("customer_id", "house_id").unionByName(claims.select("customer_id", "house_id"))
                .filter(F.col("house_id").isNotNull())
                .select("customer_id", F.struct(F.lit(HUB_HOUSE).alias("kind"), F.col("house_id").alias("id"))
                        .alias("hub")))
    comps = hub_components(customers.select(F.col("customer_id").alias("member")),
                           on_address.unionByName(on_house).withColumnRenamed("customer_id", "member"))
    return comps.select(F.col("member").alias("customer_id"), F.col("component").alias("component_id"))
