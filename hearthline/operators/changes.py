"""Applying a feed of entries, updates and deletions to the valuables table.

Changes apply one by one in the order of their ids, yet no change has to wait
for the one before it.  After an entry an item exists, whether the entry was
accepted or refused because the item was there already; after a deletion it
does not.  So the last entry or deletion before a change tells whether its
item exists at that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.text import category, key_form, trimmed_length
from hearthline.operators.ordered import prefix_max
from hearthline.session import ensure_checkpoint_dir
from hearthline.sources.tables import MAX_TEXT

CHANGES_PER_BUCKET = 65_536
ITEM = ["house_id", "_item"]


def judge_possession_changes(changes: DataFrame, stored: DataFrame, houses: DataFrame) -> DataFrame:
    """The changes with ``reason``: why each is refused, or null if it is accepted.

    Reasons: missing_key, name_too_long, unknown_house, unknown_action,
    item_exists (entered again) and item_missing (updated or deleted without
    being there).
    """
    known = houses.select(F.col("house_id").alias("_house")).distinct()
    action = category("action")
    flaw = (F.when(F.col("house_id").isNull() | F.col("item_name").isNull(), "missing_key")
            .when(trimmed_length("item_name") > MAX_TEXT, "name_too_long")
            .when(F.col("_house").isNull(), "unknown_house")
            .when(action.isNull() | ~action.isin("enter", "update", "delete"), "unknown_action"))
    read = (changes.join(known, F.col("house_id") == F.col("_house"), "left")
            .select(*changes.columns, key_form("item_name").alias("_item"), action.alias("_action"), flaw.alias("reason")))
    at_first = stored.select("house_id", key_form("item_name").alias("_item")).dropna().distinct().withColumn("_stored", F.lit(True))
    sound = (read.filter(F.col("reason").isNull()).join(at_first, ITEM, "left")
             .withColumn("_bucket", F.floor(F.col("change_id") / CHANGES_PER_BUCKET))
             .withColumn("_sets", F.when(F.col("_action") != "update",
                                         F.struct("change_id", (F.col("_action") == "enter").alias("exists")))))
    placed = prefix_max(sound, ITEM, "_bucket", ["change_id"], "_sets", "_last")
    exists = F.coalesce("_last.exists", "_stored", F.lit(False))
    clash = (F.when((F.col("_action") == "enter") & exists, "item_exists")
             .when((F.col("_action") != "enter") & ~exists, "item_missing"))
    return (placed.withColumn("reason", clash).select(*read.columns)
            .unionByName(read.filter(F.col("reason").isNotNull())))


def apply_possession_changes(changes: DataFrame, stored: DataFrame, houses: DataFrame, table_path: str,
                             refused_path: str) -> DataFrame:
    """Write the valuables table after all changes to ``table_path``, and refused changes with their reason.

    An item with an accepted change has one row, as its last accepted change
    wrote it, or none if that was a deletion.  All other stored rows stay as
    they are.  ``stored`` is only read.  Returns the new table.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    judged = judge_possession_changes(changes, stored, houses).checkpoint()
    judged.filter(F.col("reason").isNotNull()).select(*changes.columns, "reason").write.parquet(refused_path)
    last = (judged.filter(F.col("reason").isNull()).groupBy(*ITEM)
            .agg(F.max(F.struct("change_id", "_action", "item_name", "value")).alias("_last")))
    written = last.filter("_last._action <> 'delete'").select("house_id", "_last.item_name", "_last.value")
    untouched = (stored.withColumn("_item", key_form("item_name")).join(last.select(*ITEM), ITEM, "left_anti")
                 .select(*written.columns))
    untouched.unionByName(written).write.parquet(table_path)
    return changes.sparkSession.read.schema(stored.select(*written.columns).schema).parquet(table_path)
