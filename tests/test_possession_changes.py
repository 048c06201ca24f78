"""The change feed of the valuables table against applying its changes one at a time."""

from collections import Counter

import pytest

from hearthline import jobs
from hearthline.operators import changes
from hearthline.sources.tables import FEEDS, TABLES, Tables
from tests.conftest import data_dir


def one_by_one(feed, stored, houses):
    def key(house, name):
        return house, name.rstrip(" ").lower()

    present = {key(r.house_id, r.item_name) for r in stored if r.item_name is not None}
    latest = {}
    for c in sorted(feed, key=lambda r: r.change_id):
        action = (c.action or "").strip(" ").lower()
        if c.house_id not in houses or c.item_name is None or len(c.item_name.rstrip(" ")) > 40:
            continue
        item = key(c.house_id, c.item_name)
        if action not in ("enter", "update", "delete") or (item in present) == (action == "enter"):
            continue
        if action == "delete":
            present.discard(item)
            latest[item] = None
        else:
            present.add(item)
            latest[item] = (c.house_id, c.item_name, c.value)
    rows = [tuple(r) for r in stored if r.item_name is None or key(r.house_id, r.item_name) not in latest]
    return Counter(rows + [r for r in latest.values() if r is not None])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_equal_one_by_one(spark, folder):
    t = Tables(spark, data_dir(folder))
    expected = one_by_one(t.possession_change.collect(), t.internal_possession.collect(),
                          {r.house_id for r in t.house_info.select("house_id").collect()})
    found = Counter(tuple(r) for r in jobs.apply_possession_changes(spark, data_dir(folder)).collect())
    assert found == expected


def test_reasons_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(changes, "CHANGES_PER_BUCKET", 2)
    # Made-up changes to one house with a stored ring.
    feed = spark.createDataFrame([
        (1, 1, "Ring", "enter", None), (2, 1, "ring ", "Delete", None), (3, 1, "ring", "update", None),
        (4, 1, "RING", "enter", None), (5, 1, "ring", "enter", None), (6, 2, "ring", "enter", None),
        (7, 1, "vase", "swap", None), (8, None, "vase", "enter", None), (9, 1, "v" * 41, "enter", None),
        (10, 1, "ring", "delete", None), (11, 1, "ring", "delete", None)], FEEDS["possession_change"])
    stored = spark.createDataFrame([(1, "ring", None)], TABLES["internal_possession"].schema)
    houses = spark.createDataFrame([(1,)], "house_id bigint")
    reasons = {r.change_id: r.reason for r in changes.judge_possession_changes(feed, stored, houses).collect()}
    assert reasons == {1: "item_exists", 2: None, 3: "item_missing", 4: None, 5: "item_exists", 6: "unknown_house",
                       7: "unknown_action", 8: "missing_key", 9: "name_too_long", 10: None, 11: "item_missing"}
