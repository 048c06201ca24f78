"""Customers entered more than once with typing errors.

Three texts tell customers apart: social security number, name and birth date. Two entries belong
together if at most two single-character edits, over all three texts, turn one into the other. So at
least one text is equal, and either a second one is too, or the other two differ by one edit each.
Texts one edit apart share a form with one character left out. That gives a few keys for each entry
under which every such pair meets, and no key is a common name, number or date alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.graph import hub_components
from hearthline.operators.skew import repeated

TEXTS = ("ssn", "name", "born")
EDITS = 2


def shortened(text: str, left_out: int) -> str:
    """SQL for the distinct forms of a text with up to ``left_out`` characters left out, itself included."""
    forms = f"array({text})"
    for _ in range(left_out):
        forms = (f"flatten(transform({forms}, t -> concat(array(t), transform(IF(length(t) > 0, sequence(1, length(t)), "
                 f"array()), i -> concat(left(t, i - 1), substr(t, i + 1))))))")
    return f"array_distinct({forms})"


def entries(customers: DataFrame) -> DataFrame:
    """customer_id and the three texts to compare, of customers that have them all."""
    name = F.concat_ws(" ", F.lower(F.trim("first_name")), F.lower(F.trim("last_name")))
    return customers.dropna(subset=["ssn", "first_name", "last_name", "birth_date"]).select(
        "customer_id", F.regexp_replace("ssn", "[^0-9]", "").alias("ssn"), name.alias("name"),
        F.date_format("birth_date", "yyyyMMdd").alias("born"))


def _meeting_keys(nodes: DataFrame) -> DataFrame:
    """Each entry with the keys under which it meets others, and the text that a key leaves open, with its edits."""
    kinds = []
    for open_text in TEXTS:
        first, second = (t for t in TEXTS if t != open_text)
        # The two other texts are equal; the open one may have both edits.
        kinds.append(f"array(named_struct('key', xxhash64('{open_text}', {first}, {second}), 'open', {open_text}, 'edits', {EDITS}))")
    for equal, near, open_text in (("ssn", "born", "name"), ("name", "ssn", "born"), ("born", "ssn", "name")):
        # One text is equal; a near one and the open one have an edit each.
        kinds.append(f"transform({shortened(near, 1)}, f -> named_struct('key', xxhash64('{equal}', '{near}', {equal}, f), "
                     f"'open', {open_text}, 'edits', 1))")
    return nodes.select("node", F.explode(F.expr(f"concat({', '.join(kinds)})")).alias("k")).select("node", "k.*")


def similar_entries(nodes: DataFrame, crowd: int = 100) -> DataFrame:
    """Pairs (a, b) of entries (node, ssn, name, born) that at most two edits tell apart; entries are distinct.

    Entries that share a key are compared with each other. Where more than ``crowd`` do, as with
    placeholders for unknown numbers and dates, the open text's shortened forms divide them further.
    """
    keyed = _meeting_keys(nodes)
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = repeated(keyed).join(repeated(sizes), "key")
    crowded = F.col("members") > crowd
    finer = reduce(lambda rest, edits: F.when(F.col("edits") == edits, F.expr(shortened("open", edits))).otherwise(rest),
                   range(1, EDITS + 1), F.array("open"))
    places = met.where(~crowded).select("key", F.lit("").alias("form"), "node").union(
        met.where(crowded).select("key", F.explode(finer).alias("form"), "node")).select(F.xxhash64("key", "form").alias("key"), "node")
    pairs = places.select("key", F.col("node").alias("a")).join(
        repeated(places.select("key", F.col("node").alias("b"))), "key").where("a < b").select("a", "b").distinct()

    def texts(side: str) -> DataFrame:
        return nodes.select(F.col("node").alias(side), *[F.col(t).alias(f"{side}_{t}") for t in TEXTS])

    def edits(text: str) -> Column:
        apart = F.levenshtein(f"a_{text}", f"b_{text}", EDITS)
        return F.when(apart < 0, EDITS + 1).otherwise(apart)  # -1: more than asked for

    return pairs.join(repeated(texts("a")), "a").join(repeated(texts("b")), "b").where(sum(edits(t) for t in TEXTS) <= EDITS).select("a", "b")


def near_duplicate_customers(customers: DataFrame, crowd: int = 100) -> DataFrame:
    """Customers entered more than once, with typing errors or without: customer_id, survivor_id and group size.

    Groups are linked through any of their members; the smallest customer_id survives. Equal entries
    are compared as one.
    """
    found = entries(customers)
    nodes = found.groupBy(*TEXTS).agg(F.min("customer_id").alias("node")).checkpoint()
    links = similar_entries(nodes, crowd).checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("member"), F.struct("a", "b").alias("hub"))
    groups = hub_components(ends.select("member"), ends)
    placed = found.join(repeated(nodes), list(TEXTS)).join(groups.withColumnRenamed("member", "node"), "node", "left").select(
        "customer_id", F.coalesce("component", "node").alias("survivor_id"))
    sizes = placed.groupBy("survivor_id").agg(F.count("*").alias("customers")).where("customers > 1")
    return placed.join(sizes, "survivor_id").select("customer_id", "survivor_id", "customers")
