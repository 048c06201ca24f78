"""All-or-nothing writes to stored tables.

A write is checked in full before anything is written: the batch is
materialised once (checkpointed to shared storage) so that the check and
the write see the same rows, every rule is counted in one aggregate, and only
when every count is zero is the batch written.  A refused write raises
``WriteRejected`` naming each failing rule and its count, and leaves the
stored table untouched.  Rules see only the rows being written, so old bad
rows never block a new write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.text import key_form, trimmed_length
from hearthline.operators.rules import rule_flags, table_rules
from hearthline.session import ensure_checkpoint_dir
from hearthline.sources.files import path_exists
from hearthline.sources.tables import MAX_TEXT, TABLES


class WriteRejected(Exception):
    """A guarded write was refused; ``counts`` maps each rule to its violation count."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        failing = ", ".join(f"{r}={n}" for r, n in counts.items() if n > 0)
        super().__init__(f"write to {table} rejected: {failing}")


def _report(spark: SparkSession, counts: dict[str, int], amount_col: str, amount: int) -> DataFrame:
    outcome = "rejected" if any(n > 0 for n in counts.values()) else "accepted"
    rows = [(r, int(n), outcome, 0 if outcome == "rejected" else int(amount)) for r, n in counts.items()]
    return spark.createDataFrame(rows, f"rule string, violations bigint, outcome string, {amount_col} bigint")


def read_stored(spark: SparkSession, name: str, path: str) -> DataFrame | None:
    return spark.read.schema(TABLES[name].schema).parquet(path) if path_exists(spark, path) else None


def check_insert(name: str, batch: DataFrame, stored: DataFrame | None,
                 parents: Mapping[str, DataFrame], claims: DataFrame | None = None) -> dict[str, int]:
    """Violation count per rule for inserting ``batch`` next to ``stored`` rows."""
    flagged = rule_flags(name, batch, parents, existing=stored, claims=claims)
    rules = table_rules(name, with_claim_cap=claims is not None)
    row = flagged.agg(*[F.count(F.when(F.col(f"_rule_{r}"), 1)).alias(r) for r in rules]).first()
    return {r: int(row[r]) for r in rules}


def guarded_insert(spark: SparkSession, name: str, batch: DataFrame, stored_path: str,
                   parents: Mapping[str, DataFrame], claims: DataFrame | None = None) -> DataFrame:
    """Append ``batch`` to the table at ``stored_path`` only if every row passes every rule.

    Returns the per-rule report (all counts zero).  Raises ``WriteRejected``
    with the counts when any rule fails; nothing is written then.
    """
    ensure_checkpoint_dir(spark)
    spec = TABLES[name]
    fixed = batch.select(*[F.col(c).cast(spec.type_of(c)) for c in spec.columns]).checkpoint()
    stored = read_stored(spark, name, stored_path)
    counts = check_insert(name, fixed, stored, parents, claims)
    if any(n > 0 for n in counts.values()):
        raise WriteRejected(name, counts)
    written = fixed.count()
    fixed.write.mode("append").parquet(stored_path)
    return _report(spark, counts, "rows_written", written)


def insert_report(spark: SparkSession, name: str, batch: DataFrame, stored_path: str,
                  parents: Mapping[str, DataFrame], claims: DataFrame | None = None) -> DataFrame:
    """Run ``guarded_insert`` and return its report whether the batch was accepted or not."""
    try:
        return guarded_insert(spark, name, batch, stored_path, parents, claims)
    except WriteRejected as refused:
        return _report(spark, refused.counts, "rows_written", 0)


def key_forms(rows: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``rows`` with ``_key0``, ``_key1``...: the key of table ``name`` in comparison form.

    ``columns`` names the columns that hold the key, if not those of the table.
    """
    spec = TABLES[name]
    return rows.select("*", *[(key_form(c) if spec.is_text(k) else F.col(c)).alias(f"_key{i}")
                              for i, (c, k) in enumerate(zip(columns or spec.key, spec.key))])


def guarded_update(spark: SparkSession, name: str, changes: DataFrame, stored_path: str,
                   output_path: str, parents: Mapping[str, DataFrame] | None = None,
                   claims: DataFrame | None = None) -> DataFrame:
    """Apply keyed value changes and write the result as a new table version at ``output_path``.

    ``changes`` holds the key columns and the columns to set (a null sets the
    value to null).  Refused when a change key repeats, a key is not stored,
    or a changed row breaks a rule on a column that is set: text length,
    references, zero payment, the crime limit of an address, the claim cap of
    a policy.  ``parents`` (and ``claims`` for the cap) must hold every table
    that those rules look up.  Keys cannot change; text keys are compared
    ignoring case and trailing blanks.  Returns the per-rule report; rules on
    lengths and references are listed only when broken.
    """
    ensure_checkpoint_dir(spark)
    spec, parents = TABLES[name], parents or {}
    setting = [c for c in changes.columns if c not in spec.key]
    unknown_cols = [c for c in setting if c not in spec.columns]
    if unknown_cols:
        raise ValueError(f"{name}: cannot set unknown columns {unknown_cols}")
    references = [fk for fk in spec.foreign_keys if fk.column in setting]
    needed = {fk.parent for fk in references} - set(parents)
    if name == "case_portal" and "house_id" in setting and claims is None:
        needed.add("claim_history")
    if needed:
        raise ValueError(f"{name}: setting {setting} needs the tables {sorted(needed)}")
    stored = read_stored(spark, name, stored_path)
    if stored is None:
        raise FileNotFoundError(stored_path)
    forms = [f"_key{i}" for i in range(len(spec.key))]
    fixed = key_forms(changes.select(*[F.col(c).cast(spec.type_of(c)) for c in changes.columns]), name).checkpoint()
    repeats = fixed.groupBy(*forms).count().filter("count > 1")
    unknown = fixed.join(key_forms(stored, name).select(*forms), forms, "left_anti")
    renamed = (fixed.select(*forms, F.lit(True).alias("_changed"), *[F.col(c).alias(f"_new_{c}") for c in setting])
               .dropDuplicates(forms))
    updated = key_forms(stored, name).join(renamed, forms, "left").select(
        *[(F.when(F.col("_changed"), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in setting else F.col(c))
          .alias(c) for c in spec.columns], F.coalesce("_changed", F.lit(False)).alias("_changed"))
    changed_rows = updated.filter("_changed").drop("_changed")
    counts = {"duplicate_change_key": repeats.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0],
              "unknown_key": unknown.count()}
    always, if_broken = [], [fk.rule for fk in references]
    if name == "payment":
        always.append("zero_payment")
    if name == "address" and "zipcode" in setting:
        always.append("high_crime")
    if name == "case_portal" and "house_id" in setting:
        always.append("claim_cap")
    flagged = rule_flags(name, changed_rows, {fk.parent: parents[fk.parent] for fk in references}, claims=claims)
    too_long = [F.coalesce(trimmed_length(c) > MAX_TEXT, F.lit(False)) for c in spec.string_columns if c in setting]
    row = flagged.agg(F.count(F.lit(1)).alias("changed"),
                      F.count(F.when(F.greatest(*too_long, F.lit(False), F.lit(False)), 1)).alias("max_length"),
                      *[F.count(F.when(F.col(f"_rule_{r}"), 1)).alias(r) for r in always + if_broken]).first()
    counts |= {r: row[r] for r in always} | {r: row[r] for r in ["max_length", *if_broken] if row[r]}
    if not any(counts.values()):
        updated.drop("_changed").write.mode("errorifexists").parquet(output_path)
    return _report(spark, counts, "rows_changed", row["changed"])


def referencing_children(name: str) -> list[tuple[str, str, str]]:
    """(child table, child column, parent column) for every reference to table ``name``."""
    return [(child, fk.column, fk.parent_column) for child, spec in TABLES.items()
            for fk in spec.foreign_keys if fk.parent == name]


def guarded_delete(spark: SparkSession, name: str, stored: DataFrame, keys: DataFrame,
                   children: Mapping[str, DataFrame], output_path: str,
                   blocking_column: str = "blocking_rows") -> DataFrame:
    """Delete rows by key, refusing the whole request while any child row refers to one of them.

    Returns one row per distinct requested key with the number of child rows
    referring to it and the common outcome.  When allowed, the table less the
    requested keys is written to ``output_path``; when refused nothing is
    written.  Text keys are compared ignoring case and trailing blanks.
    """
    ensure_checkpoint_dir(spark)
    spec = TABLES[name]
    forms = [f"_key{i}" for i in range(len(spec.key))]

    requested = keys.select(*[F.col(k).cast(spec.type_of(k)) for k in spec.key]).dropna()
    requested = key_forms(requested, name).dropDuplicates(forms).checkpoint()
    per_key = requested.withColumn(blocking_column, F.lit(0).cast("long"))
    references = referencing_children(name)  # only tables with a one-column key have any
    if references:
        blockers = [key_forms(children[child].select(column), name, [column]).select(*forms)
                    for child, column, _ in references]
        totals = (reduce(DataFrame.unionAll, blockers).join(requested, forms, "left_semi")
                  .groupBy(*forms).agg(F.count(F.lit(1)).alias("_n")))
        per_key = requested.join(totals, forms, "left").select(
            *spec.key, *forms, F.coalesce("_n", F.lit(0)).cast("long").alias(blocking_column))
    per_key = per_key.checkpoint()
    refused = per_key.filter(F.col(blocking_column) > 0).limit(1).count() > 0
    if not refused:
        left = key_forms(stored, name).join(requested.select(*forms), forms, "left_anti")
        left.select(*stored.columns).write.mode("errorifexists").parquet(output_path)
    return per_key.drop(*forms).withColumn("outcome", F.lit("refused" if refused else "deleted"))


# Expected result of inserting the whole payment table into an empty stored table.
GUARDED_INSERT_SQL = """
WITH c AS (
  SELECT 1 AS o, 'not_null' AS rule, count(*) FILTER (WHERE payment_id IS NULL) AS violations FROM payment
  UNION ALL SELECT 2, 'max_length', count(*) FILTER (WHERE length(rtrim(payment_status)) > 40) FROM payment
  UNION ALL SELECT 3, 'primary_key', count(*) FROM payment
    WHERE payment_id IN (SELECT payment_id FROM payment GROUP BY payment_id HAVING count(*) > 1)
  UNION ALL SELECT 4, 'foreign_key_claim', count(*) FROM payment p WHERE p.claim_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM claim_history c WHERE c.claim_id = p.claim_id)
  UNION ALL SELECT 5, 'foreign_key_coverage', count(*) FROM payment p WHERE p.coverage_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM coverage_options o WHERE o.coverage_id = p.coverage_id)
  UNION ALL SELECT 6, 'zero_payment', count(*) FILTER (WHERE amount_paid = 0) FROM payment)
SELECT rule, violations,
  CASE WHEN (SELECT max(violations) FROM c) > 0 THEN 'rejected' ELSE 'accepted' END AS outcome,
  CASE WHEN (SELECT max(violations) FROM c) > 0 THEN 0 ELSE (SELECT count(*) FROM payment) END AS rows_written
FROM c
"""
