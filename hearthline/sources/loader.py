"""Bulk load of the twelve tables, parents first, with rejected rows quarantined.

For each table in load order: exact repeated rows count once; every remaining
row is checked against the key and write rules, with references checked
against the parent rows already kept; kept rows are written as the typed
table and rejected rows go to a quarantine folder with the rules they break.
Children therefore only ever see kept parents, and a rejection cascades.
Policies load before claims, so the claim cap refuses no policy at load time.
Raw tables may hold other types than declared, such as text: they are typed
first, and a row with a value that doesn't convert is rejected.
Kept tables are sorted by key within each file, so Parquet row-group
statistics let later key lookups skip most of a file.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.text import key_form
from hearthline.operators.rules import broken_rules, rule_flags
from hearthline.sources.conform import conform_with_flags, failed_columns
from hearthline.sources.tables import TABLE_ORDER, TABLES, TableSpec


def distinct_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Each distinct row once, with ``_copies`` and ``_rule_primary_key`` (another distinct row has the same key).

    Rows are dealt to tasks by key, so copies and rows with equal keys meet
    in one shuffle. Rows without a complete key are spread by their content.
    """
    folded = {f"_key_{c}": key_form(c) for c in spec.key if spec.is_text(c)}
    keys = [f"_key_{c}" if spec.is_text(c) else c for c in spec.key]
    incomplete = F.greatest(*[F.col(c).isNull() for c in spec.key], F.lit(False))
    keyed = raw.withColumns(folded | {"_spread": F.when(incomplete, F.xxhash64(*raw.columns))})
    return (keyed.repartition(*keys, "_spread").groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_same_key", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_spread")))
            .select(*raw.columns, "_copies", (F.col("_spread").isNull() & (F.col("_same_key") > 1)).alias("_rule_primary_key")))


def load_dataset(spark: SparkSession, raw_tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Load every table into ``out_dir/tables/<name>``; quarantine into ``out_dir/quarantine/<name>``.

    ``out_dir`` must not exist yet; loading the same input twice gives the
    same tables.  Returns rows_in, repeats_dropped, rows_loaded and
    rows_rejected per table.
    """
    base = out_dir.rstrip("/")
    kept: dict[str, DataFrame] = {}

    def load(name: str) -> tuple[str, int, int, int, int]:
        spec = TABLES[name]
        raw = conform_with_flags(raw_tables[name], spec).select(*spec.columns, failed_columns(spec).alias("_unconverted"))
        # The reference checks all read the distinct rows, and both writes read the flagged ones; keep them.
        distinct = distinct_rows(raw, spec).persist(StorageLevel.MEMORY_AND_DISK)
        unconverted = F.transform("_unconverted", lambda c: F.concat(F.lit("unconverted_"), c))
        flagged = (rule_flags(name, distinct, kept)
                   .withColumn("_broken", F.concat(unconverted, broken_rules(name, with_claim_cap=False)))
                   .select(*raw.columns, "_copies", "_broken").persist(StorageLevel.MEMORY_AND_DISK))
        # Row counts are observed while the two writes run: no separate counting pass.
        kept_seen, rejected_seen = Observation(f"kept_{name}"), Observation(f"rejected_{name}")
        table_path = f"{base}/tables/{name}"
        (flagged.filter(F.size("_broken") == 0)
         .observe(kept_seen, F.count(F.lit(1)).alias("rows"), F.sum("_copies").alias("copies"))
         .select(*spec.columns).sortWithinPartitions(*spec.key).write.parquet(table_path))
        (flagged.filter(F.size("_broken") > 0)
         .observe(rejected_seen, F.count(F.lit(1)).alias("rows"), F.sum("_copies").alias("copies"))
         .select(F.lit(name).alias("table_name"), F.col("_broken")[0].alias("rule"),
                 F.col("_broken").alias("rules"), *spec.columns)
         .write.parquet(f"{base}/quarantine/{name}"))
        flagged.unpersist()
        distinct.unpersist()
        kept[name] = spark.read.schema(spec.schema).parquet(table_path)
        ok, bad = kept_seen.get, rejected_seen.get
        loaded, rejected = int(ok["rows"]), int(bad["rows"])
        rows_in = int(ok["copies"] or 0) + int(bad["copies"] or 0)
        return name, rows_in, rows_in - loaded - rejected, loaded, rejected

    summary, waiting = [], list(TABLE_ORDER)
    with ThreadPoolExecutor(max_workers=4) as pool:
        while waiting:  # tables whose parents are all loaded go together
            ready = [n for n in waiting if not any(fk.parent in waiting for fk in TABLES[n].foreign_keys)]
            summary += pool.map(load, ready)
            waiting = [n for n in waiting if n not in ready]
    return spark.createDataFrame(
        summary, "table_name string, rows_in bigint, repeats_dropped bigint, rows_loaded bigint, rows_rejected bigint")


def _q(c: str) -> str:
    return f'"{c}"' if c == "limit" else c


def _load_dataset_sql() -> str:
    ctes, summary = [], []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        fold = {c: (f"lower(rtrim(d.{c}))" if spec.is_text(c) else f"d.{_q(c)}") for c in spec.key}
        problems = [" OR ".join(f"d.{_q(c)} IS NULL" for c in spec.key)]
        if spec.string_columns:
            problems.append(" OR ".join(f"coalesce(length(rtrim(d.{c})) > 40, false)" for c in spec.string_columns))
        problems.append(f"count(*) OVER (PARTITION BY {', '.join(fold.values())}) > 1")
        for fk in spec.foreign_keys:
            cv = f"lower(rtrim(d.{fk.column}))" if fk.text else f"d.{fk.column}"
            pv = f"lower(rtrim(p.{fk.parent_column}))" if fk.text else f"p.{fk.parent_column}"
            problems.append(f"(d.{fk.column} IS NOT NULL AND NOT EXISTS "
                            f"(SELECT 1 FROM k_{fk.parent} p WHERE {pv} = {cv}))")
        if name == "address":
            problems.append("EXISTS (SELECT 1 FROM k_community_environment e WHERE "
                            "lower(rtrim(e.zipcode)) = lower(rtrim(d.zipcode)) AND e.crime_rate >= 65)")
        if name == "payment":
            problems.append("coalesce(d.amount_paid = 0, false)")
        cols = ", ".join(_q(c) for c in spec.columns)
        ctes.append(f"d_{name} AS (SELECT DISTINCT * FROM {name})")
        ctes.append(f"f_{name} AS (SELECT d.*, coalesce(" + " OR ".join(f"({p})" for p in problems)
                    + f", false) AS bad FROM d_{name} d)")
        ctes.append(f"k_{name} AS (SELECT {cols} FROM f_{name} WHERE NOT bad)")
        summary.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
                       f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM d_{name}) AS repeats_dropped, "
                       f"(SELECT count(*) FROM k_{name}) AS rows_loaded, "
                       f"(SELECT count(*) FROM f_{name} WHERE bad) AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(summary)


# Expected result of load_dataset in DuckDB SQL over the raw tables.
LOAD_DATASET_SQL = _load_dataset_sql()
