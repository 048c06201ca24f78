"""Typing raw rows into a declared table.

``conform_schema`` converts text columns to the declared types.  Surrounding
blanks are ignored and blank text is null, not a failure; a non-blank value
that does not convert becomes null and marks the row as failed.  Dates are
accepted only in ISO form (yyyy-MM-dd).  ``align_columns`` places rows given
with named columns (any order, some missing) or positional columns into the
declared column order and types.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthline.sources.tables import TableSpec

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
LOG = logging.getLogger(__name__)


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(ISO_DATE), text.try_cast(dtype))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def conform_with_flags(raw: DataFrame, spec: TableSpec, *further: Column) -> DataFrame:
    """Typed columns plus one ``_failed_<column>`` flag per declared column, then any further columns of the raw rows."""
    missing = [c for c in spec.columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{spec.name}: raw rows lack columns {missing}")
    out = []
    for field in spec.schema.fields:
        source = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType) or raw.schema[field.name].dataType == field.dataType:
            out += [F.col(field.name).cast(field.dataType).alias(field.name),
                    F.lit(False).alias(f"_failed_{field.name}")]
            continue
        text = F.nullif(F.trim(source), F.lit(""))
        typed = _convert(text, field.dataType)
        out += [typed.alias(field.name), (text.isNotNull() & typed.isNull()).alias(f"_failed_{field.name}")]
    return raw.select(*out, *further)


def failed_columns(spec: TableSpec) -> Column:
    """Names of the columns that ``conform_with_flags`` marks as failed."""
    return F.array_compact(F.array(*[F.when(F.col(f"_failed_{c}"), F.lit(c)) for c in spec.columns]))


def conform_schema(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows converted to the declared types, with ``conversion_failed`` per row."""
    flagged = conform_with_flags(raw, spec)
    failed = F.greatest(*[F.col(f"_failed_{c}") for c in spec.columns], F.lit(False))
    return flagged.select(*spec.columns, failed.alias("conversion_failed"))


def conversion_failures(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """How many rows failed to convert, per declared column (one aggregate)."""
    flagged = conform_with_flags(raw, spec)
    counts = flagged.agg(*[F.count(F.when(F.col(f"_failed_{c}"), 1)).alias(c) for c in spec.columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("failed_rows"))
        for c in spec.columns])).alias("s")).select("s.*")


def conform_and_report(raw: DataFrame, spec: TableSpec,
                       log: logging.Logger | None = None) -> tuple[DataFrame, DataFrame]:
    """``conform_schema`` plus the per-column failure counts; failures are logged as a warning.

    Counting runs one aggregate over the raw rows.
    """
    failures = conversion_failures(raw, spec)
    rows = failures.filter(F.col("failed_rows") > 0).collect()
    if rows:
        (log or LOG).warning("%s: rows that failed to convert, by column: %s", spec.name,
                             {r.column_name: r.failed_rows for r in rows})
    return conform_schema(raw, spec), failures


def align_columns(rows: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Named form: place columns (matched ignoring case) in declared order and types.

    ``columns`` optionally renames the input's columns first, like an
    INSERT column list.  Declared columns that are absent become null; a
    column that is not in the declared schema is an error.
    """
    if columns is not None:
        if len(columns) != len(rows.columns):
            raise ValueError(f"{len(columns)} names given for {len(rows.columns)} columns")
        rows = rows.toDF(*columns)
    declared = {c.lower(): c for c in spec.columns}
    given: dict[str, str] = {}
    for c in rows.columns:
        target = declared.get(c.lower())
        if target is None:
            raise ValueError(f"{spec.name}: column {c!r} is not in the declared schema")
        if target in given:
            raise ValueError(f"{spec.name}: column {target!r} is given twice")
        given[target] = c
    return rows.select(*[
        (F.col(f"`{given[f.name]}`").cast(f.dataType) if f.name in given else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in spec.schema.fields])


def align_positional(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Positional form: columns fill the declared order, skipping the identity column.

    The identity column is left null for ``assign_identity`` to fill.
    """
    targets = [c for c in spec.columns if c != spec.identity]
    if len(rows.columns) > len(targets):
        raise ValueError(f"{spec.name}: {len(rows.columns)} values for {len(targets)} columns")
    named = rows.toDF(*targets[:len(rows.columns)])
    return align_columns(named, spec)
