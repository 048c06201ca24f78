"""Typed tables from comma-separated text files, with every refused record kept aside.

Files have no header. Text may stand in double quotes (inner quotes doubled) and may hold commas
and line breaks; nothing between commas is null, and two quotes are empty text. As a record can go
on over several lines, Spark reads each file in one task: give large tables as many files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthline.sources.conform import conform_with_flags, failed_columns
from hearthline.sources.tables import TABLE_ORDER, TABLES, TableSpec, table_path

_RECORD = "_malformed_record"
#: Stands for null between reading and typing. Spark would take two quotes for null as well if this were empty.
_NOTHING = "\x00\x00nothing\x00\x00"


def read_records(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every record with its fields as text; one with too few or too many fields has its own text in the last column."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*spec.columns, _RECORD]])
    return spark.read.csv(path, schema=schema, header=False, multiLine=True, lineSep="\n", quote='"', escape='"',
                          nullValue=_NOTHING, emptyValue="", mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD)


def load_text_table(spark: SparkSession, path: str, name: str, out_dir: str) -> tuple[str, int, int, int, int]:
    """Load one table; returns its name and its numbers of records: all, loaded, malformed and unconverted."""
    spec = TABLES[name]
    raw = read_records(spark, path, spec)
    text = F.coalesce(_RECORD, F.to_csv(F.struct(*spec.columns), {"escape": '"', "nullValue": ""}))
    typed = conform_with_flags(raw, spec, F.col(_RECORD).isNotNull().alias("_malformed"), text.alias("_text"))
    typed = typed.withColumn("_columns", F.when(~F.col("_malformed"), failed_columns(spec)))
    fine = ~F.col("_malformed") & (F.size("_columns") == 0)
    kept, refused = Observation(f"loaded_{name}"), Observation(f"refused_{name}")
    (typed.where(fine).observe(kept, F.count("*").alias("rows"))
     .select(*spec.columns).write.parquet(table_path(f"{out_dir}/tables", name)))
    (typed.where(~fine).observe(refused, F.count("*").alias("rows"), F.count_if("_malformed").alias("malformed"))
     .select(F.lit(name).alias("table_name"), F.when(F.col("_malformed"), "malformed").otherwise("unconverted").alias("reason"),
             F.col("_columns").alias("columns"), F.col("_text").alias("record"))
     .write.parquet(f"{out_dir}/refused/{name}"))
    loaded, bad, malformed = kept.get["rows"], refused.get["rows"], refused.get["malformed"]
    return name, loaded + bad, loaded, malformed, bad - malformed


def load_text_files(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Load the twelve tables from ``text_dir/<table>`` (a file or a folder of files).

    Typed rows, repeats included, go to ``out_dir/tables/<table>.parquet``, ready for ``load_dataset``.
    Records with a wrong number of fields (malformed), or with a value that doesn't convert to its declared
    type (unconverted), go to ``out_dir/refused/<table>`` with the reason, the columns concerned and the
    record's text. ``out_dir`` must not exist yet. Returns the number of records of each kind per table.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda name: load_text_table(spark, f"{text_dir}/{name}", name, out_dir), TABLE_ORDER))
    return spark.createDataFrame(
        counts, "table_name string, records bigint, loaded bigint, malformed bigint, unconverted bigint")
