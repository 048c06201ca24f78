"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before it left.
Its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm import exact, mixing, packing, quality, simhash
from hearthline.llm.tables import read_table, with_keys, with_row_keys
from hearthline.session import work_dir


#: Parts of the training that are packed one after the other.
PHASES = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels table, gives 0.5 or more.

    Null texts are judged like empty ones; rows that repeat an id are judged one by one.
    """
    model = quality.learn(docs, read_table(spark, sf_dir, "labels"))
    return quality.with_quality(docs, model, "quality score").where(F.col("quality score") >= 0.5).drop("quality score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by doc_id, of each text; one row, also if rows share their doc_id or have none."""
    keyed = with_row_keys(docs)
    texts = keyed.select(F.col("row key").alias("doc_id"), "text")
    return with_keys(keyed, exact.look_up(texts, exact.text_index(texts)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by doc_id, of each group of near-duplicates; one row, as for exact copies."""
    keyed = with_row_keys(docs)
    groups = simhash.simhash_groups(keyed.select(F.col("row key").alias("doc_id"), "text"), shingle=4, distance=4)
    return with_keys(keyed, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out so that sources meet their target weights.

    A null source is a source of its own. Each row is planned for itself, also if rows share an id or have none.
    """
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences, which follow the training order.

    Training has eight phases of equally many documents. Each is packed by itself, so that the mix of sources
    shifts over the sequence numbers as planned. Null texts hold one token; null ids stay null.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.cut_pieces(mixing.with_phase(docs, PHASES), ranks, with_phase=True), phases=PHASES)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the results of stages lie in the session's shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
