"""Labelled documents for fitting classifiers, and the fold that is held out from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1_000_000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text falls into the fold; a null id always does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int],
                  rows: int, features: Callable[[list[str]], Iterator[bytes]]) -> list[tuple[int, bytes]]:
    """(label, features) of about `rows` labelled documents outside the held-out fold, in the order of a hash.

    The sample is drawn by a hash of the id, so it is the same each time. Only its size
    bounds what reaches the driver; features turns texts into bytes on the executors.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~in_fold(F.col("doc_id"), *held_out))
    usable = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(_SHARES, rows * _SHARES // max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)) < share).limit(2 * rows)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "features": list(features(list(batch["text"])))})

    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = texts.mapInPandas(encode, "doc_id long, label int, features binary").collect()
    found.sort(key=lambda r: (hash((r.doc_id * 2654435761) % 2**32), r.features))
    return [(r.label, bytes(r.features)) for r in found]
