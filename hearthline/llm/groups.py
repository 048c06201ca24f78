"""Groups of rows inside tasks whose rows arrive sorted, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each group of equal numeric keys together; batches are sorted by the keys."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[keys].to_numpy()
        first = np.flatnonzero(np.append(len(values) > 0, (values[1:] != values[:-1]).any(axis=1))).tolist()
        for start, end in zip(first, [*first[1:], len(values)]):
            rows = batch.iloc[start:end]
            if start == 0 and rest and (rest[0][keys].iloc[0].to_numpy() == values[0]).all():
                rest.append(rows)
                continue
            if rest:
                yield pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0].reset_index(drop=True)
            rest = [rows]
    if rest:
        yield pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0].reset_index(drop=True)
