"""Intermediate tables of a job."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from auditlens.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Like a checkpoint, it cuts lineage and survives lost executors; it is
    smaller, and later steps read only the columns they use.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, dealt out in frames of about ``rows`` rows that never split a key."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows and waiting[0][key].iloc[0] != batch[key].iloc[-1]:
            held = pd.concat(waiting, ignore_index=True)
            last = held[key].searchsorted(held[key].iloc[-1])
            yield held.iloc[:last]
            waiting = [held.iloc[last:]]
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
