"""Column names that can't clash with those that a table brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores after it as it takes to differ from every column, case ignored."""
    taken = {c.lower() for c in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def set_aside(docs: DataFrame, used: list[str]) -> tuple[DataFrame, list]:
    """The table with all columns but the ``used`` ones under names of their own, and what selects the old ones again."""
    names = [c if c in used else f"own column {i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(f"`{new}`").alias(old) for new, old in zip(names, docs.columns)]
