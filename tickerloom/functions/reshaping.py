"""Helpers for unpivoting columns into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_columns(exprs_by_name: Mapping[str, Sequence[str]], *columns: str) -> Column:
    """Build a ``stack`` expression with one row per entry: its name, then its SQL expressions.

    Unlike ``DataFrame.unpivot``, this supports multiple value columns and preserves partitioning.
    """
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in exprs_by_name.items()
    )
    return F.expr(f"stack({len(exprs_by_name)}, {stack_args})").alias(*columns)
