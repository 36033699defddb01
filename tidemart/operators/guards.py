"""Guards: make reading a DataFrame fail when a row breaks a rule, without an extra pass.

The rule is placed in a filter, not a projected column, so column pruning can never drop it:
any action over the result (a count included) evaluates the rule on every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guard(df: DataFrame, violated: Column, message: Column | str) -> DataFrame:
    """Rows pass unchanged; the first row where ``violated`` is true raises ``message``."""
    text = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(violated, F.raise_error(text)).otherwise(F.lit(True)))


def guard_max_lengths(df: DataFrame, max_lengths: dict[str, int], table: str) -> DataFrame:
    """Fails on text longer than its declared maximum, counted in Unicode code points."""
    present = {c: n for c, n in max_lengths.items() if c in df.columns}
    if not present:
        return df
    violated = F.lit(False)
    for c, n in present.items():
        violated = violated | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return guard(df, violated, f"{table}: text longer than its declared maximum in {sorted(present)}")


def guard_not_null(df: DataFrame, columns: list[str] | tuple[str, ...], table: str) -> DataFrame:
    """Fails on a NULL in any of ``columns``."""
    violated = F.lit(False)
    for c in columns:
        violated = violated | F.col(c).isNull()
    return guard(df, violated, f"{table}: NULL in a required column of {list(columns)}")
