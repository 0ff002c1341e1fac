"""Deterministic floating-point sums that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Fixed-point scales: each value is split into a coarse integer part and a fine integer remainder.
COARSE_SCALE = 2**16
FINE_SCALE = 2**24


def deterministic_sum(sql_expr: str) -> Column:
    """Sum a SQL expression with bit-identical results regardless of row order or partitioning.

    Floating-point addition is order-dependent, and iterative model fitting amplifies the error,
    so values are summed as integers. Each is accurate to 12 decimals; the sum may reach 10^14.
    """
    scaled = f"double({sql_expr}) * {COARSE_SCALE}"
    remainder = f"bigint(rint(({scaled} - rint({scaled})) * {FINE_SCALE}))"
    return expr(
        f"(sum(bigint(rint({scaled}))) + sum({remainder}) / {FINE_SCALE}) / {COARSE_SCALE}"
    )


def uniform_hash_sql(*keys: str) -> str:
    """Return SQL that hashes the given expressions to a number in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52})"
