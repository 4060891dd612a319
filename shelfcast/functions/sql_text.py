"""SQL expression strings for projections over the 150 features.

One ``selectExpr`` call builds such a projection far faster than hundreds of ``Column`` operations, each of
which is a call into the JVM.
"""

from collections.abc import Iterable

ZERO_TOLERANCE = 1e-9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def finite_or_default(expr: str, default: str = "NULL") -> str:
    """Replace null, NaN and infinities with ``default``. Spark orders NaN above infinity, so one check is enough."""
    return f"IF(abs(double({expr})) < double('inf'), {expr}, {default})"


def snap_to_zero(expr: str) -> str:
    """Replace values within ``ZERO_TOLERANCE`` of zero with 0 to remove floating-point noise."""
    return f"IF(abs({expr}) <= {ZERO_TOLERANCE}D, 0D, {expr})"


def over(partition_by: Iterable[str], order_by: str, frame: str = "") -> str:
    """Build an ``OVER`` clause from partition columns, a sort column and an optional window frame."""
    return f"OVER (PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {quoted(order_by)} {frame})"
