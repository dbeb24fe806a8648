"""Human-readable number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinstrata.functions import ColumnOrName, as_column

_MAX_EXACT_INTEGER = 2.0**53
_LIMB_BASE = 2**62


def format_dollars(amount: ColumnOrName, decimals: int) -> Column:
    """Format an amount like ``$1,234.12``, applying half-even rounding to the double's exact value."""
    amount = as_column(amount)
    # From 2**53 up, Java zero-pads a double's shortest representation. Two long limbs preserve every digit.
    low_limb = amount % float(_LIMB_BASE)
    high_limb = (amount - low_limb) / float(_LIMB_BASE)
    exact_amount = high_limb.cast("long").cast("decimal(19,0)") * F.lit(
        _LIMB_BASE
    ) + low_limb.cast("long")
    needs_decimal = F.abs(amount).between(_MAX_EXACT_INTEGER, float(_LIMB_BASE) ** 2)
    formatted = F.when(
        needs_decimal, F.format_number(exact_amount, decimals)
    ).otherwise(F.format_number(amount, decimals))
    return F.concat(F.lit("$"), formatted)
