"""Exact monetary arithmetic. Amounts are summed as integer cents, so totals are independent of row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, signum, trim, when, zeroifnull

from tillworks.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

_PRICE_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,2})?\z"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a float amount to integer cents, rounding half away from zero.

    Multiplying a float by 100 is exact in double precision and avoids allocating a BigDecimal per row.
    """
    scaled = as_column(amount).cast("double") * 100
    return (scaled + signum(scaled) * 0.5).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal amount."""
    return (as_column(cents).cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )


def to_money(amount: ColumnOrName) -> Column:
    """Convert a float amount to a decimal, rounded to the nearest cent."""
    return from_cents(to_cents(amount))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum float amounts exactly after rounding each to the nearest cent. Return null if there are none."""
    return from_cents(F.sum(to_cents(amount)))


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate like `money_sum`, but return 0 if there are no amounts."""
    return from_cents(zeroifnull(F.sum(to_cents(amount))))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a catalog price such as '24.50' or ' 7 ' as a decimal, returning null if it is malformed."""
    trimmed = trim(text)
    return when(trimmed.rlike(_PRICE_PATTERN), trimmed.try_cast(MONEY_TYPE))
