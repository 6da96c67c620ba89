"""Money arithmetic in exact integer cents.

A sale line's value is its unit price rounded half-up to cents times its
quantity. It is computed and summed as a BIGINT number of cents, which is
exact, independent of partitioning and much cheaper than wide decimals; ANSI
mode turns an overflow into an error instead of a wrong total. Values are
published as DOUBLE by dividing by 100, which gives the double nearest to the
exact amount.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit prices are rounded half-up to this many decimals before multiplying.
PRICE_SCALE = 2
CENTS_PER_UNIT = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(price: Column | str = "price") -> Column:
    """The price as DOUBLE with NaN turned into NULL."""
    return F.nanvl(_col(price), F.lit(None).cast("double"))


def price_cents(price: Column | str = "price") -> Column:
    """The unit price in whole cents, rounded half-up.

    Casting a double to a decimal rounds half-up on its shortest decimal
    text, so 1.005 becomes 101 cents.
    """
    return (clean_price(price).cast(f"decimal(18,{PRICE_SCALE})") * CENTS_PER_UNIT).cast("bigint")


def sale_cents(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Exact value of a sale line in cents; NULL when price or quantity is NULL or the price is NaN."""
    return price_cents(price) * _col(quantity)


def to_money(cents: Column | str) -> Column:
    """An amount in cents as DOUBLE currency units."""
    return _col(cents).cast("double") / CENTS_PER_UNIT


def sale_value(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """The sale line's value as DOUBLE."""
    return to_money(sale_cents(price, quantity))


def money_sum(cents: Column | str) -> Column:
    """Exact sum of cents that skips NULLs and is 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(cents)), F.lit(0).cast("bigint"))
