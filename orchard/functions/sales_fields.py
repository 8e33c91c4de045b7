"""Strict parsing of the four text fields of a sales line.

Each field is trimmed of surrounding spaces and must match its whole pattern
before it is cast; Spark's own casts are more lenient (they accept ``2024-1-5``
as a date or `` 5`` as an integer), so the pattern is the gate and the cast only
checks range (real calendar dates, integer overflow).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(38, 2)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Field names in the order a quarantine reason reports them.
SALES_FIELDS = ("product_id", "sale_date", "sale_price", "quantity")


def _text(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_product_id(c: Column | str) -> Column:
    """BIGINT, or null unless the trimmed text is a base-10 integer."""
    t = _text(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_sale_date(c: Column | str) -> Column:
    """DATE, or null unless the trimmed text is a real date written yyyy-mm-dd."""
    t = _text(c)
    return F.when(t.rlike(DATE_PATTERN) & ~t.startswith("0000"), t.try_cast("date"))


def parse_sale_price(c: Column | str) -> Column:
    """DECIMAL(38,2) rounded half up to cents, or null unless a signed decimal."""
    t = _text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(PRICE_TYPE))


def parse_quantity(c: Column | str) -> Column:
    """INT, or null unless the trimmed text is a signed integer that fits."""
    t = _text(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


PARSERS = {
    "product_id": parse_product_id,
    "sale_date": parse_sale_date,
    "sale_price": parse_sale_price,
    "quantity": parse_quantity,
}
