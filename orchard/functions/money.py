"""Reading account balances written as currency text (``$1,234.56``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Balances are held as exact decimals so sums do not depend on partitioning;
# they become doubles only at the end.
BALANCE_TYPE = DecimalType(38, 6)

_SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def balance_value(text: Column | str) -> Column:
    """Exact value of a currency string, or null when it is not money.

    The text must start with ``$`` (surrounding spaces ignored); the rest, with
    every comma removed and surrounding spaces ignored, must be a signed
    decimal.  ``$-994.28``, ``$1234.50`` and ``$ 12.00`` parse; ``-$5.00``,
    ``2,787.78``, an empty string and ``$`` alone do not.
    """
    col = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(col)
    body = F.trim(F.replace(F.substring(trimmed, 2, 1 << 30), F.lit(","), F.lit("")))
    return F.when(
        trimmed.startswith("$") & body.rlike(_SIGNED_DECIMAL),
        body.try_cast(BALANCE_TYPE),
    )
