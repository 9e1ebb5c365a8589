"""Euro amounts of document lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_eur(prezzotot="prezzotot", eurocambio="eurocambio") -> Column:
    """Line total in euros.

    The total is multiplied by the header's euro factor; a missing or zero
    factor means the total is already in euros.  The exchange rate
    (``cambio``), currency and discount play no part.  The product of a
    decimal(18,8) and a decimal(18,6) is an exact decimal(37,14).
    """
    p = F.col(prezzotot) if isinstance(prezzotot, str) else prezzotot
    e = F.col(eurocambio) if isinstance(eurocambio, str) else eurocambio
    product = p * e
    return (F.when(e.isNull() | (e == 0), p.cast(product_type()))
            .otherwise(product))


def product_type() -> str:
    return "decimal(37,14)"
