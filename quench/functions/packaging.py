"""Parsing of the catalog's package text: container kind and liters per unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal amount such as 1, 1.5 or 330; comma decimals are not amounts.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def container(package: Column) -> Column:
    """'Can' when the raw text holds lower-case 'can' anywhere, else 'Bottle'; null stays null.

    The match is a case-sensitive substring test, so 'decanter' is a can and
    '355 cm3 Can' is a bottle.
    """
    return F.when(package.isNull(), F.lit(None).cast("string")).when(
        package.contains("can"), F.lit("Can")
    ).otherwise(F.lit("Bottle"))


def liters_per_unit(package: Column) -> Column:
    """Liters in one unit, read from the raw, untrimmed package text.

    The text is split on single spaces.  When the first token is a plain decimal
    amount, a second token of exactly 'Liter' gives that amount and exactly
    'cm3' gives the amount over 1000.  Anything else (comma decimals, other
    units, one token, a leading space, null) gives null.
    """
    tokens = F.split(package, " ")
    amount_text = F.get(tokens, 0)
    unit = F.get(tokens, 1)
    amount = F.when(amount_text.rlike(AMOUNT_PATTERN), amount_text.cast("double"))
    return (
        F.when(unit == F.lit("Liter"), amount)
        .when(unit == F.lit("cm3"), amount / F.lit(1000.0))
        .otherwise(F.lit(None).cast("double"))
    )
