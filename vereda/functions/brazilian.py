"""Amounts and times as they are written in Brazil: ``R$ 1.234,56`` and ``31/12/2026 18:30``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, optional currency sign, digits plain or in groups of three, optional decimals after a comma.
AMOUNT_PATTERN = r"^-?(?:R\$ ?)?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]+)?\z"
# dd/MM/yyyy HH:mm, optionally with seconds.
TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})(:[0-9]{2})?\z"


def brazilian_amount(text: Column) -> Column:
    """The amount as a double, or NULL if it isn't written this way; ``1.234`` is one thousand two hundred thirty-four."""
    plain = F.translate(F.regexp_replace(text, r"[R$ .]", ""), ",", ".")
    return F.when(text.rlike(AMOUNT_PATTERN), plain.try_cast("double"))


def brazilian_timestamp(text: Column) -> Column:
    """The time without a zone, or NULL if it isn't written this way or no such time exists."""
    iso = F.regexp_replace(text, TIME_PATTERN, "$3-$2-$1 $4$5")
    return F.when(text.rlike(TIME_PATTERN), iso.try_cast("timestamp_ntz"))
