"""``key,millis`` lines: split at commas, take the first field as the key and the second as
epoch milliseconds. Extra fields are ignored; a missing or malformed second field is a reject."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then decimal digits only.
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_tick(value: Column | str) -> Column:
    """Struct ``key``, ``ts_ms`` and ``reject_reason`` (null when the line parses)."""
    value = F.col(value) if isinstance(value, str) else value
    parts = F.split(value, ",", -1)
    second = F.get(parts, 1)
    digits_ok = second.rlike(SIGNED_INTEGER_TEXT)
    ts_ms = F.when(digits_ok, second.try_cast("bigint"))
    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(F.size(parts) < F.lit(2), F.lit("no second field"))
        .when(~digits_ok, F.lit("second field not an integer"))
        .when(ts_ms.isNull(), F.lit("second field beyond 64 bits"))
    )
    return F.struct(F.get(parts, 0).alias("key"), ts_ms.alias("ts_ms"), reason.alias("reject_reason"))
