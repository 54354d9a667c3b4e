"""Text layouts of result rows. ``format_string`` writes a null as ``null``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pair_text(key: Column | str, value: Column | str) -> Column:
    """``(key,value)``, e.g. ``(u1,-30)``."""
    return F.format_string("(%s,%s)", _c(key), _c(value))


def delimited_line(*cols: Column | str, sep: str = " ") -> Column:
    """Fields joined by ``sep`` with no quoting, e.g. ``the 22``; a null field is written as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit("null")) for c in cols])


def word_report_line(word: Column | str, frequency: Column | str) -> Column:
    """``Word=the freq=22``."""
    return F.format_string("Word=%s freq=%d", _c(word), _c(frequency))


def windowed_word_line(word: Column | str, count: Column | str) -> Column:
    """``the : 22``."""
    return F.format_string("%s : %d", _c(word), _c(count))


def word_frequency_line(word: Column | str, frequency: Column | str) -> Column:
    """``WC Hello 2``."""
    return F.format_string("WC %s %d", _c(word), _c(frequency))


def order_line(user: Column | str, product: Column | str, amount: Column | str) -> Column:
    """``Order{user=1, product='beer', amount=3}``."""
    return F.format_string("Order{user=%s, product='%s', amount=%s}", _c(user), _c(product), _c(amount))


def map_text(m: Column | str) -> Column:
    """``{A=7, B=5}``: entries sorted by key in code-point order."""
    entries = F.array_sort(F.map_entries(_c(m)))
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string"))), ", "),
        F.lit("}"),
    )
