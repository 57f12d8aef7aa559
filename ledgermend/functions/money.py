"""Exact money handling: text to ``decimal(18,2)`` with blanks, junk and exponent forms told apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermend.schemas import MONEY

# Plain decimal notation, optionally signed; no exponent, no thousands separators.
_NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == F.lit(""))


def is_numeric_text(text: Column) -> Column:
    return F.trim(text).rlike(_NUMERIC)


def to_money(text: Column) -> Column:
    """Numeric text to exact money; NULL for blank or non-numeric text."""
    t = F.trim(text)
    return F.when(t.rlike(_NUMERIC), t.try_cast(MONEY.simpleString()))


def to_money_number(text: Column) -> Column:
    """Like ``to_money`` but also accepts exponent notation, as JSON numbers may use it."""
    t = F.trim(text)
    plain = F.when(t.rlike(_NUMERIC), t.try_cast(MONEY.simpleString()))
    expo = F.when(
        t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+$"),
        t.try_cast("decimal(38,10)").try_cast(MONEY.simpleString()),
    )
    return F.coalesce(plain, expo)


def coerce_amount(text: Column) -> tuple[Column, Column]:
    """(value, junk) for a stated amount: blank is 0.00, numeric text is exact, anything else is junk."""
    junk = ~is_blank(text) & to_money(text).isNull()
    value = F.when(is_blank(text), F.lit(0).cast(MONEY)).otherwise(to_money(text))
    return value, junk


def to_long(text: Column) -> Column:
    """Integer text (quoted or bare JSON integer) to bigint; NULL otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def remaining_splash(splash_drop_amount: Column, splash_drop: Column) -> Column:
    """Splash left to credit: the dropped splash minus what was already shared out (blank as 0)."""
    return (F.coalesce(splash_drop_amount, zero()) - F.coalesce(splash_drop, zero())).cast(MONEY)
