"""Column expressions: expiry arithmetic, money sums, status keys, number reading.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.schemas import STATUS_FLOW

# Declared column defaults of the operational tables.
DEFAULT_CATEGORY = "General"
DEFAULT_DAILY_DEMAND = 15
DEFAULT_LEAD_TIME_DAYS = 3
DEFAULT_SUPPLIER = "Apex Pharma Labs"
DEFAULT_COMPOSITION = "Pharmaceutical Formula"
DEFAULT_RETAILER_NAME = "General Chemist"
DEFAULT_RETAILER_CONTACT = "+91 98000 00000"
DEFAULT_STATUS = "PLACED"
# Price of a catalogue product without any lot in stock.
FALLBACK_PRICE = "50.00"
# Days-to-stock-out reported for a product with no positive demand.
NO_DEMAND_DAYS = 999.0
# Largest absolute value a DECIMAL(10,2) column holds.
MONEY_LIMIT = "99999999.99"

# A decimal number as text, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def day_start(value: dt.date) -> Column:
    """Midnight of ``value`` as wall-clock time."""
    return F.lit(value).cast("date").cast("timestamp_ntz")


def lit_ts(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_to_expiry(as_of: dt.date, expiry: str = "expiry_date") -> Column:
    """``expiry_date - as_of`` in days; null when the expiry date is null."""
    return F.datediff(F.col(expiry), lit_date(as_of))


def lot_value(quantity: str = "quantity", price: str = "purchase_price") -> Column:
    """Exact ``quantity * price`` as DECIMAL(21,2); null when the price is."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(price)


def money(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def money_sum(c: Column) -> Column:
    """SQL ``SUM`` of money: nulls add nothing, null over no value."""
    return money(F.sum(c))


def money_total(c: Column) -> Column:
    """Like :func:`money_sum` but 0 over no value."""
    return money(F.coalesce(F.sum(c), F.lit(0)))


def status_key(c: Column) -> Column:
    """A stored status read ignoring case and surrounding spaces."""
    return F.upper(F.trim(c))


def is_known_status(c: Column) -> Column:
    return c.isin(*STATUS_FLOW)


def strip_ws(c: Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) from both ends."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def is_blank(c: Column) -> Column:
    """Null, empty, or only white space."""
    return c.isNull() | (strip_ws(c) == "")


def read_decimal(text: Column) -> Column:
    """Text holding a decimal number (after trimming white space) as
    DECIMAL(38,10); null when the text is null, empty or unreadable. Digits
    after the tenth decimal are cut, not rounded, so that rounding the result
    to fewer decimals gives what rounding the text once would."""
    given = strip_ws(text)
    # Written out, so that digits are counted from the decimal point there too.
    plain = F.when(given.rlike("[eE]"), F.coalesce(given.try_cast("decimal(38,28)").cast("string"), given)).otherwise(given)
    cut = F.regexp_replace(plain, r"^([+-]?[0-9]*\.[0-9]{10})[0-9]+$", "$1")
    return F.when(given.rlike(NUMBER_PATTERN), cut.try_cast("decimal(38,10)"))


def unreadable_number(text: Column) -> Column:
    """Present and non-empty text that is not a readable decimal number."""
    return text.isNotNull() & (strip_ws(text) != "") & read_decimal(text).isNull()


def round_half_up_int(dec: Column) -> Column:
    """Round a decimal half up to an INT; null when it does not fit."""
    return F.round(dec, 0).try_cast("int")


def round_cents(dec: Column) -> Column:
    """Round a decimal half up to cents."""
    return F.round(dec, 2).try_cast("decimal(38,2)")


def within_money(dec: Column) -> Column:
    return F.abs(dec) <= F.lit(MONEY_LIMIT).cast("decimal(10,2)")
