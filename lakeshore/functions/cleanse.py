"""Scalar cleansing rules as native Column expressions.

Each function maps Columns to a Column, so rules stay inside whole-stage code
generation and compose freely in one ``select``. None of them uses a Python
UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# Code tables: upper-cased, trimmed source code -> label.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
GENDER_CODE = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Synonyms: label -> lower-cased, trimmed spellings.
GENDER_SYNONYMS = {"Female": ["f", "female"], "Male": ["m", "male"]}
# Country aliases, matched case-sensitively after trimming.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

_DATE_TEXT = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces (tabs and other whitespace stay)."""
    return F.trim(_col(c))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and look a code up; anything else, NULL too, is ``default``."""
    key = F.upper(F.trim(_col(c)))
    out = None
    for code, label in mapping.items():
        out = (F.when(key == F.lit(code), F.lit(label)) if out is None
               else out.when(key == F.lit(code), F.lit(label)))
    return out.otherwise(F.lit(default))


def map_synonyms(c: Column | str, groups: Mapping[str, Sequence[str]],
                 default: str = UNKNOWN) -> Column:
    """Trim, lower-case and map several spellings to one label."""
    key = F.lower(F.trim(_col(c)))
    out = None
    for label, spellings in groups.items():
        cond = key.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def standardize(c: Column | str, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Trim; map aliases case-sensitively; NULL or empty gives ``blank``; else keep."""
    t = F.trim(_col(c))
    out = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for alias, label in aliases.items():
        out = out.when(t == F.lit(alias), F.lit(label))
    return out.otherwise(t)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def remove_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def category_id(c: Column | str) -> Column:
    """First five characters of a composite product key, ``-`` changed to ``_``."""
    return F.replace(F.substring(_col(c), 1, 5), F.lit("-"), F.lit("_"))


def product_number(c: Column | str) -> Column:
    """A composite product key from its seventh character on (``''`` if shorter)."""
    return F.substring(_col(c), 7, 1 << 30)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def parse_decimal_id(c: Column | str) -> Column:
    """Trimmed text as a decimal integer, leading zeros allowed, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def text_date(c: Column | str) -> Column:
    """``yyyy-MM-dd``, optionally followed by a space or ``T`` and more; else NULL."""
    c = _col(c)
    head = F.regexp_extract(c, _DATE_TEXT, 1)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def number_or_default(c: Column | str, default: int = 0) -> Column:
    """A missing number becomes ``default``; negatives stay."""
    return F.coalesce(_col(c), F.lit(default))


def int_to_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` number with exactly eight digits that is a calendar date.

    Built from integer arithmetic rather than text parsing; the month is
    checked before the day so ``make_date`` only sees valid months.
    """
    c = _col(c)
    y = F.floor(c / 10_000).cast("int")
    m = (F.floor(c / 100) % 100).cast("int")
    d = (c % 100).cast("int")
    month_end = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    eight_digits = (c >= F.lit(10_000_000)) & (c <= F.lit(99_999_999))
    return F.when(eight_digits & (m >= 1) & (m <= 12),
                  F.when((d >= 1) & (d <= month_end), F.make_date(y, m, d)))


def null_if_not_before(c: Column | str, today: Column) -> Column:
    """Keep a date only when it is strictly before ``today``; no lower bound."""
    c = _col(c)
    return F.when(c < today, c)


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount, recomputed as ``qty * |price|`` when missing, non-positive or wrong."""
    amount, qty, price = _col(amount), _col(qty), _col(price)
    wrong = amount.isNull() | (amount <= 0) | F.coalesce(amount != F.try_multiply(qty, price),
                                                         F.lit(False))
    return F.when(wrong, F.try_multiply(qty, F.abs(price))).otherwise(amount)


def repair_unit_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Unit price as a double, derived as ``amount / qty`` when missing or non-positive."""
    amount, qty, price = _col(amount), _col(qty), _col(price)
    derived = amount.cast("double") / F.nullif(qty, F.lit(0)).cast("double")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price.cast("double"))


def whole_years_between(start: Column | str, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (an age in years)."""
    start = _col(start)
    not_yet = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return (F.year(end) - F.year(start) - F.when(not_yet, 1).otherwise(0)).cast("int")
