"""Column expressions for codes, dates and lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DIVISION_RANGES, SECTION_BY_FIRST_DIGIT, SECTION_GROUPS, SECTOR_ALPHA, ALPHA_FALLBACK

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: Column) -> Column:
    """Date of an exact yyyy-MM-dd string naming a real day, else null (never an error)."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def soc4_regex(c: Column) -> Column:
    """First run of four ASCII digits anywhere in the code, else null."""
    found = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.when(found != "", found)


def soc4_prefix(c: Column) -> Column:
    """First four characters exactly as supplied (shorter values whole)."""
    return F.substring(c, 1, 4)


def soc4(c: Column, mode: str) -> Column:
    if mode == "regex":
        return soc4_regex(c)
    if mode == "prefix":
        return soc4_prefix(c)
    raise ValueError(f"unknown soc mode {mode!r}")


def in_group(code: Column, codes) -> Column:
    """True when code is in the group; false for null codes (never null)."""
    return F.coalesce(code.isin(list(codes)), F.lit(False))


def sector_of_division(sic2: Column, ranges=DIVISION_RANGES) -> Column:
    """Accounting sector of a two-digit division by inclusive ranges; null when unmapped."""
    expr = None
    for lo, hi, sector in ranges:
        cond = sic2.between(lo, hi)
        expr = F.when(cond, sector) if expr is None else expr.when(cond, sector)
    return expr


def section_of_soc(soc: Column, rule=SECTION_BY_FIRST_DIGIT) -> Column:
    """Industry section letter from the first character of the trimmed code, else null."""
    first = F.substring(F.trim(soc), 1, 1)
    expr = None
    for digit, section in rule.items():
        cond = first == digit
        expr = F.when(cond, section) if expr is None else expr.when(cond, section)
    return expr


def fold_section(value: Column, groups=SECTION_GROUPS) -> Column:
    """Trimmed upper-case value, with single letters folded into grouped sectors."""
    v = F.upper(F.trim(value))
    expr = None
    for letter, sector in groups.items():
        cond = v == letter
        expr = F.when(cond, sector) if expr is None else expr.when(cond, sector)
    return expr.otherwise(v)


def sector_alpha(sector: Column, table=SECTOR_ALPHA, fallback=ALPHA_FALLBACK) -> Column:
    """Markup of a sector after trimming and upper-casing, with a fallback."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(float(v))]
    lookup = F.try_element_at(F.create_map(*pairs), F.upper(F.trim(sector)))
    return F.coalesce(lookup, F.lit(float(fallback)))


def plain_number(c: Column) -> Column:
    """Decimal number text (optional sign, digits, optional fraction) as double, else null."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), t.try_cast("double"))


def safe_pct(num: Column, den: Column, on_zero: str = "zero") -> Column:
    """100 x num / den when den > 0; otherwise 0.0 ('zero') or null ('null')."""
    value = F.lit(100.0) * num / den
    otherwise = F.lit(0.0) if on_zero == "zero" else F.lit(None).cast("double")
    return F.when(den > 0, value).otherwise(otherwise)
