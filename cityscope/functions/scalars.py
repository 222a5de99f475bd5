"""Scalar column functions: dates, numbers, arrays, JSON and region codes.

Every function takes and returns :class:`pyspark.sql.Column` objects built
from ``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, case-sensitive city name to region code mapping of the indices.
REGION_CODES = {"London": "LON", "Manchester": "MAN", "Birmingham": "BIR"}

# Latest instant a timestamp can hold as epoch seconds (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799

# Mean Earth radius in metres used for great-circle lengths.
EARTH_RADIUS_M = 6371008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp; values outside year 1970..9999 become NULL."""
    c = _col(c)
    return F.when(c.between(0, MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def epoch_seconds(c: Column | str) -> Column:
    """Whole UTC epoch seconds of a timestamp (fractions dropped)."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def period_start(c: Column | str, seconds: int) -> Column:
    """Start of the fixed ``seconds``-long UTC period holding a timestamp."""
    secs = epoch_seconds(c)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def parse_int_text(c: Column | str) -> Column:
    """Text to int as typed by hand: white space ignored, plain decimals truncated.

    ``' 2021'`` gives 2021, ``'12.7'`` gives 12 and ``'-3.9'`` gives -3. Commas,
    exponents, letters, blank text and values beyond the int range give NULL.
    """
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    plain = t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
    digits = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    signed = F.concat(F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit("")), digits)
    return F.when(plain, signed.try_cast("int"))


def first_condition(c: Column | str, field: str) -> Column:
    """A field of the first array element; NULL for a NULL or empty array."""
    return F.get(_col(c), 0).getField(field)


def snap_to_grid(c: Column | str, decimals: int = 2) -> Column:
    """Round the decimal value half away from zero; -0.0 comes out as 0.0."""
    return F.round(_col(c), decimals) + F.lit(0.0)


def tags_to_json(c: Column | str) -> Column:
    """Tag map to JSON object text, ``{}`` for an empty map."""
    c = _col(c)
    return F.when(c.isNull(), F.lit("{}")).otherwise(F.to_json(c))


def stored_tag(tags: Column | str, key: str) -> Column:
    """The value of ``key`` in text such as ``"a"=>"1","b"=>"2"``; NULL if it is absent."""
    pattern = rf'(?:^|,)\s*"\Q{key}\E"=>"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    return F.when(_col(tags).rlike(pattern), F.regexp_extract(_col(tags), pattern, 1))


def region_code(name: Column | str, mapping: Mapping[str, str] = REGION_CODES,
                default: str | None = None) -> Column:
    """Exact lookup of a region code by name; unknown or NULL names get ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    code = F.try_element_at(F.create_map(*pairs), _col(name))
    return code if default is None else F.coalesce(code, F.lit(default))


def weighted_score(terms: Sequence[tuple[Column | str, float]], nulls_as_zero: bool = False) -> Column:
    """Weighted sum of columns, added in the given order.

    With ``nulls_as_zero`` each NULL term counts as 0; otherwise a NULL term
    makes the whole score NULL.
    """
    total = None
    for col, weight in terms:
        c = _col(col)
        if nulls_as_zero:
            c = F.coalesce(c.cast("double"), F.lit(0.0))
        term = c * F.lit(float(weight))
        total = term if total is None else total + term
    return total


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / F.lit(86400)).cast("int"))


def utc_year(c: Column | str) -> Column:
    return F.year(utc_date(c))


def utc_month(c: Column | str) -> Column:
    return F.month(utc_date(c))


def utc_hour(c: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return period_start(c, 3600)
