"""Column expressions: parsing of text fields, exact rounding and UTC time buckets.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Timestamps accepted from uploaded files: yyyy-MM-dd, 'T' or space, HH:mm:ss, optional Z.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"
# Timestamps accepted from event bodies: yyyy-MM-ddTHH:mm:ssZ or yyyy-MM-dd HH:mm:ss.
EVENT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z| [0-9]{2}:[0-9]{2}:[0-9]{2})$"
# A CSV field after its leading comma: a double-quoted text (quotes inside doubled)
# or a run of characters without comma or quote.  Matched left to right in one pass;
# possessive repeats keep long fields off the matcher's stack.
CSV_FIELD_PATTERN = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c, scale: int) -> Column:
    """Round half up to ``scale`` places.

    On decimal input this is exact; callers keep sums and means decimal until
    this final step so that no binary floating-point error reaches a rounding tie.
    """
    return F.round(_col(c), scale)


def as_double(c) -> Column:
    return _col(c).cast("double")


def percent(numerator, denominator) -> Column:
    """numerator / denominator x 100, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator) * F.lit(100), _col(denominator))


def plain_number(c) -> Column:
    """True when the text is a plain decimal number (no exponent, NaN or grouping)."""
    return _col(c).rlike(PLAIN_NUMBER_PATTERN)


def strict_flag(c) -> Column:
    """Boolean from text that must read true or false (any case, spaces trimmed); else NULL."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def lenient_flag(c) -> Column:
    """True exactly when the trimmed, lower-cased text is 'true'; anything else is false."""
    return F.coalesce(F.lower(F.trim(_col(c))) == "true", F.lit(False))


def parse_utc_timestamp(c, pattern: str = TIMESTAMP_TEXT_PATTERN) -> Column:
    """Timestamp from text matching ``pattern`` (date, 'T' or space, time, optional
    fraction and 'Z'), read as UTC; NULL when it does not match or is no valid time.

    The zone is parsed from an explicit 'Z', so the result does not depend on the
    session time zone.
    """
    s = _col(c)
    core = F.regexp_replace(F.regexp_replace(s, "T", " "), "Z$", "")
    parsed = F.try_to_timestamp(F.concat(core, F.lit("Z")),
                                F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))
    return F.when(s.rlike(pattern), parsed)


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp (sessions run in UTC)."""
    return F.to_date(_col(c))


def utc_hour(c) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", _col(c))


def split_csv_fields(line) -> Column:
    """Array of the raw fields of a CSV line; commas inside double quotes do not split.

    Lines without a double quote take a plain split; quoted lines are matched field
    by field after a comma is put in front of the line, so every field, the first
    and empty ones included, is preceded by the comma its match consumes.  A line whose
    matches do not add up to it has a broken quote and gives an empty array.
    """
    c = _col(line)
    matches = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD_PATTERN), 0)
    fields = F.when(F.array_join(matches, "") == F.concat(F.lit(","), c),
                    F.transform(matches, lambda m: F.substring(m, F.lit(2), F.length(m)))) \
        .otherwise(F.array().cast("array<string>"))
    return F.when(c.contains('"'), fields).otherwise(F.split(c, ",", -1))


def unquote(field) -> Column:
    """Strip enclosing double quotes from a CSV field and undo doubled quotes inside."""
    f = _col(field)
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(f)



def exact_ratio(numerator, denominator, places: int, factor: int = 1) -> Column:
    """numerator x factor / denominator, rounded half up (away from zero) to ``places``.

    Exact: the quotient comes from SQL integral division (``div``) of decimals, so a
    value just below a rounding tie is never pushed over it by an intermediate
    rounding.  NULL when the denominator is 0 or NULL.  Inputs are decimals or counts.
    """
    n = _col(numerator)
    d = _col(denominator)
    multiplier = 2 * factor * 10 ** places
    top = F.abs(n) * F.lit(multiplier).cast(f"decimal({len(str(multiplier))},0)") + F.abs(d)
    quotient = F.call_function("div", top, F.abs(d) * F.lit(2))
    signed = quotient * F.signum(n).cast("long") * F.signum(d).cast("long")
    scaled = signed.cast("decimal(20,0)") / F.lit(10 ** places).cast(f"decimal({places + 1},0)")
    return F.when(d != 0, scaled.cast(f"decimal(38,{places})"))


def mean(c) -> Column:
    """Unrounded mean of non-NULL values as a double: the exact decimal sum divided
    once by the count (``avg`` on decimals would keep only four extra places).
    NULL when there are no values."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)))
