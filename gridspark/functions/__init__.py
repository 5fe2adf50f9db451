"""Column expressions shared by gridspark jobs."""

from gridspark.functions.columns import (
    as_double, exact_ratio, half_up, lenient_flag, mean, parse_utc_timestamp, percent, plain_number,
    split_csv_fields, strict_flag, unquote, utc_date, utc_hour,
)

__all__ = [
    "as_double", "exact_ratio", "half_up", "lenient_flag", "mean", "parse_utc_timestamp", "percent", "plain_number",
    "split_csv_fields", "strict_flag", "unquote", "utc_date", "utc_hour",
]
