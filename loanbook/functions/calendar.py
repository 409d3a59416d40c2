"""Calendar arithmetic at month grain. Results are independent of the session time zone."""

MEAN_MONTH_DAYS = 365.2425 / 12


def month_index(date_expr: str) -> str:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def whole_months_between(start: str, end: str) -> str:
    """Return the number of months from `start` to `end`. Both must be the first day of a month."""
    # Month starts are a multiple of the mean month length apart, to within days, so rounding is exact without calendar logic.
    return f"CAST(rint(datediff({end}, {start}) / {MEAN_MONTH_DAYS}D) AS INT)"


def subtract_years(date_expr: str, years: int) -> str:
    """Subtract calendar years from `date_expr`."""
    return f"({date_expr} - make_ym_interval({years:d}))"


def year_month(date_expr: str) -> str:
    """Format a date as year and month, e.g. `2018-12`."""
    return f"left(CAST({date_expr} AS STRING), 7)"


def date_parts(date_expr: str) -> dict[str, str]:
    """Return year, month and quarter expressions, keyed by column name."""
    return {
        part: f"CAST({part}({date_expr}) AS BIGINT)"
        for part in ("year", "month", "quarter")
    }


def date_labels(date_expr: str) -> dict[str, str]:
    """Return month name (`December`) and year-month (`2018-12`) expressions, keyed by column name."""
    return {
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "year_month": year_month(date_expr),
    }
