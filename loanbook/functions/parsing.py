"""Parsers for the raw string fields of a loan file. Unparseable values return null and never raise."""

# A decimal number with optional sign, fraction and exponent.
NUMERAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_MONTH_NUMBERS = (
    "map("
    + ", ".join(
        f"'{name}-', {month_num}" for month_num, name in enumerate(MONTH_NAMES, 1)
    )
    + ")"
)


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches the regular expression."""
    return rf"({text} RLIKE r'^{pattern}\z')"


def number(text: str) -> str:
    """Parse a finite double, ignoring surrounding spaces.

    A bare cast would also accept `1d`, `0x1p3`, `NaN` and padding with tabs or line breaks. It is safe
    for short strings of digits and decimal points, so most values take a fast path that skips full validation.
    """
    value = f"try_cast({text} AS DOUBLE)"
    is_safe_to_cast = matches(text, "[ 0-9.]{1,99}+")
    is_finite_number = (
        f"{matches(text, f' *+{NUMERAL} *+')} AND abs({value}) < double('inf')"
    )
    return f"CASE WHEN {is_safe_to_cast} OR ({is_finite_number}) THEN {value} END"


def count(text: str) -> str:
    """Parse an int, rounding half away from zero (`2.5` becomes 3). Return null on 32-bit overflow."""
    is_integer = matches(text, " *+[0-9]{1,9}+ *+")
    return f"if({is_integer}, try_cast({text} AS INT), try_cast(round({number(text)}) AS INT))"


def percent(text: str) -> str:
    """Parse a number, ignoring percent signs: `13.5%` becomes 13.5, not 0.135."""
    return number(f"replace({text}, '%', '')")


def term(text: str) -> str:
    """Parse a loan term in months: ` 36 months` becomes 36."""
    return count(f"replace({text}, 'months', '')")


def parse_month(text: str) -> str:
    """Parse a string like `Dec-2018` to the first day of that month, ignoring case and surrounding spaces."""
    text = f"trim({text})"
    month = f"lower(substr({text}, 1, 4))"
    year = f"substr({text}, 5, 4)"
    # The cast alone would accept a sign or padding in place of one of the year's four digits.
    has_valid_year = f"octet_length({text}) = 8 AND {year} >= '0001' AND contains('0123456789', substr({text}, 8, 1))"
    first_day = f"make_date(try_cast({year} AS INT), {_MONTH_NUMBERS}[{month}], 1)"
    return f"CASE WHEN {has_valid_year} THEN {first_day} END"


def month_timestamp(text: str) -> str:
    """Return the `parse_month` date as a midnight timestamp without a time zone."""
    return f"CAST({parse_month(text)} AS TIMESTAMP_NTZ)"


def extract_first_integer(text: str) -> str:
    """Extract the first sequence of digits as an int, or null if there is none or it overflows."""
    return f"try_cast(nullif(regexp_extract({text}, '[0-9]+', 0), '') AS INT)"


PARSERS = {
    "text": lambda text: text,
    "number": number,
    "count": count,
    "percent": percent,
    "term": term,
    "month": month_timestamp,
}
