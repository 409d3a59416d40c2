"""Surrogate keys."""

from loanbook.schema import NATURAL_KEY

# Separator and null placeholder for the hash input. Changing either invalidates persisted keys.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def concat_key_parts(*parts: str) -> str:
    """Concatenate `parts` into a delimited string, keeping null distinct from the empty string."""
    part_exprs = ", ".join(
        f"coalesce(CAST({part} AS STRING), '{NULL_PLACEHOLDER}')" for part in parts
    )
    return f"concat_ws('{SEPARATOR}', {part_exprs})"


def surrogate_key(*parts: str) -> str:
    """Return the lowercase hex MD5 digest of `parts`, joined by `concat_key_parts`."""
    return f"md5({concat_key_parts(*parts)})"


# Identifies a loan across tables and loads by its raw natural key. Loans with the same natural key share a hash.
LOAN_HASH = surrogate_key(*NATURAL_KEY)
