"""Business rules that classify a loan by status, grade, debt load and employment.

Labels are matched exactly: a label with different casing or extra whitespace is treated as unknown.
"""

from collections.abc import Mapping, Sequence

from loanbook.functions.parsing import extract_first_integer
from loanbook.functions.sql import case_when, literal, is_in

# Raw status labels from the loan file, grouped by risk status.
STATUS_LABELS = {
    "paid": ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid"),
    "default": ("Charged Off", "Does not meet the credit policy. Status:Charged Off"),
    "late": ("Late (16-30 days)", "Late (31-120 days)"),
    "grace_period": ("In Grace Period",),
    "current": ("Current",),
}
KNOWN_STATUS_LABELS = tuple(
    label for labels in STATUS_LABELS.values() for label in labels
)
OPEN_STATUSES = ("current", "grace_period", "late")
RESOLVED_STATUSES = ("paid", "default")

# Grades in each credit risk tier.
TIER_GRADES = {
    "low_risk": ("A", "B"),
    "moderate_risk": ("C", "D"),
    "high_risk": ("E", "F", "G"),
}
# From best to worst: A1, A2, ..., G5.
SUB_GRADES = tuple(
    f"{grade}{level}"
    for grades in TIER_GRADES.values()
    for grade in grades
    for level in range(1, 6)
)

# Exclusive upper bound of each bucket, in percent. The last bucket is unbounded.
DTI_BUCKETS = {"low": 15, "moderate": 30, "high": 40, "very_high": None}
UTILIZATION_BUCKETS = {"low": 30, "moderate": 60, "high": None}

# Plausible range for an annual interest rate, in percent.
MIN_RATE, MAX_RATE = 0, 40

UNKNOWN = literal("unknown")


def map_label_to_group(label: str, groups: Mapping[str, Sequence[str]]) -> str:
    """Return the name of the group that contains `label`, or `unknown`."""
    return case_when(
        ((is_in(label, labels), literal(name)) for name, labels in groups.items()),
        UNKNOWN,
    )


def bucket(value: str, buckets: Mapping[str, float | None]) -> str:
    """Return the first bucket whose upper bound exceeds `value`, or `unknown` for null."""
    branches = (
        (
            (
                f"{value} IS NOT NULL"
                if upper_bound is None
                else f"{value} < {upper_bound}"
            ),
            literal(name),
        )
        for name, upper_bound in buckets.items()
    )
    return case_when(branches, UNKNOWN)


def risk_status(
    label: str, labels_by_status: Mapping[str, Sequence[str]] = STATUS_LABELS
) -> str:
    """Map a status label to its risk status. Only charge-offs count as defaults; `Default` maps to `unknown`."""
    return map_label_to_group(label, labels_by_status)


def has_status(label: str, *statuses: str) -> str:
    """Check whether a status label maps to one of the given risk `statuses`. The result is never null."""
    matching_labels = [
        raw_label for status in statuses for raw_label in STATUS_LABELS[status]
    ]
    return f"({label} IS NOT NULL AND {is_in(label, matching_labels)})"


def credit_risk_tier(grade: str) -> str:
    """Map a grade to the low, moderate or high risk tier."""
    return map_label_to_group(grade, TIER_GRADES)


def employment_years(emp_length: str) -> str:
    """Parse years employed as the first integer in `emp_length`, except that `< 1 year` maps to 0."""
    return f"if({emp_length} = '< 1 year', 0, {extract_first_integer(emp_length)})"


def employment_bucket(emp_length: str, fallback: str = "7-9 years") -> str:
    """Map an employment length to its dashboard bucket.

    Existing dashboards count nulls and strings without digits as `7-9 years`. Pass `fallback="unknown"`
    to report those loans separately.
    """
    # Labels that map directly to a bucket, and the inclusive upper bound in years of each range bucket.
    bucket_by_label = {
        "n/a": "unknown",
        "< 1 year": "0-1 years",
        "10+ years": "10+ years",
    }
    max_years_by_bucket = {"1-3 years": 3, "4-6 years": 6}
    years = extract_first_integer(emp_length)
    branches = [
        *(
            (f"{emp_length} = {literal(label)}", literal(name))
            for label, name in bucket_by_label.items()
        ),
        *(
            (f"{years} <= {max_years}", literal(name))
            for name, max_years in max_years_by_bucket.items()
        ),
        (f"{years} IS NULL", literal(fallback)),
    ]
    return case_when(branches, literal("7-9 years"))
