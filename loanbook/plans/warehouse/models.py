"""Star schema models.

Three of the dimensions have one row per loan, with surrogate keys derived from `loan_id`. These dimensions,
the intermediate models and the fact table are therefore all projections of staging and need no joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanbook.functions.calendar import date_labels, date_parts
from loanbook.functions.hashing import surrogate_key
from loanbook.functions.sql import named
from loanbook.plans.loans import CLASSIFICATION_EXPRS, parse_loans, with_loan_keys
from loanbook.schema import STAGED_TYPES

# The per-loan dimensions and their surrogate keys.
DIMENSION_KEYS = {
    "dim_borrowers": "borrower_id",
    "dim_credit_profile": "credit_profile_id",
    "dim_loan_product": "product_id",
}
FACT_MEASURES = (
    "loan_amount",
    "funded_amount",
    "interest_rate",
    "installment",
    "outstanding_principal",
    "total_payment",
    "total_received_principal",
    "total_received_interest",
    "recoveries",
)
FACT_FLAGS = ("is_default", "is_fully_paid", "is_late", "is_current")

# Expressions for the columns derived from staging, and column types. Unlisted columns are strings.
_DERIVED_EXPRS = {
    **CLASSIFICATION_EXPRS,
    **dict.fromkeys(DIMENSION_KEYS.values(), surrogate_key("loan_id")),
}
_TYPES = {
    **STAGED_TYPES,
    **{name: "boolean" for name in CLASSIFICATION_EXPRS if name.startswith("is_")},
    "employment_length_years": "int",
    "_loaded_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Model:
    """A named projection of the staging table. Call it on the staged loans."""

    name: str
    columns: tuple[str, ...]

    @property
    def expressions(self) -> list[str]:
        """The SQL select expressions over the staged columns."""
        return [
            f"{_DERIVED_EXPRS[name]} AS {name}" if name in _DERIVED_EXPRS else name
            for name in self.columns
        ]

    @property
    def schema(self) -> str:
        """The model's schema as a DDL string."""
        return ", ".join(
            f"{name} {_TYPES.get(name, 'string')}" for name in self.columns
        )

    def __call__(self, staged_df: DataFrame, *extra_exprs: str) -> DataFrame:
        return staged_df.selectExpr(*self.expressions, *extra_exprs)


int_loan_status_flags = Model(
    "int_loan_status_flags",
    (
        "loan_id",
        "loan_status",
        "is_fully_paid",
        "is_default",
        "is_late",
        "is_in_grace_period",
        "is_current",
        "risk_status",
    ),
)
int_borrower_employment = Model(
    "int_borrower_employment",
    (
        "loan_id",
        "employment_length_raw",
        "employment_length_years",
        "employment_length_bucket",
    ),
)
int_borrower_risk_metrics = Model(
    "int_borrower_risk_metrics",
    (
        "loan_id",
        "grade",
        "sub_grade",
        "dti",
        "revolving_utilization",
        "credit_risk_tier",
        "dti_bucket",
        "revolving_utilization_bucket",
    ),
)
dim_borrowers = Model(
    "dim_borrowers",
    (
        "borrower_id",
        "loan_id",
        "state",
        "home_ownership",
        "verification_status",
        "annual_income",
        "employment_length_years",
        "employment_length_bucket",
    ),
)
dim_credit_profile = Model(
    "dim_credit_profile",
    (
        "credit_profile_id",
        "loan_id",
        "grade",
        "sub_grade",
        "dti_bucket",
        "revolving_utilization_bucket",
        "credit_risk_tier",
    ),
)
dim_loan_product = Model(
    "dim_loan_product",
    ("product_id", "loan_id", "term_months", "purpose", "title", "application_type"),
)
fct_loans = Model(
    "fct_loans",
    (
        "loan_id",
        *DIMENSION_KEYS.values(),
        "issue_date",
        *FACT_MEASURES,
        *FACT_FLAGS,
        "risk_status",
    ),
)

STAGING = Model("stg_loans", ("loan_id", *STAGED_TYPES, "_loaded_at"))
INTERMEDIATE_MODELS = (
    int_loan_status_flags,
    int_borrower_employment,
    int_borrower_risk_metrics,
)
LOAN_DIMENSIONS = (dim_borrowers, dim_credit_profile, dim_loan_product)


def stg_loans(raw_df: DataFrame, count_first: bool = False) -> DataFrame:
    """Stage the raw loans with a `loan_id`, typed columns and the load timestamp, if available.

    Keys are assigned before parsing, so the single shuffle includes each value only once.
    With `count_first`, only loans with colliding keys are shuffled; see `with_loan_keys`.
    """
    loaded_at = next(
        (name for name in ("_loaded_at", "loaded_at") if name in raw_df.columns), "NULL"
    )
    keyed_df = with_loan_keys(raw_df, count_first=count_first)
    typed_df = parse_loans(
        keyed_df, "loan_id", f"CAST({loaded_at} AS TIMESTAMP_NTZ) AS _loaded_at"
    )
    return typed_df.selectExpr("* EXCEPT (_loaded_at)", "_loaded_at")


def dim_date(loans: DataFrame) -> DataFrame:
    """Return date parts and labels for each distinct issue month."""
    months = loans.selectExpr("issue_date AS date_day").distinct().dropna()
    return months.select(
        "date_day", *named(**date_parts("date_day"), **date_labels("date_day"))
    )
