"""Loan record schema: the raw name, staged name and parser of each column."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loanbook.errors import InputError


class LoanColumn(NamedTuple):
    """One field of the loan file. `kind` selects its parser in `functions.parsing.PARSERS`."""

    raw: str
    staged: str
    kind: str


# The fields of a loan record, in file order.
LOAN_COLUMNS = (
    LoanColumn("member_id", "member_id", "text"),
    LoanColumn("loan_amnt", "loan_amount", "number"),
    LoanColumn("funded_amnt", "funded_amount", "number"),
    LoanColumn("funded_amnt_inv", "funded_amount_investors", "number"),
    LoanColumn("installment", "installment", "number"),
    LoanColumn("term", "term_months", "term"),
    LoanColumn("int_rate", "interest_rate", "percent"),
    LoanColumn("grade", "grade", "text"),
    LoanColumn("sub_grade", "sub_grade", "text"),
    LoanColumn("purpose", "purpose", "text"),
    LoanColumn("title", "title", "text"),
    LoanColumn("emp_title", "employer_title", "text"),
    LoanColumn("emp_length", "employment_length_raw", "text"),
    LoanColumn("home_ownership", "home_ownership", "text"),
    LoanColumn("annual_inc", "annual_income", "number"),
    LoanColumn("verification_status", "verification_status", "text"),
    LoanColumn("addr_state", "state", "text"),
    LoanColumn("zip_code", "zip_code", "text"),
    LoanColumn("dti", "dti", "number"),
    LoanColumn("delinq_2yrs", "delinquencies_2yrs", "count"),
    LoanColumn("earliest_cr_line", "earliest_credit_line_date", "month"),
    LoanColumn("inq_last_6mths", "inquiries_last_6mths", "count"),
    LoanColumn("open_acc", "open_accounts", "count"),
    LoanColumn("pub_rec", "public_records", "count"),
    LoanColumn("pub_rec_bankruptcies", "public_record_bankruptcies", "count"),
    LoanColumn("revol_bal", "revolving_balance", "number"),
    LoanColumn("revol_util", "revolving_utilization", "percent"),
    LoanColumn("total_acc", "total_accounts", "count"),
    LoanColumn("loan_status", "loan_status", "text"),
    LoanColumn("application_type", "application_type", "text"),
    LoanColumn("issue_d", "issue_date", "month"),
    LoanColumn("out_prncp", "outstanding_principal", "number"),
    LoanColumn("total_pymnt", "total_payment", "number"),
    LoanColumn("total_rec_prncp", "total_received_principal", "number"),
    LoanColumn("total_rec_int", "total_received_interest", "number"),
    LoanColumn("total_rec_late_fee", "total_received_late_fee", "number"),
    LoanColumn("recoveries", "recoveries", "number"),
    LoanColumn("last_pymnt_d", "last_payment_date", "month"),
    LoanColumn("last_pymnt_amnt", "last_payment_amount", "number"),
)

_KIND_TYPES = {
    "text": "string",
    "number": "double",
    "percent": "double",
    "count": "int",
    "term": "int",
    "month": "timestamp_ntz",
}
STAGED_TYPES = {column.staged: _KIND_TYPES[column.kind] for column in LOAN_COLUMNS}

RAW_COLUMNS = tuple(column.raw for column in LOAN_COLUMNS)
CSV_COLUMNS = (*RAW_COLUMNS, "loan_note")

# The source has no loan id, so these raw fields, all fixed at issue, form the natural key. Listed in hashing order.
NATURAL_KEY = (
    "issue_d",
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "annual_inc",
    "zip_code",
    "dti",
    "emp_title",
    "title",
    "revol_bal",
)
OTHER_COLUMNS = tuple(name for name in RAW_COLUMNS if name not in NATURAL_KEY)
# The status and the last eight columns change during a loan's life. All others are fixed at issue.
ISSUE_COLUMNS = tuple(name for name in RAW_COLUMNS[:-8] if name != "loan_status")


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


CSV_SCHEMA = build_string_schema(CSV_COLUMNS)

# A report is a full snapshot of one loan as of `reported_at`. Reports are delivered in numbered loads.
REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("load_no", IntegerType()),
        StructField("reported_at", TimestampNTZType()),
        *build_string_schema(RAW_COLUMNS),
    ]
)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns in `df`."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def require_columns(df: DataFrame, names: Iterable[str], table: str) -> None:
    """Raise an `InputError` listing any columns in `names` that are missing from `df`."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise InputError(f"{table} lacks the column(s) {', '.join(missing)}")
