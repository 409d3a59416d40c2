"""Small loan datasets for tests. All data is synthetic, and much of it is deliberately corrupted."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from loanbook.schema import CSV_COLUMNS, LOAN_COLUMNS, NATURAL_KEY, RAW_COLUMNS

DEFAULT_LOAN = {
    **dict.fromkeys(CSV_COLUMNS),
    "loan_amnt": "10000",
    "funded_amnt": "10000",
    "funded_amnt_inv": "9950.0",
    "installment": "332.14",
    "term": " 36 months",
    "int_rate": " 12.00%",
    "grade": "B",
    "sub_grade": "B3",
    "purpose": "car",
    "title": "Used van",
    "emp_title": "Baker",
    "emp_length": "4 years",
    "home_ownership": "RENT",
    "annual_inc": "52000",
    "verification_status": "Verified",
    "addr_state": "OH",
    "zip_code": "441xx",
    "dti": "18.40",
    "delinq_2yrs": "0",
    "earliest_cr_line": "Sep-2004",
    "inq_last_6mths": "1",
    "open_acc": "9",
    "pub_rec": "0",
    "pub_rec_bankruptcies": "0.0",
    "revol_bal": "5260",
    "revol_util": "35.2%",
    "total_acc": "22",
    "loan_status": "Fully Paid",
    "application_type": "Individual",
    "issue_d": "Mar-2015",
    "out_prncp": "0.00",
    "total_pymnt": "11957.04",
    "total_rec_prncp": "10000.00",
    "total_rec_int": "1957.04",
    "total_rec_late_fee": "0.00",
    "recoveries": "0.00",
    "last_pymnt_d": "Mar-2018",
    "last_pymnt_amnt": "332.14",
}
SAMPLE_VALUES = {
    "loan_amnt": ["5000", "10000", "12000", "4e4"],
    "funded_amnt": ["5000", "10000", "0"],
    "installment": ["332.14", "100", "5", "0"],
    "term": [" 36 months", " 60 months", "60", "36 Months"],
    "int_rate": ["0", "6.5", " 12.00%", "12", "19.25%", "40", "40.01", "-1"],
    "grade": ["A", "B", "B", "C", "E", "G", "b", "H"],
    "sub_grade": ["A1", "A5", "B3", "C2", "E4", "G5", "G6"],
    "purpose": ["car", "credit_card", "wedding"],
    "emp_title": ["Baker", " baker ", "Nurse", "Бухгалтер", "бухгалтер", "Pilot"],
    "emp_length": [
        "n/a",
        "< 1 year",
        "1 year",
        "6 years",
        "7 years",
        "10+ years",
        "10+ Years",
        "99999999999 years",
    ],
    "home_ownership": ["RENT", "OWN"],
    "annual_inc": [str(income) for income in range(20_000, 200_000, 1_500)],
    "zip_code": ["441xx", "441xx", "441xx", "100xx", "981xx"],
    "dti": ["-1", "14.99", "15", "30", "39.99", "40", "999"],
    "earliest_cr_line": [f"Jan-{year}" for year in range(1960, 2012)],
    "revol_util": ["29.9", "30%", "60", "150%"],
    "loan_status": [
        *["Fully Paid", "Charged Off", "Current"] * 3,
        "Does not meet the credit policy. Status:Fully Paid",
        "Does not meet the credit policy. Status:Charged Off",
        "Late (16-30 days)",
        "Late (31-120 days)",
        "In Grace Period",
        "Default",
        "Current ",
    ],
    "issue_d": [
        "Jan-2013",
        "Mar-2015",
        "DEC-2016",
        " jun-2019 ",
        "Jul-2019",
        "Feb-2022",
        "Jun-2024",
    ],
    "out_prncp": ["0.00", "300", "1234.56", "9000.10", "9000.10"],
    "total_pymnt": ["11957.04", "400", "30000"],
    "total_rec_prncp": ["10000.00", "2500.50"],
    "recoveries": ["0.00", "310.25"],
    "last_pymnt_d": ["Feb-2013", "Apr-2015", "Mar-2018", "Dec-2024"],
}
DIRTY_VALUES = {
    "text": [
        "",
        " ",
        "NULL",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "🙂",
        "～",
        "it's ${x}",
        "#1",
    ],
    "month": [
        "",
        "2018-12",
        "Dec-18",
        "December-2018",
        "Dec-+201",
        "Dec-201\t",
        "Dec-0000",
        "Foo-2018",
        "Dec-2018\n",
    ],
    "number": [
        "",
        "n/a",
        "7,500",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "5\n",
        "\t5",
        "1.2.3",
        ".",
        "٣",
        "%",
    ]
    + [" 40000 ", "2.5", "-2.5", "+.5", "7.", "1E2", "3000000000"],
}

EXTRACT_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        *((name, pa.string()) for name in CSV_COLUMNS),
        ("loaded_at", pa.timestamp("us")),
    ]
)
REPORTS_SCHEMA = pa.schema(
    [
        ("report_id", pa.int64()),
        ("load_no", pa.int32()),
        ("reported_at", pa.timestamp("us")),
    ]
    + [(name, pa.string()) for name in RAW_COLUMNS]
)
RULES_SCHEMA = pa.schema(
    [("rule_id", pa.int64())]
    + [(name, pa.string()) for name in ("rule_kind", "checked_column", "other_column")]
    + [
        ("min_value", pa.float64()),
        ("max_value", pa.float64()),
        ("accepted", pa.list_(pa.string())),
    ]
)


def make_loan(**overrides):
    """Return the default raw loan with the given fields overridden."""
    return {**DEFAULT_LOAN, **overrides}


def make_extract_table(loans):
    rows = [
        {"row_no": row_no, "loaded_at": datetime(2025, 1, 1), **loan}
        for row_no, loan in enumerate(loans, 1)
    ]
    return pa.Table.from_pylist(rows, EXTRACT_SCHEMA)


def extract(spark, loans):
    """Create a raw extract DataFrame from `loans`, with row numbers starting at 1."""
    return spark.createDataFrame(make_extract_table(loans))


def format_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_loan_file(path, loans, columns=CSV_COLUMNS, line_end="\n"):
    records = [columns, *([loan.get(name) for name in columns] for loan in loans)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(format_csv_record(record) + line_end for record in records).encode()
    )


def generate_dirty_loans(rng, size):
    """Generate dirty loans. A third share one natural key, and half of those are exact duplicates."""

    def generate_loan():
        loan = make_loan(
            **{name: rng.choice(values) for name, values in SAMPLE_VALUES.items()}
        )
        for column in LOAN_COLUMNS:
            if rng.random() < 0.1:
                loan[column.raw] = rng.choice(
                    [
                        None,
                        rng.choice(
                            DIRTY_VALUES.get(column.kind, DIRTY_VALUES["number"])
                        ),
                    ]
                )
        return loan

    hot_key = {name: DEFAULT_LOAN[name] for name in NATURAL_KEY}
    loans = [
        (
            make_loan()
            if i % 6 == 0
            else generate_loan() | hot_key if i % 6 == 1 else generate_loan()
        )
        for i in range(size)
    ]
    loans += [
        dict.fromkeys(CSV_COLUMNS),
        make_loan(loan_note="A long story, " * 2_000),
        # Hash collision: these two loans have different natural keys but the same hash.
        make_loan(term=" 36 months", int_rate="-1", grade="C"),
        make_loan(term=" 36 months-", int_rate="1", grade="A"),
    ]
    rng.shuffle(loans)
    return loans


def generate_dirty_reports(rng, existing_loans, size):
    """Generate duplicate, corrected and late reports on existing and new loans, with gaps in months and load numbers."""
    months = ["Jun-2024", "Jul-2024", "Sep-2024", "Jan-2025", "Feb-2025", None]
    new_loans = [
        make_loan(issue_d=month, title=f"New {i}") for i, month in enumerate(months * 3)
    ]
    reports = []
    for report_id in rng.sample(range(10_000), size):
        load_no = rng.choice([1, 2, 4, 7])
        base_loan = rng.choice(
            existing_loans[:40]
            + [loan for loan in new_loans if months.index(loan["issue_d"]) <= load_no]
        )
        updates = {
            name: rng.choice(SAMPLE_VALUES[name] + [None])
            for name in ("loan_status", "out_prncp", "grade")
        }
        reported_at = datetime(2025, rng.choice([1, 2, 3, 5]), 1) + timedelta(
            hours=rng.randrange(0, 600, 12)
        )
        overrides = updates if rng.random() < 0.6 else {}
        reports.append(
            {
                "report_id": report_id,
                "load_no": load_no,
                "reported_at": reported_at,
                **base_loan,
                **overrides,
            }
        )
    return reports + rng.sample(reports, size // 10) + reports[:1] * 30


def generate_dirty_records(rng, loans):
    files = {
        name: [",".join(CSV_COLUMNS)]
        for name in ("a.csv", "b c+d%.csv", "007", "only_header.csv")
    }
    for loan in loans:
        values = [loan[name] for name in CSV_COLUMNS]
        values = rng.choices(
            [values, values[:33], values[:12], [*values, "x", "y"]], [30, 1, 1, 1]
        )[0]
        files[rng.choice(["a.csv", "a.csv", "b c+d%.csv", "007"])].append(
            format_csv_record(values)
        )
    files["a.csv"] += ["", " ", '"",""', ",".join(CSV_COLUMNS), "End of extract"]
    records = [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, texts in files.items()
        for record_no, text in enumerate(texts)
    ]
    return pa.Table.from_pylist(
        [{"record_id": record_id, **record} for record_id, record in enumerate(records)]
    )


def generate_skewed_marts(rng):
    """Generate marts with a hot key in the fact table, another in a dimension table, and many null keys."""

    def generate_loan_ids(*extra_ids):
        return [rng.choice([None, *map(str, range(40))]) for _ in range(60)] + list(
            extra_ids
        )

    def make_dimension(key, attribute, loan_ids):
        rows = [
            {
                key: loan_id and f"k{loan_id}",
                "loan_id": loan_id,
                attribute: rng.choice(["x", "y", None]),
            }
            for loan_id in loan_ids
        ]
        return pa.Table.from_pylist(rows)

    def append_cyclic_column(table, name, values):
        return table.append_column(
            name, values.take([i % len(values) for i in range(len(table))])
        )

    foreign_keys = ("borrower_id", "credit_profile_id", "product_id")
    facts = [
        {
            "loan_id": loan_id,
            **{key: rng.choice([f"k{loan_id}"] * 5 + [None]) for key in foreign_keys},
            "loan_amount": 100.0,
        }
        for loan_id in generate_loan_ids(*["hot"] * 50, *[None] * 40, "wide", "wide")
    ]
    marts = {
        "legacy_facts": pa.Table.from_pylist(facts),
        "legacy_borrowers": make_dimension(
            "borrower_id", "addr_state", generate_loan_ids("hot", "hot")
        ),
        "legacy_credit_profiles": make_dimension(
            "credit_profile_id", "grade", generate_loan_ids(*["wide"] * 30)
        ),
        "legacy_products": make_dimension(
            "product_id",
            "purpose",
            generate_loan_ids("hot", *["wide"] * 3, *[None] * 30),
        ),
    }
    extra_columns = {
        "legacy_facts": (
            "issue_date",
            pa.array([datetime(2015, 3, 1), None, datetime(2013, 1, 1)]),
        ),
        "legacy_borrowers": ("annual_income", pa.array([5e4, 5e4, None, 7e4])),
        "legacy_products": ("term_months", pa.array([36, None], pa.int32())),
    }
    return marts | {
        name: append_cyclic_column(marts[name], *column)
        for name, column in extra_columns.items()
    }


def make_edge_case_rules():
    rules = [
        {"rule_kind": "not_null", "checked_column": "row_no"},
        {"rule_kind": "not_null", "checked_column": "zip_code"},
        {"rule_kind": "not_null", "checked_column": "ZIP_CODE"},
        {"rule_kind": "Unique", "checked_column": "title"},
        {"rule_kind": "unique", "checked_column": "title"},
        {"rule_kind": "unique", "checked_column": "loaded_at"},
        {"rule_kind": "accepted_values", "checked_column": "grade"},
        {
            "rule_kind": "accepted_values",
            "checked_column": "title",
            "accepted": [None, *DIRTY_VALUES["text"]],
        },
        {
            "rule_kind": "accepted_values",
            "checked_column": "row_no",
            "accepted": ["1", "x"],
        },
        {"rule_kind": "range", "checked_column": "dti"},
        {
            "rule_kind": "range",
            "checked_column": "revol_util",
            "min_value": 30.0,
            "max_value": 60.0,
        },
        {"rule_kind": "range", "checked_column": "row_no", "max_value": 100.0},
        {
            "rule_kind": "not_greater",
            "checked_column": "funded_amnt",
            "other_column": "loan_amnt",
        },
        {
            "rule_kind": "not_greater",
            "checked_column": "funded_amnt",
            "other_column": "budget",
        },
        {"rule_kind": "not_greater", "checked_column": "funded_amnt"},
    ]
    return pa.Table.from_pylist(
        [{"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)],
        RULES_SCHEMA,
    )


def generate_test_tables(seed=7):
    """Generate all tables for a test data folder, keyed by table name."""
    rng = random.Random(seed)
    loans = generate_dirty_loans(rng, 600)
    return {
        "loan_extract": make_extract_table(loans),
        "loan_loads": pa.Table.from_pylist(
            generate_dirty_reports(rng, loans, 500), REPORTS_SCHEMA
        ),
        "loan_csv": generate_dirty_records(rng, generate_dirty_loans(rng, 300)),
        "quality_rules": make_edge_case_rules(),
        **generate_skewed_marts(rng),
    }


def write_tables(folder, tables):
    """Write each table to `folder` as a Parquet file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
