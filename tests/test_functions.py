"""Boundary tests for row-level functions. Inputs are synthetic, and many are deliberately malformed."""

import hashlib
from datetime import date, datetime

import pytest

from loanbook.functions import calendar, parsing, risk
from loanbook.functions.hashing import NULL_PLACEHOLDER, surrogate_key
from loanbook.functions.sql import literal, is_in, quoted
from loanbook.plans.loans import CLASSIFICATION_EXPRS
from loanbook.sources.tables import create_small_df


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, cases, data_type="string"):
        input_df = create_small_df(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        assert dict(input_df.selectExpr("x", expression).collect()) == cases

    return assert_evaluates_to


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parses_numbers(check, any_ansi_mode):
    valid = {
        "5": 5.0,
        " 40000 ": 40000.0,
        "4e4": 40000.0,
        "-1": -1.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "7,500",
        "$5",
        "1 2",
        "1.2.3",
        "1d",
        "0x1p3",
        "1_000",
        "5\n",
        "\t5",
        "٣",
        "1e",
    ]
    non_finite = ["NaN", "Infinity", "-inf", "1e999", "-1e999", "9" * 400]
    check(
        parsing.number("x"),
        {**valid, "0" * 400 + "1": 1.0, **dict.fromkeys(invalid + non_finite)},
    )


def test_counts_round_half_away_from_zero(check, any_ansi_mode):
    rounding_cases = {
        "2": 2,
        " 2 ": 2,
        "2.0": 2,
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999994": 0,
        "1e2": 100,
    }
    boundary_cases = {
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483647.5": None,
        "3000000000": None,
    }
    check(
        parsing.count("x"),
        {**rounding_cases, **boundary_cases, "two": None, None: None},
    )


def test_parses_terms_and_percentages(check):
    check(
        parsing.term("x"),
        {
            " 36 months": 36,
            "60": 60,
            "36 Months": None,
            "1 month": None,
            "months": None,
        },
    )
    check(
        parsing.percent("x"),
        {" 13.50%": 13.5, "13.5": 13.5, "%1%3": 13.0, "13,5%": None, "%": None},
    )


def test_parses_months(check, any_ansi_mode):
    valid = dict.fromkeys(["Dec-2018", "DEC-2018", "  dec-2018 "], date(2018, 12, 1))
    invalid = [None, "", "2018-12", "Dec-18", "December-2018", "Dec 2018", "Dec-20188"]
    invalid += ["Foo-2018", "Déc-201", "\tDec-2018"]
    invalid_years = [
        "Dec-0000",
        "Dec-+201",
        "Dec--201",
        "Dec- 201",
        "Dec-201\t",
        "Dec-201\x7f",
        "Dec-2.01",
        "Dec-2e01",
    ]
    check(
        parsing.parse_month("x"),
        {
            **valid,
            "May-0987": date(987, 5, 1),
            **dict.fromkeys(invalid + invalid_years),
        },
    )


def test_whole_months_between_is_exact_over_full_date_range(spark):
    months_df = spark.range(12, 12 * 10_000).selectExpr(
        "id", "make_date(int(id DIV 12), int(id % 12 + 1), 1) AS day"
    )
    for start in (date(1, 1, 1), date(2015, 3, 1), date(2016, 2, 1)):
        is_mismatch = f"{calendar.whole_months_between(literal(start), 'day')} != id - {start.year * 12 + start.month - 1}"
        assert months_df.filter(is_mismatch).isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "America/Asuncion", "Pacific/Kiritimati"])
def test_dates_do_not_depend_on_session_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamp_expr = parsing.month_timestamp("x")
    check(timestamp_expr, {"Oct-2017": datetime(2017, 10, 1)})
    check(
        calendar.subtract_years(timestamp_expr, 5), {"Oct-2022": datetime(2017, 10, 1)}
    )
    parts = {
        **calendar.date_parts(timestamp_expr),
        **calendar.date_labels(timestamp_expr),
    }
    check(
        f"struct({', '.join(parts.values())})",
        {"Oct-2017": (2017, 10, 4, "October", "2017-10")},
    )


def test_surrogate_keys_distinguish_null_from_empty_string(check):
    hash_inputs = {"é": "a-é-7", "": "a--7", None: f"a-{NULL_PLACEHOLDER}-7"}
    check(
        surrogate_key("'a'", "x", "7"),
        {x: hashlib.md5(text.encode()).hexdigest() for x, text in hash_inputs.items()},
    )


def test_each_known_status_sets_exactly_one_flag(spark):
    labels = [*risk.KNOWN_STATUS_LABELS, "Default", "fully paid", "Current ", "", None]
    flag_exprs = [
        expr for name, expr in CLASSIFICATION_EXPRS.items() if name.startswith("is_")
    ]
    status_df = create_small_df(
        spark, [(label,) for label in labels], "loan_status string"
    )
    for label, status, *flags in status_df.selectExpr(
        "*", CLASSIFICATION_EXPRS["risk_status"], *flag_exprs
    ).collect():
        assert None not in flags
        assert (
            sum(flags) == (label in risk.KNOWN_STATUS_LABELS) == (status != "unknown")
        )


def test_risk_status_accepts_custom_mapping(check):
    check(
        risk.risk_status("x", {"default": ["Default"]}),
        {"Default": "default", "Charged Off": "unknown"},
    )


def test_employment_years_and_buckets(check):
    cases = {
        "n/a": (None, "unknown"),
        "< 1 year": (0, "0-1 years"),
        "<1 year": (1, "1-3 years"),
        "0 years": (0, "1-3 years"),
        "3 years": (3, "1-3 years"),
        "4 years": (4, "4-6 years"),
        "6 months": (6, "4-6 years"),
        "7 years": (7, "7-9 years"),
        "10+ years": (10, "10+ years"),
        "10+ Years": (10, "7-9 years"),
        "11 years": (11, "7-9 years"),
        "3000000000": (None, "7-9 years"),
        "retired": (None, "7-9 years"),
        None: (None, "7-9 years"),
    }
    check(f"struct({risk.employment_years('x')}, {risk.employment_bucket('x')})", cases)
    check(
        risk.employment_bucket("x", "unknown"),
        {None: "unknown", "retired": "unknown", "8 years": "7-9 years"},
    )


def test_risk_tiers_and_buckets(check):
    tiers = {"B": "low_risk", "C": "moderate_risk", "G": "high_risk"}
    check(
        risk.credit_risk_tier("x"),
        tiers | dict.fromkeys(["a", "A ", "H", None], "unknown"),
    )
    dti = {
        -1.0: "low",
        14.99: "low",
        15.0: "moderate",
        30.0: "high",
        40.0: "very_high",
        None: "unknown",
    }
    check(risk.bucket("x", risk.DTI_BUCKETS), dti, "double")
    utilization = {
        29.9: "low",
        30.0: "moderate",
        60.0: "high",
        150.0: "high",
        None: "unknown",
    }
    check(risk.bucket("x", risk.UTILIZATION_BUCKETS), utilization, "double")


def test_literals_and_identifiers_are_escaped(spark, check):
    values = ["it's", "back\\", "${env:HOME}", "\\u0024", "a\nb", "🙂"]
    values += [0.1, float("inf"), -7, True, date(2020, 2, 29), None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"1 AS {quoted('a `b`.c')}").columns == ["a `b`.c"]
    check(is_in("x", []), {"a": False, None: False})
