"""Staging transformations shared by all plans: parse raw loans, classify them and assign surrogate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import risk
from loanbook.functions.calendar import subtract_years
from loanbook.functions.hashing import LOAN_HASH, concat_key_parts, surrogate_key
from loanbook.functions.parsing import PARSERS
from loanbook.functions.sql import named
from loanbook.operators.ordered import number_rows, top_k_per_group
from loanbook.operators.skew import get_sample_fraction
from loanbook.schema import (
    LOAN_COLUMNS,
    NATURAL_KEY,
    OTHER_COLUMNS,
    RAW_COLUMNS,
    require_columns,
)
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import scan_table, create_small_df

# The longest loan term. A loan this old has had time to be repaid or to default.
MATURITY_YEARS = 5

MAX_BROADCAST_HASHES = 2_000_000

# Maps each staged column to its SQL expression over the raw columns.
STAGING_EXPRS = {
    column.staged: PARSERS[column.kind](column.raw) for column in LOAN_COLUMNS
}

# Classification expressions, grouped by the staged column they are derived from.
_CLASSIFICATION_EXPRS_BY_SOURCE = {
    "loan_status": {
        "is_fully_paid": risk.has_status("loan_status", "paid"),
        "is_default": risk.has_status("loan_status", "default"),
        "is_late": risk.has_status("loan_status", "late"),
        "is_in_grace_period": risk.has_status("loan_status", "grace_period"),
        "is_current": risk.has_status("loan_status", "current"),
        "risk_status": risk.risk_status("loan_status"),
    },
    "employment_length_raw": {
        "employment_length_years": risk.employment_years("employment_length_raw"),
        "employment_length_bucket": risk.employment_bucket("employment_length_raw"),
    },
    "grade": {"credit_risk_tier": risk.credit_risk_tier("grade")},
    "dti": {"dti_bucket": risk.bucket("dti", risk.DTI_BUCKETS)},
    "revolving_utilization": {
        "revolving_utilization_bucket": risk.bucket(
            "revolving_utilization", risk.UTILIZATION_BUCKETS
        )
    },
}
CLASSIFICATION_EXPRS = {
    name: rule
    for rules in _CLASSIFICATION_EXPRS_BY_SOURCE.values()
    for name, rule in rules.items()
}

# Predicates on staged loans.
IS_OPEN = f"{risk.has_status('loan_status', *risk.OPEN_STATUSES)} AND outstanding_principal > 0"
IS_RESOLVED = risk.has_status("loan_status", *risk.RESOLVED_STATUSES)
HAS_PLAUSIBLE_RATE = f"interest_rate BETWEEN {risk.MIN_RATE} AND {risk.MAX_RATE}"


def get_staging_exprs(*names: str) -> list[str]:
    """Return select expressions that parse the named staged columns (all by default) from raw strings."""
    return [f"{STAGING_EXPRS[name]} AS {name}" for name in names or STAGING_EXPRS]


def parse_loans(
    raw: DataFrame, *extra_exprs: str, only: Sequence[str] = ()
) -> DataFrame:
    """Select `extra_exprs` followed by the typed and renamed loan columns. Unparseable values become null.

    Spark already prunes unused columns, so restricting them with `only` just reduces planning time.
    """
    require_columns(raw, RAW_COLUMNS, "the raw loan table")
    return raw.selectExpr(*extra_exprs, *get_staging_exprs(*only))


def classify(loans: DataFrame) -> DataFrame:
    """Add the status flags, risk tier and buckets whose source columns are present in the parsed `loans`."""
    rules = (
        rule
        for column in loans.columns
        for rule in _CLASSIFICATION_EXPRS_BY_SOURCE.get(column, {}).items()
    )
    return loans.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in rules)
    )


def filter_parsed(loans: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for conditions that reference parsed columns many times.

    On pushdown, Catalyst inlines a column's parsing expression at every reference, even though Parquet
    cannot use it to skip data. Filtering with a generator instead parses each value only once.
    """
    return loans.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def with_loan_keys(
    raw: DataFrame,
    within: Sequence[str] = (),
    largest_group: int | None = None,
    count_first: bool = False,
) -> DataFrame:
    """Add `loan_hash`, `collision_rank` and a `loan_id` that is unique within each group of `within`.

    Loans with the same natural key share a hash, so they are ranked by their other columns and then by `row_no`,
    if present. No rows are dropped, and only exact duplicates can swap ids when the input is reordered.
    Passing `largest_group`, the size of the largest collision group, saves a scan. `count_first` gives the same ids
    with more scans but a much smaller shuffle: it counts the hashes first and shuffles only the colliding rows.
    """
    require_columns(raw, RAW_COLUMNS, "the raw loan table")
    order_columns = [*OTHER_COLUMNS, *(["row_no"] if "row_no" in raw.columns else [])]

    def add_collision_rank(df: DataFrame, max_group_size: int | None) -> DataFrame:
        return number_rows(
            df, [*within, "loan_hash"], order_columns, "collision_rank", max_group_size
        )

    hashed = raw.selectExpr("*", f"{LOAN_HASH} AS loan_hash")
    ranked = (
        _rank_hash_collisions(hashed, add_collision_rank)
        if count_first
        else add_collision_rank(hashed, largest_group)
    )
    return ranked.selectExpr(
        "*", f"{surrogate_key('loan_hash', 'collision_rank')} AS loan_id"
    )


def _rank_hash_collisions(
    hashed: DataFrame, rank_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply `rank_fn` to loans that share a hash. All other loans get rank 1 without being shuffled.

    Hashes are counted by a 64-bit fingerprint; a fingerprint collision adds work but does not change the result.
    If there are too many duplicate fingerprints to broadcast, the whole table is ranked.
    """
    fingerprint = "xxhash64(loan_hash)"
    collisions = temporary_table(
        hashed.groupBy(*named(_shared=fingerprint)).count().filter("count > 1")
    )
    group_count, max_group_size = collisions.selectExpr(
        "count(*)", "coalesce(max(count), 1)"
    ).first()
    if group_count > MAX_BROADCAST_HASHES:
        return rank_fn(hashed, max_group_size)
    fingerprints = F.broadcast(collisions.select("_shared"))
    join_condition = F.expr(f"{fingerprint} = _shared")
    unique_loans = hashed.join(fingerprints, join_condition, "left_anti").selectExpr(
        "*", "1L AS collision_rank"
    )
    return unique_loans.unionByName(
        rank_fn(hashed.join(fingerprints, join_condition, "left_semi"), max_group_size)
    )


def filter_loans_with_keys(raw: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Return `loan_id` and the staged `columns` for loans matching a highly selective condition on those columns.

    An id depends only on the rows that share its hash. One column-pruned scan finds the matching hashes and
    estimates their group sizes from a sample. If the hashes are few enough to broadcast, only their rows are
    shuffled; otherwise the whole table is ranked.
    """
    spark = raw.sparkSession
    fingerprint = f"xxhash64({concat_key_parts(*NATURAL_KEY)})"
    sample_fraction = get_sample_fraction(spark)
    candidates = raw.selectExpr(
        f"struct({', '.join(NATURAL_KEY)}) AS _key", *get_staging_exprs(*columns)
    )
    candidates = candidates.selectExpr(
        "_key.*", f"({condition}) IS TRUE AS wanted"
    ).filter(f"wanted OR rand(0) < {sample_fraction}")
    group_sizes = candidates.groupBy(F.expr(f"{fingerprint} AS _wanted")).agg(
        *named(
            size=f"if(bool_or(wanted), sum(if(wanted, 1, {1 / sample_fraction}D)), NULL)"
        )
    )
    matched_groups = group_sizes.filter("size IS NOT NULL").take(
        MAX_BROADCAST_HASHES + 1
    )
    max_group_size = None
    if len(matched_groups) <= MAX_BROADCAST_HASHES:
        hashes = create_small_df(
            spark, (row[:1] for row in matched_groups), "_wanted bigint"
        )
        raw = raw.join(
            F.broadcast(hashes), F.expr(f"{fingerprint} = _wanted"), "left_semi"
        )
        max_group_size = int(max((row.size for row in matched_groups), default=0))
    return parse_loans(
        with_loan_keys(raw, largest_group=max_group_size), "loan_id", only=columns
    ).filter(condition)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Remove duplicate deliveries, keeping one row per `report_id`."""
    return top_k_per_group(reports, ["report_id"], ["load_no"], 1, "_delivery").drop(
        "_delivery"
    )


def maturity_cutoff(loans: DataFrame, years: int = MATURITY_YEARS) -> Column:
    """Return the latest issue date minus `years` as a scalar subquery, independent of the current date."""
    return loans.selectExpr(subtract_years("max(issue_date)", years)).scalar()


def with_maturity(loans: DataFrame, years: int = MATURITY_YEARS) -> DataFrame:
    """Add `is_matured`, which is true for loans issued on or before the cutoff and null if the issue date is null."""
    return loans.withColumn(
        "is_matured", F.col("issue_date") <= maturity_cutoff(loans, years)
    )


def filter_matured(loans: DataFrame, years: int = MATURITY_YEARS) -> DataFrame:
    """Keep loans issued on or before the cutoff. Apply this before any filter that could change the cutoff."""
    return loans.filter(F.col("issue_date") <= maturity_cutoff(loans, years))


def parse_and_classify_loans(raw: DataFrame, *only: str) -> DataFrame:
    """Parse and classify raw loans, keeping `row_no`."""
    return classify(parse_loans(raw, "row_no", only=only))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loan table from `data_dir`."""
    return scan_table(spark, data_dir, "loan_extract")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived loan files from `data_dir`, one unparsed CSV record per row."""
    return scan_table(spark, data_dir, "loan_csv")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loan reports from the incremental loads after the extract, including duplicates."""
    return scan_table(spark, data_dir, "loan_loads")


def read_loans(spark: SparkSession, data_dir: str, *only: str) -> DataFrame:
    """Read the extract and apply `parse_and_classify_loans`, optionally limited to the staged columns in `only`."""
    return parse_and_classify_loans(read_extract(spark, data_dir), *only)
