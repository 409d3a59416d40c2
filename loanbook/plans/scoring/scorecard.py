"""A points-based scorecard used as a proxy for the credit score missing from the source data.

It follows the standard method (Siddiqi, Credit Risk Scorecards, 2006): bin each attribute into bands,
encode each band as its weight of evidence (WoE), fit a logistic regression, and scale the result to
points. It uses only application data, not the lender's grade or rate, to give an independent assessment.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.sql import case_when, literal, named, is_in, named_struct
from loanbook.operators.profiling import exact_quantiles
from loanbook.operators.regression import fit_regression
from loanbook.operators.statistics import pool_adjacent_violators
from loanbook.plans.scoring.default_risk import (
    prepare_default_dataset,
    write_model_metrics,
)
from loanbook.plans.scoring.predictors import (
    APPLICATION_PREDICTORS,
    CATEGORICAL_PREDICTORS,
    find_frequent_labels,
)
from loanbook.sources import folders
from loanbook.sources.tables import replace_table, create_small_df

# A score of 600 corresponds to repayment odds of 5:1, and the odds double every 40 points.
ANCHOR_POINTS = 600
ANCHOR_ODDS = 5
POINTS_TO_DOUBLE = 40
POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE / math.log(2)
NUM_REASON_CODES = 3

NUM_FINE_BANDS = 10
MIN_INFORMATION_VALUE = 0.01
# Pseudo-count that smooths each band toward the overall default rate, so small bands cannot get extreme points.
PRIOR_LOANS = 50

_BASE_ATTRIBUTE = "base"
_SCHEMA = "band_no int, attribute string, condition string, loan_count bigint, default_count bigint, points int"


class Band(NamedTuple):
    """One scorecard row, covering the loans that match the SQL `condition` on `attribute`."""

    attribute: str
    condition: str
    loan_count: int
    default_count: int
    points: int = 0


@dataclass(frozen=True)
class Scorecard:
    """Bands and their points. The first band holds the base score; each attribute's bands cover all loans."""

    bands: tuple[Band, ...]

    def score(self, applicants: DataFrame) -> DataFrame:
        """Add `score`, `default_probability` and reason codes to the output of `with_predictors`.

        The reason codes (`reason_1`, ...) name the attributes on which a loan scored furthest below
        average. A code is null when no further attribute scored below average.
        """
        points_exprs, shortfalls = {}, []
        for attribute, group in groupby(self.bands, key=lambda band: band.attribute):
            bands = list(group)
            points_exprs[f"{attribute}_points"] = case_when(
                ((band.condition, str(band.points)) for band in bands), "0"
            )
            mean_points = sum(band.points * band.loan_count for band in bands) / max(
                self.bands[0].loan_count, 1
            )
            shortfalls.append(
                named_struct(
                    gap=f"{attribute}_points - {literal(mean_points)}",
                    attribute=literal(attribute),
                )
            )

        reasons = f"filter(sort_array(array({', '.join(shortfalls)})), reason -> reason.gap < 0)"
        with_points = applicants.select("*", *named(**points_exprs))
        scored = with_points.select(
            "*", *named(score=" + ".join(points_exprs), reasons=reasons)
        )
        odds = f"{ANCHOR_ODDS} * exp((score - {ANCHOR_POINTS}) / {literal(POINTS_PER_LOG_ODDS)})"
        reason_codes = {
            f"reason_{i + 1}": f"get(reasons, {i}).attribute"
            for i in range(NUM_REASON_CODES)
        }
        return scored.select(
            *applicants.columns,
            "score",
            *named(default_probability=f"1 / (1 + {odds})", **reason_codes),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a DataFrame with one row per band."""
        return create_small_df(
            spark, [(i, *band) for i, band in enumerate(self.bands)], _SCHEMA
        )

    def save(self, path: str) -> None:
        """Write the scorecard as a table at `path`."""
        replace_table(self.table(SparkSession.active()).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved scorecard from `path`."""
        return cls(
            tuple(
                Band(*row[1:])
                for row in sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
            )
        )


def train_scorecard(loans: DataFrame, folder: str) -> DataFrame:
    """Train and save a scorecard as `model`, write in- and out-of-sample metrics to `quality`, and score every loan."""
    examples = prepare_default_dataset(loans)
    scorecard = fit_scorecard(examples.filter("in_training"))
    scorecard.save(folders.child(folder, "model"))
    scored = scorecard.score(examples)
    write_model_metrics(scored.filter("is_resolved"), "in_training", folder)
    return scored.select(
        "row_no", "in_training", *scored.columns[len(examples.columns) :]
    )


def fit_scorecard(training: DataFrame) -> Scorecard:
    """Fit a scorecard on resolved loans with predictor columns and `is_default`."""
    loan_count, default_count = training.selectExpr(
        "count(*)", "count_if(is_default)"
    ).first()
    portfolio = Band(_BASE_ATTRIBUTE, "true", loan_count, default_count)

    probabilities = [i / NUM_FINE_BANDS for i in range(1, NUM_FINE_BANDS)]
    deciles = exact_quantiles(
        training,
        {name: f"round({name}, 2)" for name in APPLICATION_PREDICTORS},
        probabilities,
    )
    cut_points = {
        name: sorted({round(value, 2) for value in deciles.get(name, ())})
        for name in APPLICATION_PREDICTORS
    }
    candidate_bands = (
        _build_bands(training, cut_points, find_frequent_labels(training, loan_count))
        if 0 < default_count < loan_count
        else {}
    )
    selected_bands = {
        name: bands
        for name, bands in candidate_bands.items()
        if _information_value(bands, portfolio) >= MIN_INFORMATION_VALUE
    }

    # A coefficient can flip sign in the multivariate fit, which would make its reason code misleading.
    # Drop those attributes and refit.
    while True:
        woe_exprs = {
            name: case_when(
                (
                    (band.condition, literal(_weight_of_evidence(band, portfolio)))
                    for band in bands
                ),
                "0",
            )
            for name, bands in selected_bands.items()
        }
        intercept, *terms = fit_regression(
            training, "NOT is_default", woe_exprs, "binomial", ridge=1.0
        ).terms
        if all(term.coefficient > 0 for term in terms):
            break
        selected_bands = {
            term.name: selected_bands[term.name]
            for term in terms
            if term.coefficient > 0
        }

    base_points = ANCHOR_POINTS + POINTS_PER_LOG_ODDS * (
        intercept.coefficient - math.log(ANCHOR_ODDS)
    )
    scored_bands = (
        band._replace(
            points=round(
                POINTS_PER_LOG_ODDS
                * term.coefficient
                * _weight_of_evidence(band, portfolio)
            )
        )
        for term in terms
        for band in selected_bands[term.name]
    )
    return Scorecard((portfolio._replace(points=round(base_points)), *scored_bands))


def _build_bands(
    training: DataFrame,
    cut_points: dict[str, list[float]],
    labels: list[tuple[str, str]],
) -> dict[str, list[Band]]:
    """Build each attribute's bands, counting loans and defaults in a single pass."""
    edges = {
        name: list(zip([None, *values], [*values, None]))
        for name, values in cut_points.items()
    }
    conditions = {
        name: [_range_condition(name, *pair) for pair in pairs] + [f"{name} IS NULL"]
        for name, pairs in edges.items()
    }
    for name in CATEGORICAL_PREDICTORS:
        frequent_labels = [label for category, label in labels if category == name]
        is_null_or_rare = f"{name} IS NULL OR NOT {is_in(name, frequent_labels)}"
        conditions[name] = [
            *(f"{name} = {literal(label)}" for label in frequent_labels),
            is_null_or_rare,
        ]

    band_index_exprs = {
        name: case_when((predicate, str(i)) for i, predicate in enumerate(predicates))
        for name, predicates in conditions.items()
    }
    binned = training.select("is_default", *named(**band_index_exprs))
    grouped = binned.unpivot(
        "is_default", list(band_index_exprs), "attribute", "place"
    ).groupBy("attribute", "place")
    counts = defaultdict(lambda: (0, 0))
    for name, band_index, *band_counts in grouped.agg(
        *named(loans="count(*)", defaults="count_if(is_default)")
    ).collect():
        counts[name, band_index] = band_counts

    bands_by_attribute = {}
    for name, predicates in conditions.items():
        *value_bands, fallback_band = (
            Band(name, predicate, *counts[name, i])
            for i, predicate in enumerate(predicates)
        )
        bands_by_attribute[name] = [
            *(
                _merge_bands_until_monotone(value_bands, edges[name])
                if name in edges
                else value_bands
            ),
            fallback_band,
        ]
    return bands_by_attribute


def _merge_bands_until_monotone(
    bands: list[Band], edges: list[tuple[float | None, float | None]]
) -> list[Band]:
    """Merge adjacent bands until the default rate is monotonic, in whichever direction fits better."""
    nonempty_bands = [
        (band, upper)
        for band, (_, upper) in zip(bands, edges, strict=True)
        if band.loan_count
    ]
    counts = [(band.default_count, band.loan_count) for band, _ in nonempty_bands]
    isotonic_fits = (
        pool_adjacent_violators(counts),
        pool_adjacent_violators(counts[::-1])[::-1],
    )
    rates = max(
        isotonic_fits,
        key=lambda fit: sum(size * rate**2 for (_, size), rate in zip(counts, fit)),
    )

    merged, lower, start = [], None, 0
    for end in range(1, len(nonempty_bands) + 1):
        if end == len(nonempty_bands) or rates[end] != rates[start]:
            name, upper = bands[0].attribute, (
                nonempty_bands[end - 1][1] if end < len(nonempty_bands) else None
            )
            default_count, loan_count = map(sum, zip(*counts[start:end]))
            merged.append(
                Band(
                    name,
                    _range_condition(name, lower, upper),
                    loan_count,
                    default_count,
                )
            )
            lower, start = upper, end
    return merged


def _range_condition(name: str, lower: float | None, upper: float | None) -> str:
    predicates = [
        f"{name} {operator} {bound}"
        for operator, bound in ((">", lower), ("<=", upper))
        if bound is not None
    ]
    return " AND ".join(predicates) or f"{name} IS NOT NULL"


def _weight_of_evidence(band: Band, portfolio: Band) -> float:
    """Return the log ratio of the band's smoothed repayment odds to the portfolio's repayment odds."""
    portfolio_rate = portfolio.default_count / portfolio.loan_count
    smoothed_rate = (band.default_count + PRIOR_LOANS * portfolio_rate) / (
        band.loan_count + PRIOR_LOANS
    )
    return math.log((1 - smoothed_rate) / smoothed_rate) - math.log(
        (1 - portfolio_rate) / portfolio_rate
    )


def _information_value(bands: list[Band], portfolio: Band) -> float:
    def compute_share_difference(band: Band) -> float:
        repaid_share = (band.loan_count - band.default_count) / (
            portfolio.loan_count - portfolio.default_count
        )
        return repaid_share - band.default_count / portfolio.default_count

    return sum(
        compute_share_difference(band) * _weight_of_evidence(band, portfolio)
        for band in bands
    )
