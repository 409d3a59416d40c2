"""Linear and logistic regression models, fitted with MLlib, stored as coefficient tables and scored in SQL."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.sql import literal, named
from loanbook.sources.scratch import cached
from loanbook.sources.tables import replace_table, create_small_df

logger = logging.getLogger(__name__)

Family = Literal["binomial", "gaussian"]

_SCHEMA = "family string, examples bigint, term_no int, term string, expression string, coefficient double"


class Term(NamedTuple):
    """A model term: a named SQL expression and its coefficient."""

    name: str
    expression: str
    coefficient: float


@dataclass(frozen=True)
class Regression:
    """A fitted model. `examples` is the number of training rows, and the first term is the intercept."""

    family: Family
    examples: int
    terms: tuple[Term, ...]

    @property
    def prediction(self) -> str:
        """The SQL expression for the prediction, which is a probability for a binomial model."""
        linear_predictor = " + ".join(
            f"{literal(term.coefficient)} * ({term.expression})" for term in self.terms
        )
        return (
            f"(1 / (1 + exp(-({linear_predictor}))))"
            if self.family == "binomial"
            else f"({linear_predictor})"
        )

    def save(self, path: str) -> None:
        """Save the model as a table with one row per term."""
        rows = [
            (self.family, self.examples, term_no, *term)
            for term_no, term in enumerate(self.terms)
        ]
        replace_table(
            create_small_df(SparkSession.active(), rows, _SCHEMA).coalesce(1), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        rows = sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
        terms = tuple(Term(row.term, row.expression, row.coefficient) for row in rows)
        return cls(rows[0].family, rows[0].examples, terms)


def fit_regression(
    df: DataFrame,
    label: str,
    terms: Mapping[str, str],
    family: Family,
    ridge: float = 0.0,
) -> Regression:
    """Regress the SQL expression `label` on an intercept and the non-null `terms`, using all rows of `df`.

    `ridge` is the L2 regularization strength; its effect shrinks as the row count grows. Least squares
    takes one pass over the data, and iteratively reweighted least squares for a binomial label about six.
    Falls back to an intercept-only model if there are no terms, no rows or no variance in the label.
    """
    features_expr = f"array({', '.join(f'double({expression})' for expression in terms.values()) or '0D'})"
    training_df = df.select(
        *named(label=f"double({label})"),
        array_to_vector(F.expr(features_expr)).alias("features"),
    )
    with cached(training_df):
        row_count, mean, variance = training_df.selectExpr(
            "count(*)", "avg(label)", "var_pop(label)"
        ).first()
        if not terms or not variance:
            logger.warning(
                "%d rows show nothing to learn about %s; predicting a constant",
                row_count,
                label,
            )
            return Regression(
                family,
                row_count,
                (
                    Term(
                        "intercept",
                        "1",
                        _initial_intercept(family, row_count, mean or 0.0),
                    ),
                ),
            )

        # MLlib applies the penalty relative to the mean loss, so divide by the total weight of the rows.
        total_weight = row_count * variance if family == "binomial" else row_count
        estimator = GeneralizedLinearRegression(
            family=family, regParam=ridge / total_weight, tol=1e-4 if ridge else 1e-8
        )
        model = estimator.fit(training_df)
    coefficients = model.coefficients.toArray().tolist()
    fitted_terms = (
        Term(*term, coefficient)
        for term, coefficient in zip(terms.items(), coefficients, strict=True)
    )
    return Regression(
        family, row_count, (Term("intercept", "1", model.intercept), *fitted_terms)
    )


def _initial_intercept(family: Family, row_count: int, mean: float) -> float:
    return (
        math.log((row_count * mean + 0.5) / (row_count * (1 - mean) + 0.5))
        if family == "binomial"
        else mean
    )
