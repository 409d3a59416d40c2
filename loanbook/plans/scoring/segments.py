"""Borrower segmentation by k-means on standardized income, loan amount, debt-to-income and revolving utilization."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.sql import literal, named
from loanbook.sources import folders
from loanbook.sources.scratch import temporary_table
from loanbook.sources.tables import replace_table

NUM_SEGMENTS = 6
CLUSTERING_FEATURES = {
    "log_income": "ln(annual_income)",
    "log_amount": "ln(loan_amount)",
    "dti": "dti",
    "revolving_utilization": "revolving_utilization",
}
_HAS_PLAUSIBLE_FEATURES = (
    "dti BETWEEN 0 AND 100 AND revolving_utilization BETWEEN 0 AND 150"
)


def segment_borrowers(
    loans: DataFrame, folder: str, num_segments: int = NUM_SEGMENTS, seed: int = 42
) -> DataFrame:
    """Assign a `segment` to each loan with plausible feature values.

    Segments are numbered by ascending income. Their sizes and centroids are written to `segments` in `folder`.
    """
    features = (
        temporary_table(loans.select("row_no", *named(**CLUSTERING_FEATURES)))
        .dropna()
        .filter(_HAS_PLAUSIBLE_FEATURES)
    )
    distinct_count, *moments = features.selectExpr(
        f"approx_count_distinct(xxhash64({', '.join(CLUSTERING_FEATURES)}))",
        *(f"struct(avg({name}), stddev_pop({name}))" for name in CLUSTERING_FEATURES),
    ).first()
    feature_exprs = [
        (
            f"(({name} - {literal(mean)}) / {literal(std)})"
            if std and std > 1e-12
            else "0D"
        )
        for name, (mean, std) in zip(CLUSTERING_FEATURES, moments, strict=True)
    ]

    centroids = [[0.0] * len(feature_exprs)]
    if distinct_count > 1:
        vectors = features.select(
            array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
                "features"
            )
        )
        model = KMeans(
            k=min(num_segments, distinct_count), seed=seed, maxIter=40, tol=0.02
        ).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())

    assigned = features.selectExpr(
        "*", f"{_nearest_centroid_expr(feature_exprs, centroids)} AS segment"
    )
    aggregations = named(
        loan_count="count(*)", **{name: f"avg({name})" for name in CLUSTERING_FEATURES}
    )
    replace_table(
        assigned.groupBy("segment").agg(*aggregations),
        folders.child(folder, "segments"),
    )
    return assigned.select("row_no", "segment")


def _nearest_centroid_expr(
    feature_exprs: list[str], centroids: list[list[float]]
) -> str:
    def build_squared_distance_expr(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({expr} - {literal(value)}, 2)"
            for expr, value in zip(feature_exprs, centroid, strict=True)
        )

    candidates = ", ".join(
        f"struct({build_squared_distance_expr(centroid)} AS distance, {i} AS segment)"
        for i, centroid in enumerate(centroids)
    )
    return f"array_min(array({candidates})).segment"
