"""Discrimination metrics (AUC, KS) for scores and attributes, isotonic regression and correlation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from loanbook.functions.sql import literal, named, quoted, named_struct, explode_structs
from loanbook.operators.ordered import with_running_totals
from loanbook.sources.scratch import checkpoint, temporary_table


def compute_ranking_metrics(
    df: DataFrame, keys: Sequence[str], score_column: str, label_expr: str
) -> DataFrame:
    """Compute `negatives`, `positives`, `mean_score`, and the exact `auc` and `ks` of a score per group.

    `auc` is the fraction of (positive, negative) pairs that the score ranks correctly, with ties counting half.
    `ks` is the Kolmogorov-Smirnov statistic of the two classes. Both use cumulative counts over the
    distinct scores, which avoids a pairwise join. Rows with a null key or score are excluded.
    """
    counts_df = df.groupBy(*keys, score_column).agg(
        *named(
            positives=f"count_if({label_expr})", negatives=f"count_if(NOT {label_expr})"
        )
    )
    valid_counts_df = checkpoint(counts_df).dropna()
    cumulative_df = with_running_totals(
        valid_counts_df,
        keys,
        [score_column],
        {"positives": "positives", "negatives": "negatives"},
    )
    concordant_pairs = "positives * (running_negatives - negatives / 2)"
    cdf_difference = "try_divide(running_positives, total_positives) - try_divide(running_negatives, total_negatives)"
    return cumulative_df.groupBy(*keys).agg(
        *named(
            negatives="sum(negatives)",
            positives="sum(positives)",
            mean_score=f"try_divide(sum({quoted(score_column)} * (positives + negatives)), sum(positives + negatives))",
            auc=f"sum(try_divide({concordant_pairs}, 1D * total_positives * total_negatives))",
            ks=f"max(abs({cdf_difference}))",
        )
    )


def pool_adjacent_violators(groups: Sequence[tuple[int, int]]) -> list[float]:
    """Fit non-decreasing rates to a short sequence of (events, size) counts by size-weighted isotonic regression."""
    pools: list[tuple[int, int, int]] = []
    for events, size in groups:
        group_count = 1
        while pools and pools[-1][0] * size > events * pools[-1][1]:
            prev_events, prev_size, prev_group_count = pools.pop()
            events, size, group_count = (
                events + prev_events,
                size + prev_size,
                group_count + prev_group_count,
            )
        pools.append((events, size, group_count))
    return [
        events / size for events, size, group_count in pools for _ in range(group_count)
    ]


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pearson` and `spearman` correlations per column pair, `a` before `b`, over the `n` complete rows.

    Ranks are exact, and ties get their average rank. Only distinct values are ranked, which avoids
    sorting every row of a column. Correlations with a constant column are null.
    """
    column_indices = range(len(columns))
    values_df = temporary_table(
        df.selectExpr(
            *(f"double({quoted(columns[i])}) AS x{i}" for i in column_indices)
        )
    ).dropna()
    counts_df = values_df.unpivot([], None, "name", "x").groupBy("name", "x").count()
    cumulative_df = with_running_totals(
        checkpoint(counts_df), ["name"], ["x"], {"n": "count"}
    )
    # Partition the ranks by column name, so that those of low-cardinality columns can be broadcast.
    ranks_df = temporary_table(
        cumulative_df.selectExpr("x", "running_n - (count - 1) / 2 AS rank", "name"),
        ["name"],
    )
    for i in column_indices:
        values_df = values_df.join(
            ranks_df.filter(f"name = 'x{i}'").selectExpr(
                f"x AS x{i}", f"rank AS rank{i}"
            ),
            f"x{i}",
        )

    def correlation_expr(a: str, b: str) -> str:
        return f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"

    pair_structs = (
        named_struct(
            a=literal(columns[i]),
            b=literal(columns[j]),
            n="count(*)",
            pearson=correlation_expr(f"x{i}", f"x{j}"),
            spearman=correlation_expr(f"rank{i}", f"rank{j}"),
        )
        for i, j in combinations(column_indices, 2)
    )
    return values_df.selectExpr(explode_structs(pair_structs))
