"""Out-of-fold evaluation of a classifier, overall and by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    grouping,
    lit,
    pmod,
    try_divide,
    when,
)

from tallyworks.functions.numbers import null_to_zero
from tallyworks.operators.ordering import with_preceding_sum
from tallyworks.operators.regression import filter_complete_rows, fit_logistic
from tallyworks.workspace import checkpoint_dataframe


def predict_out_of_fold(
    df: DataFrame, key: str, features: Sequence[str], label: str, num_folds: int = 5
) -> DataFrame:
    """Return the complete rows with ``risk`` from a logistic model fitted on the other folds.

    A row's fold is its key modulo ``num_folds``. A fold is dropped if its training set does not
    contain both classes.
    """
    df, fold = checkpoint_dataframe(filter_complete_rows(df, [*features, label])), pmod(
        key, lit(num_folds)
    )
    fold_risks = (
        when(
            fold == test_fold,
            fit_logistic(df.filter(fold != test_fold), features, label).probability(),
        )
        for test_fold in range(num_folds)
    )
    return df.withColumn("risk", coalesce(*fold_risks)).filter(col("risk").isNotNull())


def compute_risk_metrics(scored: DataFrame, label: str, group_col: str) -> DataFrame:
    """Compute ``cases``, ``positives``, ``mean_risk``, ``accuracy``, ``brier`` and ``auc``.

    Returns one row per value of ``group_col`` and always a total row, distinguished by ``grain``.
    The AUC uses a cumulative count of negatives over the distinct risk scores, which avoids a
    pairwise join.
    """
    risk = col("risk")
    positives = col("positives")
    negatives = col("negatives")
    grain = when(grouping(group_col) == 1, "total").otherwise(group_col).alias("grain")
    counts_by_risk = scored.groupingSets(
        [[group_col, "risk"], ["risk"]], group_col, "risk"
    ).agg(
        grain,
        count_if(col(label) == 1).alias("positives"),
        count_if(col(label) == 0).alias("negatives"),
    )
    counts_by_risk = with_preceding_sum(
        counts_by_risk, ["grain", group_col], ["risk"], negatives, "below"
    )
    total_placeholder = scored.sparkSession.range(1).select(lit("total").alias("grain"))
    num_cases = F.sum(positives + negatives)
    numerators = {
        "mean_risk": risk * (positives + negatives),
        "accuracy": when(risk > 0.5, positives).otherwise(negatives),
        "brier": positives * (1 - risk) ** 2 + negatives * risk**2,
    }
    concordant_pairs = F.sum(positives * (col("below") + negatives / 2))
    return (
        counts_by_risk.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("grain", group_col)
        .agg(
            null_to_zero(num_cases).alias("cases"),
            null_to_zero(F.sum(positives)).alias("positives"),
            *(
                try_divide(F.sum(expr), num_cases).alias(name)
                for name, expr in numerators.items()
            ),
            try_divide(
                concordant_pairs, F.sum(positives * 1.0) * F.sum(negatives)
            ).alias("auc"),
        )
    )
