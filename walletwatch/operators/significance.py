"""Hypothesis tests computed from a single aggregation of the data.

Each test ignores rows with nulls in the columns it needs. Where a test is undefined, its statistic, p-value
and reject_null are null. P-values below `MIN_P_VALUE` are too small to be meaningful and are reported as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from walletwatch.functions.arithmetic import total_count
from walletwatch.functions.distributions import (
    chi_square_upper_tail,
    f_upper_tail,
    t_critical,
    t_two_sided,
)
from walletwatch.session import materialize_with_count

ALPHA = 0.05
MIN_P_VALUE = 1e-12


def welch_test(
    df: DataFrame,
    value_col: str,
    flag_col: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided Welch's t-test on `value_col`, comparing rows where `flag_col` is true (a) and false (b).

    Returns one row per `by` group, with the structs `a` and `b` (n, mean, variance), mean_difference,
    t_statistic, df, p_value, the confidence bounds ci_low and ci_high, and reject_null.
    """
    sample_stats = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by)
        .agg(
            _moments(when(col(flag_col), col(value_col))).alias("a"),
            _moments(when(~col(flag_col), col(value_col))).alias("b"),
        )
    )
    difference = col("mean_difference")
    margin = col("margin")
    return (
        _with_welch_statistics(sample_stats)
        .withColumn("margin", t_critical(col("df"), alpha) * col("standard_error"))
        .withColumns(
            {
                "ci_low": difference - margin,
                "ci_high": difference + margin,
                **_significance_columns("p_value", alpha),
            }
        )
        .drop("margin", "standard_error")
    )


def pairwise_welch_tests(
    df: DataFrame, value_col: str, group_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on every pair of groups with non-zero variance, applying the Holm correction.

    The data is aggregated to one summary per group first; only those summaries are paired. The result
    has group_a, group_b, the test columns of `welch_test` and p_holm, which determines reject_null.
    """
    summaries, num_groups = materialize_with_count(
        _group_moments(df, value_col, group_col)
        .filter(col("moments.variance") > 0)
        .withColumn("place", row_number().over(Window.orderBy(group_col)))
    )
    left_df = summaries.filter(col("place") < num_groups).select(
        col(group_col).alias("group_a"),
        col("moments").alias("a"),
        explode(sequence(col("place") + 1, lit(num_groups))).alias("place"),
    )
    right_df = summaries.select(
        col(group_col).alias("group_b"), col("moments").alias("b"), "place"
    )

    p_value_window = Window.orderBy("p_value", "group_a", "group_b")
    holm_multiplier = (
        num_groups * (num_groups - 1) // 2 - row_number().over(p_value_window) + 1
    )
    return (
        _with_welch_statistics(left_df.join(right_df, "place"))
        .withColumn("p_holm", least(col("p_value") * holm_multiplier, lit(1.0)))
        .withColumn("p_holm", F.max("p_holm").over(p_value_window))
        .withColumns(
            {
                **_significance_columns("p_value", alpha),
                **_significance_columns("p_holm", alpha),
            }
        )
        .drop("place", "standard_error")
    )


def chi_square(
    df: DataFrame,
    category_col: str,
    flag_col: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Pearson's chi-square test of independence between `category_col` and the boolean `flag_col`.

    Empty cells are included, and Yates' correction is applied to 2x2 tables. Returns one row per `by` group,
    with n, level_count, statistic, df, min_expected, p_value, cramers_v and reject_null.
    """
    is_valid = col(category_col).isNotNull() & col(flag_col).isNotNull()
    contingency_df = df.groupBy(*by, category_col).agg(
        count_if(is_valid).alias("level_rows"),
        count_if(is_valid & col(flag_col)).alias("level_hits"),
    )
    group_window = Window.partitionBy(*by)
    level_rows, n, positives, level_count = map(
        col, ("level_rows", "n", "hits", "level_count")
    )
    contingency_df = contingency_df.withColumns(
        {
            "n": F.sum(level_rows).over(group_window),
            "hits": F.sum("level_hits").over(group_window),
            "level_count": count_if(level_rows > 0).over(group_window),
        }
    )

    is_testable = (
        (level_rows > 0) & (level_count > 1) & (positives > 0) & (positives < n)
    )
    expected_positives = level_rows * (positives / n)
    expected_negatives = level_rows * ((n - positives) / n)
    yates_correction = when(level_count == 2, 0.5).otherwise(0.0)
    deviation = greatest(
        F.abs(col("level_hits") - expected_positives) - yates_correction, lit(0.0)
    )
    test_stats = contingency_df.groupBy(*by).agg(
        total_count(level_rows).alias("n"),
        count_if(level_rows > 0).alias("level_count"),
        F.sum(
            when(
                is_testable,
                deviation**2 / expected_positives + deviation**2 / expected_negatives,
            )
        ).alias("statistic"),
        F.max(when(is_testable, level_count - 1)).alias("df"),
        F.min(when(is_testable, least(expected_positives, expected_negatives))).alias(
            "min_expected"
        ),
    )
    return test_stats.withColumns(
        {
            "p_value": chi_square_upper_tail(col("statistic"), col("df")),
            "cramers_v": sqrt(try_divide("statistic", n)),
        }
    ).withColumns(_significance_columns("p_value", alpha))


def anova(
    df: DataFrame, value_col: str, group_col: str, alpha: float = ALPHA
) -> DataFrame:
    """Return the one-way ANOVA table of `value_col` by `group_col` as a single row."""
    group_size = col("moments.n")
    mean = col("moments.mean")
    variance = col("moments.variance")
    global_window = Window.partitionBy()
    has_rows = count("*") > 0
    anova_table = (
        _group_moments(df, value_col, group_col)
        .withColumn(
            "grand_mean",
            F.sum(group_size * mean).over(global_window)
            / F.sum(group_size).over(global_window),
        )
        .agg(
            total_count(group_size).alias("n"),
            count("*").alias("group_count"),
            when(has_rows, count("*") - 1).alias("df_between"),
            (F.sum(group_size) - count("*")).alias("df_within"),
            F.sum(group_size * (mean - col("grand_mean")) ** 2).alias("ss_between"),
            F.sum((group_size - 1) * zeroifnull(variance)).alias("ss_within"),
        )
    )
    return (
        anova_table.withColumn("ms_between", try_divide("ss_between", "df_between"))
        .withColumn("ms_within", try_divide("ss_within", "df_within"))
        .withColumn("f_statistic", try_divide("ms_between", "ms_within"))
        .withColumn(
            "p_value",
            f_upper_tail(col("f_statistic"), col("df_between"), col("df_within")),
        )
        .withColumns(_significance_columns("p_value", alpha))
    )


def _moments(values: Column) -> Column:
    # Merging partial variances introduces rounding error, which would give constant values a non-zero variance.
    variance = when(F.min(values) < F.max(values), var_samp(values)).when(
        count(values) > 1, 0.0
    )
    mean = try_divide(F.sum(values).cast("double"), count(values))
    return struct(
        count(values).alias("n"), mean.alias("mean"), variance.alias("variance")
    )


def _group_moments(df: DataFrame, value_col: str, group_col: str) -> DataFrame:
    valid_df = df.filter(col(value_col).isNotNull() & col(group_col).isNotNull())
    return valid_df.groupBy(group_col).agg(_moments(col(value_col)).alias("moments"))


def _with_welch_statistics(sample_stats: DataFrame) -> DataFrame:
    """Add Welch's t-test statistics, computed from the `_moments` structs in columns `a` and `b`."""
    squared_se_a = try_divide("a.variance", "a.n")
    squared_se_b = try_divide("b.variance", "b.n")
    squared_se = squared_se_a + squared_se_b
    dof = squared_se**2 / (
        squared_se_a**2 / (col("a.n") - 1) + squared_se_b**2 / (col("b.n") - 1)
    )
    return (
        sample_stats.withColumns(
            {
                "mean_difference": col("a.mean") - col("b.mean"),
                "standard_error": when(squared_se > 0, sqrt(squared_se)),
                "df": when(squared_se > 0, dof),
            }
        )
        .withColumn("t_statistic", col("mean_difference") / col("standard_error"))
        .withColumn("p_value", t_two_sided(col("t_statistic"), col("df")))
    )


def _significance_columns(p_value_col: str, alpha: float) -> dict[str, Column]:
    p = col(p_value_col)
    return {
        p_value_col: when(p < MIN_P_VALUE, 0.0).otherwise(p),
        "reject_null": p < alpha,
    }
