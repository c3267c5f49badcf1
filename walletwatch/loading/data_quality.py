"""Data quality checks for issues that distort reports and models: missing or conflicting labels and misspellings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    lower,
    min_by,
    regexp_replace,
    when,
)

from walletwatch.loading.feed import has_reference
from walletwatch.loading.repairs import DEDUP_COLUMNS
from walletwatch.operators.running import with_running_aggregates
from walletwatch.plans.frames import join_labels, labelled_transactions
from walletwatch.registry import job
from walletwatch.session import materialize_with_count
from walletwatch.sources.schemas import (
    ACCOUNTS,
    LABELS,
    LEDGER,
    LOCATIONS,
    TRANSACTIONS,
)
from walletwatch.sources.store import Store

MIN_GAP_ROWS = 3
CATEGORY_COLUMNS = {
    TRANSACTIONS: ("currency", "transaction_type", "channel", "status"),
    LABELS: ("fraud_type", "source"),
    ACCOUNTS: ("network", "currency", "account_status"),
    LOCATIONS: ("province", "urban_rural"),
    LEDGER: ("type",),
}
# Matches leading and trailing horizontal whitespace, including non-breaking spaces.
TRIM_PATTERN = r"^\h+|\h+$"


@job
def label_gaps(
    spark: SparkSession, location: str, min_rows: int = MIN_GAP_ROWS
) -> DataFrame:
    """Find runs of consecutive unlabelled transactions, which indicate a partial load.

    Runs are grouped by the preceding labelled id, so gaps in the id sequence do not split them.
    """
    warehouse = Store(spark, location)
    labelled_id = when(col("is_fraud").isNotNull(), col("transaction_id")).alias(
        "labelled_id"
    )
    joined_df = join_labels(warehouse, "left")
    ids_df, row_count = materialize_with_count(
        joined_df.select("transaction_id", labelled_id)
    )
    return (
        with_running_aggregates(
            ids_df,
            [],
            ["transaction_id"],
            maxima={"last_labelled_id": "labelled_id"},
            row_count=row_count,
        )
        .filter(col("labelled_id").isNull())
        .groupBy("last_labelled_id")
        .agg(
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            count("*").alias("unlabelled_rows"),
        )
        .filter(col("unlabelled_rows") >= min_rows)
    )


@job
def label_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate transactions with conflicting fraud labels.

    Deduplication keeps only one of the labels, so review these cases first.
    """
    return (
        labelled_transactions(Store(spark, location))
        .filter(has_reference())
        .groupBy(*DEDUP_COLUMNS)
        .agg(
            F.min("transaction_id").alias("first_labelled_id"),
            min_by("is_fraud", "transaction_id").alias("first_verdict"),
            count_if("is_fraud").alias("fraud_verdicts"),
            count_if(~col("is_fraud")).alias("legitimate_verdicts"),
        )
        .filter((col("fraud_verdicts") > 0) & (col("legitimate_verdicts") > 0))
    )


@job
def category_spelling_audit(spark: SparkSession, location: str) -> DataFrame:
    """List category values that differ from a more frequent value only in case or surrounding whitespace.

    Reports and models compare strings exactly, so each variant gets its own report row and category code.
    """
    store = Store(spark, location)
    spelling_dfs = (
        store.read(table).unpivot(
            lit(table).alias("table_name"), list(columns), "column_name", "spelling"
        )
        for table, columns in CATEGORY_COLUMNS.items()
    )
    normalized = lower(regexp_replace("spelling", TRIM_PATTERN, ""))
    frequency_window = Window.partitionBy(
        "table_name", "column_name", normalized
    ).orderBy(desc("row_count"), "spelling")
    return (
        reduce(DataFrame.union, spelling_dfs)
        .dropna()
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("usual_spelling", first("spelling").over(frequency_window))
        .filter(col("spelling") != col("usual_spelling"))
    )
