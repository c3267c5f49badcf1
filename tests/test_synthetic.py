from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_binomial, assert_same_rows, collect_dicts
from walletwatch.functions.draws import KeyedRandom
from walletwatch.loading import synthetic


def assert_matches_distribution(values: list, weights: dict) -> None:
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        assert_binomial(counts[value], len(values), weight / sum(weights.values()))


@pytest.mark.parametrize(
    ("name", "rate"),
    [
        ("send_money", 0.03),
        ("cash_out", 0.04),
        ("cash_in", 0.01),
        ("bill_payment", 0.005),
        ("merchant_payment", 0.008),
    ],
)
def test_fraud_rate_and_fraud_types_match_transaction_type(spark, name, rate):
    transactions_df = spark.range(20_000).withColumn("transaction_type", lit(name))
    rows = synthetic.with_random_labels(transactions_df, KeyedRandom("id")).collect()
    fraud_types = [row.fraud_type for row in rows if row.is_fraud]
    assert_binomial(len(fraud_types), len(rows), rate)
    assert_matches_distribution(
        fraud_types, dict.fromkeys(synthetic.FRAUD_RISKS[name].fraud_types, 1)
    )
    assert {row.fraud_type for row in rows if not row.is_fraud} == {"none"}


def test_channel_distribution_matches_weights_across_id_ranges(spark, medium_dir):
    channels = [
        row.assigned_channel
        for row in sorted(synthetic.weighted_assign(spark, medium_dir).collect())
    ]
    for quartile in range(4):
        quartile_channels = channels[
            quartile * len(channels) // 4 : (quartile + 1) * len(channels) // 4
        ]
        assert_matches_distribution(
            quartile_channels, {"USSD": 0.55, "app": 0.30, "agent": 0.15}
        )


def test_injected_labels_are_deterministic_and_never_flag_unknown_types(
    spark, awkward_dir, reordered_dir
):
    labels = collect_dicts(synthetic.inject_labels(spark, awkward_dir))
    assert_same_rows(synthetic.inject_labels(spark, reordered_dir), labels)
    unknown_type_rows = [
        row for row in labels if row["transaction_type"] not in synthetic.FRAUD_RISKS
    ]
    assert {(row["is_fraud"], row["fraud_type"]) for row in unknown_type_rows} == {
        (False, "none")
    }
