from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, index_by_key
from tests.support.tables import run_sql
from walletwatch.functions.literals import create_literal_df
from walletwatch.plans.frames import analysis_frame
from walletwatch.reports import hypotheses
from walletwatch.sql_text import read_job_sql

COLUMNS = {
    "amount": "decimal(18,2)",
    "hour": "int",
    "is_fraud": "boolean",
    "fraud_type": "string",
}
WORKED_EXAMPLE = [
    (250, 12, True, "wrong_number_scam"),
    (400, 13, True, "wrong_number_scam"),
    (620, 18, True, "sim_swap"),
    (910, 23, True, "sim_swap"),
    (330, 20, True, "agent_fraud"),
    (120, 9, True, "agent_fraud"),
    (12.5, 7, False, "none"),
    (45, 8, False, "none"),
    (8, 11, False, "none"),
    (150, 14, False, "none"),
    (60, 17, False, "none"),
    (30, 0, False, "none"),
    (22.5, 12, False, "none"),
    (72, 19, False, "none"),
    (None, None, True, "sim_swap"),
]


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def warehouse(request) -> tuple[str, list[dict]]:
    location = request.getfixturevalue(request.param)
    return location, run_sql(location, read_job_sql(analysis_frame))


def run_hypothesis_test(test_fn, spark, rows) -> dict:
    (row,) = collect_dicts(
        test_fn(create_literal_df(spark, rows, COLUMNS).repartition(3))
    )
    return row


def verdict(p_value: float | None, column_name: str = "p_value") -> dict:
    if p_value is None:
        return {column_name: None, "reject_null": None}
    return {
        column_name: 0.0 if p_value < 1e-12 else p_value,
        "reject_null": p_value < 0.05,
    }


def test_welch_t_test_matches_worked_example(spark):
    result = run_hypothesis_test(
        hypotheses.compare_class_amounts, spark, WORKED_EXAMPLE
    )
    assert result.pop("reject_null") is True
    assert list(result.values()) == pytest.approx(
        [
            6,
            8,
            438.333333,
            50,
            3.3077728946,
            5.1978252547,
            0.0200966319,
            89.968564,
            686.698102,
        ]
    )


def test_chi_square_applies_yates_correction(spark):
    result = run_hypothesis_test(hypotheses.compare_peak_hours, spark, WORKED_EXAMPLE)
    assert result.pop("reject_null") is False
    assert list(result.values()) == pytest.approx([14, 2.625, 1, 0.1051925051, 3])


def test_anova_matches_worked_example(spark):
    result = run_hypothesis_test(hypotheses.compare_fraud_types, spark, WORKED_EXAMPLE)
    assert result.pop("reject_null") is False
    assert list(result.values()) == pytest.approx(
        [
            6,
            3,
            2,
            3,
            330133.3333,
            75350,
            165066.6667,
            25116.6667,
            6.5719973457,
            0.0801060603,
        ]
    )


def test_chi_square_includes_zero_count_cells(spark):
    diagonal = [(1, 12, True, "a")] * 5 + [(1, 3, False, "a")] * 5
    assert run_hypothesis_test(hypotheses.compare_peak_hours, spark, diagonal)[
        "statistic"
    ] == pytest.approx(4 * 2.0**2 / 2.5)


@pytest.mark.parametrize(
    "rows",
    [[], [("0.1", 12, True, "a"), ("0.7", 12, False, "b"), ("0.1", 12, True, "c")] * 7],
)
def test_undefined_statistics_return_null(spark, rows):
    for test_fn, statistic_col in [
        (hypotheses.compare_class_amounts, "t_statistic"),
        (hypotheses.compare_peak_hours, "statistic"),
        (hypotheses.compare_fraud_types, "f_statistic"),
    ]:
        result = run_hypothesis_test(test_fn, spark, rows)
        assert (result[statistic_col], result["p_value"], result["reject_null"]) == (
            None,
            None,
            None,
        )


def test_welch_by_segment_matches_numpy(spark, warehouse):
    location, rows = warehouse
    amounts_by_segment = defaultdict(lambda: ([], []))
    for row in rows:
        if row["amount"] is not None:
            amounts_by_segment[row["province"], row["currency"]][
                row["is_fraud"]
            ].append(row["amount"])
    expected = []
    for (province, currency), (legit, fraud) in amounts_by_segment.items():
        stats = brute_force.welch_t_test(fraud, legit)
        sizes = {"n_fraud": len(fraud), "n_legit": len(legit)}
        means = {
            "mean_fraud": fmean(fraud) if fraud else None,
            "mean_legit": fmean(legit) if legit else None,
        }
        expected.append(
            {"province": province, "currency": currency}
            | sizes
            | means
            | stats
            | verdict(stats["p_value"])
        )
    assert_same_rows(hypotheses.welch_by_segment(spark, location), expected, rel=1e-4)


def test_chi_square_screen_matches_numpy(spark, warehouse):
    location, rows = warehouse
    expected = []
    for attribute in hypotheses.SCREENED_ATTRIBUTES:
        cells = Counter(
            (row[attribute], row["is_fraud"])
            for row in rows
            if row[attribute] is not None
        )
        observed = np.array(
            [
                [cells[level, False], cells[level, True]]
                for level in {level for level, _ in cells}
            ]
        )
        n, n_levels = int(observed.sum()), len(observed)
        expected_freq = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        statistic = float(
            (
                np.maximum(abs(observed - expected_freq) - 0.5 * (n_levels == 2), 0)
                ** 2
                / expected_freq
            ).sum()
        )
        expected.append(
            {
                "attribute": attribute,
                "n": n,
                "level_count": n_levels,
                "statistic": statistic,
                "df": n_levels - 1,
            }
            | {
                "cramers_v": (statistic / n) ** 0.5,
                **verdict(brute_force.chi_square_tail(statistic, n_levels - 1)),
            }
        )
    assert_same_rows(hypotheses.chi_square_screen(spark, location), expected, rel=1e-7)


def test_chi_square_screen_returns_all_attributes_for_empty_input(spark, empty_dir):
    results = index_by_key(hypotheses.chi_square_screen(spark, empty_dir), "attribute")
    assert set(results) == set(hypotheses.SCREENED_ATTRIBUTES)
    assert {
        (result["n"], result["level_count"], result["df"])
        for result in results.values()
    } == {(0, 0, None)}


def test_pairwise_tests_match_numpy_with_holm_correction(spark, warehouse):
    location, rows = warehouse
    amounts = defaultdict(list)
    for row in rows:
        if row["is_fraud"] and None not in (row["amount"], row["fraud_type"]):
            amounts[row["fraud_type"]].append(row["amount"])
    expected = [
        {"type_a": a, "type_b": b, "n_a": len(amounts[a]), "n_b": len(amounts[b])}
        | {
            "mean_difference": fmean(amounts[a]) - fmean(amounts[b]),
            **brute_force.welch_t_test(amounts[a], amounts[b]),
        }
        for a, b in combinations(
            sorted(name for name in amounts if len(set(amounts[name])) > 1), 2
        )
    ]
    adjusted_p = 0.0
    for rank, pair in enumerate(sorted(expected, key=lambda pair: pair["p_value"])):
        adjusted_p = min(1.0, max(adjusted_p, pair["p_value"] * (len(expected) - rank)))
        pair.update(verdict(pair["p_value"]) | verdict(adjusted_p, "p_holm"))
    assert_same_rows(
        hypotheses.fraud_type_pairwise_tests(spark, location), expected, rel=1e-4
    )
