"""Generate a small synthetic warehouse of edge-case rows for testing queries.

Columns have low cardinality, so ties, duplicates and boundary values are frequent. Every nullable column
contains nulls, some foreign keys are orphaned, and one hot sender accounts for a third of all transactions.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

BIG_ID = 2**40
HOT_ACCOUNT = 1

# Code point order differs from UTF-16 order for the last two.
NETWORKS = ["Alpha", "Alpha", "Alpha", "Beta", "beta", " Alpha", "", "Ａ", "\U0001f600"]
CURRENCIES = ["USD", "USD", "USD", "KvR", "usd", ""]
TYPES = ["send_money", "send_money", "cash_out", "cash_in", "send_money "]
CHANNELS = ["USSD", "app", "agent", "Agent"]
FRAUD_TYPES = ["sim_swap", "SIM_SWAP", "agent_fraud", "pin_phishing", "none"]
AMOUNTS = [
    "-3.01",
    "0",
    "0.01",
    "5.10",
    "5.11",
    "79.99",
    "80",
    "100",
    "100",
    "250",
    "500",
    "500.01",
    "999999999999.99",
]

# The first start time falls in New York's DST gap; the others are just before month and year boundaries.
STARTS = [
    "2024-03-10 02:30",
    "2024-01-31 23:50",
    "2024-02-28 12:00",
    "2024-12-31 23:00",
]
OFFSET_SECONDS = [
    0,
    0,
    1,
    600,
    1200,
    1200.000001,
    1801,
    3600,
    3600.000001,
    7200,
    86_400,
    86_401,
    28 * 86_400,
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values):
        return None if self.random.random() < 0.04 else self.random.choice(values)

    def amount(self):
        text = self.pick(AMOUNTS)
        return text and Decimal(text).quantize(Decimal("0.01"))

    def moment(self):
        start = self.pick(STARTS)
        return start and datetime.fromisoformat(start) + timedelta(
            seconds=self.random.choice(OFFSET_SECONDS)
        )

    def reference(self):
        return self.pick(
            ["", 'long,"quoted"' * 50, *(f"R{number}" for number in range(150))]
        )

    def transaction(self) -> dict:
        return {
            "sender_account_id": self.pick([HOT_ACCOUNT] * 20 + list(range(2, 44))),
            "receiver_account_id": self.pick([HOT_ACCOUNT] * 20 + list(range(2, 140))),
            "device_id": self.pick(range(1, 24)),
            "agent_id": self.pick([None] * 6 + list(range(1, 9))),
            "amount": self.amount(),
            "currency": self.pick(CURRENCIES),
            "transaction_type": self.pick(TYPES),
            "channel": self.pick(CHANNELS),
            "transaction_timestamp": self.moment(),
            "reference_number": self.reference(),
            "status": self.pick(["completed", "failed"]),
            "created_at": self.moment(),
        }

    def feed_row(self, index: int) -> dict:
        return {
            "transaction_index": index,
            "transaction_type": self.pick(TYPES),
            "network": self.pick([*NETWORKS, "Unheard"]),
            "currency": self.pick(CURRENCIES),
            "amount": self.amount(),
            "timestamp": self.moment(),
            "province": self.pick(["North", "Île, Sud"]),
            "urban_rural": self.pick(["urban", "rural"]),
            "channel": self.pick(CHANNELS),
            "sender_phone": self.pick(["000123", "000456"]),
            "receiver_phone": self.pick(["000789"]),
            "is_fraud": self.pick([True, False, False]),
            "fraud_type": self.pick(FRAUD_TYPES),
            "reference_number": self.pick([self.reference(), f"N{index % 40}"]),
        }

    def ledger_row(self) -> dict:
        numeric_values = [
            0.0,
            0.0,
            0.0,
            50.0,
            100.0,
            150.0,
            0.004,
            -5.0,
            float("nan"),
            float("inf"),
        ]
        balance_columns = (
            "oldbalanceorg",
            "newbalanceorig",
            "oldbalancedest",
            "newbalancedest",
        )
        return {
            "step": self.pick([-1, 1, 1, 2, 24, 25, 26, 46, 2**31 - 1]),
            "type": self.pick(
                [
                    "TRANSFER",
                    "TRANSFER",
                    "CASH_OUT",
                    "CASH_OUT",
                    "PAYMENT",
                    "transfer",
                    "",
                ]
            ),
            "amount": self.pick(
                [50.0, 50.0, 50.0, 100.0, round(self.random.uniform(200, 900), 2)] * 3
                + numeric_values
            ),
            "nameorig": self.pick("ABC"),
            "namedest": self.pick("ABCM"),
            "isfraud": self.pick([0, 0, 0, 1, 2]),
            "isflaggedfraud": self.pick([0, 0, 1]),
            **{name: self.pick(numeric_values) for name in balance_columns},
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(
            rows[: len(rows) // 5], k=len(rows) // 4
        )
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    pick = generator.pick
    transactions = [
        {**row, "transaction_id": BIG_ID + 3 * index}
        for index, row in enumerate(
            generator.with_repeats([generator.transaction() for _ in range(600)])
        )
    ]
    labelled_ids = [
        row["transaction_id"]
        for row in transactions
        if generator.random.random() < 0.75
    ] + [5, 2 * BIG_ID]
    locations = [
        ("North", "urban", 7.5),
        ("North", "rural", float("nan")),
        ("north ", "urban", 2.0),
        ("Île, Sud", None, None),
        (None, "rural", 4.25),
    ]
    return {
        "wallet_transactions": transactions,
        "fraud_labels": [
            {
                "transaction_id": key,
                "is_fraud": generator.random.random() < 0.2,
                "fraud_type": pick(FRAUD_TYPES),
                "source": pick(["case_review", "synthetic"]),
            }
            for key in labelled_ids
        ],
        "accounts": [
            {
                "account_id": HOT_ACCOUNT,
                "customer_id": 1,
                "network": "Solo",
                "account_status": "active",
            }
        ]
        + [
            {
                "account_id": key,
                "customer_id": pick(range(1, 27)),
                "network": pick(NETWORKS),
                "currency": pick(CURRENCIES),
                "account_status": pick(["active"] * 5 + ["Active", "closed"]),
            }
            for key in [*range(2, 41), 999]
        ],
        "customers": [
            {"customer_id": 1, "location_id": 1, "kyc_level": 1, "sim_swap_count": 0}
        ]
        + [
            {
                "customer_id": key,
                "location_id": pick([1, 2, 3, 4, 5] * 3 + [6]),
                "kyc_level": pick([1, 2, 3]),
                "sim_swap_count": pick([0, 0, 2]),
            }
            for key in range(2, 26)
        ],
        "locations": [
            {
                "location_id": key,
                "province": province,
                "urban_rural": urban_rural,
                "risk_score": risk_score,
            }
            for key, (province, urban_rural, risk_score) in enumerate(locations, 1)
        ],
        "devices": [
            {
                "device_id": key,
                "customer_id": pick([None, *range(1, 27)]),
                "imei": pick(["", *(f"35{number:015d}" for number in range(12))]),
                "is_flagged": pick([True, False, False, None]),
            }
            for key in range(1, 21)
        ],
        "agents": [{"agent_id": key} for key in [*range(1, 8), 50, 51]],
        "transactions_raw": generator.with_repeats(
            [generator.feed_row(2 * index) for index in range(240)]
        ),
        "balance_ledger": generator.with_repeats(
            [generator.ledger_row() for _ in range(500)]
        ),
        "exchange_rates": [
            {
                "rate_id": key,
                "currency": pick(["KvR", "KvR", "USD", "kvr", ""]),
                "rate_date": pick(
                    [
                        date(2024, 2, 1),
                        date(2024, 2, 29),
                        date(2024, 3, 10),
                        date(2025, 1, 1),
                    ]
                ),
                "usd_per_unit": pick(
                    [
                        Decimal(rate)
                        for rate in ("0.5", "0.333333", "1.000001", "0", "-0.7")
                    ]
                ),
            }
            for key in range(60)
        ],
    }
