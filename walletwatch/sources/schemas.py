"""Input table names and schemas. The first column of each warehouse table is its primary key."""

TRANSACTIONS = "wallet_transactions"
LABELS = "fraud_labels"
ACCOUNTS = "accounts"
CUSTOMERS = "customers"
LOCATIONS = "locations"
DEVICES = "devices"
AGENTS = "agents"
FEED = "transactions_raw"
LEDGER = "balance_ledger"
FEED_LINES = "feed_lines"
LEDGER_LINES = "ledger_lines"
EXCHANGE_RATES = "exchange_rates"

WAREHOUSE_TABLES = (
    TRANSACTIONS,
    LABELS,
    ACCOUNTS,
    CUSTOMERS,
    LOCATIONS,
    DEVICES,
    AGENTS,
)

_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line": "string"}

COLUMNS: dict[str, dict[str, str]] = {
    TRANSACTIONS: {
        "transaction_id": "bigint",
        "sender_account_id": "bigint",
        "receiver_account_id": "bigint",
        "device_id": "bigint",
        "agent_id": "bigint",
        "amount": "decimal(18,2)",
        "currency": "string",
        "transaction_type": "string",
        "channel": "string",
        "transaction_timestamp": "timestamp_ntz",
        "reference_number": "string",
        "status": "string",
        "created_at": "timestamp_ntz",
    },
    LABELS: {
        "transaction_id": "bigint",
        "is_fraud": "boolean",
        "fraud_type": "string",
        "source": "string",
    },
    ACCOUNTS: {
        "account_id": "bigint",
        "customer_id": "bigint",
        "network": "string",
        "currency": "string",
        "account_status": "string",
    },
    CUSTOMERS: {
        "customer_id": "bigint",
        "location_id": "bigint",
        "kyc_level": "int",
        "sim_swap_count": "int",
    },
    LOCATIONS: {
        "location_id": "bigint",
        "province": "string",
        "urban_rural": "string",
        "risk_score": "double",
    },
    DEVICES: {
        "device_id": "bigint",
        "customer_id": "bigint",
        "imei": "string",
        "device_model": "string",
        "first_seen": "date",
        "last_seen": "date",
        "is_flagged": "boolean",
    },
    AGENTS: {"agent_id": "bigint"},
    FEED: {
        "transaction_index": "bigint",
        "transaction_type": "string",
        "network": "string",
        "currency": "string",
        "amount": "decimal(18,2)",
        "timestamp": "timestamp_ntz",
        "province": "string",
        "urban_rural": "string",
        "channel": "string",
        "sender_phone": "string",
        "receiver_phone": "string",
        "is_fraud": "boolean",
        "fraud_type": "string",
        "reference_number": "string",
    },
    LEDGER: {
        "step": "int",
        "type": "string",
        "amount": "double",
        "nameorig": "string",
        "oldbalanceorg": "double",
        "newbalanceorig": "double",
        "namedest": "string",
        "oldbalancedest": "double",
        "newbalancedest": "double",
        "isfraud": "int",
        "isflaggedfraud": "int",
    },
    FEED_LINES: _LINE_COLUMNS,
    LEDGER_LINES: _LINE_COLUMNS,
    EXCHANGE_RATES: {
        "rate_id": "bigint",
        "currency": "string",
        "rate_date": "date",
        "usd_per_unit": "decimal(18,6)",
    },
}


def ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"`{column}` {data_type}" for column, data_type in COLUMNS[table].items()
    )


def get_primary_key(table: str) -> str:
    """Return the primary key column of a warehouse table."""
    return next(iter(COLUMNS[table]))
