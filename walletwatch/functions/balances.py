"""Row-level feature expressions for the balance ledger."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod

from walletwatch.functions.arithmetic import finite_or_null, holds
from walletwatch.functions.clock import NIGHT_HOURS

LEDGER_NUMERIC_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)


def sender_balance_error() -> Column:
    """Return the sender's new balance minus the expected balance (old balance - amount)."""
    return col("newbalanceorig") - col("oldbalanceorg") + col("amount")


def receiver_balance_error() -> Column:
    """Return the receiver's new balance minus the expected balance (old balance + amount)."""
    return col("newbalancedest") - col("oldbalancedest") - col("amount")


def sender_drained() -> Column:
    """Return whether the sender's balance went from positive to exactly zero."""
    return holds((finite_or_null("oldbalanceorg") > 0) & (col("newbalanceorig") == 0))


def receiver_was_empty() -> Column:
    """Return whether the receiver's balance was exactly zero before the transaction."""
    return holds(col("oldbalancedest") == 0)


def step_hour() -> Column:
    """Derive the hour of day from `step`, which counts elapsed hours starting at midnight."""
    return pmod("step", lit(24))


def is_night_hour() -> Column:
    """Return whether the transaction occurred at night, when ledger fraud peaks."""
    return holds(step_hour().isin(*NIGHT_HOURS))
