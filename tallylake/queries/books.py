"""Models over the loaded accounting data. Default dates match the March 2026 reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators import bookkeeping, models, relationships
from tallylake.queries.inputs import read_input_history
from tallylake.sources.tables import find_table


def invoice_contact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each invoice version to its contact as of that version's load time."""
    history = read_input_history(spark, folder)
    contact_fields = ["name_1", "address_city"]
    return bookkeeping.join_target_as_of(
        history, "invoices", "contact_id", contact_fields
    ).selectExpr(
        "tenant_id",
        "row_hash",
        "valid_from",
        "entity_id AS invoice_id",
        "contact_id",
        "target.row_hash AS contact_hash",
        "target.name_1 AS contact_name",
        "target.address_city AS contact_city",
    )


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find cross-resource references whose target is retired or unknown."""
    return bookkeeping.find_dangling_references(read_input_history(spark, folder))


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly debits, credits and the running balance of each account."""
    return bookkeeping.trial_balance(read_input_history(spark, folder))


def open_receivables(
    spark: SparkSession, folder: str, today: date = date(2026, 3, 24)
) -> DataFrame:
    """Return the outstanding balance and aging of each unsettled invoice."""
    return bookkeeping.open_receivables(read_input_history(spark, folder), today)


def account_group_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the account-group hierarchy to any depth, handling cycles and missing parents."""
    return relationships.account_group_tree(read_input_history(spark, folder))


def contact_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group contacts into the connected components of their relationship graph."""
    return relationships.contact_networks(read_input_history(spark, folder))


def contact_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each contact to a party; ``match_size`` above 1 means the party has multiple ids."""
    history = read_input_history(spark, folder)
    contact_history = find_table(spark, folder, "contact_history")
    return relationships.match_contacts(
        history if contact_history is None else history.union(contact_history)
    )


def journal_account_suggestion(
    spark: SparkSession, folder: str, train_before: date = date(2026, 2, 1)
) -> DataFrame:
    """Predict each recent booking's account from its text and return it with the actual account."""
    return models.suggest_accounts(read_input_history(spark, folder), train_before)
