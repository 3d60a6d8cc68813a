"""Accounting models that join a tenant's independently loaded resources."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.conversions import as_amount, as_date
from tallylake.operators.history_views import (
    get_current_rows,
    filter_with_entity_id,
    get_latest_versions,
    with_payload_fields,
)
from tallylake.operators.hot_keys import (
    first_after,
    in_order,
    last_before,
    max_before,
    skew_join,
)
from tallylake.operators.intervals import max_over_covering_intervals
from tallylake.operators.keys import VERSION_KEY, VERSION_ORDER
from tallylake.sources.scratch import materialize

# Maps each resource to its foreign key fields and the resources they reference.
FOREIGN_KEYS = {
    "invoices": {"contact_id": "contacts"},
    "contact_relation": {"contact_id": "contacts", "contact_sub_id": "contacts"},
    "expenses": {"supplier_id": "contacts"},
    "payments": {"invoice_id": "invoices"},
    "journal": {"debit_account_id": "accounts", "credit_account_id": "accounts"},
    "accounts": {"account_group_id": "account_groups"},
    "account_groups": {"parent_id": "account_groups"},
}
UNSETTLED_STATUSES = ("open", "reminded")
TOTAL_DECIMAL_TYPE = "decimal(28,2)"
OPEN_END_SENTINEL = 2**63 - 1


def join_target_as_of(
    history: DataFrame, resource: str, foreign_key: str, fields: Sequence[str]
) -> DataFrame:
    """As-of join each version of ``resource`` to the ``target`` version valid at its load time.

    ``target`` is a struct of ``valid_from``, ``row_hash``, ``ends`` and ``fields``. If several
    targets are valid, the latest is used. Both sides are unioned into one sorted timeline per id
    to avoid a many-to-many join. An interval lookup is only needed when the latest target has
    expired while an older, overlapping version is still valid.
    """
    join_key = ("tenant_id", foreign_key)
    referrers = with_payload_fields(
        history.filter(F.col("resource") == resource), foreign_key
    ).selectExpr(*join_key, *VERSION_ORDER, "entity_id", "true AS is_referrer")
    end_micros = F.coalesce(F.unix_micros("valid_to"), F.lit(OPEN_END_SENTINEL)).alias(
        "ends"
    )
    targets = filter_with_entity_id(history).filter(
        F.col("resource") == FOREIGN_KEYS[resource][foreign_key]
    )
    targets = with_payload_fields(targets, *fields).select(
        "tenant_id",
        F.col("entity_id").alias(foreign_key),
        *VERSION_ORDER,
        F.lit(False).alias("is_referrer"),
        F.struct(*VERSION_ORDER, end_micros, *fields).alias("own"),
    )
    events = materialize(referrers.unionByName(targets, allowMissingColumns=True))
    window_aggs = {
        "newest": last_before(F.col("own")),
        "last_end": max_before(F.col("own.ends")),
        "next_end": first_after(F.col("own.ends")),
    }
    timeline = in_order(
        events, join_key, ["valid_from", "is_referrer", "row_hash"], window_aggs
    )
    timeline = materialize(timeline.withColumn("at", F.unix_micros("valid_from")))

    unresolved = timeline.filter("is_referrer AND newest.ends <= at AND at < last_end")
    overlapping = timeline.filter("own.ends > next_end").selectExpr(
        *join_key, "at AS starts", "own.ends", "own AS older"
    )
    fallbacks = max_over_covering_intervals(
        unresolved.select(*join_key, "at"), overlapping, join_key, "older"
    )
    return skew_join(
        timeline.filter("is_referrer"), fallbacks, (*join_key, "at"), "left"
    ).selectExpr(
        *join_key,
        *VERSION_ORDER,
        "entity_id",
        "if(at < newest.ends, newest, older) AS target",
    )


def find_dangling_references(
    history: DataFrame, foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """Return the foreign keys in current rows whose target is ``retired`` or ``unknown``."""
    fields = sorted({field for targets in foreign_keys.values() for field in targets})
    active = history.filter(
        F.isnull("valid_to") & F.col("resource").isin(*foreign_keys)
    )
    reference_structs = [
        F.struct(
            F.lit(field).alias("column_name"),
            F.lit(target).alias("target"),
            F.when(F.col("resource") == resource, F.col(field)).alias("target_id"),
        )
        for resource, targets in foreign_keys.items()
        for field, target in targets.items()
    ]
    references = (
        get_latest_versions(with_payload_fields(active, *fields))
        .select(*VERSION_KEY, "entity_id", F.inline(F.array(*reference_structs)))
        .filter("target_id IS NOT NULL")
    )
    target_resources = {
        target for targets in foreign_keys.values() for target in targets.values()
    }
    known_targets = (
        filter_with_entity_id(history)
        .filter(F.col("resource").isin(*sorted(target_resources)))
        .withColumnsRenamed({"resource": "target", "entity_id": "target_id"})
        .groupBy("tenant_id", "target", "target_id")
        .agg(F.bool_or(F.isnull("valid_to")).alias("is_current"))
    )
    problem_expr = "if(is_current IS NULL, 'unknown', 'retired') AS problem"
    return (
        skew_join(
            references, known_targets, ("tenant_id", "target", "target_id"), "left"
        )
        .filter("is_current IS NOT TRUE")
        .selectExpr(*VERSION_KEY, "column_name", "entity_id", "target_id", problem_expr)
    )


def get_account_numbers(history: DataFrame) -> DataFrame:
    """Return the ``account_no`` of each current ``account_id``."""
    accounts = get_current_rows(
        filter_with_entity_id(history), "accounts", "account_no"
    )
    return accounts.selectExpr("tenant_id", "entity_id AS account_id", "account_no")


def trial_balance(history: DataFrame) -> DataFrame:
    """Compute monthly debits, credits and the running balance per account and currency."""
    fields = ("date", "amount", "currency", "debit_account_id", "credit_account_id")
    typed_columns = {
        "month": F.trunc(as_date(F.col("date")), "month"),
        "amount": as_amount(F.col("amount")),
        "currency": F.coalesce("currency", F.lit("")),
    }
    unpivot_expr = """stack(2, debit_account_id, amount, NULL,
                        credit_account_id, NULL, amount) AS (account_id, debit, credit)"""
    ledger_key = ("tenant_id", "account_id", "currency")
    monthly_totals = (
        get_current_rows(history, "journal", *fields)
        .withColumns(typed_columns)
        .filter("month IS NOT NULL AND amount IS NOT NULL")
        .selectExpr("tenant_id", "currency", "month", unpivot_expr)
        .filter("account_id IS NOT NULL")
        .groupBy(*ledger_key, "month")
        .agg(
            *(
                F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_DECIMAL_TYPE).alias(c)
                for c in ("debit", "credit")
            )
        )
    )
    running_balance = F.sum(F.expr("debit - credit")).over(
        Window.partitionBy(*ledger_key).orderBy("month")
    )
    balances = monthly_totals.withColumn(
        "balance", running_balance.cast(TOTAL_DECIMAL_TYPE)
    )
    enriched = skew_join(
        balances, get_account_numbers(history), ("tenant_id", "account_id"), "left"
    )
    return enriched.select(
        *ledger_key, "month", "account_no", "debit", "credit", "balance"
    )


def open_receivables(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return unsettled invoices that are not fully paid, with their open amount and days overdue."""
    fields = ("status", "total", "due_date", "contact_id", "currency")
    invoices = (
        get_current_rows(filter_with_entity_id(history), "invoices", *fields)
        .filter(F.col("status").isin(*UNSETTLED_STATUSES))
        .withColumns(
            {"invoice_id": F.col("entity_id"), "total": as_amount(F.col("total"))}
        )
    )
    payments = (
        get_current_rows(history, "payments", "invoice_id", "amount")
        .groupBy("tenant_id", "invoice_id")
        .agg(F.sum(as_amount(F.col("amount"))).alias("paid"))
    )
    paid_amount = F.coalesce("paid", F.lit(0)).cast(TOTAL_DECIMAL_TYPE)
    return (
        invoices.join(payments, ["tenant_id", "invoice_id"], "left")
        .select(
            "tenant_id",
            "invoice_id",
            "contact_id",
            "currency",
            "total",
            paid_amount.alias("paid"),
            (F.col("total") - paid_amount)
            .cast(TOTAL_DECIMAL_TYPE)
            .alias("open_amount"),
            F.datediff(F.lit(as_of_date), as_date(F.col("due_date"))).alias(
                "days_overdue"
            ),
        )
        .filter("open_amount > 0")
    )
