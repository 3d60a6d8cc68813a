"""The default resource catalog for extraction."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.tables import SCHEMAS

# Collections exposed by the API, as (resource name, path, page limit). The page limit is set only
# where the API's maximum is below the default.
STANDARD_RESOURCES = (
    ("contacts", "2.0/contact", None),
    ("invoices", "2.0/kb_invoice", None),
    ("accounts", "2.0/accounts", None),
    ("account_groups", "2.0/account_groups", None),
    ("payments", "3.0/banking/payments", None),
    ("journal", "3.0/accounting/journal", None),
    ("bills", "4.0/purchase/bills", 500),
    ("manual_entries", "3.0/accounting/manual_entries", None),
    ("contact_group", "2.0/contact_group", None),
    ("contact_branch", "2.0/contact_branch", None),
    ("orders", "2.0/kb_order", None),
    ("contact_relation", "2.0/contact_relation", None),
    ("purchase_orders", "3.0/purchase_orders", None),
    ("salutation", "2.0/salutation", None),
    ("title", "2.0/title", None),
    ("offer", "2.0/kb_offer", None),
    ("delivery", "2.0/kb_delivery", None),
    ("expenses", "4.0/expenses", 500),
    ("calendar_years", "3.0/accounting/calendar_years", None),
    ("business_years", "3.0/accounting/business_years", None),
    ("currencies", "3.0/currencies", None),
    ("taxes", "3.0/taxes", None),
    ("banking_accounts", "3.0/banking/accounts", None),
    ("article", "2.0/article", None),
    ("client_service", "2.0/client_service", None),
    ("communication_kind", "2.0/communication_kind", None),
    ("files", "3.0/files", None),
    ("company_profile", "2.0/company_profile", None),
    ("country", "2.0/country", None),
    ("language", "2.0/language", None),
    ("payment_type", "2.0/payment_type", None),
    ("task", "2.0/task", None),
    ("unit", "2.0/unit", None),
    ("users", "3.0/users", None),
)


def standard_catalog(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_RESOURCES`` as a ``resource_catalog`` DataFrame."""
    return spark.createDataFrame(
        STANDARD_RESOURCES, SCHEMAS["resource_catalog"]
    ).coalesce(1)
