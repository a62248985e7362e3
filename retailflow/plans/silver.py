"""Silver layer: cleaned, typed and validated tables built from bronze feeds.

Each table has two steps:

* ``*_rows`` - the rows before any drop rule, already in the table's output
  columns (rules name output columns). For keyed tables these are the
  versions or latest rows of each non-NULL key plus one row per raw row
  whose key is NULL, so the NULL-key rows are counted by the rules and then
  removed by the key's drop rule.
* ``silver_*`` - those rows with the drop rules applied.

Rule sets are plain data (``Rule`` objects), shared by the table builds, the
quality reports and the violation listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.columns import (
    blank_to_null, deal_size, gross_amount, inventory_status, net_amount,
    normalize_key, parse_timestamp, processing_timestamp, product_segment,
    title_case, to_decimal,
)
from retailflow.operators.history import END_AT, START_AT, latest_per_key, scd2_history
from retailflow.operators.quality import DROP, WARN, Rule, apply_drop_rules

# --------------------------------------------------------------------------
# Quality rules: name, SQL predicate over the output columns, action.
# --------------------------------------------------------------------------
PAYMENT_MODES = ("UPI", "Card", "Cash", "Net Banking")
OPPORTUNITY_STAGES = (
    "Prospecting", "Qualification", "Needs Analysis", "Negotiation/Review",
    "Proposal/Price Quote", "Closed Won", "Closed Lost",
)


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


TRANSACTION_RULES = (
    Rule("non_null_transaction_id", "transaction_id IS NOT NULL", DROP),
    Rule("non_null_product_id", "product_id IS NOT NULL", DROP),
    Rule("valid_quantity", "quantity > 0", WARN),
    Rule("valid_selling_price", "selling_price >= 0", WARN),
    Rule("valid_discount_amount", "discount_amount >= 0", WARN),
    Rule("valid_payment_mode", f"payment_mode IN ({_sql_list(PAYMENT_MODES)})", WARN),
)
PRODUCT_RULES = (
    Rule("valid_product_id", "product_id IS NOT NULL AND LENGTH(TRIM(product_id)) > 0", DROP),
    Rule("valid_product_name", "product_name IS NOT NULL AND LENGTH(TRIM(product_name)) > 0", DROP),
    Rule("valid_unit_price", "unit_price > 0", DROP),
    Rule("valid_launch_date", "launch_date IS NOT NULL", DROP),
    Rule("valid_category", "category IS NOT NULL", WARN),
    Rule("valid_supplier", "supplier_name IS NOT NULL", WARN),
)
ACCOUNT_RULES = (
    Rule("non_null_id", "id IS NOT NULL", DROP),
    Rule("non_null_customer_name", "customer_name IS NOT NULL", WARN),
    Rule("non_deleted_account", "is_deleted = false", WARN),
)
OPPORTUNITY_RULES = (
    Rule("non_null_id", "id IS NOT NULL", DROP),
    Rule("non_null_name", "name IS NOT NULL", WARN),
    Rule("non_deleted_opportunity", "is_deleted = false", WARN),
    Rule("valid_amount", "amount IS NULL OR amount >= 0", WARN),
    Rule("valid_probability", "probability IS NULL OR (probability >= 0 AND probability <= 100)", WARN),
    Rule("valid_stage", f"stage_name IN ({_sql_list(OPPORTUNITY_STAGES)})", WARN),
)
INVENTORY_RULES = (
    Rule("non_null_inventory_id", "inventory_id IS NOT NULL", DROP),
    Rule("non_null_product_id", "product_id IS NOT NULL", DROP),
    Rule("non_null_store_id", "store_id IS NOT NULL", DROP),
    Rule("valid_stock_quantity", "stock_quantity >= 0", WARN),
    Rule("valid_reorder_level", "reorder_level > 0", WARN),
)

RULES_BY_TABLE = {
    "transactions": TRANSACTION_RULES,
    "product_catalog": PRODUCT_RULES,
    "account": ACCOUNT_RULES,
    "opportunity": OPPORTUNITY_RULES,
    "inventory": INVENTORY_RULES,
}

# --------------------------------------------------------------------------
# transactions
# --------------------------------------------------------------------------
TRANSACTION_COLUMNS = (
    "transaction_id", "opportunity_name", "product_id", "store_id", "quantity",
    "selling_price", "discount_amount", "gross_amount", "net_sales_amount",
    "transaction_timestamp", "transaction_date", "payment_mode", "sales_channel",
    "processed_at",
)


def transaction_rows(bronze: DataFrame, run_time: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed bronze transactions before drops; audit and rescue columns are left out.

    ``keep`` names bronze columns to carry along after the silver columns.
    """
    price = to_decimal("selling_price")
    discount = to_decimal("discount_amount")
    gross = gross_amount(F.col("quantity").cast("int"), price)
    parsed = parse_timestamp("transaction_timestamp")
    return bronze.select(
        "transaction_id", "opportunity_name", "product_id", "store_id",
        F.col("quantity").cast("int").alias("quantity"),
        price.alias("selling_price"),
        discount.alias("discount_amount"),
        gross.alias("gross_amount"),
        net_amount(gross, discount).alias("net_sales_amount"),
        parsed.alias("transaction_timestamp"),
        F.to_date(parsed).alias("transaction_date"),
        "payment_mode", "sales_channel",
        processing_timestamp(run_time).alias("processed_at"),
        *keep,
    )


def silver_transactions(bronze: DataFrame, run_time: str | None = None) -> DataFrame:
    return apply_drop_rules(transaction_rows(bronze, run_time), TRANSACTION_RULES)


# --------------------------------------------------------------------------
# product catalog (type 2 on product_id, change feed ordered by commit LSN)
# --------------------------------------------------------------------------
PRODUCT_TRACKED = (
    "product_name", "category", "subcategory", "brand", "supplier_name",
    "unit_price", "launch_date",
)
PRODUCT_HISTORY_COLUMNS = ("product_id", *PRODUCT_TRACKED, "updated_at")
PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "subcategory", "brand", "unit_price",
    "supplier_name", "launch_date", "updated_at", "product_segment", "start_at",
    "end_at", "is_active", "processed_at",
)


def product_history(changes: DataFrame) -> DataFrame:
    """Type-2 history of the catalog from its change feed.

    Keys are product ids exactly as sent; rows without key or time are
    ignored. Replayed rows (same LSN) sit next to their original in LSN order
    and change nothing, so no separate de-duplication pass is needed.
    """
    valid = changes.filter(F.col("product_id").isNotNull() & F.col("updated_at").isNotNull())
    return scd2_history(
        valid,
        keys=["product_id"],
        order_by=["_commit_lsn"],
        tracked=PRODUCT_TRACKED,
        event_time="updated_at",
        columns=PRODUCT_HISTORY_COLUMNS,
        is_delete=F.col("_change_type") == "DELETE",
    )


def _null_key_rows(raw: DataFrame, key: str, columns, start_from: str | None) -> DataFrame:
    """Raw rows with a NULL key shaped like history rows (for rule counting)."""
    start = F.col(start_from) if start_from else F.lit(None).cast("timestamp")
    return raw.filter(F.col(key).isNull()).select(
        *columns, start.alias(START_AT), F.lit(None).cast("timestamp").alias(END_AT)
    )


def product_rows(history: DataFrame, changes: DataFrame | None = None, run_time: str | None = None) -> DataFrame:
    """Cleaned product versions before drops (plus NULL-key raw rows if ``changes`` given)."""
    rows = history
    if changes is not None:
        rows = rows.unionByName(_null_key_rows(changes, "product_id", PRODUCT_HISTORY_COLUMNS, "updated_at"))
    return rows.select(
        normalize_key("product_id").alias("product_id"),
        title_case("product_name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("subcategory").alias("subcategory"),
        title_case("brand").alias("brand"),
        to_decimal("unit_price").alias("unit_price"),
        title_case("supplier_name").alias("supplier_name"),
        "launch_date", "updated_at",
        product_segment("unit_price").alias("product_segment"),
        F.col(START_AT).alias("start_at"),
        F.col(END_AT).alias("end_at"),
        F.col(END_AT).isNull().alias("is_active"),
        processing_timestamp(run_time).alias("processed_at"),
    )


def silver_product_catalog(history: DataFrame, run_time: str | None = None) -> DataFrame:
    return apply_drop_rules(product_rows(history, None, run_time), PRODUCT_RULES)


# --------------------------------------------------------------------------
# account (type 2 on Id, CRM extract ordered by LastModifiedDate)
# --------------------------------------------------------------------------
ACCOUNT_SOURCE_COLUMNS = (
    "Id", "Name", "Type", "ParentId", "Industry", "Description", "Phone", "Website",
    "BillingStreet", "BillingCity", "BillingState", "BillingStateCode",
    "BillingPostalCode", "BillingCountry", "BillingCountryCode",
    "ShippingStreet", "ShippingCity", "ShippingState", "ShippingStateCode",
    "ShippingPostalCode", "ShippingCountry", "ShippingCountryCode",
    "IsDeleted", "AnnualRevenue", "NumberOfEmployees", "CreatedDate", "LastModifiedDate",
)
ACCOUNT_TRACKED = tuple(c for c in ACCOUNT_SOURCE_COLUMNS if c != "LastModifiedDate")

# CRM field -> silver column. Address fields split their words with "_".
ACCOUNT_RENAMES = (
    ("Id", "id"), ("IsDeleted", "is_deleted"), ("Name", "customer_name"),
    ("Type", "customer_type"), ("ParentId", "parent_id"), ("Industry", "industry"),
    ("AnnualRevenue", "annual_revenue"), ("NumberOfEmployees", "number_of_employees"),
    ("Description", "description"),
    ("BillingStreet", "billing_street"), ("BillingCity", "billing_city"),
    ("BillingState", "billing_state"), ("BillingStateCode", "billing_state_code"),
    ("BillingPostalCode", "billing_postal_code"), ("BillingCountry", "billing_country"),
    ("BillingCountryCode", "billing_country_code"),
    ("ShippingStreet", "shipping_street"), ("ShippingCity", "shipping_city"),
    ("ShippingState", "shipping_state"), ("ShippingStateCode", "shipping_state_code"),
    ("ShippingPostalCode", "shipping_postal_code"), ("ShippingCountry", "shipping_country"),
    ("ShippingCountryCode", "shipping_country_code"),
    ("Phone", "phone"), ("Website", "website"),
    ("CreatedDate", "created_date"), ("LastModifiedDate", "last_modified_date"),
)


def account_history(changes: DataFrame) -> DataFrame:
    """Type-2 history of CRM accounts; a soft delete is an ordinary change.

    Changes of one Id are ordered by LastModifiedDate, then by all other
    fields, so exact repeats sit together (and change nothing) and rows tied
    on time are ordered deterministically.
    """
    valid = changes.filter(F.col("Id").isNotNull())
    return scd2_history(
        valid,
        keys=["Id"],
        order_by=["LastModifiedDate", F.struct(*[F.col(c) for c in ACCOUNT_TRACKED])],
        tracked=ACCOUNT_TRACKED,
        event_time="LastModifiedDate",
        columns=ACCOUNT_SOURCE_COLUMNS,
    )


ACCOUNT_COLUMNS = tuple(new for _, new in ACCOUNT_RENAMES) + ("start_at", "end_at", "is_active", "processed_at")


def account_rows(history: DataFrame, changes: DataFrame | None = None, run_time: str | None = None) -> DataFrame:
    rows = history
    if changes is not None:
        rows = rows.unionByName(_null_key_rows(changes, "Id", ACCOUNT_SOURCE_COLUMNS, "LastModifiedDate"))
    renamed = [
        (title_case(F.col(src)) if new == "customer_name" else F.col(src)).alias(new)
        for src, new in ACCOUNT_RENAMES
    ]
    return rows.select(
        *renamed,
        F.col(START_AT).alias("start_at"),
        F.col(END_AT).alias("end_at"),
        F.col(END_AT).isNull().alias("is_active"),
        processing_timestamp(run_time).alias("processed_at"),
    )


def silver_account(history: DataFrame, run_time: str | None = None) -> DataFrame:
    return apply_drop_rules(account_rows(history, None, run_time), ACCOUNT_RULES)


# --------------------------------------------------------------------------
# opportunity (type 1 on Id, latest LastModifiedDate wins)
# --------------------------------------------------------------------------
OPPORTUNITY_SOURCE_COLUMNS = (
    "Id", "AccountId", "Name", "StageName", "ForecastCategory", "Type", "LeadSource",
    "IsDeleted", "IsClosed", "IsWon", "Amount", "Probability", "CloseDate",
    "CreatedDate", "LastModifiedDate",
)
OPPORTUNITY_COLUMNS = (
    "id", "account_id", "is_deleted", "is_closed", "is_won", "name", "stage_name",
    "forecast_category", "opportunity_type", "lead_source", "amount", "probability",
    "deal_size", "close_date", "created_date", "last_modified_date", "processed_at",
)


def opportunity_state(changes: DataFrame) -> DataFrame:
    """Latest modification per non-NULL Id, whatever the arrival order."""
    valid = changes.select(*OPPORTUNITY_SOURCE_COLUMNS).filter(F.col("Id").isNotNull())
    return latest_per_key(valid, ["Id"], ["LastModifiedDate"])


def opportunity_names(changes: DataFrame) -> DataFrame:
    """Latest name and account per opportunity id: the part of the opportunity
    state the customer lookup needs, reading four columns instead of fifteen."""
    valid = changes.select("Id", "Name", "AccountId", "LastModifiedDate").filter(F.col("Id").isNotNull())
    latest = latest_per_key(valid, ["Id"], ["LastModifiedDate"])
    return latest.select(F.col("Id").alias("id"), F.col("Name").alias("name"), F.col("AccountId").alias("account_id"))


def opportunity_rows(state: DataFrame, changes: DataFrame | None = None, run_time: str | None = None) -> DataFrame:
    rows = state.select(*OPPORTUNITY_SOURCE_COLUMNS)
    if changes is not None:
        rows = rows.unionByName(changes.filter(F.col("Id").isNull()).select(*OPPORTUNITY_SOURCE_COLUMNS))
    return rows.select(
        F.col("Id").alias("id"),
        F.col("AccountId").alias("account_id"),
        F.col("IsDeleted").alias("is_deleted"),
        F.col("IsClosed").alias("is_closed"),
        F.col("IsWon").alias("is_won"),
        F.col("Name").alias("name"),
        F.col("StageName").alias("stage_name"),
        F.col("ForecastCategory").alias("forecast_category"),
        F.col("Type").alias("opportunity_type"),
        F.col("LeadSource").alias("lead_source"),
        F.col("Amount").alias("amount"),
        F.col("Probability").alias("probability"),
        deal_size("Amount").alias("deal_size"),
        F.col("CloseDate").alias("close_date"),
        F.col("CreatedDate").alias("created_date"),
        F.col("LastModifiedDate").alias("last_modified_date"),
        processing_timestamp(run_time).alias("processed_at"),
    )


def silver_opportunity(changes: DataFrame, run_time: str | None = None) -> DataFrame:
    return apply_drop_rules(opportunity_rows(opportunity_state(changes), None, run_time), OPPORTUNITY_RULES)


# --------------------------------------------------------------------------
# inventory (type 1 on inventory_id, latest commit LSN wins, deletes kept)
# --------------------------------------------------------------------------
INVENTORY_SOURCE_COLUMNS = (
    "inventory_id", "product_id", "store_id", "warehouse_location", "stock_quantity",
    "reorder_level", "last_stock_update", "_change_type", "_commit_lsn",
)
INVENTORY_COLUMNS = (
    "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
    "inventory_status", "warehouse_location", "last_stock_update", "processed_at",
)


def inventory_state(changes: DataFrame) -> DataFrame:
    """Latest change per non-NULL inventory_id by commit LSN, delete markers included.

    Keeping the markers is what stops a late, older insert from reviving a
    deleted record when the state is upserted again.
    """
    valid = changes.select(*INVENTORY_SOURCE_COLUMNS).filter(F.col("inventory_id").isNotNull())
    return latest_per_key(valid, ["inventory_id"], ["_commit_lsn"])


def inventory_rows(state: DataFrame, changes: DataFrame | None = None, run_time: str | None = None) -> DataFrame:
    rows = state.filter(F.col("_change_type") != "DELETE")
    if changes is not None:
        rows = rows.unionByName(changes.filter(F.col("inventory_id").isNull()).select(*INVENTORY_SOURCE_COLUMNS))
    return rows.select(
        "inventory_id", "product_id", "store_id", "stock_quantity", "reorder_level",
        inventory_status("stock_quantity", "reorder_level").alias("inventory_status"),
        blank_to_null("warehouse_location").alias("warehouse_location"),
        "last_stock_update",
        processing_timestamp(run_time).alias("processed_at"),
    )


def silver_inventory(changes: DataFrame, run_time: str | None = None) -> DataFrame:
    return apply_drop_rules(inventory_rows(inventory_state(changes), None, run_time), INVENTORY_RULES)


# --------------------------------------------------------------------------
# rows as received, for counting rules run by run
# --------------------------------------------------------------------------
def received_rows(table: str, changes: DataFrame) -> DataFrame:
    """Every received change of a feed but deletes, cleaned as silver table ``table`` cleans it.

    Superseded and repeated changes keep a row each, so counts of several runs add up to those of one
    run that receives everything.
    """
    if "_change_type" in changes.columns:
        changes = changes.where(F.col("_change_type") != "DELETE")
    never = F.lit(None).cast("timestamp")
    as_version = lambda columns: changes.select(*columns, never.alias(START_AT), never.alias(END_AT))
    if table == "product_catalog":
        return product_rows(as_version(PRODUCT_HISTORY_COLUMNS))
    if table == "account":
        return account_rows(as_version(ACCOUNT_SOURCE_COLUMNS))
    return {"transactions": transaction_rows, "opportunity": opportunity_rows, "inventory": inventory_rows}[table](changes)
