"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the raw feed tables by their names and recomputes a
job's result independently of the Spark code, so tests can compare the two.
Money is rounded through its decimal text (``CAST(x AS VARCHAR)``) to match
Spark's half-up rounding of a double's shortest representation; the
timestamp text must match the two-digit layout before it is parsed.
Columns holding the run time are left out of these statements.
"""

from __future__ import annotations

# -- shared building blocks (common table expressions) ----------------------
SILVER_TRANSACTIONS_CTE = r"""
tx_typed AS (
  SELECT transaction_id, opportunity_name, product_id, store_id, quantity,
         TRY_CAST(CAST(selling_price AS VARCHAR) AS DECIMAL(10,2)) AS selling_price,
         TRY_CAST(CAST(discount_amount AS VARCHAR) AS DECIMAL(10,2)) AS discount_amount,
         CASE WHEN regexp_full_match(transaction_timestamp,
                   '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}\.[0-9]{2}\.[0-9]{2} [AaPp][Mm]')
              THEN try_strptime(transaction_timestamp, '%d-%b-%Y %I.%M.%S %p') END AS ts,
         transaction_timestamp AS raw_timestamp,
         payment_mode, sales_channel, _source_file, _ingestion_timestamp
  FROM pos_transactions
),
tx AS (
  SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, discount_amount,
         TRY_CAST(quantity * selling_price AS DECIMAL(12,2)) AS gross_amount,
         TRY_CAST(TRY_CAST(quantity * selling_price AS DECIMAL(12,2)) - discount_amount AS DECIMAL(12,2))
           AS net_sales_amount,
         ts AS transaction_timestamp, CAST(ts AS DATE) AS transaction_date,
         payment_mode, sales_channel, raw_timestamp, _source_file, _ingestion_timestamp
  FROM tx_typed
),
st AS (SELECT * FROM tx WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL)
"""

OPPORTUNITY_CTE = r"""
opp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC) AS rn
    FROM opportunity_changes WHERE Id IS NOT NULL) WHERE rn = 1
)
"""

FACT_CTE = r"""
fact AS (
  SELECT st.transaction_id, st.product_id, st.store_id, o.AccountId AS customer_id,
         CAST(year(st.transaction_date) * 10000 + month(st.transaction_date) * 100
              + day(st.transaction_date) AS INTEGER) AS date_key,
         st.opportunity_name, st.quantity, st.selling_price, st.discount_amount, st.gross_amount,
         st.net_sales_amount, st.transaction_timestamp, st.transaction_date, st.payment_mode, st.sales_channel
  FROM st LEFT JOIN opp o ON upper(trim(st.opportunity_name)) = upper(trim(o.Name))
)
"""

CALENDAR_CTE = r"""
cal AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
         CAST(d AS DATE) AS full_date, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
  FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
)
"""


def _title(col: str) -> str:
    return (
        f"CASE WHEN trim({col}) = '' THEN NULL ELSE array_to_string(list_transform("
        f"string_split(trim({col}), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END"
    )


PRODUCT_HISTORY_CTE = r"""
pc AS (SELECT *, _change_type = 'DELETE' AS del,
              struct_pack(product_name, category, subcategory, brand, supplier_name, unit_price, launch_date) AS vals
       FROM product_changes WHERE product_id IS NOT NULL AND updated_at IS NOT NULL),
pl AS (SELECT *, lag(del) OVER w AS prev_del, lag(vals) OVER w AS prev_vals
       FROM pc WINDOW w AS (PARTITION BY product_id ORDER BY _commit_lsn)),
pe AS (SELECT *, (NOT del AND (prev_del IS NULL OR prev_del OR vals IS DISTINCT FROM prev_vals)) AS opens
       FROM pl),
pv AS (SELECT *, lead(updated_at) OVER (PARTITION BY product_id ORDER BY _commit_lsn) AS end_at
       FROM pe WHERE opens OR del),
ph AS (SELECT product_id, product_name, category, subcategory, brand, supplier_name, unit_price, launch_date,
              updated_at, updated_at AS __START_AT, end_at AS __END_AT
       FROM pv WHERE opens AND (end_at IS NULL OR end_at <> updated_at))
"""

SILVER_PRODUCT_CTE = PRODUCT_HISTORY_CTE + f""",
spc AS (
  SELECT upper(trim(product_id)) AS product_id,
         {_title('product_name')} AS product_name, {_title('category')} AS category,
         {_title('subcategory')} AS subcategory, {_title('brand')} AS brand,
         TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
         {_title('supplier_name')} AS supplier_name, launch_date, updated_at,
         CASE WHEN unit_price > 50000 THEN 'PREMIUM' WHEN unit_price > 10000 THEN 'MID_RANGE'
              ELSE 'BUDGET' END AS product_segment,
         __START_AT AS start_at, __END_AT AS end_at, __END_AT IS NULL AS is_active
  FROM ph
),
sp AS (SELECT * FROM spc WHERE product_id IS NOT NULL AND length(trim(product_id)) > 0
         AND product_name IS NOT NULL AND length(trim(product_name)) > 0
         AND unit_price > 0 AND launch_date IS NOT NULL),
dp AS (SELECT * FROM sp WHERE is_active)
"""

ACCOUNT_HISTORY_CTE = r"""
ac AS (SELECT DISTINCT * FROM account_changes WHERE Id IS NOT NULL),
acv AS (SELECT *, struct_pack(Name, Type, ParentId, Industry, Description, Phone, Website, BillingStreet,
              BillingCity, BillingState, BillingStateCode, BillingPostalCode, BillingCountry, BillingCountryCode,
              ShippingStreet, ShippingCity, ShippingState, ShippingStateCode, ShippingPostalCode,
              ShippingCountry, ShippingCountryCode, IsDeleted, AnnualRevenue, NumberOfEmployees, CreatedDate) AS vals
        FROM ac),
al AS (SELECT *, lag(vals) OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS prev_vals FROM acv),
ae AS (SELECT * FROM al WHERE prev_vals IS NULL OR vals IS DISTINCT FROM prev_vals),
av AS (SELECT *, lead(LastModifiedDate) OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS end_at FROM ae),
ah AS (SELECT * EXCLUDE (vals, prev_vals, end_at), LastModifiedDate AS __START_AT, end_at AS __END_AT
       FROM av WHERE end_at IS NULL OR end_at <> LastModifiedDate),
dc AS (SELECT Id AS customer_id, Type AS customer_type, BillingCity AS city, BillingState AS state,
              BillingCountry AS country, Industry AS industry,
              CASE WHEN trim(Name) = '' THEN NULL ELSE array_to_string(list_transform(
                string_split(trim(Name), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS customer_name
       FROM ah WHERE __END_AT IS NULL AND IsDeleted = false)
"""


def exact_average(total: str, count: str = "COUNT(*)") -> str:
    """SQL for ``total / count`` as DECIMAL(38,18), rounded half-up, in integer arithmetic.

    ``total`` has two decimals; the quotient is scaled to 18 places as a
    HUGEINT, then written out as text and cast, so no step passes through a
    binary double.
    """
    q = (f"((CAST({total} * 100 AS HUGEINT) * 10000000000000000 * 2 + sign({total}) * {count})"
         f" // (2 * NULLIF({count}, 0)))")
    return (f"CAST(CASE WHEN {q} < 0 THEN '-' ELSE '' END || CAST(abs({q}) // 1000000000000000000 AS VARCHAR)"
            f" || '.' || lpad(CAST(abs({q}) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18))")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_FACT = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE)
_FACT_CAL = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE)
_FACT_PRODUCT = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, SILVER_PRODUCT_CTE)
_FACT_CUSTOMER = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, ACCOUNT_HISTORY_CTE)
_BREAKDOWN = "COUNT(*) AS transaction_count, CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS total_revenue"


def _by(prefix: str, select_dim: str, join: str, group: str) -> str:
    return f"{prefix}SELECT {select_dim}, {_BREAKDOWN} FROM fact f {join} GROUP BY {group}"


REVENUE_BY_CATEGORY_SQL = _by(_FACT_PRODUCT, "p.category", "LEFT JOIN dp p ON f.product_id = p.product_id", "p.category")
REVENUE_BY_SEGMENT_SQL = _by(_FACT_PRODUCT, "p.product_segment", "LEFT JOIN dp p ON f.product_id = p.product_id", "p.product_segment")
REVENUE_BY_MONTH_SQL = _by(_FACT_CAL, "c.month_name", "LEFT JOIN cal c ON f.date_key = c.date_key", "c.month_name")
REVENUE_BY_QUARTER_SQL = _by(_FACT_CAL, "c.quarter", "LEFT JOIN cal c ON f.date_key = c.date_key", "c.quarter")
REVENUE_DAILY_SQL = _by(_FACT_CAL, "c.full_date AS transaction_date", "LEFT JOIN cal c ON f.date_key = c.date_key", "c.full_date")
WEEKEND_VS_WEEKDAY_SQL = _by(_FACT_CAL, "c.is_weekend", "LEFT JOIN cal c ON f.date_key = c.date_key", "c.is_weekend")
REVENUE_BY_PAYMENT_MODE_SQL = _by(_FACT, "payment_mode", "", "payment_mode")
REVENUE_BY_CHANNEL_SQL = _by(_FACT, "sales_channel", "", "sales_channel")
REVENUE_BY_CUSTOMER_TYPE_SQL = _by(_FACT_CUSTOMER, "c.customer_type", "LEFT JOIN dc c ON f.customer_id = c.customer_id", "c.customer_type")
REVENUE_BY_CITY_SQL = _by(_FACT_CUSTOMER, "c.city", "LEFT JOIN dc c ON f.customer_id = c.customer_id", "c.city")
REVENUE_BY_STATE_SQL = _by(_FACT_CUSTOMER, "c.state", "LEFT JOIN dc c ON f.customer_id = c.customer_id", "c.state")

KPI_SUMMARY_SQL = _FACT + f"""SELECT CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS total_revenue,
  COUNT(*) AS transaction_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
  CAST(SUM(discount_amount) AS DECIMAL(20,2)) AS total_discount,
  {exact_average("SUM(net_sales_amount)")} AS average_transaction_value,
  COUNT(DISTINCT customer_id) AS unique_customers, COUNT(DISTINCT product_id) AS unique_products
FROM fact"""

TOP_PRODUCTS_SQL = _FACT_PRODUCT + """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
    product_id ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank, * FROM (
  SELECT f.product_id, p.product_name, CAST(SUM(f.net_sales_amount) AS DECIMAL(22,2)) AS total_revenue,
         COUNT(*) AS transaction_count, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity_sold
  FROM fact f LEFT JOIN dp p ON f.product_id = p.product_id GROUP BY f.product_id, p.product_name)
QUALIFY rank <= 10"""

TOP_CUSTOMERS_SQL = _FACT_CUSTOMER + """SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
    customer_id ASC NULLS LAST, customer_name ASC NULLS LAST) AS INTEGER) AS rank, * FROM (
  SELECT f.customer_id, c.customer_name, CAST(SUM(f.net_sales_amount) AS DECIMAL(22,2)) AS total_revenue,
         COUNT(*) AS transaction_count
  FROM fact f LEFT JOIN dc c ON f.customer_id = c.customer_id
  WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id, c.customer_name)
QUALIFY rank <= 10"""

REVENUE_BY_STORE_SQL = _FACT + """SELECT store_id, COUNT(*) AS transaction_count,
  CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM fact GROUP BY store_id"""

ROW_COUNTS_BY_LAYER_SQL = _FACT + """SELECT 'bronze_transaction' AS table_name, (SELECT COUNT(*) FROM pos_transactions) AS row_count
UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM fact)"""

TRANSACTION_QUALITY_REPORT_SQL = _with(SILVER_TRANSACTIONS_CTE) + """, counts AS (SELECT COUNT(*) AS n,
  COUNT(*) FILTER (WHERE NOT coalesce(transaction_id IS NOT NULL, false)) AS f1,
  COUNT(*) FILTER (WHERE NOT coalesce(product_id IS NOT NULL, false)) AS f2,
  COUNT(*) FILTER (WHERE NOT coalesce(quantity > 0, false)) AS f3,
  COUNT(*) FILTER (WHERE NOT coalesce(selling_price >= 0, false)) AS f4,
  COUNT(*) FILTER (WHERE NOT coalesce(discount_amount >= 0, false)) AS f5,
  COUNT(*) FILTER (WHERE NOT coalesce(payment_mode IN ('UPI','Card','Cash','Net Banking'), false)) AS f6
  FROM tx)
SELECT 'transactions' AS table_name, r.rule_name, r.action, n - r.failed AS passed_count, r.failed AS failed_count
FROM counts, LATERAL (VALUES ('non_null_transaction_id', 'drop', f1), ('non_null_product_id', 'drop', f2),
  ('valid_quantity', 'warn', f3), ('valid_selling_price', 'warn', f4), ('valid_discount_amount', 'warn', f5),
  ('valid_payment_mode', 'warn', f6)) r(rule_name, action, failed)"""

TIMESTAMP_PARSE_FAILURES_SQL = _with(SILVER_TRANSACTIONS_CTE) + """SELECT raw_timestamp, COUNT(*) AS row_count
FROM st WHERE raw_timestamp IS NOT NULL AND transaction_timestamp IS NULL GROUP BY raw_timestamp"""

BRONZE_INGEST_AUDIT_SQL = """SELECT _source_file, COUNT(*) AS row_count, COUNT(_rescued_data) AS rescued_count,
  MIN(_ingestion_timestamp) AS first_ingested_at, MAX(_ingestion_timestamp) AS last_ingested_at
FROM pos_transactions GROUP BY _source_file"""

DUPLICATE_TRANSACTION_IDS_SQL = """SELECT transaction_id, COUNT(*) AS row_count,
  COUNT(DISTINCT struct_pack(transaction_id, opportunity_name, product_id, store_id, quantity, selling_price,
    discount_amount, transaction_timestamp, payment_mode, sales_channel)) AS version_count,
  COUNT(DISTINCT _source_file) AS file_count
FROM pos_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1"""

INVALID_CODE_VALUES_SQL = _with(OPPORTUNITY_CTE) + """SELECT 'payment_mode' AS column_name, payment_mode AS value, COUNT(*) AS row_count
FROM pos_transactions WHERE payment_mode IS NULL OR payment_mode NOT IN ('UPI','Card','Cash','Net Banking')
GROUP BY payment_mode
UNION ALL
SELECT 'stage_name', StageName, COUNT(*) FROM opp
WHERE StageName IS NULL OR StageName NOT IN ('Prospecting','Qualification','Needs Analysis',
  'Negotiation/Review','Proposal/Price Quote','Closed Won','Closed Lost')
GROUP BY StageName"""

PRODUCT_HISTORY_SQL = _with(PRODUCT_HISTORY_CTE) + "SELECT * FROM ph"

PRODUCT_SEGMENT_COUNTS_SQL = _with(SILVER_PRODUCT_CTE) + """SELECT product_segment, COUNT(*) AS product_count
FROM dp GROUP BY product_segment"""

REVENUE_CUMULATIVE_DAILY_SQL = _FACT + """SELECT transaction_date, daily_revenue,
  CAST(SUM(daily_revenue) OVER (ORDER BY transaction_date) AS DECIMAL(32,2)) AS cumulative_revenue
FROM (SELECT transaction_date, CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS daily_revenue
      FROM fact WHERE year(transaction_date) = 2026 GROUP BY transaction_date)"""

RETURNS_BY_CATEGORY_SQL = _FACT_PRODUCT + """SELECT p.category, COUNT(*) AS return_count,
  CAST(SUM(-f.quantity) AS BIGINT) AS returned_units,
  CAST(SUM(-f.net_sales_amount) AS DECIMAL(22,2)) AS returned_value
FROM fact f LEFT JOIN dp p ON f.product_id = p.product_id WHERE f.quantity < 0 GROUP BY p.category"""

OPEN_OPPORTUNITIES_BY_DEAL_SIZE_SQL = _with(OPPORTUNITY_CTE) + """SELECT
  CASE WHEN Amount IS NULL THEN NULL WHEN Amount > 100000 THEN 'ENTERPRISE'
       WHEN Amount > 25000 THEN 'MID_MARKET' ELSE 'SMALL' END AS deal_size,
  COUNT(*) AS opportunity_count, CAST(SUM(Amount) AS DECIMAL(28,2)) AS total_amount,
  SUM(CAST(Amount AS DOUBLE) * Probability / 100.0) AS weighted_amount
FROM opp WHERE NOT IsClosed AND NOT IsDeleted GROUP BY 1"""

ORPHAN_FACT_REPORT_SQL = _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE, SILVER_PRODUCT_CTE, ACCOUNT_HISTORY_CTE
) + """SELECT * FROM (SELECT
  COUNT(*) FILTER (WHERE customer_id IS NULL) AS no_customer,
  COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dc)) AS customer_not_in_dimension,
  COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dp)) AS product_not_in_dimension,
  COUNT(*) FILTER (WHERE date_key IS NULL) AS no_date,
  COUNT(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM cal)) AS date_outside_calendar
  FROM fact) UNPIVOT (row_count FOR check_name IN (no_customer, customer_not_in_dimension,
  product_not_in_dimension, no_date, date_outside_calendar))"""

INVENTORY_CTE = r"""
inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY _commit_lsn DESC) AS rn
    FROM inventory_changes WHERE inventory_id IS NOT NULL) WHERE rn = 1
),
si AS (
  SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level,
         CASE WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK' WHEN stock_quantity < reorder_level THEN 'LOW_STOCK'
              ELSE 'HEALTHY' END AS inventory_status,
         NULLIF(trim(warehouse_location), '') AS warehouse_location, last_stock_update
  FROM inv WHERE _change_type <> 'DELETE' AND product_id IS NOT NULL AND store_id IS NOT NULL
)
"""

FACT_SALES_SQL = _FACT + "SELECT * FROM fact"

ACCOUNT_HISTORY_SQL = _with(ACCOUNT_HISTORY_CTE) + "SELECT * FROM ah"

SALES_STAR_DETAIL_SQL = _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE, SILVER_PRODUCT_CTE, ACCOUNT_HISTORY_CTE
) + """SELECT f.transaction_id, c.customer_name, c.city, c.state, p.product_name, p.category, p.product_segment,
  d.full_date, d.month_name, d.quarter, d.year, d.is_weekend, f.quantity, f.selling_price, f.discount_amount,
  f.gross_amount, f.net_sales_amount, f.payment_mode, f.sales_channel
FROM fact f LEFT JOIN dc c ON f.customer_id = c.customer_id LEFT JOIN dp p ON f.product_id = p.product_id
LEFT JOIN cal d ON f.date_key = d.date_key"""

SEMANTIC_SALES_VIEW_SQL = _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE, SILVER_PRODUCT_CTE, ACCOUNT_HISTORY_CTE
) + """SELECT d.full_date AS transaction_date, d.year, d.quarter, d.month_name, d.is_weekend, p.category,
  p.subcategory, p.product_segment, p.brand, f.payment_mode, f.sales_channel, c.customer_type, c.customer_name,
  c.city, c.state, c.country, c.industry, f.customer_id, f.product_id, f.quantity, f.gross_amount,
  f.net_sales_amount, f.discount_amount
FROM fact f LEFT JOIN dp p ON f.product_id = p.product_id LEFT JOIN cal d ON f.date_key = d.date_key
LEFT JOIN dc c ON f.customer_id = c.customer_id"""

REVENUE_BY_MONTH_AND_CATEGORY_SQL = _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE, SILVER_PRODUCT_CTE
) + """SELECT d.month_name, p.category, COUNT(*) AS transaction_count,
  CAST(SUM(f.net_sales_amount) AS DECIMAL(22,2)) AS total_revenue, COUNT(DISTINCT f.customer_id) AS unique_customers
FROM fact f LEFT JOIN cal d ON f.date_key = d.date_key LEFT JOIN dp p ON f.product_id = p.product_id
GROUP BY d.month_name, p.category"""

LOW_STOCK_ALERTS_SQL = _with(SILVER_PRODUCT_CTE, INVENTORY_CTE) + """SELECT i.inventory_id, i.product_id,
  p.product_name, i.store_id, i.stock_quantity, i.reorder_level, i.inventory_status
FROM si i LEFT JOIN dp p ON i.product_id = p.product_id WHERE i.inventory_status IN ('LOW_STOCK', 'OUT_OF_STOCK')"""

INVENTORY_STATUS_BY_STORE_SQL = _with(INVENTORY_CTE) + """SELECT store_id, inventory_status,
  COUNT(*) AS record_count, CAST(SUM(stock_quantity) AS BIGINT) AS total_stock
FROM si GROUP BY store_id, inventory_status"""

SALES_VS_STOCK_BY_PRODUCT_SQL = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, INVENTORY_CTE) + """,
sold AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold FROM fact
         WHERE year(transaction_date) = 2026 GROUP BY product_id),
stock AS (SELECT product_id, CAST(SUM(stock_quantity) AS BIGINT) AS stock_on_hand, COUNT(*) AS record_count
          FROM si GROUP BY product_id)
SELECT coalesce(sold.product_id, stock.product_id) AS product_id, units_sold, stock_on_hand,
  coalesce(record_count, 0) AS record_count
FROM sold FULL OUTER JOIN stock ON sold.product_id = stock.product_id"""

ACCOUNT_AS_OF_SQL = _with(ACCOUNT_HISTORY_CTE) + """SELECT Id AS id,
  CASE WHEN trim(Name) = '' THEN NULL ELSE array_to_string(list_transform(
    string_split(trim(Name), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') END AS customer_name,
  Type AS customer_type, BillingCity AS billing_city, BillingState AS billing_state, IsDeleted AS is_deleted,
  __START_AT AS start_at
FROM ah WHERE __START_AT <= TIMESTAMPTZ '2025-06-30 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2025-06-30 00:00:00+00' < __END_AT)"""

PRODUCT_CATALOG_AS_OF_SQL = _with(SILVER_PRODUCT_CTE) + """SELECT product_id, product_name, category, unit_price,
  product_segment, start_at
FROM sp WHERE start_at <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
  AND (end_at IS NULL OR TIMESTAMPTZ '2024-12-31 00:00:00+00' < end_at)"""

SALES_WITH_LIST_PRICE_AT_SALE_SQL = _with(SILVER_TRANSACTIONS_CTE, SILVER_PRODUCT_CTE) + """SELECT t.transaction_id,
  t.product_id, t.transaction_timestamp, t.selling_price, p.unit_price AS list_price, p.product_segment AS segment_at_sale,
  CAST(t.selling_price - p.unit_price AS DECIMAL(11,2)) AS price_gap
FROM st t LEFT JOIN sp p ON t.product_id = p.product_id AND p.start_at <= t.transaction_timestamp
  AND (p.end_at IS NULL OR t.transaction_timestamp < p.end_at)
WHERE t.transaction_timestamp IS NOT NULL"""

OPPORTUNITY_NAME_COLLISIONS_SQL = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE) + """,
shared AS (SELECT upper(trim(Name)) AS normalized_name, COUNT(*) AS opportunity_count,
                  COUNT(DISTINCT AccountId) AS account_count
           FROM opp WHERE Name IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)
SELECT s.normalized_name, s.opportunity_count, s.account_count,
  (SELECT COUNT(*) FROM st WHERE upper(trim(st.opportunity_name)) = s.normalized_name) AS affected_sales
FROM shared s"""

TRANSACTION_RULE_VIOLATIONS_SQL = _with(SILVER_TRANSACTIONS_CTE) + """SELECT transaction_id, product_id, _source_file,
  r.rule_name, r.action
FROM tx, LATERAL (VALUES
  ('non_null_transaction_id', 'drop', NOT coalesce(transaction_id IS NOT NULL, false)),
  ('non_null_product_id', 'drop', NOT coalesce(product_id IS NOT NULL, false)),
  ('valid_quantity', 'warn', NOT coalesce(quantity > 0, false)),
  ('valid_selling_price', 'warn', NOT coalesce(selling_price >= 0, false)),
  ('valid_discount_amount', 'warn', NOT coalesce(discount_amount >= 0, false)),
  ('valid_payment_mode', 'warn', NOT coalesce(payment_mode IN ('UPI','Card','Cash','Net Banking'), false))
) r(rule_name, action, failed)
WHERE r.failed"""

PRODUCT_CATALOG_CURSOR_EXTRACT_SQL = """SELECT product_id, product_name, category, subcategory, brand, supplier_name,
  unit_price, launch_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _commit_lsn DESC) AS rn
      FROM product_changes WHERE product_id IS NOT NULL)
WHERE rn = 1 AND _change_type <> 'DELETE' AND updated_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'"""

_DAILY = """SELECT transaction_date, COUNT(*) AS transaction_count,
  CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM st WHERE {extra}transaction_date IS NOT NULL GROUP BY transaction_date"""

STREAMING_DAILY_REVENUE_SQL = _with(SILVER_TRANSACTIONS_CTE) + _DAILY.format(extra="")

LATE_ARRIVAL_RESTATEMENT_SQL = _with(SILVER_TRANSACTIONS_CTE) + """,
old AS (""" + _DAILY.format(extra="_ingestion_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00' AND ") + """),
new AS (""" + _DAILY.format(extra="") + """)
SELECT coalesce(o.transaction_date, n.transaction_date) AS transaction_date,
  coalesce(o.transaction_count, 0) AS old_transaction_count, o.total_revenue AS old_total_revenue,
  coalesce(n.transaction_count, 0) AS new_transaction_count, n.total_revenue AS new_total_revenue
FROM old o FULL OUTER JOIN new n ON o.transaction_date = n.transaction_date
WHERE coalesce(o.transaction_count, 0) <> coalesce(n.transaction_count, 0)
   OR o.total_revenue IS DISTINCT FROM n.total_revenue"""

DEDUPLICATED_TRANSACTIONS_SQL = """SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price,
  discount_amount, transaction_timestamp, payment_mode, sales_channel, _ingestion_timestamp, _source_file
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingestion_timestamp DESC) AS rn
      FROM pos_transactions WHERE transaction_id IS NOT NULL AND transaction_id <> '')
WHERE rn = 1
UNION ALL
SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, discount_amount,
  transaction_timestamp, payment_mode, sales_channel, _ingestion_timestamp, _source_file
FROM pos_transactions WHERE transaction_id = ''"""

LANDING_HEADER_CHECK_SQL = """WITH h AS (
  SELECT file_path, line AS header, list_transform(string_split(line, ','), lambda n: trim(n)) AS names
  FROM pos_landing WHERE line_no = 1),
e AS (SELECT ['transaction_id','opportunity_name','product_id','store_id','quantity','selling_price',
              'discount_amount','transaction_timestamp','payment_mode','sales_channel'] AS exp),
n AS (SELECT file_path, COUNT(*) AS data_lines FROM pos_landing WHERE line_no > 1 AND length(trim(line)) > 0
      GROUP BY file_path)
SELECT h.file_path, h.header,
  CASE WHEN len(list_filter(e.exp, lambda x: NOT list_contains(h.names, x))) > 0 THEN 'missing_columns'
       WHEN len(list_filter(h.names, lambda x: NOT list_contains(e.exp, x))) = 0 THEN 'reordered'
       ELSE 'extra_columns' END AS status,
  coalesce(n.data_lines, 0) AS data_lines
FROM h, e LEFT JOIN n ON h.file_path = n.file_path
WHERE h.names <> e.exp"""


def _metric_by_dimension_sql() -> str:
    # (dimension name, table alias, value expression)
    dims = [
        ("Transaction Date", "d", "CAST(d.full_date AS VARCHAR)"), ("Year", "d", "CAST(d.year AS VARCHAR)"),
        ("Quarter", "d", "CAST(d.quarter AS VARCHAR)"), ("Month Name", "d", "d.month_name"),
        ("Is Weekend", "d", "CAST(d.is_weekend AS VARCHAR)"),
        ("Product Category", "p", "p.category"), ("Product Subcategory", "p", "p.subcategory"),
        ("Product Segment", "p", "p.product_segment"), ("Product Brand", "p", "p.brand"),
        ("Payment Mode", "f", "f.payment_mode"), ("Sales Channel", "f", "f.sales_channel"),
        ("Customer Type", "c", "c.customer_type"), ("Customer Name", "c", "c.customer_name"),
        ("City", "c", "c.city"), ("State", "c", "c.state"), ("Country", "c", "c.country"),
        ("Industry", "c", "c.industry"),
    ]
    joins = {"d": "LEFT JOIN cal d ON f.date_key = d.date_key", "p": "LEFT JOIN dp p ON f.product_id = p.product_id",
             "c": "LEFT JOIN dc c ON f.customer_id = c.customer_id", "f": ""}
    measures = f"""COUNT(*) AS transaction_count, CAST(SUM(f.net_sales_amount) AS DECIMAL(22,2)) AS total_revenue,
  CAST(SUM(f.gross_amount) AS DECIMAL(22,2)) AS total_gross_amount, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity_sold,
  CAST(SUM(f.discount_amount) AS DECIMAL(20,2)) AS total_discount,
  {exact_average("SUM(f.net_sales_amount)")} AS average_transaction_value,
  COUNT(DISTINCT f.customer_id) AS unique_customers, COUNT(DISTINCT f.product_id) AS unique_products"""
    parts = [
        f"SELECT '{name}' AS dimension, {expr} AS dimension_value, {measures} FROM fact f {joins[alias]} GROUP BY 2"
        for name, alias, expr in dims
    ]
    return _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE, SILVER_PRODUCT_CTE,
                 ACCOUNT_HISTORY_CTE) + "\nUNION ALL\n".join(parts)


METRIC_BY_DIMENSION_SQL = _metric_by_dimension_sql()

def _rule_rows(table: str, source: str, rules: list[tuple[str, str, str]]) -> str:
    counts = ", ".join(f"COUNT(*) FILTER (WHERE NOT coalesce({pred}, false)) AS f{i}" for i, (_, pred, _) in enumerate(rules))
    values = ", ".join(f"('{name}', '{action}', f{i})" for i, (name, _, action) in enumerate(rules))
    return (f"SELECT '{table}' AS table_name, r.rule_name, r.action, n - r.failed AS passed_count, "
            f"r.failed AS failed_count FROM (SELECT COUNT(*) AS n, {counts} FROM {source}) c, "
            f"LATERAL (VALUES {values}) r(rule_name, action, failed)")


QUALITY_REPORT_ALL_SQL = _with(SILVER_TRANSACTIONS_CTE, SILVER_PRODUCT_CTE, ACCOUNT_HISTORY_CTE, OPPORTUNITY_CTE) + f""",
prow AS (
  SELECT product_id, product_name, unit_price, launch_date, category, supplier_name FROM spc
  UNION ALL
  SELECT NULL, {_title('product_name')}, TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)), launch_date,
         {_title('category')}, {_title('supplier_name')}
  FROM product_changes WHERE product_id IS NULL
),
arow AS (
  SELECT Id AS id, {_title('Name')} AS customer_name, IsDeleted AS is_deleted FROM ah
  UNION ALL SELECT Id, {_title('Name')}, IsDeleted FROM account_changes WHERE Id IS NULL
),
orow AS (
  SELECT Id AS id, Name AS name, IsDeleted AS is_deleted, Amount AS amount, Probability AS probability,
         StageName AS stage_name FROM opp
  UNION ALL SELECT Id, Name, IsDeleted, Amount, Probability, StageName FROM opportunity_changes WHERE Id IS NULL
),
irow AS (
  SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY _commit_lsn DESC) AS rn
    FROM inventory_changes WHERE inventory_id IS NOT NULL) WHERE rn = 1 AND _change_type <> 'DELETE'
  UNION ALL SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level
  FROM inventory_changes WHERE inventory_id IS NULL
)
""" + "\nUNION ALL\n".join([
    _rule_rows("transactions", "tx", [
        ("non_null_transaction_id", "transaction_id IS NOT NULL", "drop"),
        ("non_null_product_id", "product_id IS NOT NULL", "drop"),
        ("valid_quantity", "quantity > 0", "warn"), ("valid_selling_price", "selling_price >= 0", "warn"),
        ("valid_discount_amount", "discount_amount >= 0", "warn"),
        ("valid_payment_mode", "payment_mode IN ('UPI','Card','Cash','Net Banking')", "warn")]),
    _rule_rows("product_catalog", "prow", [
        ("valid_product_id", "product_id IS NOT NULL AND length(trim(product_id)) > 0", "drop"),
        ("valid_product_name", "product_name IS NOT NULL AND length(trim(product_name)) > 0", "drop"),
        ("valid_unit_price", "unit_price > 0", "drop"), ("valid_launch_date", "launch_date IS NOT NULL", "drop"),
        ("valid_category", "category IS NOT NULL", "warn"), ("valid_supplier", "supplier_name IS NOT NULL", "warn")]),
    _rule_rows("account", "arow", [
        ("non_null_id", "id IS NOT NULL", "drop"), ("non_null_customer_name", "customer_name IS NOT NULL", "warn"),
        ("non_deleted_account", "is_deleted = false", "warn")]),
    _rule_rows("opportunity", "orow", [
        ("non_null_id", "id IS NOT NULL", "drop"), ("non_null_name", "name IS NOT NULL", "warn"),
        ("non_deleted_opportunity", "is_deleted = false", "warn"),
        ("valid_amount", "amount IS NULL OR amount >= 0", "warn"),
        ("valid_probability", "probability IS NULL OR (probability >= 0 AND probability <= 100)", "warn"),
        ("valid_stage", "stage_name IN ('Prospecting','Qualification','Needs Analysis','Negotiation/Review',"
                        "'Proposal/Price Quote','Closed Won','Closed Lost')", "warn")]),
    _rule_rows("inventory", "irow", [
        ("non_null_inventory_id", "inventory_id IS NOT NULL", "drop"),
        ("non_null_product_id", "product_id IS NOT NULL", "drop"),
        ("non_null_store_id", "store_id IS NOT NULL", "drop"),
        ("valid_stock_quantity", "stock_quantity >= 0", "warn"), ("valid_reorder_level", "reorder_level > 0", "warn")]),
])

ACCOUNT_HIERARCHY_ROLLUP_SQL = "WITH RECURSIVE " + _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, ACCOUNT_HISTORY_CTE)[len("WITH "):] + """,
act AS (SELECT Id AS id, ParentId AS parent_id FROM ah WHERE __END_AT IS NULL),
node AS (SELECT a.id, CASE WHEN p.id IS NULL THEN NULL ELSE a.parent_id END AS parent FROM act a
         LEFT JOIN act p ON a.parent_id = p.id),
walk AS (
  SELECT id, id AS top, 0 AS depth FROM node WHERE parent IS NULL
  UNION ALL
  SELECT n.id, w.top, w.depth + 1 FROM node n JOIN walk w ON n.parent = w.id
),
rev AS (SELECT customer_id, SUM(net_sales_amount) AS revenue FROM fact WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT w.top AS ultimate_parent_id, COUNT(*) AS account_count, CAST(MAX(w.depth) AS INTEGER) AS max_depth,
       CAST(SUM(r.revenue) AS DECIMAL(22,2)) AS total_revenue
FROM walk w LEFT JOIN rev r ON w.id = r.customer_id GROUP BY w.top"""

RULE_FAILURES_BY_INGEST_DAY_SQL = _with(SILVER_TRANSACTIONS_CTE) + """SELECT CAST(_ingestion_timestamp AS DATE) AS ingest_date,
  r.rule_name, r.action, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE r.failed) AS failed_count
FROM tx, LATERAL (VALUES
  ('non_null_transaction_id', 'drop', NOT coalesce(transaction_id IS NOT NULL, false)),
  ('non_null_product_id', 'drop', NOT coalesce(product_id IS NOT NULL, false)),
  ('valid_quantity', 'warn', NOT coalesce(quantity > 0, false)),
  ('valid_selling_price', 'warn', NOT coalesce(selling_price >= 0, false)),
  ('valid_discount_amount', 'warn', NOT coalesce(discount_amount >= 0, false)),
  ('valid_payment_mode', 'warn', NOT coalesce(payment_mode IN ('UPI','Card','Cash','Net Banking'), false))
) r(rule_name, action, failed)
GROUP BY 1, 2, 3"""

PRODUCT_PRICE_CHANGES_SQL = _with(PRODUCT_HISTORY_CTE) + """SELECT product_id, __START_AT AS start_at, __END_AT AS end_at,
  TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
  lag(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))) OVER (PARTITION BY product_id ORDER BY __START_AT)
    AS previous_unit_price,
  TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))
    - lag(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2))) OVER (PARTITION BY product_id ORDER BY __START_AT)
    AS price_change
FROM ph"""

# Tables whose jobs add a run-time column: these statements state every other
# column, and tests compare them with the job's output without that column.
SILVER_TRANSACTIONS_SQL = _with(SILVER_TRANSACTIONS_CTE) + """SELECT transaction_id, opportunity_name, product_id,
  store_id, quantity, selling_price, discount_amount, gross_amount, net_sales_amount, transaction_timestamp,
  transaction_date, payment_mode, sales_channel FROM st"""

SILVER_PRODUCT_CATALOG_SQL = _with(SILVER_PRODUCT_CTE) + """SELECT product_id, product_name, category, subcategory,
  brand, unit_price, supplier_name, launch_date, updated_at, product_segment, start_at, end_at, is_active FROM sp"""

DIM_PRODUCT_SQL = _with(SILVER_PRODUCT_CTE) + """SELECT product_id, product_name, category, subcategory, brand,
  product_segment, unit_price, supplier_name, launch_date, updated_at FROM dp"""

SILVER_INVENTORY_SQL = _with(INVENTORY_CTE) + "SELECT * FROM si"

SILVER_OPPORTUNITY_SQL = _with(OPPORTUNITY_CTE) + """SELECT Id AS id, AccountId AS account_id, IsDeleted AS is_deleted,
  IsClosed AS is_closed, IsWon AS is_won, Name AS name, StageName AS stage_name, ForecastCategory AS forecast_category,
  Type AS opportunity_type, LeadSource AS lead_source, Amount AS amount, Probability AS probability,
  CASE WHEN Amount IS NULL THEN NULL WHEN Amount > 100000 THEN 'ENTERPRISE' WHEN Amount > 25000 THEN 'MID_MARKET'
       ELSE 'SMALL' END AS deal_size,
  CloseDate AS close_date, CreatedDate AS created_date, LastModifiedDate AS last_modified_date FROM opp"""

DIM_CUSTOMER_SQL = _with(ACCOUNT_HISTORY_CTE) + f"""SELECT Id AS customer_id, {_title('Name')} AS customer_name,
  Type AS customer_type, BillingCity AS city, BillingState AS state, BillingCountry AS country,
  BillingStateCode AS billing_state_code, BillingCountryCode AS billing_country_code, Industry AS industry,
  AnnualRevenue AS annual_revenue, NumberOfEmployees AS number_of_employees, Description AS description,
  Phone AS phone, Website AS website, CreatedDate AS created_date
FROM ah WHERE __END_AT IS NULL AND IsDeleted = false"""

SILVER_ACCOUNT_SQL = _with(ACCOUNT_HISTORY_CTE) + f"""SELECT Id AS id, IsDeleted AS is_deleted,
  {_title('Name')} AS customer_name, Type AS customer_type, ParentId AS parent_id, Industry AS industry,
  AnnualRevenue AS annual_revenue, NumberOfEmployees AS number_of_employees, Description AS description,
  BillingStreet AS billing_street, BillingCity AS billing_city, BillingState AS billing_state,
  BillingStateCode AS billing_state_code, BillingPostalCode AS billing_postal_code, BillingCountry AS billing_country,
  BillingCountryCode AS billing_country_code, ShippingStreet AS shipping_street, ShippingCity AS shipping_city,
  ShippingState AS shipping_state, ShippingStateCode AS shipping_state_code,
  ShippingPostalCode AS shipping_postal_code, ShippingCountry AS shipping_country,
  ShippingCountryCode AS shipping_country_code, Phone AS phone, Website AS website, CreatedDate AS created_date,
  LastModifiedDate AS last_modified_date, __START_AT AS start_at, __END_AT AS end_at, __END_AT IS NULL AS is_active
FROM ah"""

RUN_TIME_TABLE_SQL = {
    "silver_account": (SILVER_ACCOUNT_SQL, "processed_at"),
    "silver_transactions": (SILVER_TRANSACTIONS_SQL, "processed_at"),
    "silver_product_catalog": (SILVER_PRODUCT_CATALOG_SQL, "processed_at"),
    "silver_inventory": (SILVER_INVENTORY_SQL, "processed_at"),
    "silver_opportunity": (SILVER_OPPORTUNITY_SQL, "processed_at"),
    "dim_product": (DIM_PRODUCT_SQL, "gold_processed_at"),
    "dim_customer": (DIM_CUSTOMER_SQL, "gold_processed_at"),
}

def _integrity(table: str, source: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'overlap' AS check_name, (
  SELECT COUNT(*) FROM (SELECT *, row_number() OVER () AS rid FROM {source} WHERE __END_AT IS NULL OR __END_AT > __START_AT) a
  JOIN (SELECT *, row_number() OVER () AS rid FROM {source} WHERE __END_AT IS NULL OR __END_AT > __START_AT) b
    ON a.{key} = b.{key} AND a.rid < b.rid
   AND a.__START_AT < coalesce(b.__END_AT, TIMESTAMPTZ '9999-12-31 00:00:00+00')
   AND b.__START_AT < coalesce(a.__END_AT, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS violation_count
UNION ALL SELECT '{table}', 'multiple_open', (SELECT COUNT(*) FROM (
  SELECT {key} FROM {source} WHERE __END_AT IS NULL GROUP BY {key} HAVING COUNT(*) > 1))
UNION ALL SELECT '{table}', 'empty_interval', (SELECT COUNT(*) FROM {source} WHERE __END_AT <= __START_AT)"""


CUSTOMER_REVENUE_BY_PARENT_INDUSTRY_SQL = "WITH RECURSIVE " + _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, ACCOUNT_HISTORY_CTE)[len("WITH "):] + """,
act AS (SELECT Id AS id, ParentId AS parent_id, Industry AS industry FROM ah WHERE __END_AT IS NULL),
node AS (SELECT a.id, CASE WHEN p.id IS NULL THEN NULL ELSE a.parent_id END AS parent FROM act a
         LEFT JOIN act p ON a.parent_id = p.id),
walk AS (
  SELECT id, id AS top FROM node WHERE parent IS NULL
  UNION ALL
  SELECT n.id, w.top FROM node n JOIN walk w ON n.parent = w.id
),
rev AS (SELECT customer_id, SUM(net_sales_amount) AS revenue FROM fact WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT w.top AS ultimate_parent_id, a.industry, COUNT(*) AS account_count,
       CAST(SUM(r.revenue) AS DECIMAL(22,2)) AS total_revenue
FROM walk w JOIN act a ON w.id = a.id LEFT JOIN rev r ON w.id = r.customer_id GROUP BY w.top, a.industry"""

STORE_STOCK_COVER_DAYS_SQL = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, INVENTORY_CTE) + """,
stock AS (SELECT store_id, product_id, CAST(SUM(stock_quantity) AS BIGINT) AS stock_on_hand, COUNT(*) AS record_count
          FROM si GROUP BY 1, 2),
recent AS (SELECT store_id, product_id, SUM(quantity) AS units FROM fact
           WHERE transaction_date BETWEEN (SELECT MAX(transaction_date) FROM fact) - INTERVAL 27 DAY
                                      AND (SELECT MAX(transaction_date) FROM fact)
           GROUP BY 1, 2)
SELECT s.store_id, s.product_id, s.stock_on_hand, s.record_count,
  CAST(coalesce(r.units, 0) AS BIGINT) AS units_sold_recent,
  coalesce(r.units, 0) / 28.0 AS daily_rate,
  CASE WHEN coalesce(r.units, 0) > 0 THEN s.stock_on_hand / (r.units / 28.0) END AS cover_days
FROM stock s LEFT JOIN recent r ON s.store_id = r.store_id AND s.product_id = r.product_id"""

HISTORY_INTEGRITY_CHECK_SQL = _with(PRODUCT_HISTORY_CTE, ACCOUNT_HISTORY_CTE) + (
    _integrity("product_history", "ph", "product_id") + "\nUNION ALL\n" + _integrity("account_history", "ah", "Id")
)

_REQUEST = f"""COUNT(*) AS transaction_count, CAST(SUM(f.net_sales_amount) AS DECIMAL(22,2)) AS total_revenue,
  {exact_average('SUM(f.net_sales_amount)')} AS average_transaction_value, COUNT(DISTINCT f.customer_id) AS unique_customers"""
_CALENDAR_OF, _PRODUCT_OF = "LEFT JOIN cal d ON f.date_key = d.date_key", "LEFT JOIN dp p ON f.product_id = p.product_id"
FILTERED_METRIC_REQUESTS_SQL = _with(
    SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE, FACT_CTE, CALENDAR_CTE, SILVER_PRODUCT_CTE
) + f"""SELECT 'second_quarter' AS request, p.category AS group_value, {_REQUEST} FROM fact f {_CALENDAR_OF} {_PRODUCT_OF}
WHERE d.full_date >= DATE '2026-04-01' AND d.full_date < DATE '2026-07-01' GROUP BY p.category
UNION ALL SELECT 'large_not_store', payment_mode, {_REQUEST} FROM fact f
WHERE net_sales_amount > 100000 AND sales_channel <> 'Store' GROUP BY payment_mode
UNION ALL SELECT 'unknown_category', sales_channel, {_REQUEST} FROM fact f {_PRODUCT_OF} WHERE p.category IS NULL GROUP BY sales_channel
UNION ALL SELECT 'weekend_or_undated', p.product_segment, {_REQUEST} FROM fact f {_CALENDAR_OF} {_PRODUCT_OF}
WHERE d.is_weekend OR d.full_date IS NULL GROUP BY p.product_segment"""

REVENUE_RECONCILIATION_SQL = _FACT_CAL + """, steps AS (
  SELECT 1 AS step_no, 'bronze' AS step, net_sales_amount AS v FROM tx
  UNION ALL SELECT 2, 'dropped', net_sales_amount FROM tx WHERE transaction_id IS NULL OR product_id IS NULL
  UNION ALL SELECT 3, 'silver', net_sales_amount FROM st
  UNION ALL SELECT 4, 'repeated', s.net_sales_amount FROM st s JOIN (
      SELECT upper(trim(Name)) AS k, unnest(range(COUNT(*) - 1)) FROM opp GROUP BY 1) o ON upper(trim(s.opportunity_name)) = o.k
  UNION ALL SELECT 5, 'fact', net_sales_amount FROM fact
  UNION ALL SELECT 6, 'outside_calendar', net_sales_amount FROM fact WHERE date_key IS NULL OR date_key NOT IN (SELECT date_key FROM cal)
  UNION ALL SELECT 7, 'dated', net_sales_amount FROM fact JOIN cal USING (date_key))
SELECT step_no, step, COUNT(*) AS row_count, CAST(coalesce(SUM(v), 0) AS DECIMAL(22,2)) AS revenue, COUNT(*) - COUNT(v) AS no_revenue_count
FROM steps GROUP BY ALL"""

FACT_INVENTORY_SQL = _with(INVENTORY_CTE, SILVER_PRODUCT_CTE) + """SELECT i.inventory_id, i.product_id, i.store_id,
  CAST(strftime(i.last_stock_update, '%Y%m%d') AS INTEGER) AS date_key, i.warehouse_location, i.stock_quantity, i.reorder_level,
  i.inventory_status, CAST(i.stock_quantity * p.unit_price AS DECIMAL(20,2)) AS stock_value, i.last_stock_update
FROM si i LEFT JOIN dp p ON i.product_id = p.product_id"""

OPPORTUNITY_AMOUNT_VS_SALES_SQL = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE) + """, sold AS (
  SELECT upper(trim(opportunity_name)) AS k, COUNT(*) AS n, SUM(net_sales_amount) AS revenue FROM st GROUP BY 1)
SELECT o.Id AS id, o.Name AS name, o.AccountId AS account_id, o.StageName AS stage_name, o.Amount AS amount,
  coalesce(s.n, 0) AS transaction_count, CAST(s.revenue AS DECIMAL(22,2)) AS total_revenue,
  CAST(s.revenue - o.Amount AS DECIMAL(23,2)) AS revenue_gap
FROM opp o LEFT JOIN sold s ON upper(trim(o.Name)) = s.k"""

CALENDAR_FROM_SALE_DATES_SQL = _with(SILVER_TRANSACTIONS_CTE) + """SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(d AS DATE) AS full_date, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_name, CAST(week(d) AS INTEGER) AS week_number,
  CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  isodow(d) >= 6 AS is_weekend, isodow(d) < 6 AS is_weekday, year(d) || '-Q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(CAST(MIN(transaction_date) AS TIMESTAMP), CAST(MAX(transaction_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM st)"""

CUSTOMER_RETENTION_SQL = _FACT + """, bought AS (
  SELECT customer_id, transaction_date AS d, net_sales_amount FROM fact
  WHERE quantity > 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL),
first AS (SELECT customer_id, MIN(d) AS f FROM bought GROUP BY 1),
size AS (SELECT strftime(f, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT s.cohort_month, CAST(datediff('month', f, d) AS INTEGER) AS months_since, ANY_VALUE(cohort_size) AS cohort_size,
       COUNT(DISTINCT customer_id) AS active_customers, CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS total_revenue
FROM bought JOIN first USING (customer_id) JOIN size s ON s.cohort_month = strftime(f, '%Y-%m') GROUP BY 1, 2"""

CUSTOMER_MASTER_MAP_SQL = f"""WITH RECURSIVE customers AS ({DIM_CUSTOMER_SQL}),
link AS (SELECT a.customer_id AS a, b.customer_id AS b FROM customers a JOIN customers b
         ON (upper(trim(a.customer_name)) = upper(trim(b.customer_name)) AND trim(a.customer_name) <> '')
         OR (upper(trim(a.website)) = upper(trim(b.website)) AND trim(a.website) <> '')),
reach AS (SELECT customer_id AS a, customer_id AS b FROM customers
          UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a)
SELECT customer_id, customer_name, MIN(b) AS master_customer_id, COUNT(*) AS account_count
FROM customers JOIN reach ON a = customer_id GROUP BY 1, 2"""

CUSTOMER_RESOLUTION_SQL = _with(SILVER_TRANSACTIONS_CTE, OPPORTUNITY_CTE) + """,
now AS (SELECT upper(trim(Name)) AS k, AccountId AS a, 'current' AS kind FROM opp WHERE Name IS NOT NULL),
offer AS (
  SELECT * FROM now UNION ALL
  SELECT upper(trim(h.Name)), o.AccountId, 'former' FROM opportunity_changes h JOIN opp o ON h.Id = o.Id
  WHERE h.Name IS NOT NULL AND upper(trim(h.Name)) NOT IN (SELECT k FROM now)),
found AS (SELECT k, COUNT(DISTINCT a) AS n, MIN(a) AS a, MIN(kind) AS kind FROM offer WHERE a IS NOT NULL GROUP BY k)
SELECT upper(trim(opportunity_name)) AS name_key, MIN(CASE WHEN n = 1 THEN a END) AS customer_id,
       MIN(CASE WHEN n = 1 THEN kind WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END) AS resolution,
       COUNT(*) AS transaction_count, CAST(SUM(net_sales_amount) AS DECIMAL(22,2)) AS total_revenue
FROM st LEFT JOIN found ON k = upper(trim(opportunity_name)) WHERE opportunity_name IS NOT NULL GROUP BY 1"""

PRODUCT_DISPLAY_NAMES_SQL = _with(PRODUCT_HISTORY_CTE) + f""", products AS ({DIM_PRODUCT_SQL}),
word AS (SELECT w, COUNT(*) AS n FROM (SELECT unnest(string_split(product_name, ' ')) AS w FROM ph) WHERE w <> '' GROUP BY w),
usual AS (SELECT w, lower(w) AS l FROM word QUALIFY row_number() OVER (PARTITION BY lower(w) ORDER BY n DESC, w) = 1),
part AS (SELECT product_name, unnest(string_split(product_name, ' ')) AS w, generate_subscripts(string_split(product_name, ' '), 1) AS i
         FROM (SELECT DISTINCT product_name FROM products)),
shown AS (SELECT product_name, string_agg(coalesce(u.w, p.w), ' ' ORDER BY i) AS display_name
          FROM part p LEFT JOIN usual u ON u.l = lower(p.w) GROUP BY 1)
SELECT product_id, product_name, display_name FROM products LEFT JOIN shown USING (product_name)"""

ORACLE_SQL = {
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "customer_master_map": CUSTOMER_MASTER_MAP_SQL,
    "customer_resolution": CUSTOMER_RESOLUTION_SQL,
    "product_display_names": PRODUCT_DISPLAY_NAMES_SQL,
    "filtered_metric_requests": FILTERED_METRIC_REQUESTS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "fact_inventory": FACT_INVENTORY_SQL,
    "opportunity_amount_vs_sales": OPPORTUNITY_AMOUNT_VS_SALES_SQL,
    "calendar_from_sale_dates": CALENDAR_FROM_SALE_DATES_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "revenue_by_segment": REVENUE_BY_SEGMENT_SQL,
    "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "revenue_by_quarter": REVENUE_BY_QUARTER_SQL,
    "revenue_daily": REVENUE_DAILY_SQL,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY_SQL,
    "revenue_by_payment_mode": REVENUE_BY_PAYMENT_MODE_SQL,
    "revenue_by_channel": REVENUE_BY_CHANNEL_SQL,
    "revenue_by_customer_type": REVENUE_BY_CUSTOMER_TYPE_SQL,
    "revenue_by_city": REVENUE_BY_CITY_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "revenue_by_store": REVENUE_BY_STORE_SQL,
    "row_counts_by_layer": ROW_COUNTS_BY_LAYER_SQL,
    "transaction_quality_report": TRANSACTION_QUALITY_REPORT_SQL,
    "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES_SQL,
    "bronze_ingest_audit": BRONZE_INGEST_AUDIT_SQL,
    "duplicate_transaction_ids": DUPLICATE_TRANSACTION_IDS_SQL,
    "invalid_code_values": INVALID_CODE_VALUES_SQL,
    "product_history": PRODUCT_HISTORY_SQL,
    "product_segment_counts": PRODUCT_SEGMENT_COUNTS_SQL,
    "revenue_cumulative_daily": REVENUE_CUMULATIVE_DAILY_SQL,
    "returns_by_category": RETURNS_BY_CATEGORY_SQL,
    "open_opportunities_by_deal_size": OPEN_OPPORTUNITIES_BY_DEAL_SIZE_SQL,
    "orphan_fact_report": ORPHAN_FACT_REPORT_SQL,
    "fact_sales": FACT_SALES_SQL,
    "incremental_fact_refresh": FACT_SALES_SQL,
    "product_history_merge": PRODUCT_HISTORY_SQL,
    "account_history": ACCOUNT_HISTORY_SQL,
    "account_history_merge": ACCOUNT_HISTORY_SQL,
    "sales_star_detail": SALES_STAR_DETAIL_SQL,
    "semantic_sales_view": SEMANTIC_SALES_VIEW_SQL,
    "revenue_by_month_and_category": REVENUE_BY_MONTH_AND_CATEGORY_SQL,
    "low_stock_alerts": LOW_STOCK_ALERTS_SQL,
    "inventory_status_by_store": INVENTORY_STATUS_BY_STORE_SQL,
    "sales_vs_stock_by_product": SALES_VS_STOCK_BY_PRODUCT_SQL,
    "account_as_of": ACCOUNT_AS_OF_SQL,
    "product_catalog_as_of": PRODUCT_CATALOG_AS_OF_SQL,
    "sales_with_list_price_at_sale": SALES_WITH_LIST_PRICE_AT_SALE_SQL,
    "opportunity_name_collisions": OPPORTUNITY_NAME_COLLISIONS_SQL,
    "transaction_rule_violations": TRANSACTION_RULE_VIOLATIONS_SQL,
    "product_catalog_cursor_extract": PRODUCT_CATALOG_CURSOR_EXTRACT_SQL,
    "streaming_daily_revenue": STREAMING_DAILY_REVENUE_SQL,
    "late_arrival_restatement": LATE_ARRIVAL_RESTATEMENT_SQL,
    "deduplicated_transactions": DEDUPLICATED_TRANSACTIONS_SQL,
    "landing_header_check": LANDING_HEADER_CHECK_SQL,
    "metric_by_dimension": METRIC_BY_DIMENSION_SQL,
    "quality_report_all": QUALITY_REPORT_ALL_SQL,
    "account_hierarchy_rollup": ACCOUNT_HIERARCHY_ROLLUP_SQL,
    "rule_failures_by_ingest_day": RULE_FAILURES_BY_INGEST_DAY_SQL,
    "history_integrity_check": HISTORY_INTEGRITY_CHECK_SQL,
    "customer_revenue_by_parent_industry": CUSTOMER_REVENUE_BY_PARENT_INDUSTRY_SQL,
    "store_stock_cover_days": STORE_STOCK_COVER_DAYS_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
}
