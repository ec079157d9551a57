"""DuckDB reference SQL for the bronze and silver quality checks."""

from __future__ import annotations

from basketworks.plans.gold_sql import GOLD_CTES, SILVER_CTES
from basketworks.plans.sql_text import percent


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _unpivot(source: str, pairs: list[tuple[str, str]], label: str, value: str, ctes: str | None = None) -> str:
    parts = [f"SELECT '{name}' AS {label}, CAST(({expr}) AS BIGINT) AS {value} FROM {source}" for name, expr in pairs]
    body = "\nUNION ALL\n".join(parts)
    return f"WITH {ctes}\n{body}" if ctes else body


BRONZE_ROW_COUNTS = """
SELECT 'Transaction_Data' AS "table", CAST(count(*) AS BIGINT) AS row_count FROM txn_feed
UNION ALL SELECT 'Gift_Data', CAST(count(*) AS BIGINT) FROM gift_feed
UNION ALL SELECT 'Shipping_Data', CAST(count(*) AS BIGINT) FROM ship_feed"""

BRONZE_MISSING_COUNTS = _unpivot(
    "txn_feed",
    [(c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in ["order_id", "date", "revenue", "quantity"]]
    + [(c, f"count(*) FILTER (WHERE {_blank(c)})") for c in ["product_name", "customer_email", "product_category", "order_status", "manufacturer", "district", "province"]],
    "column_name",
    "null_count",
)

_PADDED = ["product_name", "manufacturer", "customer", "customer_email", "product_category", "order_status",
           "traffic_source", "branch", "district", "province", "version"]
BRONZE_PADDING_COUNTS = _unpivot(
    "txn_feed", [(c, f"count(*) FILTER (WHERE {c} <> trim({c}, ' '))") for c in _PADDED], "column_name", "dirty_count"
)

_FEED_COLS = ["manufacturer", "customer", "customer_email", "date", "traffic_source", "branch", "product_category",
              "province", "order_id", "product_name", "district", "version", "order_status", "payment_method",
              "revenue", "discount_amount", "total_invoice", "amount_received", "quantity", "shipping_fee"]
_TEXT = {"manufacturer", "customer", "customer_email", "traffic_source", "branch", "product_category", "province",
         "product_name", "district", "version", "order_status", "payment_method"}
_SILVER_COLS = ["manufacturer", "customer", "customer_email", "date", "order_year", "order_month", "order_quarter",
                "traffic_source", "branch", "product_category", "province", "order_id", "product_name", "district",
                "version", "order_status", "payment_method", "revenue", "discount_amount", "total_invoice",
                "amount_received", "quantity", "shipping_fee"]


def _ci(c: str) -> str:
    return f"lower({c})" if c in _TEXT else c


def _duplicates(table: str, cols: list[str], ctes: str | None = None) -> str:
    record = ", ".join(_ci(c) for c in cols)
    body = f"""
keyed AS (SELECT count(*) AS n FROM {table} WHERE order_id IS NOT NULL GROUP BY order_id, lower(product_name) HAVING count(*) > 1),
records AS (SELECT count(*) AS n FROM {table} GROUP BY {record} HAVING count(*) > 1)
SELECT 'duplicate_pairs (order_id + product_name)' AS metric, CAST(count(*) AS BIGINT) AS metric_value FROM keyed
UNION ALL SELECT 'duplicate_extra_rows (order_id + product_name)', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM keyed
UNION ALL SELECT 'exact_duplicate_extra_rows (full record)', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM records"""
    return f"WITH {ctes + ',' if ctes else ''}{body}"


BRONZE_DUPLICATE_METRICS = _duplicates("txn_feed", _FEED_COLS)
SILVER_DUPLICATE_METRICS = _duplicates("silver_tx", _SILVER_COLS, SILVER_CTES)

_CONFLICTS = ["version", "order_status", "revenue", "quantity", "discount_amount", "total_invoice", "payment_method", "traffic_source"]
DUPLICATE_CONFLICTS = "SELECT " + ", ".join(
    f"CAST(sum(CASE WHEN d_{c} THEN 1 ELSE 0 END) AS BIGINT) AS count_diff_{c}" for c in _CONFLICTS
) + " FROM (SELECT " + ", ".join(f"min({_ci(c)}) <> max({_ci(c)}) AS d_{c}" for c in _CONFLICTS) + (
    " FROM txn_feed WHERE order_id IS NOT NULL GROUP BY order_id, lower(product_name) HAVING count(*) > 1)"
)

BRONZE_RULE_VIOLATIONS = _unpivot(
    "txn_feed",
    [
        ("revenue < 0", "count(*) FILTER (WHERE revenue < 0)"),
        ("revenue = 0", "count(*) FILTER (WHERE revenue = 0)"),
        ("quantity <= 0", "count(*) FILTER (WHERE quantity <= 0)"),
        ("quantity IS NULL", "count(*) FILTER (WHERE quantity IS NULL)"),
        ("discount_amount > 0 (unexpected)", "count(*) FILTER (WHERE discount_amount > 0)"),
        ("total_invoice < 0", "count(*) FILTER (WHERE total_invoice < 0)"),
        ("amount_received < 0", "count(*) FILTER (WHERE amount_received < 0)"),
    ],
    "issue",
    "invalid_count",
) + "\nUNION ALL SELECT 'shipping_fee < 0 (bronze)', CAST(count(*) FILTER (WHERE shipping_fee < 0) AS BIGINT) FROM ship_feed"

BRONZE_DATE_PROFILE = """
SELECT min(date) AS earliest_date, max(date) AS latest_date, CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates,
    CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_dates, CAST(datediff('day', min(date), max(date)) AS INT) AS date_span_days
FROM txn_feed"""

_PROFILE = ["order_id", "product_name", "customer_email", "product_category", "manufacturer", "order_status",
            "traffic_source", "payment_method", "province", "district", "version"]
BRONZE_CARDINALITIES = _unpivot("txn_feed", [(c, f"count(DISTINCT {_ci(c)})") for c in _PROFILE], "column_name", "distinct_values")


def _distribution(table: str, cols: list[str], ctes: str | None = None) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, min({c}) AS value, CAST(count(*) AS BIGINT) AS row_count, "
        f"{percent('count(*)', f'(SELECT count(*) FROM {table})', 2)} AS pct FROM {table} GROUP BY lower({c})"
        for c in cols
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"WITH {ctes}\n{body}" if ctes else body


BRONZE_VALUE_DISTRIBUTION = _distribution("txn_feed", ["product_category", "order_status", "traffic_source"])
SILVER_VALUE_DISTRIBUTION = _distribution("silver_tx", ["product_category", "traffic_source", "order_status"], SILVER_CTES)

MAKER_PLACEHOLDER_PROFILE = """
SELECT kind, CAST(count(*) FILTER (WHERE k = kind) AS BIGINT) AS row_count,
    CAST(count(DISTINCT CASE WHEN k = kind THEN lower(manufacturer) END) AS BIGINT) AS distinct_values
FROM (SELECT manufacturer, CASE WHEN manufacturer IS NULL THEN 'null' WHEN trim(manufacturer, ' ') = '' THEN 'blank'
        WHEN manufacturer = '--' THEN '--' ELSE 'valid' END AS k FROM txn_feed) t,
     (VALUES ('null'), ('blank'), ('--'), ('valid')) kinds(kind)
GROUP BY kind"""

ORPHAN_COUNTS = """
SELECT 'Gift_Data orphan order_id' AS issue, CAST(count(*) AS BIGINT) AS orphan_count FROM gift_feed g
WHERE NOT EXISTS (SELECT 1 FROM txn_feed t WHERE t.order_id = g.order_id)
UNION ALL
SELECT 'Shipping_Data orphan order_id', CAST(count(*) AS BIGINT) FROM ship_feed s
WHERE NOT EXISTS (SELECT 1 FROM txn_feed t WHERE t.order_id = s.order_id)"""

SILVER_ORPHAN_COUNTS = f"""WITH {SILVER_CTES}
SELECT 'Gift_Data orphan order_id' AS issue, CAST(count(*) AS BIGINT) AS orphan_count FROM silver_gifts g
WHERE NOT EXISTS (SELECT 1 FROM silver_tx t WHERE t.order_id = g.order_id)
UNION ALL
SELECT 'Shipping_Data orphan order_id', CAST(count(*) AS BIGINT) FROM silver_shipping s
WHERE NOT EXISTS (SELECT 1 FROM silver_tx t WHERE t.order_id = s.order_id)"""

INVOICE_FORMULA_CHECK = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE abs(total_invoice - (revenue + discount_amount)) < 1) AS BIGINT) AS formula_match,
    CAST(count(*) FILTER (WHERE abs(total_invoice - (revenue + discount_amount)) >= 1) AS BIGINT) AS formula_mismatch,
    max(abs(total_invoice - (revenue + discount_amount))) AS max_diff
FROM txn_feed WHERE revenue IS NOT NULL AND total_invoice IS NOT NULL"""

SILVER_RECONCILE_COUNTS = f"""WITH {SILVER_CTES}
SELECT 'Transaction_Data' AS "table", CAST((SELECT count(*) FROM txn_feed) AS BIGINT) AS bronze_rows,
    CAST((SELECT count(*) FROM silver_tx) AS BIGINT) AS silver_rows,
    CAST((SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM silver_tx) AS BIGINT) AS rows_filtered_out
UNION ALL SELECT 'Gift_Data', (SELECT count(*) FROM gift_feed), (SELECT count(*) FROM silver_gifts),
    (SELECT count(*) FROM gift_feed) - (SELECT count(*) FROM silver_gifts)
UNION ALL SELECT 'Shipping_Data', (SELECT count(*) FROM ship_feed), (SELECT count(*) FROM silver_shipping),
    (SELECT count(*) FROM ship_feed) - (SELECT count(*) FROM silver_shipping)"""

SILVER_MISSING_COUNTS = _unpivot(
    "silver_tx",
    [(c, f"count(*) FILTER (WHERE {c} IS NULL)") for c in ["order_id", "date"]]
    + [(c, f"count(*) FILTER (WHERE {_blank(c)})") for c in ["product_name", "customer_email", "product_category", "order_status", "traffic_source"]],
    "column_name",
    "null_count",
    SILVER_CTES,
)

SILVER_RULE_VIOLATIONS = f"""WITH {SILVER_CTES}
SELECT 'revenue < 0' AS issue, CAST(count(*) FILTER (WHERE revenue < 0) AS BIGINT) AS invalid_count FROM silver_tx
UNION ALL SELECT 'quantity <= 0', CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) FROM silver_tx
UNION ALL SELECT 'total_invoice < 0', CAST(count(*) FILTER (WHERE total_invoice < 0) AS BIGINT) FROM silver_tx
UNION ALL SELECT 'shipping_fee < 0 (silver)', CAST(count(*) FILTER (WHERE shipping_fee < 0) AS BIGINT) FROM silver_shipping"""

DERIVED_DATE_MISMATCHES = f"""WITH {SILVER_CTES}
SELECT 'order_year mismatch' AS issue, CAST(count(*) FILTER (WHERE order_year <> year(date)) AS BIGINT) AS mismatch_count FROM silver_tx
UNION ALL SELECT 'order_month mismatch', CAST(count(*) FILTER (WHERE order_month <> month(date)) AS BIGINT) FROM silver_tx
UNION ALL SELECT 'order_quarter mismatch', CAST(count(*) FILTER (WHERE order_quarter <> quarter(date)) AS BIGINT) FROM silver_tx"""

SILVER_DATE_PROFILE = f"""WITH {SILVER_CTES}
SELECT min(date) AS earliest_date, max(date) AS latest_date, CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates,
    CAST(datediff('day', min(date), max(date)) AS INT) AS date_span_days
FROM silver_tx"""

NONPOSITIVE_QUANTITY_STATUS = f"""WITH {SILVER_CTES}
SELECT min(order_status) AS order_status, CAST(count(*) AS BIGINT) AS row_count,
    {percent('count(*)', '(SELECT count(*) FROM silver_tx WHERE quantity <= 0)', 2)} AS pct
FROM silver_tx WHERE quantity <= 0 GROUP BY lower(order_status)"""

GIFT_NAME_MATCHES = f"""WITH {SILVER_CTES}
SELECT min(gift_name) AS gift_name,
    CASE WHEN lower(gift_name) IN (SELECT lower(product_name) FROM silver_tx WHERE product_name IS NOT NULL)
         THEN 'MATCHED' ELSE 'NO MATCH' END AS status
FROM silver_gifts GROUP BY lower(gift_name)"""

GIFT_MATCH_SUMMARY = f"""WITH {SILVER_CTES},
m AS (
    SELECT CASE WHEN lower(gift_name) IN (SELECT lower(product_name) FROM silver_tx WHERE product_name IS NOT NULL)
                THEN 'MATCHED' ELSE 'NO MATCH' END AS status
    FROM silver_gifts GROUP BY lower(gift_name)
)
SELECT CAST(count(*) AS BIGINT) AS total_distinct_gifts,
    CAST(count(*) FILTER (WHERE status = 'MATCHED') AS BIGINT) AS matched,
    CAST(count(*) FILTER (WHERE status = 'NO MATCH') AS BIGINT) AS no_match,
    {percent("count(*) FILTER (WHERE status = 'MATCHED')", 'count(*)', 1)} AS match_pct,
    CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE status = 'MATCHED') * 100 >= count(*) * 80
         THEN 'GỘP vào Dim_Product' ELSE 'GIỮ Dim_Gift RIÊNG' END AS recommendation
FROM m"""

AVERAGE_PRICE = f"""WITH {GOLD_CTES}
SELECT product_id, CAST(count(*) AS BIGINT) AS line_count,
    CAST(avg(CASE WHEN quantity <> 0 THEN CAST(revenue AS DOUBLE) / quantity END) AS DOUBLE) AS average_price
FROM fact_order_line GROUP BY product_id"""
