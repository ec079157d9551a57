"""DuckDB reference SQL for the silver tables, the gold model and the basket reports.

The statements read the feed tables registered as views under their own names
(txn_feed, gift_feed, ship_feed) and restate the rules independently of the
Spark code: trimmed text, best line per (order, product), case-insensitive
names shown by their smallest spelling, ids in natural-key order, and exact
half-up rounding.
"""

from __future__ import annotations

from basketworks.plans.sql_text import active, ratio

FEED_ORDER = (
    "manufacturer, customer, customer_email, date, traffic_source, branch, product_category, province, "
    "order_id, product_name, district, version, order_status, payment_method, revenue, discount_amount, "
    "total_invoice, amount_received, quantity, shipping_fee"
)
_TIE_BREAK = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in FEED_ORDER.split(","))


def _t(c: str) -> str:
    return f"trim({c}, ' ') AS {c}"


SILVER_CTES = f"""
best_line AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, lower(trim(product_name, ' '))
        ORDER BY coalesce(revenue, 0) DESC, {_TIE_BREAK}) AS rn
    FROM txn_feed WHERE order_id IS NOT NULL
),
silver_tx AS (
    SELECT {_t('manufacturer')}, {_t('customer')}, {_t('customer_email')}, date,
        CAST(year(date) AS INT) AS order_year, CAST(month(date) AS INT) AS order_month,
        CAST(quarter(date) AS INT) AS order_quarter,
        {_t('traffic_source')}, {_t('branch')}, {_t('product_category')}, {_t('province')}, order_id,
        {_t('product_name')}, {_t('district')}, {_t('version')}, {_t('order_status')}, {_t('payment_method')},
        CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
        CAST(abs(coalesce(discount_amount, 0)) AS DECIMAL(18,2)) AS discount_amount,
        CAST(coalesce(total_invoice, 0) AS DECIMAL(18,2)) AS total_invoice,
        CAST(CASE WHEN {active('order_status')}
             THEN CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) - CAST(abs(coalesce(discount_amount, 0)) AS DECIMAL(18,2))
             ELSE 0 END AS DECIMAL(18,2)) AS amount_received,
        CAST(coalesce(quantity, 0) AS BIGINT) AS quantity,
        CAST(coalesce(shipping_fee, 0) AS DECIMAL(18,2)) AS shipping_fee
    FROM best_line WHERE rn = 1
),
silver_gifts AS (
    SELECT order_id, trim(gift_name, ' ') AS gift_name FROM gift_feed
    WHERE order_id IS NOT NULL AND trim(gift_name, ' ') <> ''
),
silver_shipping AS (
    SELECT order_id, CAST(shipping_fee AS DECIMAL(18,2)) AS shipping_fee FROM ship_feed
    WHERE order_id IS NOT NULL AND shipping_fee >= 0
)"""

_REGION = "trim(CASE WHEN contains(branch, '–') THEN split_part(branch, '–', 1) WHEN contains(branch, '-') THEN split_part(branch, '-', 1) ELSE branch END, ' ')"

GOLD_CTES = SILVER_CTES + f""",
dim_region AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(r)), min(r)) AS BIGINT) AS region_id, min(r) AS region_name
    FROM (SELECT {_REGION} AS r FROM silver_tx WHERE branch IS NOT NULL) GROUP BY lower(r)
),
dim_province AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(s.province)), min(s.province), g.region_id) AS BIGINT) AS province_id,
        min(s.province) AS province_name, g.region_id
    FROM (SELECT province, lower({_REGION}) AS rk FROM silver_tx WHERE province IS NOT NULL AND branch IS NOT NULL) s
    JOIN dim_region g ON lower(g.region_name) = s.rk
    GROUP BY lower(s.province), g.region_id
),
dim_district AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(s.district)), min(s.district), p.province_id) AS BIGINT) AS district_id,
        min(s.district) AS district_name, p.province_id
    FROM (SELECT district, province FROM silver_tx WHERE district IS NOT NULL AND province IS NOT NULL) s
    JOIN dim_province p ON lower(p.province_name) = lower(s.province)
    GROUP BY lower(s.district), p.province_id
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(customer_email)), min(customer_email)) AS BIGINT) AS customer_id,
        min(customer_email) AS customer_email,
        (max({{'k': lower(customer), 'v': customer}}) FILTER (WHERE customer IS NOT NULL)).v AS customer_name
    FROM silver_tx WHERE customer_email IS NOT NULL AND customer_email <> '' AND customer_email <> '--'
    GROUP BY lower(customer_email)
),
dim_manufacturer AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(manufacturer)), min(manufacturer)) AS BIGINT) AS manufacturer_id,
        min(manufacturer) AS manufacturer_name
    FROM silver_tx WHERE manufacturer IS NOT NULL AND manufacturer <> '--' GROUP BY lower(manufacturer)
),
dim_category AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(product_category)), min(product_category)) AS BIGINT) AS category_id,
        min(product_category) AS category_name
    FROM silver_tx WHERE product_category IS NOT NULL GROUP BY lower(product_category)
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INT) AS date_id, d AS date, CAST(year(d) AS INT) AS year,
        CAST(quarter(d) AS INT) AS quarter, 'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INT) AS month,
        monthname(d) AS month_name, CAST(day(d) AS INT) AS day, CAST(dayofweek(d) + 1 AS INT) AS week_day,
        dayname(d) AS week_day_name
    FROM (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
          FROM silver_tx HAVING min(date) IS NOT NULL)
),
product_lines AS (
    SELECT s.product_name, coalesce(s.version, '') AS version, c.category_id, m.manufacturer_id,
        lower(c.category_name) AS ck, lower(m.manufacturer_name) AS mk
    FROM silver_tx s
    JOIN dim_category c ON lower(c.category_name) = lower(s.product_category)
    JOIN dim_manufacturer m ON lower(m.manufacturer_name) = lower(s.manufacturer)
    WHERE s.quantity > 0 AND s.revenue > 0
),
product_pairs AS (
    SELECT lower(product_name) AS pn, lower(version) AS pv, category_id, manufacturer_id, ck, mk, count(*) AS n
    FROM product_lines GROUP BY ALL
),
product_best AS (
    SELECT pn, pv, category_id, manufacturer_id,
        row_number() OVER (PARTITION BY pn, pv ORDER BY n DESC, ck, mk, category_id, manufacturer_id) AS r
    FROM product_pairs
),
product_names AS (
    SELECT lower(product_name) AS pn, lower(version) AS pv, min(product_name) AS product_name, min(version) AS version
    FROM product_lines GROUP BY 1, 2
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY n.pn NULLS FIRST, n.product_name NULLS FIRST, n.pv, n.version) AS BIGINT) AS product_id,
        n.product_name, n.version, b.category_id, b.manufacturer_id
    FROM product_names n JOIN product_best b ON b.pn IS NOT DISTINCT FROM n.pn AND b.pv = n.pv AND b.r = 1
),
first_line AS (
    SELECT *, row_number() OVER (PARTITION BY order_id
        ORDER BY product_name IS NOT NULL, lower(product_name), product_name) AS r
    FROM silver_tx
),
places AS (
    SELECT lower(d.district_name) AS dk, lower(p.province_name) AS pk, min(d.district_id) AS district_id
    FROM dim_district d JOIN dim_province p USING (province_id) GROUP BY 1, 2
),
dim_order AS (
    SELECT f.order_id, CAST(strftime(f.date, '%Y%m%d') AS INT) AS date_id, c.customer_id, pl.district_id,
        f.traffic_source, f.order_status, f.payment_method
    FROM first_line f
    LEFT JOIN dim_customer c ON lower(c.customer_email) = lower(f.customer_email)
    LEFT JOIN places pl ON pl.dk = lower(f.district) AND pl.pk = lower(f.province)
    WHERE f.r = 1
),
dim_gift AS (
    SELECT CAST(row_number() OVER (ORDER BY lower(min(gift_name)), min(gift_name)) AS BIGINT) AS gift_id,
        min(gift_name) AS gift_name
    FROM silver_gifts GROUP BY lower(gift_name)
),
fact_order_line AS (
    SELECT s.order_id, p.product_id, s.quantity, s.revenue, s.discount_amount, s.amount_received
    FROM silver_tx s JOIN dim_product p
      ON lower(p.product_name) = lower(s.product_name) AND lower(p.version) = lower(coalesce(s.version, ''))
),
fact_gift AS (
    SELECT CAST(row_number() OVER (ORDER BY g.order_id, d.gift_id) AS BIGINT) AS fact_gift_id, g.order_id, d.gift_id
    FROM silver_gifts g JOIN dim_gift d ON lower(d.gift_name) = lower(g.gift_name)
    WHERE g.order_id IN (SELECT order_id FROM dim_order)
),
item_label AS (
    SELECT product_id,
        array_to_string(string_split(regexp_replace(trim(regexp_replace(product_name, '[\\t\\n\\r]', ' ', 'g'), ' '), ' +', ' ', 'g'), ' ')[1:3], ' ') AS label
    FROM dim_product
),
basket AS (
    SELECT f.order_id, lower(l.label) AS item_key, min(l.label) AS label
    FROM fact_order_line f JOIN item_label l USING (product_id) JOIN dim_order o USING (order_id)
    WHERE l.label <> '' AND {active('o.order_status')}
    GROUP BY 1, 2
),
item AS (SELECT item_key, min(label) AS item, count(*) AS item_orders FROM basket GROUP BY 1),
basket_total AS (SELECT count(DISTINCT order_id) AS n FROM basket),
pair AS (
    SELECT a.item_key AS key_a, b.item_key AS key_b, count(*) AS n
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item_key < b.item_key GROUP BY 1, 2
)"""


def _with(select: str, ctes: str = GOLD_CTES) -> str:
    return f"WITH {ctes}\n{select}"


SILVER_TRANSACTIONS = _with("SELECT * FROM silver_tx", SILVER_CTES)
SILVER_GIFTS = _with("SELECT * FROM silver_gifts", SILVER_CTES)
SILVER_SHIPPING = _with("SELECT * FROM silver_shipping", SILVER_CTES)

DIM_REGION = _with("SELECT * FROM dim_region")
DIM_PROVINCE = _with("SELECT * FROM dim_province")
DIM_DISTRICT = _with("SELECT * FROM dim_district")
DIM_CUSTOMER = _with("SELECT * FROM dim_customer")
DIM_MANUFACTURER = _with("SELECT * FROM dim_manufacturer")
DIM_CATEGORY = _with("SELECT * FROM dim_category")
DIM_DATE = _with("SELECT * FROM dim_date")
DIM_PRODUCT = _with("SELECT * FROM dim_product")
DIM_ORDER = _with("SELECT * FROM dim_order")
DIM_GIFT = _with("SELECT * FROM dim_gift")
FACT_ORDER_LINE = _with("SELECT * FROM fact_order_line")
FACT_GIFT = _with("SELECT * FROM fact_gift")

BASKET_ITEM_LABELS = _with("SELECT product_id, label FROM item_label")
BASKET_ITEMS = _with("SELECT b.order_id, i.item FROM basket b JOIN item i USING (item_key)")
ITEM_COUNTS = _with(
    "SELECT i.item, CAST(i.item_orders AS BIGINT) AS item_orders, CAST(t.n AS BIGINT) AS total_orders FROM item i, basket_total t"
)
PAIR_COUNTS = _with(
    "SELECT a.item AS product_a, b.item AS product_b, CAST(p.n AS BIGINT) AS pair_order_count "
    "FROM pair p JOIN item a ON a.item_key = p.key_a JOIN item b ON b.item_key = p.key_b"
)
PRODUCT_PAIR_RULES = _with(
    f"""SELECT a.item AS product_a, b.item AS product_b, CAST(p.n AS BIGINT) AS pair_order_count,
    CAST(a.item_orders AS BIGINT) AS product_a_orders, CAST(b.item_orders AS BIGINT) AS product_b_orders,
    {ratio('p.n', 't.n')} AS support,
    {ratio('p.n', 'a.item_orders')} AS confidence_a_to_b,
    {ratio('p.n', 'b.item_orders')} AS confidence_b_to_a,
    {ratio('CAST(p.n AS HUGEINT) * t.n', 'CAST(a.item_orders AS HUGEINT) * b.item_orders')} AS lift_a_to_b,
    {ratio('CAST(p.n AS HUGEINT) * t.n', 'CAST(a.item_orders AS HUGEINT) * b.item_orders')} AS lift_b_to_a
FROM pair p JOIN item a ON a.item_key = p.key_a JOIN item b ON b.item_key = p.key_b, basket_total t"""
)

_FLAT = """
SELECT f.order_id, f.product_id, f.quantity, f.revenue, f.discount_amount, f.amount_received,
    d.date, d.year, d.quarter_name, d.month_name, o.traffic_source, o.order_status, o.payment_method,
    c.customer_email, di.district_name, pr.province_name, rg.region_name,
    p.product_name, p.version, ca.category_name, m.manufacturer_name
FROM fact_order_line f
LEFT JOIN dim_order o USING (order_id)
LEFT JOIN dim_date d ON d.date_id = o.date_id
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN dim_district di ON di.district_id = o.district_id
LEFT JOIN dim_province pr ON pr.province_id = di.province_id
LEFT JOIN dim_region rg ON rg.region_id = pr.region_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_category ca ON ca.category_id = p.category_id
LEFT JOIN dim_manufacturer m ON m.manufacturer_id = p.manufacturer_id"""

FLAT_SALES = _with(_FLAT)
ORDER_PRODUCTS = _with(
    f"SELECT order_id, product_name, version, category_name, manufacturer_name, date, year, month_name FROM ({_FLAT}) WHERE {active('order_status')}"
)
REVENUE_BY_MONTH_SOURCE = _with(
    f"""SELECT year, CAST(month(date) AS INT) AS month, traffic_source, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
    CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount_amount,
    CAST(sum(amount_received) AS DECIMAL(28,2)) AS amount_received
FROM ({_FLAT}) WHERE {active('order_status')} GROUP BY ALL"""
)
SHIPPING_FEE_COVERAGE = _with(
    f"""SELECT CAST(n AS BIGINT) AS orders, CAST(k AS BIGINT) AS orders_with_fee, {ratio('k * 100', 'n', 1, 5)} AS pct
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE order_id IN (SELECT order_id FROM silver_shipping)) AS k FROM dim_order)"""
)

BASKET_RECOMMENDATIONS = _with(
    f"""SELECT order_id, CAST(rank AS INT) AS rank, i.item, w.item AS because_of, confidence
FROM (
    SELECT order_id, partner, because, confidence,
        row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, partner) AS rank
    FROM (
        SELECT b.order_id, d.partner, b.item_key AS because, d.confidence,
            row_number() OVER (PARTITION BY b.order_id, d.partner ORDER BY d.confidence DESC, b.item_key) AS r
        FROM basket b JOIN (
            SELECT s.item_key, s.partner, {ratio('s.n', 'i.item_orders')} AS confidence
            FROM (SELECT key_a AS item_key, key_b AS partner, n FROM pair UNION ALL SELECT key_b, key_a, n FROM pair) s
            JOIN item i USING (item_key)
        ) d USING (item_key)
        WHERE NOT EXISTS (SELECT 1 FROM basket h WHERE h.order_id = b.order_id AND h.item_key = d.partner)
    ) WHERE r = 1
) JOIN item i ON i.item_key = partner JOIN item w ON w.item_key = because
WHERE rank <= 5"""
)
REGIONAL_SALES_REPORT = _with(
    f"""SELECT level, r.name AS region_name, p.name AS province_name, d.name AS district_name,
    orders, lines, quantity, revenue, discount_amount, amount_received
FROM (
    SELECT CASE grouping(rk, pk, dk) WHEN 0 THEN 'district' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'total' END AS level,
        rk, pk, dk, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
        CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
        CAST(sum(discount_amount) AS DECIMAL(28,2)) AS discount_amount, CAST(sum(amount_received) AS DECIMAL(28,2)) AS amount_received
    FROM active_tx GROUP BY ROLLUP (rk, pk, dk)
)
LEFT JOIN (SELECT rk, min(region) AS name FROM active_tx GROUP BY 1) r USING (rk)
LEFT JOIN (SELECT pk, min(province) AS name FROM active_tx GROUP BY 1) p USING (pk)
LEFT JOIN (SELECT dk, min(district) AS name FROM active_tx GROUP BY 1) d USING (dk)""",
    SILVER_CTES + f""",
active_tx AS (
    SELECT *, {_REGION} AS region, lower({_REGION}) AS rk, lower(province) AS pk, lower(district) AS dk
    FROM silver_tx WHERE {active('order_status')}
)""",
)
