"""DuckDB reference SQL for the reports on prices, customers and names, stated pair by pair or row by row."""

from __future__ import annotations

from basketworks.plans.gold_sql import SILVER_CTES
from basketworks.plans.sql_text import active, ratio


def _trigrams(name: str) -> str:
    return f"list_distinct(list_transform(range(1, length({name}) - 1), lambda i: substring({name}, i, 3)))"


SIMILAR_GIFT_NAMES = f"""
WITH {SILVER_CTES},
g AS (SELECT min(gift_name) AS gift_name, {_trigrams('lower(min(gift_name))')} AS t FROM silver_gifts GROUP BY lower(gift_name)),
p AS (SELECT min(product_name) AS product_name, {_trigrams('lower(min(product_name))')} AS t
      FROM silver_tx WHERE product_name IS NOT NULL GROUP BY lower(product_name)),
pairs AS (SELECT gift_name, product_name, len(list_intersect(g.t, p.t)) AS shared, len(list_distinct(g.t || p.t)) AS both_sets FROM g, p)
SELECT gift_name, product_name, {ratio('shared', 'both_sets')} AS similarity
FROM pairs WHERE both_sets > 0 AND shared * 5 >= both_sets * 4
"""

_CENTS = "CAST(abs(revenue) * 100 AS HUGEINT)"
_PRICE = f"""CASE WHEN quantity > 0 THEN CAST(sign(revenue) * ((2 * {_CENTS} + quantity) // (2 * quantity)) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) END"""

PRICE_CHANGES = f"""
WITH {SILVER_CTES},
sale AS (
    SELECT order_id, product_name, version, date, CAST({_PRICE} AS DECIMAL(18,2)) AS unit_price,
        lower(product_name) AS pk, lower(coalesce(version, '')) AS vk
    FROM silver_tx WHERE product_name IS NOT NULL
),
pairs AS (
    SELECT s.order_id, s.pk, p.order_id AS previous_order_id, p.date AS previous_date, p.unit_price AS previous_price,
        row_number() OVER (PARTITION BY s.order_id, s.pk ORDER BY p.date DESC, p.order_id DESC) AS r
    FROM sale s JOIN sale p ON p.pk = s.pk AND p.vk = s.vk AND p.date < s.date AND p.unit_price > 0
)
SELECT s.order_id, s.product_name, s.version, s.date, s.unit_price, p.previous_order_id, p.previous_date, p.previous_price,
    CAST(s.unit_price - p.previous_price AS DECIMAL(18,2)) AS price_change
FROM sale s LEFT JOIN pairs p ON p.order_id = s.order_id AND p.pk = s.pk AND p.r = 1
"""

DISCOUNT_PERIOD_UPTAKE = f"""
WITH {SILVER_CTES},
line AS (SELECT *, lower(product_name) AS pk FROM silver_tx WHERE date IS NOT NULL AND {active('order_status')}),
day AS (SELECT pk, date, bool_and(discount_amount > 0) AS discounted FROM line WHERE pk IS NOT NULL GROUP BY pk, date),
period AS (
    SELECT d.pk, min(d.date) AS period_start, max(d.date) AS period_end
    FROM (SELECT *, (SELECT count(*) FROM day o WHERE o.pk = d.pk AND o.date < d.date AND NOT o.discounted) AS run FROM day d) d
    WHERE d.discounted GROUP BY d.pk, d.run
),
counted AS (
    SELECT (SELECT min(product_name) FROM line l WHERE l.pk = p.pk) AS product_name, p.period_start, p.period_end,
        (SELECT count(DISTINCT order_id) FROM line l WHERE l.date BETWEEN p.period_start AND p.period_end) AS orders_placed,
        (SELECT count(DISTINCT order_id) FROM line l WHERE l.pk = p.pk AND l.date BETWEEN p.period_start AND p.period_end) AS orders_with_product
    FROM period p
)
SELECT *, {ratio('orders_with_product', 'orders_placed')} AS uptake FROM counted
"""

CUSTOMER_LAPSES = f"""
WITH day AS (
    SELECT DISTINCT lower(trim(customer_email, ' ')) AS customer_email, date FROM txn_feed
    WHERE order_id IS NOT NULL AND date IS NOT NULL AND {active('order_status')} AND trim(customer_email, ' ') NOT IN ('', '--')
),
gap AS (SELECT customer_email, date AS last_order_date, lead(date) OVER (PARTITION BY customer_email ORDER BY date) AS returned_on FROM day)
SELECT * FROM gap WHERE coalesce(returned_on, (SELECT max(date) FROM day)) - last_order_date > 180
"""

CUSTOMER_VALUE_SCORES = f"""
WITH {SILVER_CTES},
total AS (
    SELECT min(customer_email) AS customer_email, max(date) AS last_order_date, count(DISTINCT order_id) AS orders,
        CAST(sum(amount_received) AS DECIMAL(28,2)) AS amount_received
    FROM silver_tx WHERE {active('order_status')} AND customer_email NOT IN ('', '--') GROUP BY lower(customer_email)
),
below AS (
    SELECT *, rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1 AS r, rank() OVER (ORDER BY orders) - 1 AS f,
        rank() OVER (ORDER BY amount_received) - 1 AS m, count(*) OVER () AS c
    FROM total
)
SELECT customer_email, last_order_date, orders, amount_received,
    CAST(1 + 5 * r // c AS INT) AS recency_score, CAST(1 + 5 * f // c AS INT) AS frequency_score, CAST(1 + 5 * m // c AS INT) AS monetary_score
FROM below
"""
