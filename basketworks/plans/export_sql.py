"""DuckDB reference SQL for the export preparation reports (RE2 regular expressions)."""

from __future__ import annotations

from basketworks.plans.sql_text import UNICODE_SPACE_CLASS as WS

GIFT = r"(?i)(?:\[quà tặng\]|\[gift\]|\[quà tặng không bán\])"
URL = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?//([^/?#]+)"
KEYWORDS = [
    "facebook", "instagram", "youtube", "google", "kenh14", "maybelline", "lorealparis", "harasocial",
    "accesstrade", "shopback", "coccoc", "telegram", "messenger", "vinid", "fanlnk", "instabio",
    "linksanpham", "ecosia",
]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _origin(x: str) -> str:
    u = _strip(x)
    return (
        f"CASE WHEN regexp_matches({u}, '{URL}') THEN lower(regexp_extract({u}, '{URL}', 1)) || '://' || "
        f"regexp_extract({u}, '{URL}', 2) || '/' END"
    )


def _channel(o: str) -> str:
    whens = " ".join(
        f"WHEN contains(lower({o}), '{k}') THEN '{'goshopback' if k == 'shopback' else k}'" for k in KEYWORDS
    )
    return f"CASE WHEN {o} IS NULL THEN 'none' {whens} ELSE 'other' END"


def _final(declared: str, channel: str) -> str:
    return (
        f"CASE {declared} WHEN 'Direct' THEN 'Direct' WHEN 'fb' THEN 'Facebook' WHEN 'Referral' THEN 'Affiliate' "
        f"WHEN 'Social' THEN 'Social' WHEN 'Search Engine' THEN 'Search Engine' ELSE "
        f"CASE {channel} WHEN 'none' THEN 'Direct' WHEN 'facebook' THEN 'Facebook' WHEN 'google' THEN 'Search Engine' "
        f"WHEN 'coccoc' THEN 'Search Engine' WHEN 'ecosia' THEN 'Search Engine' WHEN 'instagram' THEN 'Social' "
        f"WHEN 'instabio' THEN 'Social' WHEN 'youtube' THEN 'Social' WHEN 'telegram' THEN 'Social' "
        f"WHEN 'messenger' THEN 'Social' ELSE 'Affiliate' END END"
    )


_IS_GIFT = f"coalesce(regexp_matches(product_name, '{GIFT}'), false)"
_IS_SHIP = "coalesce(product_name = '--', false)"
_IS_TEST = "coalesce(starts_with(lower(customer_email), 'test') OR contains(lower(customer_email), '@test.'), false)"
_KEY = f"lower(trim(regexp_replace(product_name, '{WS}+', ' ', 'g'), ' '))"

PRODUCT_LINES = f"SELECT * FROM order_export WHERE NOT {_IS_SHIP} AND NOT {_IS_GIFT}"

EXPORT_GIFT_FEED = f"""SELECT order_id, {_strip(f"regexp_replace(product_name, '{GIFT}', '', 'g')")} AS gift_name
FROM order_export WHERE {_IS_GIFT}"""

EXPORT_SHIPPING_FEED = f"SELECT order_id, shipping_fee FROM order_export WHERE {_IS_SHIP}"

_TAXONOMY = f"(SELECT lower(trim(regexp_replace(product_name, '{WS}+', ' ', 'g'), ' ')) AS k, category, sub_category FROM taxonomy)"

EXPORT_TRANSACTION_FEED = f"""SELECT e.manufacturer, e.customer, e.customer_email, CAST(e.date AS DATE) AS date,
    {_final('e.traffic_source', _channel(_origin('e.referral')))} AS traffic_source,
    e.branch, coalesce(t.category, 'Khác') AS product_category, e.province, e.order_id, e.product_name, e.district,
    e.version, e.order_status, e.payment_method, e.revenue, e.discount_amount, e.total_invoice, e.amount_received,
    e.quantity, e.shipping_fee
FROM ({PRODUCT_LINES}) e LEFT JOIN {_TAXONOMY} t ON t.k = {_KEY.replace('product_name', 'e.product_name')}
WHERE NOT {_IS_TEST.replace('customer_email', 'e.customer_email')}"""

REFERRAL_ORIGINS = f"""SELECT referral, {_origin('referral')} AS origin, CAST(count(*) AS BIGINT) AS rows
FROM order_export WHERE referral IS NOT NULL GROUP BY referral"""

REFERRAL_CHANNELS = f"""SELECT origin, {_channel('origin')} AS channel, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {_origin('referral')} AS origin FROM order_export) GROUP BY origin"""

TRAFFIC_SOURCE_ATTRIBUTION = f"""SELECT traffic_source, channel, {_final('traffic_source', 'channel')} AS final_source,
    CAST(count(*) AS BIGINT) AS rows
FROM (SELECT traffic_source, {_channel(_origin('referral'))} AS channel FROM ({PRODUCT_LINES}))
GROUP BY traffic_source, channel"""

TEST_ACCOUNT_EMAILS = f"""SELECT customer_email, CAST(count(*) AS BIGINT) AS rows FROM ({PRODUCT_LINES})
WHERE {_IS_TEST} GROUP BY customer_email"""

PRODUCT_TAXONOMY = f"""SELECT n.product_name, coalesce(t.category, 'Khác') AS category, coalesce(t.sub_category, 'Khác') AS sub_category
FROM (SELECT DISTINCT product_name FROM ({PRODUCT_LINES})) n
LEFT JOIN {_TAXONOMY} t ON t.k = {_KEY.replace('product_name', 'n.product_name')}"""

DISTINCT_PRODUCT_SAMPLE = f"""SELECT DISTINCT product_name, product_category FROM ({PRODUCT_LINES})
ORDER BY product_name ASC NULLS FIRST, product_category ASC NULLS FIRST LIMIT 10"""

STACK_EXPORTS = "SELECT * FROM order_export"
