"""Export preparation: split the raw order export into transaction, gift and shipping feeds.

One export mixes three kinds of lines: a shipping line has the product
placeholder ``--``, a gift line carries a bracketed gift tag in its name, and
every other line (a null name included) is a product line. Product lines get a
final traffic source from the declared source or the referral URL's channel,
lose test accounts, and take their category from the product taxonomy.
All of it is column expressions and one lookup join, so the three feeds are
three lazy plans over one scan, with no shuffle except the taxonomy join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks import schemas
from basketworks.functions.text import literal_alternation, spacing_insensitive_key, strip_unicode_space

C = F.col

# Export headers (Vietnamese, as the order system writes them) and their English names.
EXPORT_HEADERS = {
    "Nhà sản xuất": "manufacturer",
    "Khách hàng": "customer",
    "Email khách hàng": "customer_email",
    "Năm": "year",
    "Tháng": "month",
    "Ngày": "date",
    "Nguồn lưu lượng (Traffic)": "traffic_source",
    "Tham số": "parameter",
    "Nguồn giới thiệu (Referral)": "referral",
    "UTM_campaign": "utm_campaign",
    "UTM_content": "utm_content",
    "UTM_medium": "utm_medium",
    "UTM_source": "utm_source",
    "UTM_term": "utm_term",
    "Chi nhánh": "branch",
    "Nhân viên tạo": "created_by",
    "Loại sản phẩm": "product_category",
    "Tỉnh thành": "province",
    "Trang": "page",
    "Kênh bán hàng": "sale_channel",
    "Đơn hàng": "order_id",
    "Sản phẩm": "product_name",
    "SKU": "sku",
    "Quận huyện vận chuyển": "district",
    "Phiên bản": "version",
    "T.trạng t.toán": "payment_status",
    "T.trạng đ.hàng": "order_status",
    "Phương thức thanh toán": "payment_method",
    "Số đơn hàng": "order_count",
    "Doanh thu": "revenue",
    "Tiền khuyến mãi": "discount_amount",
    "Doanh thu thuần": "net_revenue",
    "Tổng hóa đơn": "total_invoice",
    "Đã thu": "amount_received",
    "Số lượng": "quantity",
    "Vận chuyển": "shipping_fee",
}
# An export sheet's columns under their own headers.
EXPORT_SHEET = T.StructType([T.StructField(header, schemas.EXPORT[name].dataType) for header, name in EXPORT_HEADERS.items()])
# Export columns that neither the feed holds nor its traffic source is found from.
UNUSED_COLUMNS = [c for c in schemas.EXPORT.fieldNames() if c not in schemas.TRANSACTION_FEED.fieldNames() and c != "referral"]

SHIPPING_PLACEHOLDER = "--"
# Tags that mark a gift line, matched anywhere in the name ignoring case.
GIFT_TAGS = ["[quà tặng]", "[gift]", "[quà tặng không bán]"]
# Referral channels: the first keyword found in the lower-cased origin wins.
CHANNEL_KEYWORDS = [
    "facebook",
    "instagram",
    "youtube",
    "google",
    "kenh14",
    "maybelline",
    "lorealparis",
    "harasocial",
    "accesstrade",
    "shopback",
    "coccoc",
    "telegram",
    "messenger",
    "vinid",
    "fanlnk",
    "instabio",
    "linksanpham",
    "ecosia",
]
# Channel labels that differ from their keyword.
CHANNEL_LABELS = {"shopback": "goshopback"}
# Declared traffic sources that are trusted as they are (exact, case-sensitive).
DECLARED_SOURCES = {
    "Direct": "Direct",
    "fb": "Facebook",
    "Referral": "Affiliate",
    "Social": "Social",
    "Search Engine": "Search Engine",
}
# Source of a referral channel; any other channel is an affiliate.
CHANNEL_SOURCES = {
    "none": "Direct",
    "facebook": "Facebook",
    "google": "Search Engine",
    "coccoc": "Search Engine",
    "ecosia": "Search Engine",
    "instagram": "Social",
    "instabio": "Social",
    "youtube": "Social",
    "telegram": "Social",
    "messenger": "Social",
}
DEFAULT_SOURCE = "Affiliate"
UNCLASSIFIED = "Khác"  # "other": category and sub-category of a product missing from the taxonomy

URL_ORIGIN = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?//([^/?#]+)"


def rename_headers(df: DataFrame, mapping: dict[str, str] = EXPORT_HEADERS) -> DataFrame:
    """Rename export headers to English; headers absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_unused(df: DataFrame, cols: list[str] = UNUSED_COLUMNS) -> DataFrame:
    return df.drop(*cols)


def gift_tag_pattern(tags: list[str] = GIFT_TAGS) -> str:
    return literal_alternation(tags, "(?iu)")


def is_shipping(name: str | Column = "product_name") -> Column:
    n = C(name) if isinstance(name, str) else name
    return F.coalesce(n == SHIPPING_PLACEHOLDER, F.lit(False))


def is_gift(name: str | Column = "product_name", tags: list[str] = GIFT_TAGS) -> Column:
    n = C(name) if isinstance(name, str) else name
    return F.coalesce(n.rlike(gift_tag_pattern(tags)), F.lit(False))


def shipping_rows(export: DataFrame) -> DataFrame:
    """(order_id, shipping_fee) of lines whose product is exactly the placeholder."""
    return export.filter(is_shipping()).select("order_id", "shipping_fee")


def gift_rows(export: DataFrame, tags: list[str] = GIFT_TAGS) -> DataFrame:
    """(order_id, gift_name) of tagged lines; the tags are removed and white space stripped."""
    name = strip_unicode_space(F.regexp_replace(C("product_name"), gift_tag_pattern(tags), ""))
    return export.filter(is_gift("product_name", tags)).select("order_id", name.alias("gift_name"))


def product_rows(export: DataFrame, tags: list[str] = GIFT_TAGS) -> DataFrame:
    """Lines that are neither shipping nor gift; a null product name stays."""
    return export.filter(~is_shipping() & ~is_gift("product_name", tags))


def referral_origin(url: str | Column = "referral") -> Column:
    """``scheme://authority/`` of a URL (scheme lower-cased, authority as written), else null."""
    u = strip_unicode_space(C(url) if isinstance(url, str) else url)
    scheme = F.lower(F.regexp_extract(u, URL_ORIGIN, 1))
    authority = F.regexp_extract(u, URL_ORIGIN, 2)
    return F.when(u.rlike(URL_ORIGIN), F.concat(scheme, F.lit("://"), authority, F.lit("/")))


def classify_channel(origin: str | Column, keywords: list[str] = CHANNEL_KEYWORDS) -> Column:
    """First keyword contained in the lower-cased origin; 'none' for no origin, else 'other'."""
    o = F.lower(C(origin) if isinstance(origin, str) else origin)
    expr = F.when(o.isNull(), F.lit("none"))
    for k in keywords:
        expr = expr.when(o.contains(k), F.lit(CHANNEL_LABELS.get(k, k)))
    return expr.otherwise(F.lit("other"))


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), key)


def resolve_traffic_source(declared: str | Column, channel: str | Column) -> Column:
    """Trusted declared source, else the channel's source, else 'Affiliate'."""
    d = C(declared) if isinstance(declared, str) else declared
    ch = C(channel) if isinstance(channel, str) else channel
    return F.coalesce(_lookup(DECLARED_SOURCES, d), _lookup(CHANNEL_SOURCES, ch), F.lit(DEFAULT_SOURCE))


def is_test_account(email: str | Column = "customer_email") -> Column:
    """Emails starting with 'test' or containing '@test.', ignoring case (null is not)."""
    e = F.lower(C(email) if isinstance(email, str) else email)
    return F.coalesce(e.startswith("test") | e.contains("@test."), F.lit(False))


def drop_test_accounts(df: DataFrame, email: str = "customer_email") -> DataFrame:
    return df.filter(~is_test_account(email))


def apply_taxonomy(df: DataFrame, taxonomy: DataFrame, name: str = "product_name", default: str = UNCLASSIFIED) -> DataFrame:
    """Overwrite product_category and add sub_category from the taxonomy.

    Names match on a key with white-space runs collapsed, trimmed and lower-cased;
    accents and apostrophe kinds stay exact. A miss gives ``default`` for both.
    The taxonomy is a catalogue (one row per product), so Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    lookup = taxonomy.select(
        spacing_insensitive_key("product_name").alias("_tax_key"),
        C("category").alias("_tax_category"),
        C("sub_category").alias("_tax_sub_category"),
    )
    keyed = df.withColumn("_tax_key", spacing_insensitive_key(name))
    return (
        keyed.join(lookup, "_tax_key", "left")
        .withColumn("product_category", F.coalesce(C("_tax_category"), F.lit(default)))
        .withColumn("sub_category", F.coalesce(C("_tax_sub_category"), F.lit(default)))
        .drop("_tax_key", "_tax_category", "_tax_sub_category")
    )


def attribute_traffic(df: DataFrame) -> DataFrame:
    """Add the referral origin, its channel and the final traffic source."""
    return (
        df.withColumn("referral_origin", referral_origin("referral"))
        .withColumn("channel", classify_channel("referral_origin"))
        .withColumn("final_source", resolve_traffic_source("traffic_source", "channel"))
    )


def transaction_feed(export: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Product lines in the 20-column transaction feed layout."""
    lines = product_rows(export).transform(attribute_traffic).transform(drop_test_accounts)
    return (
        lines.withColumn("traffic_source", C("final_source"))
        .withColumn("date", F.to_date("date"))
        .transform(lambda d: apply_taxonomy(d, taxonomy))
        .select(*schemas.TRANSACTION_FEED.fieldNames())
    )


def stack_exports(frames: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Append exports by column name; a column missing from a frame becomes null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*(columns or schemas.EXPORT.fieldNames()))
