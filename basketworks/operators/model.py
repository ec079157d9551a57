"""Gold dimensional model: ten dimensions and two facts built from silver.

Every dimension builder takes the silver rows it needs, the dimensions it refers
to, and optionally the previous version of itself. Without a previous version
the result is a first load. Dimensions accumulate: no row is ever deleted and
existing ids never change. Facts are rebuilt from the current silver only.

Names are matched ignoring case (accents exact) and a group of spellings is shown
by its smallest spelling; ids of new rows follow the lower-cased natural key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketworks.functions.text import ci_key
from basketworks.operators.merge import DimensionSpec, insert_new, number_rows, upsert
from basketworks.session import stored

C = F.col


def _spec(name, columns, id_col, key, order) -> DimensionSpec:
    return DimensionSpec(name, columns, id_col, key, order)


REGION = _spec(
    "dim_region", ["region_id", "region_name"], "region_id",
    lambda: [ci_key("region_name")], lambda: [ci_key("region_name"), C("region_name")],
)
PROVINCE = _spec(
    "dim_province", ["province_id", "province_name", "region_id"], "province_id",
    lambda: [ci_key("province_name"), C("region_id")],
    lambda: [ci_key("province_name"), C("province_name"), C("region_id")],
)
DISTRICT = _spec(
    "dim_district", ["district_id", "district_name", "province_id"], "district_id",
    lambda: [ci_key("district_name"), C("province_id")],
    lambda: [ci_key("district_name"), C("district_name"), C("province_id")],
)
CUSTOMER = _spec(
    "dim_customer", ["customer_id", "customer_email", "customer_name"], "customer_id",
    lambda: [ci_key("customer_email")], lambda: [ci_key("customer_email"), C("customer_email")],
)
MANUFACTURER = _spec(
    "dim_manufacturer", ["manufacturer_id", "manufacturer_name"], "manufacturer_id",
    lambda: [ci_key("manufacturer_name")], lambda: [ci_key("manufacturer_name"), C("manufacturer_name")],
)
CATEGORY = _spec(
    "dim_category", ["category_id", "category_name"], "category_id",
    lambda: [ci_key("category_name")], lambda: [ci_key("category_name"), C("category_name")],
)
DATE = _spec(
    "dim_date",
    ["date_id", "date", "year", "quarter", "quarter_name", "month", "month_name", "day", "week_day", "week_day_name"],
    None, lambda: [C("date")], lambda: [C("date")],
)
PRODUCT = _spec(
    "dim_product", ["product_id", "product_name", "version", "category_id", "manufacturer_id"], "product_id",
    lambda: [ci_key("product_name"), ci_key("version")],
    lambda: [ci_key("product_name"), C("product_name"), ci_key("version"), C("version")],
)
ORDER = _spec(
    "dim_order",
    ["order_id", "date_id", "customer_id", "district_id", "traffic_source", "order_status", "payment_method"],
    None, lambda: [C("order_id")], lambda: [C("order_id")],
)
GIFT = _spec(
    "dim_gift", ["gift_id", "gift_name"], "gift_id",
    lambda: [ci_key("gift_name")], lambda: [ci_key("gift_name"), C("gift_name")],
)

SPECS = {s.name: s for s in [REGION, PROVINCE, DISTRICT, CUSTOMER, MANUFACTURER, CATEGORY, DATE, PRODUCT, ORDER, GIFT]}

# Columns that a later load may overwrite, and how their nulls compare.
TRACKED = {
    "dim_customer": {"customer_name": "text"},
    "dim_product": {"category_id": "id", "manufacturer_id": "id"},
    "dim_order": {
        "date_id": "id",
        "customer_id": "id",
        "district_id": "id",
        "traffic_source": "text",
        "order_status": "text",
        "payment_method": "text",
    },
}

GOLD_SCHEMAS = {
    "dim_region": "region_id bigint, region_name string",
    "dim_province": "province_id bigint, province_name string, region_id bigint",
    "dim_district": "district_id bigint, district_name string, province_id bigint",
    "dim_customer": "customer_id bigint, customer_email string, customer_name string",
    "dim_manufacturer": "manufacturer_id bigint, manufacturer_name string",
    "dim_category": "category_id bigint, category_name string",
    "dim_date": (
        "date_id int, date date, year int, quarter int, quarter_name string, month int, "
        "month_name string, day int, week_day int, week_day_name string"
    ),
    "dim_product": "product_id bigint, product_name string, version string, category_id bigint, manufacturer_id bigint",
    "dim_order": (
        "order_id bigint, date_id int, customer_id bigint, district_id bigint, traffic_source string, "
        "order_status string, payment_method string"
    ),
    "dim_gift": "gift_id bigint, gift_name string",
    "fact_order_line": (
        "order_id bigint, product_id bigint, quantity bigint, revenue decimal(18,2), "
        "discount_amount decimal(18,2), amount_received decimal(18,2)"
    ),
    "fact_gift": "fact_gift_id bigint, order_id bigint, gift_id bigint",
}


def empty(spark: SparkSession, table: str) -> DataFrame:
    """An empty gold table, the 'previous' of a first load.

    The optimizer can see that it is empty, so a first load plans no merge joins.
    """
    fields = T._parse_datatype_string(GOLD_SCHEMAS[table]).fields
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def _previous(silver: DataFrame, table: str, previous: DataFrame | None) -> DataFrame:
    return previous if previous is not None else empty(silver.sparkSession, table)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, found by hashing in every map task.

    The smallest or greatest text of a group needs sorted rows, so repeats go first. Spark drops
    a plain ``distinct`` in front of such an aggregate; it keeps one whose counts are used.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")).filter(C("_rows") > 0).drop("_rows")


def _distinct_names(df: DataFrame, name: Column, alias: str, *extra: str) -> DataFrame:
    """Distinct names ignoring case (plus extra key columns), shown as the smallest spelling."""
    return (
        distinct_rows(df.select(name.alias(alias), *extra))
        .filter(C(alias).isNotNull())
        .groupBy(ci_key(alias).alias("_name_key"), *extra)
        .agg(F.min(alias).alias(alias))
        .drop("_name_key")
    )


def region_of(branch: str | Column) -> Column:
    """Region of a branch: text before the first en dash, else before the first hyphen, trimmed."""
    b = C(branch) if isinstance(branch, str) else branch
    head = F.when(b.contains("–"), F.substring_index(b, "–", 1)).when(
        b.contains("-"), F.substring_index(b, "-", 1)
    ).otherwise(b)
    return F.trim(head)


def dim_region(silver: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    candidates = _distinct_names(distinct_rows(silver.select("branch")), region_of("branch"), "region_name")
    return insert_new(_previous(silver, "dim_region", previous), candidates, REGION)


def dim_province(silver: DataFrame, region: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Each province under every region whose branches sold there."""
    rows = silver.filter(C("province").isNotNull() & C("branch").isNotNull()).select(
        "province", ci_key(region_of("branch")).alias("_region_key")
    ).distinct()
    regions = region.select("region_id", ci_key("region_name").alias("_region_key"))
    located = rows.join(regions, "_region_key")
    candidates = _distinct_names(located, C("province"), "province_name", "region_id")
    return insert_new(_previous(silver, "dim_province", previous), candidates, PROVINCE)


def dim_district(silver: DataFrame, province: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Districts paired with every province of the same name, whatever its region."""
    rows = silver.filter(C("district").isNotNull() & C("province").isNotNull()).select(
        "district", ci_key("province").alias("_province_key")
    ).distinct()
    provinces = province.select("province_id", ci_key("province_name").alias("_province_key"))
    located = rows.join(provinces, "_province_key")
    candidates = _distinct_names(located, C("district"), "district_name", "province_id")
    return insert_new(_previous(silver, "dim_district", previous), candidates, DISTRICT)


def customer_candidates(silver: DataFrame) -> DataFrame:
    """One row per known email; the name is the greatest non-null spelling (lower-cased first)."""
    known = silver.filter(
        C("customer_email").isNotNull() & (C("customer_email") != "") & (C("customer_email") != "--")
    )
    name_rank = F.when(C("customer").isNotNull(), F.struct(ci_key("customer").alias("k"), C("customer").alias("v")))
    return (
        known.groupBy(ci_key("customer_email").alias("_email_key"))
        .agg(F.min("customer_email").alias("customer_email"), F.max(name_rank).alias("_name"))
        .select("customer_email", C("_name.v").alias("customer_name"))
    )


def dim_customer(silver: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    return upsert(previous, customer_candidates(silver), CUSTOMER, TRACKED["dim_customer"])


def dim_manufacturer(silver: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    makers = silver.filter(C("manufacturer") != "--")
    candidates = _distinct_names(makers, C("manufacturer"), "manufacturer_name")
    return insert_new(_previous(silver, "dim_manufacturer", previous), candidates, MANUFACTURER)


def dim_category(silver: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    candidates = _distinct_names(silver, C("product_category"), "category_name")
    return insert_new(_previous(silver, "dim_category", previous), candidates, CATEGORY)


def date_id(d: str | Column) -> Column:
    d = C(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_rows(days: DataFrame) -> DataFrame:
    """Date parts and English names for a column ``date`` of days (Sunday is week day 1)."""
    d = C("date")
    return days.select(
        date_id(d).alias("date_id"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("week_day"),
        F.date_format(d, "EEEE").alias("week_day_name"),
    )


def dim_date(silver: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Every day from the earliest to the latest silver date; only missing days are added."""
    span = silver.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence(C("lo"), C("hi"))).alias("date"))
    return insert_new(_previous(silver, "dim_date", previous), calendar_rows(days), DATE)


PRODUCT_KEY = ["pk_name", "pk_version"]


def with_product_key(lines: DataFrame) -> DataFrame:
    """Add the product's natural key: name and version ignoring case, a null version as ''."""
    return lines.withColumns(
        {"pk_name": ci_key("product_name"), "pk_version": ci_key(F.coalesce(C("version"), F.lit("")))}
    )


def proves_product() -> Column:
    """True for a line that makes its product known: sold, with a category and a known maker."""
    return (
        (C("quantity") > 0)
        & (C("revenue") > 0)
        & C("product_category").isNotNull()
        & C("manufacturer").isNotNull()
        & (C("manufacturer") != "--")
    )


def known_products(silver: DataFrame) -> DataFrame:
    """(pk_name, pk_version, product_name): every product, shown by its smallest spelling."""
    lines = with_product_key(silver.filter(proves_product() & C("product_name").isNotNull()))
    return lines.groupBy(*PRODUCT_KEY).agg(F.min("product_name").alias("product_name"))


def order_heads(silver: DataFrame, **attributes: Column) -> DataFrame:
    """One row per order with ``attributes`` of its first line by product name
    (null first, then lower-cased, then binary). Aggregated with a min over a
    struct, so Spark combines map-side instead of sorting whole orders."""
    first = F.min(
        F.struct(
            C("product_name").isNotNull().alias("_has_name"),
            ci_key("product_name").alias("_name_key"),
            C("product_name").alias("_name"),
            *[value.alias(name) for name, value in attributes.items()],
        )
    )
    return silver.groupBy("order_id").agg(first.alias("_first")).select("order_id", *[C(f"_first.{a}") for a in attributes])


def product_candidates(silver: DataFrame, category: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """One row per (name, version) sold with quantity and revenue above 0 and a known
    category and maker, with its most frequent (category, maker) pair.

    Lines are counted per spelling before anything is looked up, so only the catalogue is joined."""
    spellings = silver.filter(proves_product()).groupBy("product_name", "version", "product_category", "manufacturer")
    lines = spellings.agg(F.count(F.lit(1)).alias("_lines")).select(
        "product_name",
        F.coalesce(C("version"), F.lit("")).alias("version"),
        ci_key("product_category").alias("_cat_key"),
        ci_key("manufacturer").alias("_maker_key"),
        "_lines",
    )
    cats = category.select("category_id", ci_key("category_name").alias("_cat_key"))
    makers = manufacturer.select("manufacturer_id", ci_key("manufacturer_name").alias("_maker_key"))
    known = lines.join(cats, "_cat_key").join(makers, "_maker_key")
    product_key = [ci_key("product_name").alias("_pk_name"), ci_key("version").alias("_pk_version")]
    pairs = known.groupBy(*product_key, "category_id", "manufacturer_id", "_cat_key", "_maker_key").agg(
        F.sum("_lines").alias("_lines"), F.min("product_name").alias("product_name"), F.min("version").alias("version")
    )
    best = F.min(
        F.struct(
            (-C("_lines")).alias("neg_lines"),
            C("_cat_key"),
            C("_maker_key"),
            C("category_id"),
            C("manufacturer_id"),
        )
    )
    return (
        pairs.groupBy("_pk_name", "_pk_version")
        .agg(F.min("product_name").alias("product_name"), F.min("version").alias("version"), best.alias("_best"))
        .select("product_name", "version", C("_best.category_id").alias("category_id"),
                C("_best.manufacturer_id").alias("manufacturer_id"))
    )


def dim_product(
    silver: DataFrame, category: DataFrame, manufacturer: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    return upsert(
        previous,
        product_candidates(silver, category, manufacturer),
        PRODUCT,
        TRACKED["dim_product"],
    )


def order_candidates(silver: DataFrame, customer: DataFrame, district: DataFrame, province: DataFrame) -> DataFrame:
    """One row per order, its attributes those of its first line (see ``order_heads``)."""
    orders = order_heads(
        silver,
        date=C("date"),
        email_key=ci_key("customer_email"),
        district_key=ci_key("district"),
        province_key=ci_key("province"),
        traffic_source=C("traffic_source"),
        order_status=C("order_status"),
        payment_method=C("payment_method"),
    )
    # Orders that name no customer find none; by their own ids they are spread over all tasks.
    named = F.coalesce((C("email_key") != "") & (C("email_key") != "--"), F.lit(False))
    orders = orders.withColumn("_spread", F.when(named, F.lit(0)).otherwise(C("order_id")))
    customers = customer.select("customer_id", ci_key("customer_email").alias("email_key"), F.lit(0).cast("bigint").alias("_spread"))
    places = (
        district.join(province.select("province_id", "province_name"), "province_id")
        .groupBy(ci_key("district_name").alias("district_key"), ci_key("province_name").alias("province_key"))
        .agg(F.min("district_id").alias("district_id"))
    )
    return (
        orders.join(customers, ["email_key", "_spread"], "left")
        .join(places, ["district_key", "province_key"], "left")
        .select(
            "order_id",
            date_id("date").alias("date_id"),
            "customer_id",
            "district_id",
            "traffic_source",
            "order_status",
            "payment_method",
        )
    )


def dim_order(
    silver: DataFrame,
    customer: DataFrame,
    district: DataFrame,
    province: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    return upsert(
        previous,
        order_candidates(silver, customer, district, province),
        ORDER,
        TRACKED["dim_order"],
    )


def dim_gift(gifts: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    candidates = _distinct_names(gifts, C("gift_name"), "gift_name")
    return insert_new(_previous(gifts, "dim_gift", previous), candidates, GIFT)


def fact_order_line(silver: DataFrame, product: DataFrame) -> DataFrame:
    """Measures of every silver line whose (name, version) is a known product."""
    products = with_product_key(product).select("product_id", *PRODUCT_KEY)
    return with_product_key(silver).join(products, PRODUCT_KEY).select(
        "order_id", "product_id", "quantity", "revenue", "discount_amount", "amount_received"
    )


def fact_gift(gifts: DataFrame, gift: DataFrame, order: DataFrame) -> DataFrame:
    """One row per gift of a known order, repeats included, numbered 1..n in no fixed order."""
    known = (
        gifts.select("order_id", ci_key("gift_name").alias("_gift_key"))
        .join(gift.select("gift_id", ci_key("gift_name").alias("_gift_key")), "_gift_key")
        .join(order.select("order_id"), "order_id", "left_semi")
        .select("order_id", "gift_id")
    )
    return number_rows(known, "fact_gift_id").select("fact_gift_id", "order_id", "gift_id")


def overwritten_values(previous: dict[str, DataFrame], current: dict[str, DataFrame]) -> DataFrame:
    """Every customer, product and order value that a later load changed, old beside new.

    (dimension, id, attribute, old_value, new_value), values as text. Only rows that
    both versions hold count, and a move between null and '' is no change.
    """
    changes = []
    for dimension, id_col in (("customer", "customer_id"), ("product", "product_id"), ("order", "order_id")):
        table = f"dim_{dimension}"
        columns = TRACKED[table]
        sides = [
            version[table].select(
                C(id_col).alias("id"), F.array(*[C(c).cast("string") for c in columns]).alias(alias)
            )
            for version, alias in ((previous, "_old"), (current, "_new"))
        ]
        names = F.array(*[F.lit(c) for c in columns])
        rows = sides[0].join(sides[1], "id").select("id", F.explode(F.arrays_zip(names.alias("attribute"), "_old", "_new")).alias("v"))
        changes.append(
            rows.select(
                F.lit(dimension).alias("dimension"),
                "id",
                C("v.attribute").alias("attribute"),
                C("v._old").alias("old_value"),
                C("v._new").alias("new_value"),
            )
        )
    changed = F.coalesce(C("old_value"), F.lit("")) != F.coalesce(C("new_value"), F.lit(""))
    return reduce(DataFrame.unionByName, changes).filter(changed)


REBUILT_FROM_SILVER = {"dim_date", "dim_order", "fact_order_line"}


class GoldModel:
    """The twelve gold tables, each built on first access in dependency order.

    With ``previous`` (a mapping of table name to the previous load's table) the
    dimensions are merged into it; otherwise this is a first load. Only the
    tables a report touches are planned.
    """

    def __init__(
        self,
        silver: DataFrame,
        gifts: DataFrame,
        previous: dict[str, DataFrame] | None = None,
        materialize: bool = False,
    ):
        self.silver, self.gifts, self.previous = silver, gifts, previous or {}
        self.materialize = materialize
        self._built: dict[str, DataFrame] = {}

    def _prev(self, name: str) -> DataFrame | None:
        return self.previous.get(name)

    def _build(self, name: str) -> DataFrame:
        s, p = self.silver, self._prev(name)
        if name == "dim_region":
            return dim_region(s, p)
        if name == "dim_province":
            return dim_province(s, self["dim_region"], p)
        if name == "dim_district":
            return dim_district(s, self["dim_province"], p)
        if name == "dim_customer":
            return dim_customer(s, p)
        if name == "dim_manufacturer":
            return dim_manufacturer(s, p)
        if name == "dim_category":
            return dim_category(s, p)
        if name == "dim_date":
            return dim_date(s, p)
        if name == "dim_product":
            return dim_product(s, self["dim_category"], self["dim_manufacturer"], p)
        if name == "dim_order":
            return dim_order(s, self["dim_customer"], self["dim_district"], self["dim_province"], p)
        if name == "dim_gift":
            return dim_gift(self.gifts, p)
        if name == "fact_order_line":
            return fact_order_line(s, self["dim_product"])
        if name == "fact_gift":
            return fact_gift(self.gifts, self["dim_gift"], self["dim_order"])
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            table = self._build(name)
            # Tables with surrogate ids are materialized while their keys are assigned; the
            # others would be re-planned in every branch of a report that uses them twice.
            if self.materialize and name in REBUILT_FROM_SILVER:
                table = stored(table, name)
            self._built[name] = table
        return self._built[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Use ``table`` (for example, the same table read back after writing) from now on."""
        self._built[name] = table

    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in GOLD_SCHEMAS}


def build_gold(
    silver: DataFrame, gifts: DataFrame, previous: dict[str, DataFrame] | None = None, materialize: bool = False
) -> GoldModel:
    """The gold model of ``silver`` and ``gifts``, merged into ``previous`` when given."""
    return GoldModel(silver, gifts, previous, materialize)
