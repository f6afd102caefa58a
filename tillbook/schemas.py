"""Declared schemas of the warehouse tables.

Every table is a flat bag of nullable columns with no enforced key.  Text
columns that the stored tables declare with a maximum length keep that
limit here, so loaders can refuse over-long values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(17, 2)

BILLS_ITEM = T.StructType([
    T.StructField("billnum", T.LongType()),
    T.StructField("billitem", T.LongType()),
    T.StructField("material", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("netval", MONEY),
    T.StructField("tax", MONEY),
    T.StructField("rpa_sat", MONEY),
    T.StructField("calday", T.DateType()),
])

BILLS_HEAD = T.StructType([
    T.StructField("billnum", T.LongType()),
    T.StructField("plant", T.StringType()),
    T.StructField("calday", T.DateType()),
])

# Counter readings as the remote source sends them: fixed-width text.
TRAFFIC_SOURCE = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("frame_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

# Counter readings as stored: the date parsed.
TRAFFIC = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("frame_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

STORES = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("txt", T.StringType()),
])

COUPONS = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("calday", T.DateType()),
    T.StructField("coupon_num", T.StringType()),
    T.StructField("coupon_promo", T.StringType()),
    T.StructField("material", T.LongType()),
    T.StructField("billnum", T.LongType()),
])

PROMOS = T.StructType([
    T.StructField("promo_id", T.StringType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("promo_type", T.StringType()),
    T.StructField("material", T.LongType()),
    T.StructField("promo_size", T.LongType()),
])

PROMO_TYPES = T.StructType([
    T.StructField("promo_type", T.StringType()),
    T.StructField("text", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MART = T.StructType([
    T.StructField("plant", T.StringType()),
    T.StructField("plant_txt", T.StringType()),
    T.StructField("turnover", MONEY),
    T.StructField("coupon_discount", MONEY),
    T.StructField("turnover_after_discount", MONEY),
    T.StructField("sold_materials", T.IntegerType()),
    T.StructField("bills_num", T.IntegerType()),
    T.StructField("traffic", T.IntegerType()),
    T.StructField("promo_materials", T.IntegerType()),
    T.StructField("promo_materials_percent", MONEY),
    T.StructField("materials_avg", MONEY),
    T.StructField("plant_cr", MONEY),
    T.StructField("bill_avg", MONEY),
    T.StructField("revenue_per_client_avg", MONEY),
])

# Source tables as they arrive, by name.
SOURCE_SCHEMAS = {
    "bills_item": BILLS_ITEM,
    "bills_head": BILLS_HEAD,
    "traffic": TRAFFIC_SOURCE,
    "stores": STORES,
    "coupons": COUPONS,
    "promos": PROMOS,
    "promo_types": PROMO_TYPES,
    "feed_lines": FEED_LINES,
    "bills_time": T.StructType([T.StructField("billnum", T.LongType()), T.StructField("time", T.StringType())]),
    # The year before, in tables of its own.
    "bills_item_archive": BILLS_ITEM,
    "bills_head_archive": BILLS_HEAD,
    "traffic_archive": TRAFFIC_SOURCE,
    "coupons_archive": COUPONS,
}


@dataclass(frozen=True)
class TableSpec:
    """Layout of a stored table.

    ``date_column`` and ``bounds`` describe monthly partitions over the
    half-open range ``[bounds[0], bounds[1])``; ``catch_all`` says whether
    rows outside it go to a ``def`` partition or fail the write.
    ``text_limits`` are the declared maximum lengths in characters.
    """

    name: str
    schema: T.StructType
    date_column: str | None = None
    bounds: tuple[str, str] | None = None
    catch_all: bool = True
    text_limits: dict[str, int] = field(default_factory=dict)
    bucket_column: str | None = None


JAN_FEB_2021 = ("2021-01-01", "2021-03-01")

TABLES = {
    "bills_item": TableSpec("bills_item", BILLS_ITEM, "calday", JAN_FEB_2021,
                            bucket_column="billnum"),
    "bills_head": TableSpec("bills_head", BILLS_HEAD, "calday", JAN_FEB_2021,
                            text_limits={"plant": 4}, bucket_column="billnum"),
    "traffic": TableSpec("traffic", TRAFFIC, "date", JAN_FEB_2021,
                         text_limits={"plant": 4, "time": 6, "frame_id": 10},
                         bucket_column="frame_id"),
    "stores": TableSpec("stores", STORES, text_limits={"plant": 4}),
    "coupons": TableSpec("coupons", COUPONS, "calday", JAN_FEB_2021, catch_all=False,
                         text_limits={"plant": 4, "coupon_num": 20},
                         bucket_column="billnum"),
    "promos": TableSpec("promos", PROMOS,
                        text_limits={"promo_name": 20, "promo_type": 4}),
    "promo_types": TableSpec("promo_types", PROMO_TYPES, text_limits={"promo_type": 4}),
    "mart_final": TableSpec("mart_final", MART, text_limits={"plant": 4}),
}
