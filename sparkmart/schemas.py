"""Schema definitions for every table that the library reads."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(38, 2)
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(not_null: tuple[str, ...] = (), /, **columns: DataType) -> StructType:
    """Build a schema from the given columns, in order. Columns named in ``not_null`` are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in not_null)
            for name, data_type in columns.items()
        ]
    )


def extend(schema: StructType, /, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


SALES = build_schema(
    trans_id=BIGINT,
    prod_key=BIGINT,
    store_key=BIGINT,
    trans_dt=DATE,
    trans_time=INT,
    sales_qty=AMOUNT,
    sales_price=AMOUNT,
    sales_amt=AMOUNT,
    discount=AMOUNT,
    sales_cost=AMOUNT,
    sales_mgrn=AMOUNT,
    ship_cost=AMOUNT,
)

INVENTORY = build_schema(
    cal_dt=DATE,
    store_key=BIGINT,
    prod_key=BIGINT,
    inventory_on_hand_qty=AMOUNT,
    inventory_on_order_qty=AMOUNT,
    out_of_stock_flg=INT,
    waste_qty=AMOUNT,
    promotion_flg=BOOLEAN,
    next_delivery_dt=DATE,
)

PRODUCT = build_schema(
    prod_key=BIGINT,
    prod_name=TEXT,
    vol=AMOUNT,
    wgt=AMOUNT,
    brand_name=TEXT,
    status_code=INT,
    status_code_name=TEXT,
    category_key=BIGINT,
    category_name=TEXT,
    subcategory_key=BIGINT,
    subcategory_name=TEXT,
)

STORE = build_schema(
    store_key=BIGINT,
    store_num=TEXT,
    store_desc=TEXT,
    addr=TEXT,
    city=TEXT,
    region=TEXT,
    cntry_cd=TEXT,
    cntry_nm=TEXT,
    postal_zip_cd=TEXT,
    prov_state_desc=TEXT,
    prov_state_cd=TEXT,
    store_type_cd=TEXT,
    store_type_desc=TEXT,
    frnchs_flg=BOOLEAN,
    store_size=DecimalType(19, 3),
    market_key=BIGINT,
    market_name=TEXT,
    submarket_key=BIGINT,
    submarket_name=TEXT,
    latitude=DecimalType(19, 6),
    longitude=DecimalType(19, 6),
)

CALENDAR = build_schema(
    ("cal_dt",),
    cal_dt=DATE,
    cal_type_desc=TEXT,
    day_of_wk_num=TEXT,
    day_of_wk_desc=TEXT,
    yr_num=INT,
    wk_num=INT,
    yr_wk_num=INT,
    mnth_num=INT,
    yr_mnth_num=INT,
    qtr_num=INT,
    yr_qtr_num=INT,
)

# The five daily retail feeds, in alphabetical order.
FEEDS = {
    "calendar": CALENDAR,
    "inventory": INVENTORY,
    "product": PRODUCT,
    "sales": SALES,
    "store": STORE,
}

FEED_LINES = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

LANDING_OBJECTS = build_schema(
    bucket_name=TEXT, object_key=TEXT, size_bytes=BIGINT, modified_at=TIMESTAMP
)

BUS_STATUS = build_schema(
    ("record_id", "id", "route_id", "secs_since_report", "kph", "lat", "lon"),
    record_id=BIGINT,
    id=BIGINT,
    route_id=BIGINT,
    direction_id=TEXT,
    predictable=ShortType(),
    secs_since_report=INT,
    kph=INT,
    heading=INT,
    lat=DOUBLE,
    lon=DOUBLE,
    leading_vehicle_id=BIGINT,
    event_time=BIGINT,
)

BUS_CHANGES = build_schema(
    msg_offset=BIGINT,
    msg_partition=INT,
    msg_ts=TIMESTAMP,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

BUS_POLLS = build_schema(
    poll_id=BIGINT, route_id=BIGINT, fetched_at=TIMESTAMP, status_code=INT, body=TEXT
)

BUS_STOPS = build_schema(
    stop_id=BIGINT,
    route_id=BIGINT,
    direction_id=TEXT,
    stop_seq=INT,
    stop_name=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
)

TABLES = {
    **{f"retail_{feed}": schema for feed, schema in FEEDS.items()},
    "feed_lines": FEED_LINES,
    "landing_objects": LANDING_OBJECTS,
    "bus_status": BUS_STATUS,
    "bus_changes": BUS_CHANGES,
    "bus_polls": BUS_POLLS,
    "bus_stops": BUS_STOPS,
}
