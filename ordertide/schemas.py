"""Fixed schemas of the message envelope, the order payload and the tables."""

from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

ITEMS = T.ArrayType(ITEM)

# Name of the parser's corrupt-record field; it never reaches an output table.
CORRUPT_FIELD = "_malformed"

ORDER_PAYLOAD = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("items", ITEMS),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

PAYLOAD_FIELDS = [f.name for f in ORDER_PAYLOAD.fields]

# The payload schema plus the corrupt-record field used to detect type errors.
ORDER_PAYLOAD_CHECKED = T.StructType(
    ORDER_PAYLOAD.fields + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

LINEAGE = [
    T.StructField("kafka_key", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
]

STAMPS = [
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("p_date", T.DateType()),
]

BRONZE = T.StructType(
    LINEAGE
    + [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("items", ITEMS),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
    + STAMPS
)

QUARANTINE = T.StructType(LINEAGE + [T.StructField("_corrupt", T.StringType())] + STAMPS)

STRICT_QUARANTINE = T.StructType(
    LINEAGE
    + [T.StructField("_corrupt", T.StringType()), T.StructField("reject_reason", T.StringType())]
    + STAMPS
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price_min", T.DoubleType()),
        T.StructField("price_max", T.DoubleType()),
    ]
)

CUSTOMERS = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("country", T.StringType())]
)

MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)

DEFAULT_TOPIC = "orders.v1"
DEFAULT_TOPIC_PARTITIONS = 12

SILVER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("items", ITEMS),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
)

SILVER_REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("violations", T.ArrayType(T.StringType())),
    ]
)

SALES_KPIS = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

HOURLY_SALES = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("day", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
    ]
)

# The messages that orders were counted under, with the batch that counted them.
FIRST_MESSAGES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("day", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)

# Shop events, as far as sessions need them. Times without a zone are read as UTC.
EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
    ]
)

_STRETCH = [
    T.StructField("day", T.DateType()),
    T.StructField("first_at", T.TimestampType()),
    T.StructField("last_at", T.TimestampType()),
]

SESSION_DAYS = T.StructType(
    [T.StructField("user_id", T.LongType()), *_STRETCH, T.StructField("events", T.LongType()), T.StructField("purchases", T.LongType())]
)

_TOPIC_PARTITION = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType())]

TRAFFIC_DAYS = T.StructType([*_TOPIC_PARTITION, *_STRETCH, T.StructField("messages", T.LongType())])

SILENCE_REPORTS = T.StructType(
    [
        *_TOPIC_PARTITION,
        T.StructField("silent_from", T.TimestampType()),
        T.StructField("resumed_at", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)
