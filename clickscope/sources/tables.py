"""Declared schemas and typed readers for the clickstream tables.

Every job reads its input through :func:`scan_table`, which binds the
declared schema instead of inferring one, so that column pruning and
filter pushdown reach the parquet scan and a drifted file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscope.functions.columns import utc_instant

USER_VISIT_ACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

ADS_LOG = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

CATEGORY_INFO = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("parent_id", T.LongType()),
    ]
)

AD_IMPRESSIONS = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("shown_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ad_ids", T.ArrayType(T.LongType())),
    ]
)

APP_ACTION = T.StructType(
    [
        T.StructField("action_id", T.LongType()),
        T.StructField("acted_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("kind", T.StringType()),
    ]
)

TASK_CONDITION = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("params_json", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
    "category_info": CATEGORY_INFO,
    "ads_log": ADS_LOG,
    "ad_impressions": AD_IMPRESSIONS,
    "app_action": APP_ACTION,
    "task_condition": TASK_CONDITION,
}

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]

# What a data folder's name begins with when it names a database of the catalog instead.
CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one parquet per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under its declared schema, from a data folder or, for ``catalog:<database>``, from a database."""
    if data_dir.startswith(CATALOG):
        return scan_catalog_table(spark, f"{data_dir.removeprefix(CATALOG)}.{name}", SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_catalog_table(spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a catalog table, bound by name to its declared schema."""
    return spark.table(name).to(schema or SCHEMAS[name])


def scan_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-click message log with ``arrival_time`` as a timestamp instant.

    The files store the arrival wall clock in UTC without a zone; reading it
    as an instant here gives every job the same values as a message-log
    source, whose record timestamps are instants already.
    """
    return to_instant_arrival(scan_table(spark, data_dir, "ads_log"))


def to_instant_arrival(log: DataFrame) -> DataFrame:
    """Replace a zone-less ``arrival_time`` by the instant of its UTC wall clock."""
    if log.schema["arrival_time"].dataType == T.TimestampNTZType():
        return log.withColumn("arrival_time", utc_instant("arrival_time"))
    return log


def stream_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``, whether a file or a folder."""
    return f"{table_path(data_dir, name)}*"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of files under its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


class Tables:
    """Lazy accessors for the clickstream tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return scan_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
