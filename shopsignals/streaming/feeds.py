"""Feed schemas and the streaming reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LOGINS_FEED = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("login_date", T.DateType()),
        T.StructField("ip_address", T.StringType()),
    ]
)

_INTERACTION = T.StructType(
    [
        T.StructField("InteractionID", T.StringType()),
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField("Channel", T.StringType()),
        T.StructField("Action", T.StringType()),
    ]
)

CAMPAIGNS_FEED = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("CampaignID", T.StringType()),
        T.StructField(
            "Engagement",
            T.StructType([T.StructField("Opens", T.IntegerType()), T.StructField("Clicks", T.IntegerType())]),
        ),
        T.StructField("Interactions", T.ArrayType(_INTERACTION)),
    ]
)

TICKETS_FEED = T.StructType(
    [
        T.StructField("CustomerID", T.LongType()),
        T.StructField("TicketID", T.StringType()),
        T.StructField("Timestamp", T.TimestampType()),
        T.StructField(
            "Issue",
            T.StructType(
                [
                    T.StructField("Status", T.StringType()),
                    T.StructField("Category", T.StringType()),
                    T.StructField("Priority", T.StringType()),
                    T.StructField("Description", T.StringType()),
                ]
            ),
        ),
    ]
)


def read_feed(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in folder ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
