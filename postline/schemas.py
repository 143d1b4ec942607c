"""Declared schemas of the inputs and intermediate tables.

Nothing in the library infers a schema: files are read with these.
"""

from pyspark.sql import types as T

COORDINATE = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

PLACE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("fullName", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField(
            "boundingBoxCoordinates", T.ArrayType(T.ArrayType(COORDINATE))
        ),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("place", PLACE),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The feed's message shapes.  A message is a status, a deletion notice or a
# rate-limit notice; fields are extracted by these declared paths and types,
# and a value of another JSON type counts as absent.
FEED_STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screenName", T.StringType()),
                ]
            ),
        ),
        T.StructField("retweetCount", T.LongType()),
    ]
)

FEED_DELETE = T.StructType(
    [
        T.StructField(
            "delete",
            T.StructType(
                [
                    T.StructField(
                        "status",
                        T.StructType(
                            [
                                T.StructField("id", T.LongType()),
                                T.StructField("userId", T.LongType()),
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)

STATUSES = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("has_place", T.BooleanType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
