"""Explicit schemas of the raw tables, the page JSON and the derived tables.

Reading with a fixed schema skips inference passes and makes a drifted input
fail loudly instead of changing column types downstream.
"""

from pyspark.sql import types as T

ENTRY = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("ranking", T.LongType()),
        T.StructField("character_name", T.StringType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("sub_class_name", T.StringType()),
        T.StructField("character_level", T.LongType()),
        T.StructField("character_exp", T.LongType()),
        T.StructField("character_popularity", T.LongType()),
        T.StructField("character_guildname", T.StringType()),
    ]
)

ERROR = T.StructType([T.StructField("name", T.StringType()), T.StructField("message", T.StringType())])

# One API response page as saved in a JSON file.
PAGE = T.StructType([T.StructField("ranking", T.ArrayType(ENTRY)), T.StructField("error", ERROR)])

RANK_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("file_date", T.StringType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ranking", T.ArrayType(ENTRY)),
        T.StructField("error", ERROR),
    ]
)

SNAPSHOT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PAGE_FETCHES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("target_date", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body_bytes", T.LongType()),
    ]
)

LEVEL_CURVE = T.StructType(
    [
        T.StructField("idx", T.IntegerType()),
        T.StructField("level", T.LongType()),
        T.StructField("need_exp", T.LongType()),
    ]
)

# Level curve as a CSV file: an unnamed index column, then level and need_exp.
LEVEL_CURVE_CSV = LEVEL_CURVE

SNAPSHOT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("character_name", T.StringType()),
        T.StructField("character_level", T.LongType()),
        T.StructField("character_exp", T.LongType()),
        T.StructField("class_name", T.StringType()),
        T.StructField("sub_class_name", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("ranking", T.LongType()),
        T.StructField("character_popularity", T.LongType()),
        T.StructField("character_guildname", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

GUILD_MEMBERSHIPS = T.StructType(
    [
        T.StructField("membership_id", T.LongType()),
        T.StructField("world_name", T.StringType()),
        T.StructField("guild_name", T.StringType()),
        T.StructField("character_name", T.StringType()),
        T.StructField("joined_on", T.StringType()),
        T.StructField("left_on", T.StringType()),
    ]
)
