"""Column lists and schemas of the raw, stage and main tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw table: 14 typed columns, in the order the feed's field list assigns.
RAW_COLUMNS = [
    "request_id", "status_desc", "type_desc", "method_received_desc",
    "created_date", "status_date", "updated_date",
    "location_county", "location_city", "location_zip_code",
    "location_x", "location_y", "location_lat", "location_long",
]

RAW_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status_desc", T.StringType()),
    T.StructField("type_desc", T.StringType()),
    T.StructField("method_received_desc", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("status_date", T.TimestampNTZType()),
    T.StructField("updated_date", T.TimestampNTZType()),
    T.StructField("location_county", T.StringType()),
    T.StructField("location_city", T.StringType()),
    T.StructField("location_zip_code", T.StringType()),
    T.StructField("location_x", T.DoubleType()),
    T.StructField("location_y", T.DoubleType()),
    T.StructField("location_lat", T.DoubleType()),
    T.StructField("location_long", T.DoubleType()),
])

# Current requests: the raw columns and the feed record that the row came from, if any.
CURRENT_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("record_index", T.IntegerType()),
])

RAW_STRING_COLUMNS = [f.name for f in RAW_SCHEMA if isinstance(f.dataType, T.StringType)]
RAW_DOUBLE_COLUMNS = [f.name for f in RAW_SCHEMA if isinstance(f.dataType, T.DoubleType)]

# Stage table: 16 columns in published order.
STAGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("status_desc", T.StringType()),
    T.StructField("type_desc", T.StringType()),
    T.StructField("method_received", T.StringType()),
    T.StructField("method_received_desc", T.StringType()),
    T.StructField("created_date", T.TimestampNTZType()),
    T.StructField("month_created", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("status_date", T.TimestampNTZType()),
    T.StructField("case_duration_days", T.LongType()),
    T.StructField("location_county", T.StringType()),
    T.StructField("location_city", T.StringType()),
    T.StructField("location_zip_code", T.StringType()),
    T.StructField("location_lat", T.DoubleType()),
    T.StructField("location_long", T.DoubleType()),
])
STAGE_COLUMNS = [f.name for f in STAGE_SCHEMA]

# Columns of the raw table that survive into the stage table.
RAW_COLUMNS_KEPT_IN_STAGE = [c for c in RAW_COLUMNS if c in STAGE_COLUMNS]

# Main table: the stage columns plus the month partition column.
PARTITION_COLUMN = "created_month"
MAIN_SCHEMA = T.StructType(list(STAGE_SCHEMA.fields) + [T.StructField(PARTITION_COLUMN, T.DateType())])
MAIN_COLUMNS = [f.name for f in MAIN_SCHEMA]

# The feed's page table.
API_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pull_id", T.LongType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CODE_MAP_SCHEMA = T.StructType([
    T.StructField("map_name", T.StringType()),
    T.StructField("source_value", T.StringType()),
    T.StructField("target_value", T.StringType()),
])

FIELD_SPECS_SCHEMA = T.StructType([
    T.StructField("api_field", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("raw_position", T.IntegerType()),
])

# Standard statuses after standardisation.
STANDARD_STATUSES = ["Open", "Closed", "Duplicate", "Closed -Incomplete"]
CLOSED_STATUS = "Closed"
# Channel assigned when a description has no mapping.
DEFAULT_CHANNEL = "other"

# The feed record's fields in their declared order: the 14 kept fields in raw order, then the
# required fields that are dropped, then the optional dropped fields. Parsed records carry one
# text column per field in this order; fields a field list adds beyond these follow by name.
API_FIELD_ORDER = [
    "sr_number", "sr_status_desc", "sr_type_desc", "sr_method_received_desc",
    "sr_created_date", "sr_status_date", "sr_updated_date",
    "sr_location_county", "sr_location_city", "sr_location_zip_code",
    "sr_location_x", "sr_location_y", "sr_location_lat", "sr_location_long",
    "sr_location", "sr_location_lat_long", "sr_location_map_tile", "sr_location_map_page",
    "sr_location_street_name",
    "sr_location_street_number", "sr_location_council_district",
]
