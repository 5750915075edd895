"""Schema definitions for the location table, messages and other input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "location_hash"
IN_PROCESS = "IN_PROCESS"
COMPLETE = "COMPLETE"

TEXT = StringType()
FLAG = BooleanType()
ID = LongType()
TIME = TimestampNTZType()
COORDINATE = DecimalType(11, 6)

# The address parts that have a long_ and a short_ column, in table order.
ADDRESS_PARTS = (
    "street_number",
    "route",
    "political",
    "locality",
    "postal_code",
    "postal_code_suffix",
    "postal_town",
    "premise",
    "country",
    "admin_area_level_1",
    "admin_area_level_2",
    "admin_area_level_3",
    "admin_area_level_4",
    "admin_area_level_5",
    "establishment",
)
# Result messages omit these parts, so applying a geocoder response leaves their columns unchanged.
UNWRITTEN_PARTS = ("political", "postal_town", "premise", "establishment")
WRITTEN_PARTS = tuple(part for part in ADDRESS_PARTS if part not in UNWRITTEN_PARTS)


def address_part_columns(parts: tuple[str, ...]) -> list[str]:
    """Return the long_ column names for the address parts, followed by the short_ column names."""
    return [f"{form}_{part}" for form in ("long", "short") for part in parts]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOCATION_SCHEMA = build_schema(
    location_hash=TEXT,
    location=TEXT,
    enrichment_enabled=FLAG,
    enrichment_status=TEXT,
    formatted_address=TEXT,
    latitude=COORDINATE,
    longitude=COORDINATE,
    load_dttm=TIME,
    last_update_dttm=TIME,
    place_id=TEXT,
    partial_match=FLAG,
    result_count=IntegerType(),
    result_type=TEXT,
    **dict.fromkeys(address_part_columns(ADDRESS_PARTS), TEXT),
    location_type=TEXT,
    enrichment_api_response=TEXT,
)
LOCATION_COLUMNS = LOCATION_SCHEMA.fieldNames()
LOCATION_COMMENT = "Raw addresses and the answers that the geocoder last gave for them, one row per key."

# String columns that must contain valid JSON.
JSON_COLUMNS = ("result_type", "location_type", "enrichment_api_response")

# The 31 columns that a geocoder response overwrites. Together with the key, they make up a result message.
RESPONSE_COLUMNS = [
    "enrichment_api_response",
    "result_type",
    "partial_match",
    "result_count",
    "formatted_address",
    "place_id",
    "location_type",
    "latitude",
    "longitude",
    *address_part_columns(WRITTEN_PARTS),
]
RESULT_FIELDS = [KEY, *RESPONSE_COLUMNS]
# Columns and message fields that a deployment may prefix with the name of its geocoding provider.
PROVIDER_COLUMNS = ("place_id", "partial_match", "result_count", "result_type")

# Each stored row also tracks the last result message applied to it, so an older message cannot overwrite it.
APPLIED_RESULT_SCHEMA = build_schema(
    location_hash=TEXT, applied_topic=TEXT, applied_message_id=ID
)
STORED_LOCATION_SCHEMA = StructType(
    LOCATION_SCHEMA.fields + APPLIED_RESULT_SCHEMA.fields[1:]
)

MESSAGE_SCHEMA = build_schema(
    message_id=ID, partition_id=ID, sent_at=TIME, payload=TEXT
)
GEOCODER_RESPONSE_SCHEMA = build_schema(address=TEXT, response=TEXT, error_code=TEXT)
WORKER_OFFSET_SCHEMA = build_schema(
    partition_id=ID, next_message_id=ID, committed_at=TIME
)

# The input tables in a data directory, each stored as NAME.parquet.
INPUT_SCHEMAS = {
    "ref_location": LOCATION_SCHEMA,
    "geocoder_answers": GEOCODER_RESPONSE_SCHEMA,
    "request_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "location_csv": build_schema(line_id=ID, file_name=TEXT, csv_record=TEXT),
    "location_changes": build_schema(
        change_id=ID,
        location_hash=TEXT,
        location=TEXT,
        enrichment_enabled=FLAG,
        changed_at=TIME,
    ),
    "scraped_addresses": build_schema(
        record_id=ID, source_name=TEXT, entity_id=ID, address=TEXT, scraped_at=TIME
    ),
    "status_resets": build_schema(reset_id=ID, reset_at=TIME),
    "worker_offsets": WORKER_OFFSET_SCHEMA,
}
