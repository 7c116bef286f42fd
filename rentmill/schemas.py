"""Schemas and key columns of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# City names are not unique across prefectures, so a city needs a composite key.
CITY_KEY = ["prefecture", "city"]
SNAPSHOT_KEY = ["crawl_date", *CITY_KEY]
PAGE_KEY = [*SNAPSHOT_KEY, "listing_page"]
POSITION_COLUMNS = ["building_pos", "unit_pos"]
RUN_KEY = ["run_id", *SNAPSHOT_KEY]
RUN_PAGE_KEY = [*RUN_KEY, "listing_page"]
FETCH_KEY = ["run_id", "fetch_seq"]
ADVERT = [*CITY_KEY, "url_key"]
STATION_KEY = [*CITY_KEY, "station"]

# Sorting by these columns in ascending order puts the latest fetch last.
FETCH_ORDER = ["fetched_at", "fetch_seq", "run_id"]

# One rental unit as published. ``madori`` is its floor plan and ``menseki`` its floor area.
RECORD_VERSION = 2
RECORD = struct(
    schema_version=INT,
    source=TEXT,
    crawl_ts=TEXT,
    listing_page=INT,
    property_name=TEXT,
    location=TEXT,
    stations=TEXT_ARRAY,
    monthly_rent=TEXT,
    management_fee=TEXT,
    deposit=TEXT,
    gratuity=TEXT,
    apartment_floor=TEXT,
    madori=TEXT,
    menseki=TEXT,
    building_age=TEXT,
    building_type=TEXT,
    url=TEXT,
    url_key=TEXT,
)
PRICE_COLUMNS = ["monthly_rent", "management_fee", "deposit", "gratuity"]
# Columns that describe the unit itself, excluding crawl metadata.
CONTENT_COLUMNS = RECORD.names[
    RECORD.names.index("property_name") : RECORD.names.index("url_key")
]

LOCATIONS = struct(prefecture=TEXT, city=TEXT)
_SNAPSHOT_SCHEMA = struct(crawl_date=DATE, prefecture=TEXT, city=TEXT)
LISTINGS = struct(_SNAPSHOT_SCHEMA, RECORD)
RAW_PAGES = struct(_SNAPSHOT_SCHEMA, listing_page=INT, fetched_at=TIMESTAMP, html=TEXT)
FETCHES = struct(
    run_id=TEXT,
    run_started_at=TIMESTAMP,
    prefecture=TEXT,
    city=TEXT,
    listing_page=INT,
    fetch_seq=LONG,
    is_probe=BOOLEAN,
    fetched_at=TIMESTAMP,
    status=INT,
    html=TEXT,
)
STAGED_FILES = struct(object_key=TEXT, modified_at=TIMESTAMP, body=TEXT)
UPLOADS = struct(
    upload_id=LONG,
    object_key=TEXT,
    finished_at=TIMESTAMP,
    succeeded=BOOLEAN,
    error_text=TEXT,
)
WEB_PAGES = struct(page_id=LONG, url=TEXT, html=TEXT)

INPUT_SCHEMAS = {
    "locations": LOCATIONS,
    "fetches": FETCHES,
    "raw_pages": RAW_PAGES,
    "listings": LISTINGS,
    "staged_files": STAGED_FILES,
    "uploads": UPLOADS,
    "pages": WEB_PAGES,
}
