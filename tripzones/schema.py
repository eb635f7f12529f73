"""Fixed trip schema and the column groups the operators refer to."""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 18 trip fields in file order; CSV fields bind to them by position.
TRIP_FIELDS = [
    ("vendor_id", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", FloatType()),
    ("pickup_longitude", FloatType()),
    ("pickup_latitude", FloatType()),
    ("rate_code", StringType()),
    ("store_and_fwd_flag", StringType()),
    ("dropoff_longitude", FloatType()),
    ("dropoff_latitude", FloatType()),
    ("payment_type", StringType()),
    ("fare_amount", FloatType()),
    ("surcharge", FloatType()),
    ("mta_tax", FloatType()),
    ("tip_amount", FloatType()),
    ("tolls_amount", FloatType()),
    ("total_amount", FloatType()),
]

TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = StructType([StructField(n, t, True) for n, t in TRIP_FIELDS])

# Landed trip records carry the monthly file each row arrived in.
SOURCE_FILE = "source_file"
RECORD_COLUMNS = TRIP_COLUMNS + [SOURCE_FILE]
RECORD_SCHEMA = StructType(TRIP_SCHEMA.fields + [StructField(SOURCE_FILE, StringType(), True)])

TIME_COLUMNS = ["pickup_datetime", "dropoff_datetime"]
STRING_COLUMNS = [n for n, t in TRIP_FIELDS if isinstance(t, StringType)]
NUMERIC_COLUMNS = [n for n, t in TRIP_FIELDS if isinstance(t, (IntegerType, FloatType))]
# Columns of the quality report: every trip field except the two timestamps.
PROFILE_COLUMNS = [n for n in TRIP_COLUMNS if n not in TIME_COLUMNS]
COORDINATE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# The eleven trip columns kept for analysis after cleaning.
ANALYSIS_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

SIDES = ("pickup", "dropoff")


def lon_col(side: str) -> str:
    return f"{side}_longitude"


def lat_col(side: str) -> str:
    return f"{side}_latitude"
