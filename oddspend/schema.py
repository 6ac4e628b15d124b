"""Column names, data types and constants shared across the library."""

TRANSACTION_COLUMN_TYPES = {
    "timestamp": "timestamp_ntz",
    "user_id": "string",
    "txn_type": "string",
    "txn_amount": "double",
    "location": "string",
    "device": "string",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_COLUMN_TYPES)
TXN_ID = ("txn_id",)
LINE_KEY = ("file_name", "line_no")

CATEGORY_COLUMNS = ("txn_type", "location", "device")

# Order matters: when two features are correlated, feature selection keeps the earlier one.
NUMERIC_FEATURES = (
    "txn_amount",
    "avg_user_transaction_amount",
    "std_user_transaction_amount",
    "user_max_transaction_amount",
    "transaction_type_entropy",
    "hour_of_day_sin",
    "hour_of_day_cos",
    "day_of_week",
    "is_weekend",
    "is_night",
    "time_since_last_txn",
    "txn_count_24hr",
    "location_change_freq",
    "is_new_location",
    "geo_device_mismatch",
    "amount_zscore",
    "amount_to_avg_ratio",
)
FLAG_FEATURES = ("is_weekend", "is_night", "is_new_location", "geo_device_mismatch")

# The parser's placeholder for a missing location or device, and the null token used by upstream systems.
NO_DATA = "No data"
MISSING_TOKEN = "None"

ANOMALY = -1
NORMAL = 1
NOISE = -1
