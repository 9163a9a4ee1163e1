"""Split names, key columns and placeholder values shared by all tables."""

TRAIN = "train"
VAL = "val"
TEST = "test"
SPLITS = (TRAIN, VAL, TEST)

# A snapshot is the graph of one time window in one split.
SNAPSHOT = ("split", "window_start")
WINDOW = ("window_start",)

# Flows are sorted by timestamp, with ties within a second broken by input order.
TIME_ORDER = ("ts", "row_id")

# When a dataset combines several inputs, this column holds each input's 0-based index in collection order.
COLLECTION = "collection"

# Identifier columns that can trace an output row back to its input row.
IDENTITY = (COLLECTION, "row_id", "file_name", "record_no")

# Placeholder for a missing label, address or payload.
MISSING_TEXT = "nan"
