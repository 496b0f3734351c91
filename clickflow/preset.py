"""The ad-impression preset: column names, defaults, OS rules and orders.

Operators take columns and rules as arguments; the values below are the ones
the click model was designed around, gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fields of an impression, in the order the raw tables hold them.
RAW_COLUMNS = [
    "impid", "appOrSite", "bidfloor", "city", "exchange", "interests", "media",
    "network", "os", "publisher", "size", "timestamp", "type", "user",
]
LABEL = "label"

IMPRESSION_SCHEMA = T.StructType([
    T.StructField("impid", T.StringType()),
    T.StructField("appOrSite", T.StringType()),
    T.StructField("bidfloor", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("size", T.ArrayType(T.LongType())),
    T.StructField("timestamp", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("user", T.StringType()),
])
LABELLED_SCHEMA = T.StructType(IMPRESSION_SCHEMA.fields + [T.StructField(LABEL, T.BooleanType())])

# The 11 categorical features, in the order they enter the feature vector.
CATEGORICAL_FEATURES = [
    "appOrSite", "os", "network", "exchange", "interests", "media",
    "publisher", "size", "type", "user", "city",
]
# The numeric feature that closes the vector.
NUMERIC_FEATURE = "bidfloor"
# Names of the 12 model inputs, as reported next to the coefficients.
MODEL_TERMS = CATEGORICAL_FEATURES + [NUMERIC_FEATURE]

# Text placed where a categorical value is missing.
MISSING_TEXT = "N/A"
# The literal text some producers write for a missing value.
NULL_LITERAL = "null"
# Channel codes: exactly "app" and exactly "site"; anything else is unknown.
CHANNEL_CODES = {"app": 1.0, "site": 0.0}
UNKNOWN_CHANNEL = -1.0

# Operating-system families. First matching rule wins.
# 1. lower-cased value equals one of these words: that word
OS_EXACT_LOWER = ["android", "ios"]
# 2. value equals one of these, case-sensitive: "windows phone"
OS_WINDOWS_PHONE_SPELLINGS = ["WindowsMobile", "Windows Mobile OS", "WindowsPhone", "Windows Phone OS"]
OS_WINDOWS_PHONE = "windows phone"
# 3. lower-cased value equals "windows": "windows"
OS_WINDOWS = "windows"
# 4. lower-cased value contains one of these words, tried in this order: that word
OS_CONTAINS_LOWER = ["bada", "rim", "symbian", "webos", "blackberry"]

# Interest lists: codes of the IAB content taxonomy are kept.
INTEREST_MARKER = "IAB"
INTEREST_SEPARATOR = ","
# A sub-category suffix: a hyphen and one digit (the default rule), or the whole suffix.
SUBCATEGORY_ONE_DIGIT = "-[0-9]"
SUBCATEGORY_WHOLE = "-[0-9]+"

# Training split: a row trains when md5("<seed>:<impid>") falls in the first 80%.
SPLIT_SEED = 123
SPLIT_BUCKETS = 10000
SPLIT_TRAIN_BUCKETS = 8000

# Solver settings of the click model.
MAX_ITER = 100
TOLERANCE = 1e-6
DECISION_THRESHOLD = 0.5

# Column order of the exported prediction CSV; bidFloor is the export's spelling.
EXPORT_COLUMNS = [
    "label", "appOrSite", "bidFloor", "city", "exchange", "impid", "interests",
    "media", "network", "os", "publisher", "size", "timestamp", "type", "user",
]

# Epoch values at or above this are milliseconds written by mistake.
MILLISECONDS_FLOOR = 100_000_000_000
