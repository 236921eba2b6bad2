"""Names and types of the event and label tables, and of the fitted encoders.

Every operator takes column names as arguments; the constants here are the
defaults for the bank's card and banking event logs.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER = "customer_id"
EVENT = "event_id"
TIME = "event_dttm"
SESSION = "session_id"
AMOUNT = "operaton_amt"  # spelled as the source system delivers it
TARGET = "target"
LABEL_TIME = "label_dttm"

EVENT_KEYS = (CUSTOMER, EVENT)

# The 21 columns of a raw event split, in stored order, with their Spark types.
RAW_EVENT_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("customer_id", T.LongType()),
    ("event_id", T.LongType()),
    ("event_dttm", T.StringType()),
    ("session_id", T.LongType()),
    ("operaton_amt", T.DoubleType()),
    ("mcc_code", T.StringType()),
    ("event_desc", T.IntegerType()),
    ("event_type_nm", T.StringType()),
    ("channel_indicator_type", T.IntegerType()),
    ("channel_indicator_sub_type", T.IntegerType()),
    ("currency_iso_cd", T.IntegerType()),
    ("pos_cd", T.IntegerType()),
    ("accept_language", T.StringType()),
    ("browser_language", T.StringType()),
    ("timezone", T.IntegerType()),
    ("operating_system_type", T.IntegerType()),
    ("device_system_version", T.StringType()),
    ("phone_voip_call_state", T.ByteType()),
    ("web_rdp_connection", T.ByteType()),
    ("compromised", T.StringType()),
    ("developer_tools", T.ByteType()),
)

RAW_EVENT_NAMES = tuple(name for name, _ in RAW_EVENT_COLUMNS)

LABEL_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("customer_id", T.LongType()),
    ("event_id", T.LongType()),
    ("target", T.IntegerType()),
    ("label_dttm", T.TimestampNTZType()),
)

# The event splits of one modelling cycle, in time order.
SPLITS = ("pretrain_events", "train_events", "pretest_events", "test_events")
FIT_SPLITS = ("pretrain_events", "train_events", "pretest_events")
LABELS = "train_labels"

# The eleven category columns that get a frequency table of their own.
CATEGORY_COLUMNS = (
    "mcc_code",
    "event_desc",
    "event_type_nm",
    "channel_indicator_type",
    "channel_indicator_sub_type",
    "currency_iso_cd",
    "pos_cd",
    "accept_language",
    "browser_language",
    "timezone",
    "operating_system_type",
)

# Frequency tables: output name -> key columns. The name is also the count column.
FREQUENCY_TABLES: dict[str, tuple[str, ...]] = {
    "mcc_freq": ("mcc_code",),
    "event_desc_freq": ("event_desc",),
    "event_type_freq": ("event_type_nm",),
    "channel_freq": ("channel_indicator_type",),
    "subchannel_freq": ("channel_indicator_sub_type",),
    "currency_freq": ("currency_iso_cd",),
    "pos_freq": ("pos_cd",),
    "accept_lang_freq": ("accept_language",),
    "browser_lang_freq": ("browser_language",),
    "timezone_freq": ("timezone",),
    "os_freq": ("operating_system_type",),
    "event_type_hour_freq": ("event_type_nm", "hour"),
    "mcc_channel_freq": ("mcc_code", "channel_indicator_type"),
    "mcc_timezone_freq": ("mcc_code", "timezone"),
    "os_channel_freq": ("operating_system_type", "channel_indicator_type"),
    "mcc_currency_freq": ("mcc_code", "currency_iso_cd"),
}

# Columns that get a target-mean encoding.
TARGET_ENCODED_COLUMNS = ("mcc_code", "event_type_nm", "channel_indicator_type", "pos_cd")

# Device risk flags profiled against the fraud rate.
RISK_FLAG_COLUMNS = ("web_rdp_connection", "compromised", "developer_tools", "phone_voip_call_state")


def rare_flag_name(keys: tuple[str, ...]) -> str:
    """Name of the rarity flag for a frequency table with these key columns."""
    return "_".join(keys) + "_is_rare"
