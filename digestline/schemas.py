"""Declared record shapes.

Every source is read with an explicit schema: CRM exports carry a dynamic
attribute set, so a column that one export lacks is filled with NULL rather
than inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LINK = T.StructType(
    [
        T.StructField("Id", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("LogicalName", T.StringType()),
    ]
)

# Columns shared by the three activity exports, in export order.
ACTIVITY_COMMON = [
    T.StructField("activityid", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("regardingobjectid", LINK),
    T.StructField("createdon", T.TimestampType()),
    T.StructField("modifiedon", T.TimestampType()),
    T.StructField("statecode", T.IntegerType()),
]

EMAIL_EXTRA = [
    T.StructField("sender", T.StringType()),
    T.StructField("torecipients", T.StringType()),
    T.StructField("directioncode", T.BooleanType()),
]
TASK_EXTRA = [
    T.StructField("prioritycode", T.IntegerType()),
    T.StructField("scheduledend", T.TimestampType()),
    T.StructField("percentcomplete", T.IntegerType()),
]
PHONECALL_EXTRA = [
    T.StructField("phonenumber", T.StringType()),
    T.StructField("directioncode", T.BooleanType()),
    T.StructField("actualdurationminutes", T.IntegerType()),
]

ACTIVITY_TYPES = ("email", "task", "phonecall")

EXPORT_SCHEMAS = {
    "email": T.StructType(ACTIVITY_COMMON + EMAIL_EXTRA),
    "task": T.StructType(ACTIVITY_COMMON + TASK_EXTRA),
    "phonecall": T.StructType(ACTIVITY_COMMON + PHONECALL_EXTRA),
}

# Event on either topic, as captured from the broker.
CAPTURED_EVENT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
    ]
)

# Body of a topic-1 event, in published field order.
TOUCHPOINT_BODY_FIELDS = ["entryTime", "customerId", "regarding", "subject", "description"]
TOUCHPOINT_BODY = T.StructType([T.StructField(f, T.StringType()) for f in TOUCHPOINT_BODY_FIELDS])

# The landed touchpoint table.
TOUCHPOINT_TABLE = T.StructType(
    [T.StructField(f, T.StringType()) for f in TOUCHPOINT_BODY_FIELDS + ["activityid"]]
)

# Body of a topic-2 event and the served feedback table share one shape.
FEEDBACK_FIELDS = ["Customer", "customerId", "GeneratedText", "imageUrl"]
FEEDBACK_BODY = T.StructType([T.StructField(f, T.StringType()) for f in FEEDBACK_FIELDS])
FEEDBACK_TABLE = FEEDBACK_BODY

FEEDBACK_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Answers to by-id requests.
FEEDBACK_ANSWER = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("Customer", T.StringType()),
        T.StructField("GeneratedText", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
    ]
)

# The stored table behind by-id lookups; ``bucket`` is the folder.
LOOKUP_TABLE = T.StructType(
    [*FEEDBACK_TABLE.fields, T.StructField("generated_at", T.TimestampType()), T.StructField("bucket", T.IntegerType())]
)

# When each image of the served feedback was generated.
IMAGE_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
    ]
)

# Reject reasons written to quarantine tables.
UNLINKED = "unlinked"
UNNAMED = "unnamed"
EMPTY_SUMMARY = "empty_summary"
MALFORMED_JSON = "malformed_json"
OVERSIZED = "oversized"
MISSING_CUSTOMER_ID = "missing_customer_id"
MISSING_IMAGE_URL = "missing_image_url"
