"""Fixed schemas of the inputs and of the typed records the jobs exchange."""

from pyspark.sql import types as T

# Exported listens: one row per listen record.
LISTENS = T.StructType([
    T.StructField("tid", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("listen_count", T.DoubleType()),
])

# Song catalogue export.
CATALOGUE = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# A listen event as stored in the event log (codes instead of raw ids).
EVENT = T.StructType([
    T.StructField("newuserid", T.IntegerType()),
    T.StructField("newsongid", T.IntegerType()),
    T.StructField("listen_count", T.DoubleType()),
    T.StructField("tid", T.LongType()),
])

# A stored event document: the event plus the store's document id.
EVENT_DOCUMENT = T.StructType([T.StructField("_id", T.StringType())] + EVENT.fields)

# A message as a broker source delivers it, key and value already decoded to text.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
])

# Columns that identify one message; redeliveries repeat them.
MESSAGE_KEY = ["topic", "partition", "offset"]

EVENT_COLUMNS = [f.name for f in EVENT.fields]
