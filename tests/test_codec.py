"""Message codec: validation reasons, decoded values and encode/decode round trips."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import types as T

from encore.functions import codec
from encore.functions.codec import decode_fields, encode_value, reject_reason

CASES = [
    # value, expected reason, expected (user, song, count, tid)
    ("(148.0,25.0,3.0,17)", None, (148, 25, 3.0, 17)),
    ("148.0,25.0,3.0,17", None, (148, 25, 3.0, 17)),
    ("148,25,3.0,17", None, (148, 25, 3.0, 17)),
    ("1.48E2,25,3,17", None, (148, 25, 3.0, 17)),
    ("1.2345678E7,2,3,4", None, (12345678, 2, 3.0, 4)),
    ("1,2,3,4,5", None, (1, 2, 3.0, 4)),
    ("0,0,-1.0,9223372036854775807", None, (0, 0, -1.0, 9223372036854775807)),
    ("2147483647,1,2.5,1", None, (2147483647, 1, 2.5, 1)),
    ("1,2,3", "fields", None),
    ("(1305,259)", "fields", None),
    ("a,2,3,4", "code", None),
    ("x346,367,1.0,549755824794", "code", None),
    ("2147483648,1,1,1", "code", None),
    ("-1,1,1,1", "code", None),
    ("1.5,2,3,4", "code", None),
    ("NaN,2,3,4", "code", None),
    (" 1,2,3,4", "code", None),
    ("1,2,,4", "count", None),
    ("1,2,NaN,4", "count", None),
    ("1,2,Infinity,4", "count", None),
    ("1,2,1e400,4", "count", None),
    ("1,2,3,4.0", "tid", None),
    ("1,2,3,9223372036854775808", "tid", None),
    ("1,2,3, 4", "tid", None),
    ("(1,2,3,4", "bracket", None),
    ("1,2,3,4)", "bracket", None),
    ("413;254;41.0;549755817429", "fields", None),
    ("ping", "fields", None),
    ("", "empty", None),
    (None, "empty", None),
]


def test_reasons_and_values(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CASES], "value string")
    rows = df.select("value", reject_reason("value").alias("reason"),
                     *decode_fields("value")).collect()
    for row, (value, reason, decoded) in zip(rows, CASES):
        assert row["reason"] == reason, (value, row["reason"])
        if decoded:
            assert (row["newuserid"], row["newsongid"], row["listen_count"], row["tid"]) == decoded


def test_plain_decoder_rejects_brackets(spark):
    df = spark.createDataFrame([("(1,2,3,4)",), ("1,2,3,4",)], "value string")
    reasons = [r[0] for r in df.select(reject_reason("value", allow_brackets=False)).collect()]
    assert reasons == ["bracket", None]


def test_encoding_layouts(spark):
    df = spark.createDataFrame([(148, 25, 3.0, 17), (1, 2, 2.5, 9), (0, 7, -1.0, 3),
                                (5, 6, 12345678.0, 1)],
                               "u int, s int, c double, t bigint")
    plain = [r[0] for r in df.select(encode_value("u", "s", "c", "t")).collect()]
    tuple_ = [r[0] for r in df.select(encode_value("u", "s", "c", "t", brackets=True)).collect()]
    assert plain == ["148,25,3.0,17", "1,2,2.5,9", "0,7,-1.0,3", "5,6,12345678.0,1"]
    assert tuple_[0] == "(148,25,3.0,17)"


def test_encoding_null_field_gives_no_value(spark):
    df = spark.createDataFrame([(1, None, 3.0, 4)], "u int, s int, c double, t bigint")
    assert df.select(encode_value("u", "s", "c", "t")).first()[0] is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**31 - 1), st.integers(0, 2**31 - 1),
                          st.floats(allow_nan=False, allow_infinity=False, width=64),
                          st.integers(-2**63, 2**63 - 1)), min_size=1, max_size=20),
       st.booleans())
def test_round_trip(spark, events, brackets):
    schema = T.StructType([T.StructField("u", T.IntegerType()), T.StructField("s", T.IntegerType()),
                           T.StructField("c", T.DoubleType()), T.StructField("t", T.LongType())])
    df = spark.createDataFrame(events, schema)
    encoded = df.select("*", encode_value("u", "s", "c", "t", brackets=brackets).alias("v"))
    decoded = encoded.select("u", "s", "c", "t", reject_reason("v").alias("reason"),
                             *decode_fields("v")).collect()
    for r in decoded:
        assert r["reason"] is None
        assert (r["newuserid"], r["newsongid"], r["tid"]) == (r["u"], r["s"], r["t"])
        assert r["listen_count"] == r["c"] or (math.isnan(r["c"]) and math.isnan(r["listen_count"]))


def test_line_breaks_in_a_field_are_rejected(spark):
    values = [",".join(f + end if i == k else f for i, f in enumerate(["1", "2", "3.0", "17"]))
              for k in range(4) for end in ("\n", "\r")]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert rows.select(codec.reject_reason("value").alias("r")).where("r is null").isEmpty()
