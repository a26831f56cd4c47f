"""Decoding rules, reject reasons and JSON encoding on rows built here.

The payloads below are made up for the tests; several are deliberately broken.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import make_log
from tidelog.functions import codec
from tidelog.schemas import CUSTOMER, LOGIN, ORDER

ORDER_CASES = [
    # (value, expected reason, expected fields (orderId, eventType, customerId), tombstone)
    ('{"orderId":"o1","eventType":"RAISED","customerId":"c1"}', None, ("o1", "RAISED", "c1"), False),
    ('{"customerId":"c1","orderId":"o1","eventType":"UPDATED","extra":{"deep":[1,2]}}', None,
     ("o1", "UPDATED", "c1"), False),
    ('{"orderId":"o1"}', None, ("o1", None, None), False),
    ('{"orderId":null,"eventType":null,"customerId":null}', None, (None, None, None), False),
    ('{"orderId":12,"eventType":"RAISED","customerId":true}', None, ("12", "RAISED", "true"), False),
    ('{"orderId":"\\u00e9t\\u00e9 ","eventType":"RAISED","customerId":" C1"}', None,
     ("été ", "RAISED", " C1"), False),
    ('{"orderId":12.50,"eventType":"UPDATED","customerId":1.0}', None, ("12.50", "UPDATED", "1.0"), False),
    ('{"orderId":1e5 , "customerId":-0.10E+2}', None, ("1e5", None, "-0.10E+2"), False),
    ('{"orderId":123456789012345678901234567890123456789012,"x":[1,-2,{"y":3}]}', None,
     ("123456789012345678901234567890123456789012", None, None), False),
    ('{"customerId":"a","x":1,"x":2}', None, (None, None, "a"), False),
    ('{"customerId":"a","customerId":7}', None, (None, None, "7"), False),
    ('{"x":"say \\"customerId\\":5, 6","customerId":"5: 6","orderId":1}', None, ("1", None, "5: 6"), False),
    ('{"orderId":01}', "not_json", None, False),
    ('{"orderId":1.}', "not_json", None, False),
    ('{"x":1,2:3}', "not_json", None, False),
    ('{"x":1,"y":-}', "not_json", None, False),
    ('{"x":' + "[1," * 40 + "2" + "]" * 40 + ',"y":"' + "a1 \\n" * 3000 + '","orderId":4}', None, ("4", None, None), False),
    (None, None, (None, None, None), True),
    ("null", None, (None, None, None), True),
    ("  null\n", None, (None, None, None), True),
    (b'{"orderId":"\xff\xfe"}', "invalid_utf8", None, False),
    ("", "blank", None, False),
    ("  \t ", "blank", None, False),
    ('{"orderId":"o1"', "not_json", None, False),
    ("{'orderId':'o1'}", "not_json", None, False),
    ("not json", "not_json", None, False),
    ("null x", "not_json", None, False),
    ('{"orderId":"o1"} trailing', "not_json", None, False),
    ('{"orderId":"o1"},{"orderId":"o2"}', "not_json", None, False),
    ('{"orderId":"o1"},"#end#"', "not_json", None, False),
    ("[1,2]", "not_object", None, False),
    ('"text"', "not_object", None, False),
    ("42", "not_object", None, False),
    ("true", "not_object", None, False),
    ('{"customerId":{"first":"A"}}', "bad_field", None, False),
    ('{"orderId":["a"]}', "bad_field", None, False),
    ('{"orderId":"o1","eventType":"raised"}', "bad_enum", None, False),
    ('{"orderId":"o1","eventType":"SHIPPED"}', "bad_enum", None, False),
    ('{"orderId":"o1","eventType":0}', "bad_enum", None, False),
    ('{"orderId":"o1","eventType":"RAISED "}', "bad_enum", None, False),
]


def test_order_reasons_and_fields(spark):
    raw = make_log(spark, [(i, i, f"k{i}", v) for i, (v, *_rest) in enumerate(ORDER_CASES)], "order-events-v1")
    got = {r["offset"]: r for r in codec.decode(raw, ORDER).collect()}
    for i, (value, reason, fields, tomb) in enumerate(ORDER_CASES):
        row = got[i]
        assert row["reason"] == reason, (value, row["reason"])
        if reason is None:
            assert row["tombstone"] == tomb, value
            assert (row["orderId"], row["eventType"], row["customerId"]) == fields, value


def test_split_covers_every_record(spark):
    raw = make_log(spark, [(i, i, None if i % 3 == 0 else "k", v) for i, (v, *_r) in enumerate(ORDER_CASES)],
                   "order-events-v1")
    good, bad = codec.split(raw, ORDER)
    assert good.count() + bad.count() == raw.count()
    # NULL keys never make a record malformed by themselves.
    assert good.filter(F.col("key").isNull()).count() > 0


def test_customer_and_login_fields(spark):
    raw = make_log(spark, [
        (0, 0, "c1", '{"customerId":"c1","customerName":"  Ada  Lovelace "}'),
        (1, 1, "c2", '{"customerName":"\\u5f20\\u4f1f \U0001F600"}'),
        (2, 2, "c3", '{"customerId":"c3","customerName":{"x":1}}'),
    ], "customer-events-v1")
    rows = {r["offset"]: r for r in codec.decode(raw, CUSTOMER).collect()}
    assert rows[0]["customerName"] == "  Ada  Lovelace "
    assert rows[1]["customerName"] == "张伟 \U0001F600" and rows[1]["customerId"] is None
    assert rows[2]["reason"] == "bad_field"
    logins = make_log(spark, [(0, 0, "u", '{"userId":["u"]}'), (1, 1, "u", '{"userId":7}')], "login-events-v1")
    rows = {r["offset"]: r for r in codec.decode(logins, LOGIN).collect()}
    assert rows[0]["reason"] == "bad_field" and rows[1]["userId"] == "7"


def test_encode_json_escapes_and_nulls(spark):
    import json

    names = ['Ada "Q" L', "back\\slash", "tab\there", "Émilie 张 \U0001F600", None, "line\nbreak"]
    df = spark.createDataFrame([(f"o{i}", n) for i, n in enumerate(names)], "orderId string, customerName string")
    out = df.select("orderId", "customerName", codec.encode_json("orderId", "customerName").alias("v")).collect()
    for r in out:
        assert r["v"].startswith('{"orderId":'), r["v"]
        assert json.loads(r["v"]) == {"orderId": r["orderId"], "customerName": r["customerName"]}
        assert "\\u00c9" not in r["v"]
    assert [r["v"] for r in out if r["customerName"] is None] == ['{"orderId":"o4","customerName":null}']


def test_plain_objects_are_read_without_the_parser(spark):
    values = ['{"userId":"u1"}', '{ "x" : "userId" ,\n"userId":"é: 1"}', '{"userId":"a","userId":""}', '{"other":"u"}',
              '{"userId":"a\\nb"}', '{"userId":7}', '{"userId":"tab\there"}', '{"userId":"u1"}\n', '{"userId":"u1",}',
              '{"userId":"' + "long" * 1000 + '"}']
    raw = make_log(spark, [(i, i, "u", v) for i, v in enumerate(values)], "login-events-v1")
    parsed = codec._parsed(raw, LOGIN.fields).where(F.col("_json").isNotNull())
    assert {r.offset for r in parsed.select("offset").collect()} == {4, 5, 7, 9}
    got = {r.offset: (r.userId, r.reason) for r in codec.decode(raw, LOGIN).collect()}
    assert [got[i] for i in range(9)] == [
        ("u1", None), ("é: 1", None), ("", None), (None, None), ("a\nb", None), ("7", None),
        (None, "not_json"), ("u1", None), (None, "not_json")]
    assert got[9] == ("long" * 1000, None)
