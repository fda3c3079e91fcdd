"""Parsing of review messages: good payloads kept, every kind of bad one quarantined."""

from tessera.plans import review_models as RM


def test_parse_messages_splits_good_and_bad(spark):
    # Made-up topic payloads, including deliberately broken ones.
    payloads = [
        (1, b'{"reviewTS": "great sturdy bag"}'),
        (2, b'{"reviewTS": "awful", "stars": 1}'),
        (3, None),
        (4, b'{"reviewTS": "cut off'),
        (5, b"null"),
        (6, b'{"review": "wrong field"}'),
        (7, b'{"reviewTS": null}'),
        (8, '{"reviewTS": "café ok"}'.encode("utf-8")),
    ]
    df = spark.createDataFrame(payloads, "msg_offset long, value binary")
    good, bad = RM.parse_messages(df)
    assert sorted((r["msg_offset"], r["review_text"]) for r in good.collect()) == [
        (1, "great sturdy bag"), (2, "awful"), (8, "café ok"),
    ]
    assert sorted(r["msg_offset"] for r in bad.collect()) == [3, 4, 5, 6, 7]
