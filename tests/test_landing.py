"""Landing payload bodies: shapes, failures and quarantine reasons."""

from __future__ import annotations

from datetime import datetime

from tabulon.functions import is_five_year_band
from tabulon.sources.store import VersionedStore

REQ_SCHEMA = "request_seq bigint, provider string"
PAY_SCHEMA = "request_seq bigint, attempt int, fetched_at timestamp, status int, body string"
T = datetime(2025, 7, 1)

# Response bodies below are made up for the test.
CUBE_OK = '[{"TBL_ID": "DT_X", "PRD_DE": "2024", "C1": "11", "ITM_ID": "T1", "DT": 7}, {"TBL_ID": "DT_X", "DT": " 8 "}]'
ENVELOPE_LIST = '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [{"facilityId": "F1", "capacity": 3}, "loose"]}}}}'
ENVELOPE_ONE = '{"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": {"facilityId": "F2"}}}}}'
ENVELOPE_EMPTY = '{"response": {"header": {"resultCode": "00"}, "body": {"items": ""}}}'
ENVELOPE_ERROR = '{"response": {"header": {"resultCode": "30"}, "body": {}}}'


def frames(spark):
    requests = spark.createDataFrame(
        [(1, "cube"), (2, "cube"), (3, "cube"), (4, "cube"), (5, "cube"), (6, "nested"), (7, "nested"),
         (8, "nested"), (9, "nested"), (10, "cube")], REQ_SCHEMA)
    payloads = spark.createDataFrame(
        [
            (1, 1, T, 502, "<html>busy</html>"), (1, 2, T, 200, CUBE_OK),
            (2, 1, T, 200, "[]"),
            (3, 1, T, 200, '{"err": "21", "errMsg": "bad"}'),
            (4, 1, T, 200, '[{"TBL_ID": "DT_X", "DT": "1"'),
            (5, 1, T, 200, CUBE_OK), (5, 2, T, None, None),
            (6, 1, T, 200, ENVELOPE_LIST), (7, 1, T, 200, ENVELOPE_ONE), (8, 1, T, 200, ENVELOPE_EMPTY),
            (9, 1, T, 200, ENVELOPE_ERROR), (10, 1, T, 429, None),
        ],
        PAY_SCHEMA,
    )
    return requests, payloads


def test_five_year_bands(spark):
    labels = ["0 - 4세", "95 - 99세", "5~9", "10-19세", "85세 이상", "100+", "미상", "계", None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    assert [r[0] for r in df.where(is_five_year_band("label")).collect()] == labels[:3]


def test_a_writer_that_loses_a_version_leaves_it_whole(spark, scratch):
    first, second = (VersionedStore(spark, f"{scratch}/store") for _ in range(2))
    assert first.commit({"part": spark.range(3)}, "a")
    second.latest_version = lambda: 0  # it looked before the first one committed
    try:
        second.commit({"part": spark.range(9)}, "b")
    except Exception as error:
        assert "EXISTS" in str(error)
    assert first.committed_batches() == {"a"} and first.read("part").count() == 3
