"""Small feeds built by the tests, in the shape of a change feed."""

from __future__ import annotations

import datetime as dt

FEED_DDL = "id INT, note STRING, a INT, _change_type STRING, _commit_version BIGINT, _commit_timestamp TIMESTAMP_NTZ"


def day(v: int) -> dt.datetime:
    """Version v commits at midnight on day v of January 2024."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=v - 1)


def ins(i, a, v, note="n", ts=None):
    return (i, note, a, "insert", v, ts or day(v))


def upd(i, a_old, a_new, v, note_old="n", note_new="n", ts=None):
    return [
        (i, note_old, a_old, "update_preimage", v, ts or day(v)),
        (i, note_new, a_new, "update_postimage", v, ts or day(v)),
    ]


def dele(i, a, v):
    return (i, "n", a, "delete", v, day(v))
