"""The replay of past alerts against the weekly alerts run for single Sundays."""

import datetime as dt
import random

import pytest
from builders import D, posts

from muster import jobs


@pytest.fixture(scope="module")
def history(spark, sf001):
    rows = jobs.site_q_digest_history(spark, sf001).collect()
    return {(r["recipient"], r["as_of"]): (r["alerted"], r["returned"], r["lapsed"], r["lapsed_returned"]) for r in rows}


def test_counts_are_nested(history):
    assert all(a >= r and a >= l >= lr and r >= lr for a, r, l, lr in history.values())
    assert max(as_of for _, as_of in history) == D(2023, 5, 28)
