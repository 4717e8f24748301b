import random
from collections import Counter

import pytest

from orderloom.operators import timeline
from orderloom.operators.timeline import as_of_join, with_next_time
from tests.support import collect_multiset, make_df

TIME_SPAN = 300


@pytest.fixture(params=[3, 20], ids=["sliced", "whole"], autouse=True)
def slice_bits(request, monkeypatch):
    monkeypatch.setattr(timeline, "SLICE_BITS", request.param)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    event_counts = {"hot": 150, "rare": 4, "single": 1}
    return [
        (key, time, rng.choice([None, time]))
        for key, num_events in event_counts.items()
        for time in rng.sample(range(-100, 200), num_events)
    ]


def test_with_next_time_adds_next_event_time_per_key(events):
    result_df = with_next_time(
        make_df("key string, time bigint, value int", *events),
        ["key"],
        "time",
        "next",
        TIME_SPAN,
    )
    assert collect_multiset(result_df) == Counter(
        (
            key,
            time,
            value,
            min((t for k, t, _ in events if k == key and t > time), default=None),
        )
        for key, time, value in events
    )


def test_as_of_join_returns_latest_non_null_value_at_or_before_row_time(events):
    times = [*range(-110, 210, 7), 2**63 - 1]
    lookups = [
        (key, time) for key in ("hot", "rare", "unknown", None) for time in times
    ] * 2
    expected = Counter()
    for key, time in lookups:
        if prior_values := [
            value
            for k, t, value in events
            if k == key and t <= time and value is not None
        ]:
            expected[key, time, max(prior_values)] += 1
    lookups_df = make_df("key string, time bigint", *lookups)
    history_df = make_df("key string, time bigint, value int", *events)
    assert (
        collect_multiset(
            as_of_join(lookups_df, history_df, ["key"], "time", "value", TIME_SPAN)
        )
        == expected
    )
