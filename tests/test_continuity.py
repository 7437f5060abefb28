import pytest

from slotledger.errors import AppendCancelled
from slotledger.plans.continuity import Continuity, append_with_policy, compare_days
from slotledger.rules import RunOptions
from slotledger.sources.tables import create_small_df
from tests.support import assert_rows_equal, march


def between(history_days: list[int], feed_days: list[int]) -> Continuity:
    return Continuity.between(
        [None, *map(march, history_days)], [None, *map(march, feed_days)]
    )


@pytest.mark.parametrize(
    ("history", "feed", "day_diff", "status"),
    [
        ([1, 2], [3, 9], 1, "contiguous"),
        ([1, 3], [3, 4], 0, "overlap"),
        ([5], [1], -4, "overlap"),
        ([1], [3], 2, "gap"),
        ([], [3], None, "contiguous"),
        ([1], [], None, "contiguous"),
    ],
)
def test_status_depends_only_on_boundary_dates(history, feed, day_diff, status):
    continuity = between(history, feed)
    assert (continuity.day_diff, continuity.status) == (day_diff, status)


def test_overlap_or_gap_without_policy_raises_with_both_dates():
    with pytest.raises(AppendCancelled, match="overlap.*2018-03-04.*2018-03-03"):
        between([4], [3]).enforce(RunOptions(on_gap="continue"))
    with pytest.raises(AppendCancelled, match="gap.*2018-03-01.*2018-03-03"):
        between([1], [3]).enforce(RunOptions(on_overlap="replace"))
    between([2], [3]).enforce(RunOptions())


@pytest.mark.parametrize("policy", [{"on_overlap": "merge"}, {"on_gap": "keep"}])
def test_rejects_unknown_policy(policy):
    with pytest.raises(ValueError, match="not a valid"):
        RunOptions(**policy)


@pytest.mark.parametrize(
    ("policy", "survivor"), [("keep", "stored"), ("replace", "new")]
)
def test_overlap_policy_keeps_or_replaces_entire_days(spark, policy, survivor):
    existing_rows = [(march(1), "stored"), (march(2), "stored"), (None, "stored")]
    history = create_small_df(spark, existing_rows, "dt date, v string")
    batch = create_small_df(
        spark, [(1, march(n), "new") for n in (2, 3)], "x int, dt date, v string"
    )
    result = append_with_policy(
        history, batch, compare_days(history, batch), RunOptions(on_overlap=policy)
    )
    assert_rows_equal(
        result,
        [existing_rows[0], existing_rows[2], (march(2), survivor), (march(3), "new")],
    )
