"""Tests for the four split strategies against hand-computed cases. Windows are zero-indexed."""

import logging
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.errors import InputError
from flowloom.names import SPLITS
from flowloom.operators.splits.blocks import (
    BlockRules,
    segment_blocks,
    segment_blocks_by_coverage,
    select_block,
    split_capacities,
)
from flowloom.operators.splits.by_file import split_by_file
from flowloom.operators.splits.chronological import floor_fraction, split_chronological
from flowloom.operators.splits.coverage import CoverageRules, assign_windows
from flowloom.operators.splits.fallback import resplit_at, find_validation_boundary
from flowloom.operators.splits.stratified import (
    get_majority_class,
    split_stratified,
    compute_stratum_quotas,
    assign_window_strata,
)
from flowloom.runtime.staging import local_table
from tests.support import collect_column, minute


def create_ranked_windows(spark, n):
    rows = [(minute(rank), rank) for rank in range(n)]
    return local_table(spark, rows, "window_start timestamp_ntz, window_rank long")


@pytest.mark.parametrize(
    "n, sizes",
    [(10, (8, 1, 1)), (7, (5, 1, 1)), (5, (4, 0, 1)), (1, (0, 0, 1)), (0, (0, 0, 0))],
)
def test_chronological_split_applies_fractions_to_window_count(spark, n, sizes):
    windows = split_chronological(create_ranked_windows(spark, n))
    assert collect_column(windows, "split", by="window_rank") == [
        split for split, k in zip(SPLITS, sizes) for _ in range(k)
    ]
    assert collect_column(windows, "snapshot_idx", by="window_rank") == [
        index for k in sizes for index in range(k)
    ]


def test_floor_fraction_avoids_floating_point_error():
    assert floor_fraction(90, 0.7) == 63


def test_single_attack_flow_determines_stratum(spark):
    counts = [
        (0, 1, 99),
        (0, 2, 1),
        (1, 1, 5),
        (2, 2, 2),
        (2, 0, 2),
        (3, 0, 1),
        (3, 2, 3),
    ]
    rows = [(minute(window), label_id, n) for window, label_id, n in counts]
    strata = assign_window_strata(
        local_table(
            spark, rows, "window_start timestamp_ntz, label_id long, n_flows long"
        ),
        1,
    )
    assert collect_column(strata, "stratum", by="window_start") == [2, 1, 0, 2]


def test_majority_class_breaks_ties_by_lowest_id(spark):
    classes = local_table(
        spark,
        [(2, "c", 7), (1, "b", 7), (0, "a", 6)],
        "label_id long, label string, n_flows long",
    )
    assert get_majority_class(classes) == (1, "b")


def test_stratum_quotas():
    assert compute_stratum_quotas({0: 80, 1: 10, 2: 10}) == {
        0: (64, 8, 8),
        1: (8, 1, 1),
        2: (8, 1, 1),
    }
    assert compute_stratum_quotas({0: 23, 1: 11}) == {0: (18, 2, 3), 1: (9, 1, 1)}
    assert compute_stratum_quotas({4: 1}) == {4: (0, 0, 1)}


@given(st.dictionaries(st.integers(0, 50), st.integers(1, 10**9)))
def test_quotas_sum_to_totals_and_are_proportional_within_one_window(sizes):
    quotas = compute_stratum_quotas(sizes)
    n = sum(sizes.values())
    n_held_out = -(-n // 5)
    assert [sum(quota[i] for quota in quotas.values()) for i in range(2)] == [
        n - n_held_out,
        n_held_out // 2,
    ]
    for stratum, quota in quotas.items():
        assert sum(quota) == sizes[stratum] and min(quota) >= 0
        assert abs(quota[0] * n - (n - n_held_out) * sizes[stratum]) < n


def test_stratified_split_meets_quotas_and_is_deterministic_per_seed(spark):
    rows = [(minute(window), int(window >= 23)) for window in range(34)]

    def assign_splits(rows, seed, n_partitions):
        strata = local_table(
            spark, rows, "window_start timestamp_ntz, stratum long"
        ).repartition(n_partitions)
        return collect_column(
            split_stratified(strata, seed), "split", by="window_start"
        )

    splits = assign_splits(rows, 42, 1)
    assert Counter(splits[:23]) == {"train": 18, "val": 2, "test": 3}
    assert set(splits[:18]) != {"train"}
    assert splits == assign_splits(rows[::-1], 42, 5) != assign_splits(rows, 43, 1)


@pytest.mark.parametrize(
    "n, lengths", [(310, [30] * 9 + [40]), (270, [30] * 9), (65, [30, 30, 5])]
)
def test_last_block_contains_remaining_windows(spark, n, lengths):
    blocks = segment_blocks(create_ranked_windows(spark, n), BlockRules())
    assert (
        list(Counter(collect_column(blocks, "block_id", by="window_rank")).values())
        == lengths
    )


@pytest.mark.parametrize(
    "n, rare_at, blocks",
    [
        (100, [40, 50], [(41, True), (30, True), (29, False)]),
        (100, [3], [(30, True), (70, False)]),
        (60, [0, 59], [(30, True), (30, True)]),
        (330, range(330), [(30, True)] * 9 + [(60, False)]),
    ],
)
def test_block_stays_open_until_all_classes_are_covered(spark, n, rare_at, blocks):
    rows = [(minute(window), "common") for window in range(n)] + [
        (minute(window), "rare") for window in rare_at
    ]
    window_labels = local_table(spark, rows, "window_start timestamp_ntz, label string")
    windows = segment_blocks_by_coverage(
        create_ranked_windows(spark, n), window_labels, BlockRules()
    )
    assert [
        (k, closed)
        for _, closed, k in sorted(
            windows.groupBy("block_id", "closed").count().collect()
        )
    ] == blocks


def test_selects_last_complete_block_or_falls_back_with_warning(caplog):
    assert select_block([block in (2, 5) for block in range(10)], 8) == 5
    assert not caplog.records
    assert (select_block([False] * 10, 8), select_block([False] * 3, 8)) == (8, 2)
    assert [record.levelno for record in caplog.records] == [logging.WARNING] * 2


def test_split_capacities():
    cases = {30: (24, 3, 3), 20: (16, 2, 2), 10: (8, 1, 1), 3: (1, 1, 1), 1: (1, 1, 1)}
    assert {n: split_capacities(n) for n in cases} == cases


def get_coverage_split_windows(windows):
    """Return the set of window indices the coverage strategy assigns to each split."""
    rarity = {
        label: 1 / (1 + n) for label, n in sum(map(Counter, windows), Counter()).items()
    }
    order = sorted(
        range(len(windows)),
        key=lambda w: -sum(n * rarity[label] for label, n in windows[w].items()),
    )
    splits = assign_windows(
        [windows[w] for w in order],
        rarity,
        split_capacities(len(windows)),
        CoverageRules(),
    )
    return [
        {w for w, assigned_split in zip(order, splits) if assigned_split == split}
        for split in SPLITS
    ]


@pytest.mark.parametrize("n, val, test", [(10, {3}, {7}), (20, {3, 11}, {7, 12})])
def test_rare_class_windows_are_assigned_to_val_and_test(n, val, test):
    rare_counts = {3: {1: 25}, 7: {1: 20}, 9: {1: 5}}
    assert get_coverage_split_windows(
        [{0: 30} | rare_counts.get(w, {}) for w in range(n)]
    )[1:] == [val, test]


@given(
    st.lists(
        st.dictionaries(st.integers(0, 4), st.integers(1, 40), min_size=1),
        min_size=3,
        max_size=60,
    )
)
def test_coverage_split_sizes_match_capacities(windows):
    assert tuple(map(len, get_coverage_split_windows(windows))) == split_capacities(
        len(windows)
    )


def test_files_are_ordered_by_day_and_then_by_name(spark):
    names = [
        "xJun9.csv",
        "aJun10.CSV",
        "bJun10.csv",
        "JuneJun11.csv",
        "Jun123.csv",
        "extra.csv",
        "jun1.csv",
    ]
    listing = local_table(
        spark,
        enumerate(["Jun1.csv.bak", *names[::-1]]),
        "file_id long, file_name string",
    )
    files = split_by_file(listing)
    assert collect_column(files, "file_name", by="file_rank") == names
    assert collect_column(files, "split", by="file_rank") == ["train"] * 4 + [
        "val",
        "test",
        "unused",
    ]
    with pytest.raises(InputError, match="at least 6 CSV files, found 5"):
        split_by_file(listing.where("file_id < 6"))


@pytest.mark.parametrize(
    "n, val_from, attacks, cut",
    [
        (20, 16, {17: 50}, None),
        (20, 16, {14: 30, 17: 25}, 14),
        (20, 16, {17: 25}, 17),
        (20, 16, {1: 100}, 18),
        (100, 80, {73: 60}, 70),
        (2, 2, {}, 1),
        (1, 1, {}, None),
    ],
)
def test_validation_boundary_is_latest_candidate_with_enough_attacks(
    spark, n, val_from, attacks, cut
):
    rows = [
        (SPLITS[w >= val_from], minute(w), int(w in attacks), attacks.get(w, 9))
        for w in range(n)
    ]
    rows.append(("test", minute(0), 1, 500))
    counts = local_table(
        spark,
        rows,
        "split string, window_start timestamp_ntz, label_id long, n_flows long",
    )
    positions, boundary = find_validation_boundary(counts)
    assert boundary == (cut and minute(cut))
    assert [row.position for row in positions.where("is_cut").collect()] == (
        [cut] if cut else []
    )


def test_resplit_reassigns_by_time_and_preserves_test_split(spark):
    rows = [
        (index, split, minute(w))
        for index, (split, w) in enumerate((s, w) for s in SPLITS for w in (4, 5))
    ]
    df = local_table(spark, rows, "place int, split string, window_start timestamp_ntz")
    resplit_df = resplit_at(df, minute(5))
    assert collect_column(resplit_df, "split", by="place") == [
        "train",
        "val",
        "train",
        "val",
        "test",
        "test",
    ]
    assert resplit_at(df, None).where("split != initial_split").count() == 0
