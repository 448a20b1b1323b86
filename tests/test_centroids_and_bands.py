import pytest

from styledrift.functions.vectors import euclidean_distance
from styledrift.operators import bands, centroids, novelty
from styledrift.operators.centroids import COHORT, HISTORY, RECENT
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.fixture
def tracks(frame):
    """Tracks with uneven yearly counts and a gap, to distinguish row means from means of means and range from row windows."""
    rows = [
        (2000, [0, 0]),
        (2000, [2, 0]),
        (2001, [4, 3]),
        (2002, [6, 1]),
        (2005, [10, 5]),
        (2005, [4, -3]),
    ]
    return frame(
        [(track_id, *row) for track_id, row in enumerate(rows)],
        "id int, year int, v array<double>",
    )


@pytest.mark.parametrize(
    ("era", "expected"),
    [
        (
            COHORT,
            {2000: [1.0, 0.0], 2001: [4.0, 3.0], 2002: [6.0, 1.0], 2005: [7.0, 1.0]},
        ),
        (
            HISTORY,
            {2000: [1.0, 0.0], 2001: [2.0, 1.0], 2002: [3.0, 1.0], 2005: [13 / 3, 1.0]},
        ),
        (RECENT, {2002: [3.0, 1.0], 2005: [7.0, 1.0]}),
    ],
)
def test_era_centroids(tracks, era, expected):
    assert_rows_equal(
        centroids.era_centroids(tracks, "v", 2, era).select("year", "centroid"),
        expected.items(),
    )


def test_trajectory_and_displacement(tracks):
    centroids_df = centroids.era_centroids(tracks, "v", 2)
    assert_rows_equal(
        centroids.compute_trajectory(centroids_df),
        [(2002, 3.0, 1.0, 0.0), (2005, 7.0, 1.0, 1.0)],
    )
    assert_rows_equal(
        centroids.compute_trajectory(centroids_df.filter("year = 2002")),
        [(2002, 3.0, 1.0, None)],
    )
    assert_rows_equal(
        centroids.compute_displacement(centroids_df), [(2005, 2002, 4.0, 0.0)]
    )


def test_novelty_distances_and_band_counts(tracks):
    scored_df = novelty.score_novelty(tracks, "v", 2)
    assert "Exchange hashpartitioning" not in get_physical_plan(scored_df)
    assert_rows_equal(
        novelty.get_most_typical(scored_df, 2).select("rank", "id", "distance"),
        [(1, 3, 3.0), (2, 4, 5.0)],
    )
    assert_rows_equal(
        bands.count_bands(scored_df), [(2002, 3, "3 - 4", 1), (2005, 5, "5 - 6", 2)]
    )


@pytest.mark.parametrize("width", [2, None])
def test_distance_is_null_for_null_values_or_mismatched_lengths(frame, width):
    df = frame(
        [([0, 0], b) for b in ([3, 4], None, [3], [3, 4, 0], [3, None])],
        "a array<double>, b array<double>",
    )
    assert_rows_equal(
        df.select(euclidean_distance("a", "b", width)), [(5.0,)] + [(None,)] * 4
    )


@pytest.mark.parametrize(
    ("banding", "expected"),
    [
        (
            bands.Banding(),
            [(0.99, None, None), (1.0, 1, "1 - 2"), (float("nan"), None, None)],
        ),
        (
            bands.Banding(),
            [
                (3e9, None, "3000000000 - 3000000001"),
                (9e12, None, "9000000000000 - 9000000000001"),
            ],
        ),
        (
            bands.Banding(width=0.5),
            [(0.7, None, None), (1.7, 3, "1.5 - 2.0"), (None, None, None)],
        ),
        (bands.Banding(width=2), [(1.0, 0, "0 - 2")]),
    ],
)
def test_band_boundaries(frame, banding, expected):
    assert_rows_equal(
        bands.with_band(
            frame([row[:1] for row in expected], "distance double"), banding=banding
        ),
        expected,
    )


def test_bands_with_overflowing_index_are_counted_separately(frame):
    df = frame(
        [(2000, distance) for distance in (3e9, 3e9 + 0.5, 1e30, float("inf"))],
        "year int, distance double",
    )
    expected = [
        (2000, None, "3000000000 - 3000000001", 2),
        (2000, None, "1.0E30 - 1.0E30", 1),
    ]
    assert_rows_equal(bands.count_bands(df), expected)


def test_pivot_leaves_missing_bands_null_unless_filled(frame):
    rows = [
        (2000, 1, 2),
        (2000, 1, 2),
        (2000, 3, 9),
        (2001, 2, 5),
        (2002, None, 1),
        (2003, 1, None),
    ]
    counts_df = frame(rows, "year int, bin_index int, track_count bigint")
    assert_rows_equal(
        bands.pivot_bands(counts_df, max_bin=2),
        [(2000, None, 4, None), (2001, None, None, 5)],
    )
    assert_rows_equal(
        bands.pivot_bands(counts_df, max_bin=2, fill=0),
        [(2000, 0, 4, 0), (2001, 0, 0, 5)],
    )
    assert_rows_equal(
        bands.band_series(counts_df, max_bin=2), [(2000, 1, 4), (2001, 2, 5)]
    )
