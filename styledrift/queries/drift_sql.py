"""DuckDB SQL equivalents of the centroid and distance queries, using range joins on unaggregated rows."""

from styledrift.queries.genres_sql import TRACK_TAGS
from styledrift.schemas import COORDS_WIDTH

_MEAN_VECTOR_SQL = (
    f"[{', '.join(f'avg(coords[{dim}])' for dim in range(1, COORDS_WIDTH + 1))}]"
)


def _centroids_sql(lookback: int | None) -> str:
    lookback_filter = "" if lookback is None else f"AND v.year >= y.year - {lookback}"
    return f"""(
        SELECT y.year, {_MEAN_VECTOR_SQL} AS centroid, count(*) AS n_rows
        FROM (SELECT DISTINCT year FROM track_vectors ORDER BY year OFFSET {lookback or 0}) y
        JOIN track_vectors v ON v.year <= y.year {lookback_filter}
        GROUP BY y.year
    )"""


def centroid_coordinates_sql(lookback: int | None) -> str:
    """Build SQL for long-format centroids over each year and ``lookback`` preceding years (unbounded if None)."""
    return f"""
    SELECT year, generate_subscripts(centroid, 1)::INT AS dim, unnest(centroid) AS value, n_rows
    FROM {_centroids_sql(lookback)}
    """


def _distances_sql(lookback: int | None = 2) -> str:
    return f"""(
        SELECT id, year, list_distance(coords, centroid) AS distance, nullif(floor(distance), 0)::INT AS bin_index,
               bin_index || ' - ' || (bin_index + 1) AS distance_bin
        FROM track_vectors JOIN {_centroids_sql(lookback)} USING (year)
    )"""


_DISTINCT_TRACKS = "(SELECT DISTINCT id, name, artists, popularity FROM tracks)"

COHORT_CENTROIDS = centroid_coordinates_sql(0)

HISTORY_CENTROIDS = centroid_coordinates_sql(None)

RECENT_CENTROIDS = " UNION ALL ".join(
    f"SELECT {years} AS window_years, * FROM ({centroid_coordinates_sql(years)})"
    for years in (2, 5)
)

CENTROID_TRAJECTORY = f"""
SELECT year, centroid[1] AS x, centroid[2] AS y,
       (year - min(year) OVER ()) / nullif(max(year) OVER () - min(year) OVER (), 0) AS progress
FROM {_centroids_sql(2)}
"""

CENTROID_MOVEMENT = f"""
WITH centroids AS {_centroids_sql(2)}
SELECT b.year, a.year AS previous_year, b.centroid[1] - a.centroid[1] AS dx, b.centroid[2] - a.centroid[2] AS dy
FROM centroids b ASOF JOIN centroids a ON b.year > a.year
"""

CENTROID_DISTANCES = f"SELECT * FROM {_distances_sql()}"

DISTANCE_BAND_COUNTS = f"""
SELECT year, bin_index, distance_bin, count(*) AS track_count FROM {_distances_sql()} WHERE distance >= 1 GROUP BY ALL
"""

BAND_COUNTS_BY_BASELINE = " UNION ALL ".join(
    f"""
    SELECT '{baseline}' AS baseline, year, bin_index, count(*) AS track_count,
           count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM {_distances_sql(lookback)} GROUP BY year, bin_index QUALIFY bin_index BETWEEN 1 AND 8
    """
    for baseline, lookback in {
        "cohort": 0,
        "history": None,
        "recent_2": 2,
        "recent_5": 5,
    }.items()
)

MOST_TYPICAL_TRACKS = f"""
SELECT row_number() OVER (ORDER BY round(distance, 9), id)::INT AS rank, id, name, artists, year, distance
FROM {_distances_sql()} LEFT JOIN {_DISTINCT_TRACKS} USING (id)
QUALIFY rank <= 20
"""

MOST_NOVEL_TRACKS_BY_YEAR = f"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY round(distance, 9) DESC, id)::INT AS rank,
       id, name, artists, distance
FROM (SELECT DISTINCT * FROM {_distances_sql()}) LEFT JOIN {_DISTINCT_TRACKS} USING (id)
QUALIFY rank <= 10
"""

ARTIST_NOVELTY = f"""
SELECT artists, count(*) AS n_tracks, min(year) AS first_year, max(year) AS last_year,
       avg(distance) AS mean_distance, median(distance) AS median_distance, max(distance) AS max_distance,
       avg(popularity::DOUBLE) AS mean_popularity
FROM (SELECT DISTINCT * FROM {_distances_sql()}) JOIN {_DISTINCT_TRACKS} USING (id)
GROUP BY artists
"""

GENRE_CENTROID_DRIFT = f"""
WITH tagged AS (SELECT * FROM (SELECT DISTINCT id, year, coords FROM track_vectors) JOIN {TRACK_TAGS} USING (id)),
years AS (
    SELECT tag, year FROM tagged GROUP BY tag, year QUALIFY row_number() OVER (PARTITION BY tag ORDER BY year) > 2
),
centroids AS (
    SELECT y.tag, y.year, count(*) AS n_tracks, {_MEAN_VECTOR_SQL} AS centroid
    FROM years y JOIN tagged t ON t.tag = y.tag AND t.year BETWEEN y.year - 2 AND y.year
    GROUP BY y.tag, y.year
)
SELECT tag, year, n_tracks, centroid[1] AS x, centroid[2] AS y,
       list_distance(centroid, lag(centroid) OVER (PARTITION BY tag ORDER BY year)) AS shift
FROM centroids
"""

GENRE_NOVELTY_BY_ERA = f"""
SELECT tag, count(*) FILTER (year < 2000) AS n_before, count(*) FILTER (year >= 2000) AS n_after,
       avg(distance) FILTER (year < 2000) AS mean_before, avg(distance) FILTER (year >= 2000) AS mean_after,
       mean_after - mean_before AS change
FROM (SELECT DISTINCT * FROM {_distances_sql()}) JOIN {TRACK_TAGS} USING (id)
GROUP BY tag
"""
