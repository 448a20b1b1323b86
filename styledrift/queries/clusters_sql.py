"""DuckDB reference implementations of the queries that profile stored clusters."""

from styledrift.queries.catalogue_sql import unpivot_features_sql
from styledrift.queries.genres_sql import TRACK_TAGS

_LABELS = "(SELECT DISTINCT id, cluster FROM track_vectors WHERE cluster IS NOT NULL)"
_LABELLED_TRACKS = (
    f"(SELECT * FROM {_LABELS} JOIN (SELECT DISTINCT * FROM tracks) USING (id))"
)

CLUSTER_SIZES = "SELECT cluster, count(*) AS n_rows FROM track_vectors GROUP BY cluster"

LABEL_UNCLUSTERED_VECTORS = """
WITH centres AS (
    SELECT cluster, list(mean ORDER BY dim) AS centre
    FROM (
        SELECT cluster, dim, avg(x) AS mean
        FROM (SELECT cluster, unnest(coords) AS x, generate_subscripts(coords, 1) AS dim FROM track_vectors)
        WHERE cluster IS NOT NULL GROUP BY ALL
    )
    GROUP BY cluster
),
distances AS (
    SELECT DISTINCT id, c.cluster, list_distance(coords, centre) AS distance
    FROM track_vectors v JOIN centres c ON v.cluster IS NULL
)
SELECT id, cluster, distance, lead(distance) OVER nearest - distance AS margin
FROM distances WINDOW nearest AS (PARTITION BY id ORDER BY distance, cluster)
QUALIFY row_number() OVER nearest = 1
"""

CLUSTER_FEATURE_PROFILES = f"""
WITH cells AS {unpivot_features_sql(_LABELLED_TRACKS)},
overall AS (SELECT feature, avg(value) AS centre, nullif(stddev_samp(value), 0) AS deviation FROM cells GROUP BY ALL)
SELECT cluster, feature, count(*) AS n_tracks, avg(value) AS mean, stddev_samp(value) AS std_dev,
       (avg(value) - centre) / deviation AS gap
FROM cells JOIN overall USING (feature)
GROUP BY cluster, feature, centre, deviation
"""

TOP_TRACKS_PER_CLUSTER = f"""
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY popularity DESC, id)::INT AS rank,
       id, name, artists, popularity, release_date
FROM {_LABELLED_TRACKS} QUALIFY rank <= 10
"""

CLUSTER_SHARE_BY_YEAR = """
SELECT *, 1 / sum(share * share) OVER (PARTITION BY year) AS effective_clusters
FROM (
    SELECT year, cluster, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM track_vectors WHERE cluster IS NOT NULL GROUP BY year, cluster
)
"""

CLUSTER_TOP_GENRES = f"""
WITH tagged AS (SELECT * FROM {_LABELS} JOIN {TRACK_TAGS} USING (id)),
counts AS (SELECT cluster, tag, count(*) AS n_tracks FROM tagged GROUP BY ALL),
sizes AS (SELECT cluster, count(DISTINCT id) AS n_ids FROM tagged GROUP BY ALL),
rates AS (SELECT tag, count(*) / (SELECT count(DISTINCT id) FROM tagged) AS rate FROM tagged GROUP BY tag)
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY n_tracks DESC, tag)::INT AS rank,
       tag, n_tracks, n_tracks / n_ids AS share, n_tracks / n_ids / rate AS lift
FROM counts JOIN sizes USING (cluster) JOIN rates USING (tag)
QUALIFY rank <= 10
"""
