"""DuckDB SQL equivalents of the streaming queries' final results after all input is processed."""

from styledrift.queries.catalogue_sql import LATEST_CLEAN_FETCHES, rows_with_outcome_sql
from styledrift.queries.drift_sql import centroid_coordinates_sql
from styledrift.queries.genres_sql import PAIR_RULES
from styledrift.schemas import TRACK_COLUMNS

_FETCHES = rows_with_outcome_sql("(SELECT DISTINCT * FROM track_feed)")

STREAM_CLEAN_FEED = f"SELECT fetch_id, {', '.join(TRACK_COLUMNS)} FROM {_FETCHES} WHERE outcome = 'kept'"

STREAM_LATEST_TRACKS = f"SELECT id, fetch_id, name, artists, popularity, release_date, year FROM {LATEST_CLEAN_FETCHES}"

STREAM_DAILY_FEED_COUNTS = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_fetches, count(*) FILTER (outcome = 'kept') AS n_clean,
       count(*) FILTER (outcome <> 'kept') AS n_rejected,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(fetched_at) > 3600000000) AS n_late
FROM {_FETCHES} GROUP BY ALL
"""

STREAM_RECENT_CENTROIDS = centroid_coordinates_sql(2)

STREAM_GENRE_PAIR_RULES = PAIR_RULES
