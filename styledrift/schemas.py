"""Column lists and schema definitions for the catalogue tables."""

# The audio features that describe a track's style, in vector order.
FEATURES = (
    "energy",
    "loudness",
    "danceability",
    "valence",
    "tempo",
    "time_signature",
    "acousticness",
    "instrumentalness",
    "mode",
    "duration",
    "key",
    "speechiness",
)

# The audio measurement columns, in export column order.
AUDIO_COLUMNS = (
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
)
NUMERIC_COLUMNS = ("popularity", "duration_ms", *AUDIO_COLUMNS)
RAW_COLUMNS = (
    "id",
    "name",
    "popularity",
    "duration_ms",
    "explicit",
    "artists",
    "release_date",
    *AUDIO_COLUMNS,
)

TRACK_TYPES = {
    "id": "string",
    "name": "string",
    "popularity": "float",
    "explicit": "string",
    "artists": "string",
    "release_date": "date",
    **dict.fromkeys(AUDIO_COLUMNS, "float"),
    "duration": "double",
    "year": "int",
}
TRACK_COLUMNS = tuple(TRACK_TYPES)

COORDS_WIDTH = 8
EMBEDDING_WIDTH = 64

_RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)

SCHEMAS = {
    "tracks": ", ".join(f"{name} {dtype}" for name, dtype in TRACK_TYPES.items()),
    "raw_tracks": _RAW_SCHEMA,
    "export_lines": "file_name string, line_no bigint, line_text string",
    "genre_tracks": "id string, name string, artists string, genres string",
    "track_vectors": "id string, year int, coords array<double>, cluster string",
    "track_feed": f"fetch_id bigint, fetched_at timestamp_ntz, loaded_at timestamp_ntz, {_RAW_SCHEMA}",
    "market_counts": "market_id bigint, year int, bin_index int, distance_bin string, track_count bigint",
    "known_events": "holiday string, ds date, lower_window int, upper_window int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
