"""DuckDB reference implementations of the catalogue queries."""

from styledrift.schemas import FEATURES, NUMERIC_COLUMNS, RAW_COLUMNS, TRACK_COLUMNS

_TRACK_COLUMNS_SQL = ", ".join(TRACK_COLUMNS)
_NUMBER_PATTERN = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)"
_TIME_PATTERN = r"(?:[01]?\d|2[0-4]):[0-5]\d(?::[0-6]\d(?:[.,]\d+)?)?"
_TIMEZONE_PATTERN = r"(?: ?(?:Z|UTC|GMT|[+-]\d\d(?::?\d\d)?))?"
_DATE_PATTERN = rf"^(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:(?: +|T){_TIME_PATTERN}{_TIMEZONE_PATTERN})?)?)?$"
_QUOTED_FIELD_PATTERN = r'"(?:[^"]|"")*"'
_CSV_FIELD_PATTERN = rf'((?:{_QUOTED_FIELD_PATTERN})?(?:[^,"][^,]*)?)'


def _parse_number_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({column}), '{_NUMBER_PATTERN}') THEN try_cast(trim({column}) AS FLOAT) END"


def _parse_date_sql(column: str) -> str:
    year, month, day = (
        f"try_cast(regexp_extract(trim({column}), '{_DATE_PATTERN}', {group}) AS INT)"
        for group in (1, 2, 3)
    )
    return (
        f"try(make_date(nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1)))"
    )


def rows_with_outcome_sql(table: str) -> str:
    """Build a subquery that casts a raw table's string columns and adds each row's cleaning ``outcome``."""
    numeric_casts = ", ".join(
        f"{_parse_number_sql(name)} AS {name}" for name in NUMERIC_COLUMNS
    )
    completeness_checks = [f"NOT isnan({name})" for name in NUMERIC_COLUMNS]
    completeness_checks += [
        f"{name} <> ''" for name in ("id", "name", "explicit", "artists")
    ]
    return f"""(
        SELECT *, duration_ms::DOUBLE / 60000 AS duration, year(release_date)::INT AS year,
            CASE WHEN (year(release_date) BETWEEN 1920 AND 2020) IS NOT TRUE THEN 'bad_date'
                 WHEN ({" AND ".join(completeness_checks)}) IS NOT TRUE THEN 'incomplete'
                 WHEN instrumentalness::DOUBLE < 0.001 AND speechiness::DOUBLE > 0.75 THEN 'spoken_word'
                 ELSE 'kept' END AS outcome
        FROM (SELECT * REPLACE ({numeric_casts}, {_parse_date_sql("release_date")} AS release_date) FROM {table})
    )"""


def unpivot_features_sql(table: str) -> str:
    """Build a subquery that unpivots the features of ``table`` into ``feature``, ``position`` and ``value`` columns."""
    values = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
    return f"""(
        SELECT *, unnest({list(FEATURES)}) AS feature, unnest(range(1, 13))::INT AS position,
               unnest([{values}]) AS value
        FROM {table}
    )"""


LATEST_CLEAN_FETCHES = f"""(
    SELECT * FROM {rows_with_outcome_sql("track_feed")} WHERE outcome = 'kept'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

READ_TRACK_CSV = f"""
WITH split AS (
    SELECT list_transform(
        regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda field: nullif(if(field SIMILAR TO '{_QUOTED_FIELD_PATTERN}', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM export_lines
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},){{19}}')
)
SELECT {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(RAW_COLUMNS, 1))} FROM split
"""

CLEAN_TRACK_CATALOGUE = f"SELECT {_TRACK_COLUMNS_SQL} FROM {rows_with_outcome_sql('raw_tracks')} WHERE outcome = 'kept'"

TYPED_RAW_TRACKS = (
    f"SELECT {_TRACK_COLUMNS_SQL} FROM {rows_with_outcome_sql('raw_tracks')}"
)

CLEANING_OUTCOME_COUNTS = f"""
SELECT o.outcome, count(r.outcome) AS row_count,
       count(r.outcome) / nullif((SELECT count(*) FROM raw_tracks), 0) AS share
FROM (VALUES ('bad_date'), ('incomplete'), ('spoken_word'), ('kept')) o(outcome)
LEFT JOIN {rows_with_outcome_sql("raw_tracks")} r ON r.outcome = o.outcome
GROUP BY o.outcome
"""

RAW_NUMBER_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (coalesce(cell, '') = '') AS n_missing,
           count(*) FILTER (isnan(number)) AS n_nan,
           count(*) FILTER (isinf(number)) AS n_infinite,
           count(*) FILTER (isfinite(number)) AS n_finite,
           count(*) FILTER (cell <> '' AND number IS NULL) AS n_unreadable,
           min(number) FILTER (isfinite(number)) AS min_value,
           max(number) FILTER (isfinite(number)) AS max_value
    FROM (SELECT {name} AS cell, {_parse_number_sql(name)} AS number FROM raw_tracks)
    """ for name in NUMERIC_COLUMNS)

RELEASE_YEAR_COVERAGE = f"""
SELECT year(released)::INT AS year, count(*) AS n_rows, count(DISTINCT released) AS n_dates,
       min(released) AS first_date, max(released) AS last_date,
       count(*) FILTER (length(trim(release_date)) = 4) AS n_year_only,
       year(released) BETWEEN 1920 AND 2020 AS in_range
FROM (SELECT release_date, {_parse_date_sql("release_date")} AS released FROM raw_tracks)
WHERE released IS NOT NULL
GROUP BY ALL
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in ("raw_tracks", "tracks", "genre_tracks", "track_vectors")
)

CATALOGUE_YEARS = "SELECT DISTINCT year FROM tracks ORDER BY year"

ASSEMBLE_FEATURE_VECTORS = f"""
SELECT id, [{", ".join(f"{name}::DOUBLE" for name in FEATURES)}] AS features
FROM {rows_with_outcome_sql("raw_tracks")}
WHERE id IS NOT NULL AND {" AND ".join(f"NOT isnan({name})" for name in FEATURES)}
"""

FEATURE_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {position} AS position, count(*) AS n_rows, avg(x) AS mean,
           stddev_samp(x) AS std_dev, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM tracks)
    """ for position, name in enumerate(FEATURES, 1))

STANDARDIZE_FEATURES = "SELECT id, {} FROM tracks".format(
    ", ".join(
        f"coalesce({name}::DOUBLE / (SELECT nullif(stddev_samp({name}::DOUBLE), 0) FROM tracks), 0) AS {name}"
        for name in FEATURES
    )
)

ATTACH_TRACK_METADATA = """
SELECT id, v.year, coords, cluster, name, artists, popularity, release_date
FROM track_vectors v JOIN (SELECT DISTINCT * FROM tracks) USING (id)
"""

MERGE_FEED_INTO_CATALOGUE = f"""
WITH winners AS {LATEST_CLEAN_FETCHES}
SELECT {_TRACK_COLUMNS_SQL}, if(id IN (SELECT id FROM tracks), 'updated', 'inserted') AS origin FROM winners
UNION ALL
SELECT DISTINCT {_TRACK_COLUMNS_SQL}, 'kept' FROM tracks ANTI JOIN winners USING (id)
"""

EVENT_WINDOW_RELEASES = """
WITH days AS (
    SELECT DISTINCT holiday, ds + unnest(generate_series(lower_window, upper_window))::INT AS covered
    FROM known_events
)
SELECT holiday, count(DISTINCT covered) AS n_days, count(id) AS n_tracks, avg(popularity::DOUBLE) AS mean_popularity
FROM days LEFT JOIN tracks ON release_date = covered
GROUP BY holiday
"""
