"""Small test tables covering edge cases. All values, including the malformed text, are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from styledrift.schemas import AUDIO_COLUMNS, RAW_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    " 7 ",
    "1e2",
    "+.5",
    "5.",
    "NaN",
    "Infinity",
    "-inf",
    "1e50",
    "1,5",
    "2f",
    "3d",
    "0x1p3",
]
EDGE_CASE_DATES = [
    *(
        "1922",
        "1922-06",
        " 1987-6-5 ",
        "1920-01-01",
        "2020-12-31T23:59:59",
        "2000-02-29 08:00:00",
    ),
    *(
        "1919-12-31",
        "2021",
        "2020-02-30",
        "1999-00-00",
        "0000",
        "19870",
        "87",
        "5/6/1987",
        "1987-06 x",
        "",
        None,
    ),
    *("1987-06-05 junk", "1987-06-05Tuesday", "1987-06-05T10:00:00.5Z"),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a, "b"',
    '"',
    "back\\slash\\",
    "#tag",
    "NA",
    "null",
    "é",
    "é",
    "𝄞",
]
EDGE_CASE_LISTS = [
    *(
        "[]",
        " [ ] ",
        "['rock','rock']",
        '["caf\\u00e9", "rock"]',
        "['it\\'s', \"it's\", 'a, b']",
        "['', ' rock']",
    ),
    *(
        None,
        "",
        "rock;pop",
        "['rock', 'po",
        "['rock', None]",
        "['rock', null]",
        "[1]",
        "[['rock']]",
        "['a'] x",
    ),
    *(
        "['rock',]",
        "['bad \\q escape']",
        "{'a': 'b'}",
        "'rock'",
        str([f"rare {i}" for i in range(30)] + ["rock"]),
    ),
]


def make_raw_track(**overrides) -> dict:
    """Return a raw track row that passes cleaning unless the overrides make it invalid."""
    row = dict.fromkeys(RAW_COLUMNS, "0.5")
    row.update(
        id="t",
        name="Song",
        artists="['A']",
        explicit="0",
        release_date="1987-06-05",
        duration_ms="210000",
    )
    return row | overrides


def _make_tracks(rng: np.random.Generator, n: int, prefix: str) -> list[dict]:
    """Generate tracks with skewed artist and year keys, missing years, a constant feature and tied popularity."""
    years = [year for year in range(1955, 2021) if year not in (1957, 1958, 1980)]
    mixing_matrix = rng.normal(size=(len(AUDIO_COLUMNS), len(AUDIO_COLUMNS)))
    rows = []
    for i in range(n):
        year = 2020 if i % 7 == 0 else int(rng.choice(years))
        audio = (0.5 + 0.03 * mixing_matrix @ rng.normal(size=len(mixing_matrix))) * (
            0.2 if i % 50 == 49 else 1
        )
        rows.append(
            dict(zip(AUDIO_COLUMNS, audio.tolist()))
            | {
                "id": f"{prefix}{'aA𝄞～'[i % 4]}{i // 4}",
                "name": f"Song {i}",
                "artists": (
                    "['Hot']"
                    if i % 3 == 0
                    else str(rng.choice(["Others", "['a']", "['A']", f"['{i % 40}']"]))
                ),
                "explicit": "0",
                "popularity": float(rng.integers(3, 12)),
                "mode": 0.1,
                "duration": float(rng.uniform(2, 6)),
                "release_date": date(year, 1, 1)
                + timedelta(int(rng.choice([0, rng.integers(365)]))),
                "year": year,
            }
        )
    return rows


def _to_raw_row(track: dict) -> dict:
    return {
        name: str(track.get(name, track["duration"] * 60_000)) for name in RAW_COLUMNS
    }


def _make_edge_case_raw_rows() -> list[dict]:
    rows = [
        make_raw_track(**{name: text})
        for text in EDGE_CASE_NUMBERS
        for name in ("tempo", "liveness", "duration_ms")
    ]
    rows += [make_raw_track(release_date=text) for text in EDGE_CASE_DATES]
    rows += [
        make_raw_track(**{name: text})
        for text in EDGE_CASE_TEXTS
        for name in ("id", "name")
    ]
    return rows + [
        make_raw_track(instrumentalness=a, speechiness=b)
        for a in ("0", "0.001")
        for b in ("0.75", "0.9")
    ]


def _format_csv_line(values, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_export_lines() -> list[dict]:
    header = ",".join(RAW_COLUMNS)
    valid_line = _format_csv_line(make_raw_track().values())
    files = {
        "first export.csv": [
            header,
            *(_format_csv_line(row.values()) for row in _make_edge_case_raw_rows()),
        ],
        "b=2%.csv": [
            *(
                header,
                valid_line,
                valid_line,
                "",
                "   ",
                header,
                f"{valid_line},extra",
                valid_line.rpartition(",")[0],
                "," * 18,
            ),
            *(
                valid_line.replace("Song", text)
                for text in ('5" disc', ' "spaced"', '"unclosed', '"a"b', '""', '""""')
            ),
            *(
                valid_line.replace("Song", text)
                for text in ('"Heroes, ""live""" 1977', '"a" ')
            ),
            valid_line.rpartition(",")[0] + ',"4',
            _format_csv_line(make_raw_track(name="").values(), quoting=csv.QUOTE_ALL),
        ],
        "header only.csv": [header],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _make_genre_rows(rng: np.random.Generator, ids: list[str]) -> list[dict]:
    genre_groups = [
        ["rock", "hard rock", "Rock", "metal", "it's"],
        ["pop", "café", "a, b"],
        ["𝄞", "～", "jazz", "pop"],
    ]
    tag_lists = [
        [tag for tag in genre_groups[i % 3] if rng.random() < 0.55] for i in range(900)
    ]
    tag_lists += [[f"chain {i}", f"chain {(i + 5) % 13}"] for i in range(12)] * 7
    texts = [str(tags) for tags in tag_lists] + EDGE_CASE_LISTS
    track_ids = [
        ids[0] if i % 3 == 0 else rng.choice([*ids, None, "unknown"])
        for i in range(len(texts))
    ]
    return [
        {"id": track_id, "name": "line\nbreak", "genres": text}
        for track_id, text in zip(track_ids, texts)
    ]


def _make_vectors(rng: np.random.Generator, tracks: list[dict]) -> list[dict]:
    centroids = rng.normal(scale=2, size=(6, 8))
    rows = [
        {
            "id": track["id"] if i % 30 != 29 else f"stray{i}",
            "year": track["year"],
            "coords": (
                centroids[i % 6]
                + rng.normal(scale=0.6, size=8) * (30 if i % 200 == 199 else 1)
            ).tolist(),
            "cluster": (
                None
                if i % 11 == 10
                else "lone" if i == 5 else ["0", "1", "10", "2", "3", "4"][i % 6]
            ),
        }
        for i, track in enumerate(tracks)
    ]
    duplicate_vectors = [row | {"id": f"twin{i}"} for i, row in enumerate(rows[:60])]
    return rows + duplicate_vectors + rows[:15] + rows[:1] * 300


def _make_feed(rng: np.random.Generator, tracks: list[dict]) -> list[dict]:
    fetched_rows = [
        _to_raw_row(tracks[0 if i % 3 == 0 else rng.integers(len(tracks))])
        | {"name": f"v{i}"}
        for i in range(200)
    ]
    rows = []
    for fetch_id, row in zip(
        rng.permutation(1000).tolist(), fetched_rows + _make_edge_case_raw_rows()
    ):
        # The timestamps span the start of US daylight saving time.
        fetched_at = datetime(2021, 3, 13, 1, 30) + timedelta(
            hours=6 * int(rng.integers(10))
        )
        delay = timedelta(hours=1, microseconds=int(rng.integers(-1, 2)))
        rows.append(
            row
            | {
                "fetch_id": fetch_id,
                "fetched_at": fetched_at,
                "loaded_at": fetched_at + delay,
            }
        )
    return rows + rows[:40]


def _make_market_counts(rng: np.random.Generator) -> list[dict]:
    years_by_market = [
        range(1940, 2021),
        range(1994, 2021),
        range(1998, 2018),
        range(1982, 2002),
        range(1990, 2009),
        range(1999, 2021),
        range(1950, 2000),
        [1966, 1993, *range(2000, 2021)],
    ]
    rows = [
        {
            "market_id": market_id,
            "year": year,
            "bin_index": bin_index,
            "distance_bin": f"{bin_index} - {bin_index + 1}",
        }
        | {
            "track_count": (
                7
                if bin_index == 8
                else int(rng.poisson(50 + year - 1940 + 40 * (year >= 2000)))
            )
        }
        for market_id, years in enumerate(years_by_market)
        for year in years
        for bin_index in (0, 3, 8, 9)
        if bin_index != 3 or rng.random() < 0.8
    ]
    rows_with_nulls = [
        rows[1] | {name: None}
        for name in ("year", "bin_index", "distance_bin", "track_count")
    ]
    zero_count_rows = [
        rows[0] | {"year": 1930, "bin_index": 5, "track_count": 0},
        rows[0] | {"market_id": 9, "track_count": 0},
    ]
    return (
        rows
        + rows[:9]
        + rows_with_nulls
        + zero_count_rows
        + [rows[0] | {"bin_index": -1}]
    )


def _make_events() -> list[dict]:
    windows = [
        ("fair", date(2020, 1, 1), -3, 200),
        ("fair", date(2020, 1, 1), -3, 200),
        ("fair", date(2020, 2, 1), -1, 1),
        ("fair", date(2020, 7, 1), 0, 90),
        ("Fair", date(1970, 1, 1), -400, 0),
        ("early", date(1911, 5, 9), 0, 0),
    ]
    return [
        dict(zip(("holiday", "ds", "lower_window", "upper_window"), window))
        for window in windows
    ]


def _make_embeddings(rng: np.random.Generator) -> list[dict]:
    vectors = [[3.0, *rng.normal(size=63).tolist()] for _ in range(40)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([value] + [1.0] * 63 for value in (None, float("nan"), float("inf"))),
    ]
    return [
        {"vec_id": i, "embedding": vector}
        for i, vector in enumerate(vectors[:1] + invalid_vectors + vectors)
    ]


@cache
def awkward() -> dict[str, list[dict]]:
    """Return all edge-case tables, with duplicates, skewed keys, nulls, ties, gaps and malformed text."""
    rng = np.random.default_rng(7)
    tracks = _make_tracks(rng, 700, "t")
    multiline_rows = [
        make_raw_track(name=text) for text in ("two\nlines", "two\r\nlines", "return\r")
    ]
    return {
        "tracks": tracks + tracks[45:55] + tracks[:1] * 350,
        "raw_tracks": [_to_raw_row(track) for track in _make_tracks(rng, 600, "r")]
        + _make_edge_case_raw_rows() * 2
        + multiline_rows,
        "export_lines": _make_export_lines(),
        "genre_tracks": _make_genre_rows(rng, [track["id"] for track in tracks]),
        "track_vectors": _make_vectors(rng, tracks[:600]),
        "track_feed": _make_feed(rng, tracks[:60] + _make_tracks(rng, 60, "new")),
        "market_counts": _make_market_counts(rng),
        "known_events": _make_events(),
        "embeddings": _make_embeddings(rng),
    }


def make_truncated_tables(n: int) -> dict[str, list[dict]]:
    """Return the first ``n`` rows of each edge-case table."""
    return {name: rows[:n] for name, rows in awkward().items()}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of the named table."""
    fields = (column.split() for column in SCHEMAS[table].split(", "))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
        ),
        path,
    )


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], n_files: int = 3
) -> str:
    """Write each table as a directory of Parquet files, so that duplicates and groups span partitions."""
    for name, rows in tables.items():
        for part in range(n_files):
            write_rows(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::n_files],
            )
    return str(data_dir)
