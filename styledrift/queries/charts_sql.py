"""DuckDB reference implementations of the category queries."""

POPULARITY_BINS = """
WITH edged AS (
    SELECT id, popularity, (
        SELECT list_transform(range(6), lambda i: lo + i * ((hi - lo) / 5))
        FROM (SELECT min(popularity)::DOUBLE AS lo, max(popularity)::DOUBLE AS hi FROM tracks)
    ) AS edges
    FROM tracks
)
SELECT id, popularity, len(list_filter(edges[2:5], lambda edge: edge <= popularity::DOUBLE))::INT AS bin_index,
       printf('%.2f-%.2f', edges[bin_index + 1], edges[bin_index + 2]) AS bin_label
FROM edged
"""

RELEASE_DATE_SEGMENTS = """
WITH edged AS (
    SELECT id, release_date, (
        SELECT list_append(list_transform(range(5), lambda i: dates[i * (len(dates) // 5) + 1]), dates[-1])
        FROM (SELECT list(DISTINCT release_date ORDER BY release_date) AS dates FROM tracks)
    ) AS edges
    FROM tracks
)
SELECT id, release_date, len(list_filter(edges[2:5], lambda edge: edge <= release_date))::INT AS segment,
       edges[segment + 1] || ' - ' || edges[segment + 2] AS segment_label
FROM edged
"""

TOP_ARTISTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, artists)::INT AS rank, artists, count(*) AS n_rows
FROM tracks GROUP BY artists QUALIFY rank <= 20
"""

BUCKET_TOP_ARTISTS = """
WITH frequent AS (SELECT artists FROM tracks GROUP BY artists ORDER BY count(*) DESC, artists LIMIT 4)
SELECT *, count(*) OVER (PARTITION BY category) AS category_rows
FROM (SELECT id, if(artists IN (FROM frequent), artists, 'Others') AS category FROM tracks)
"""
