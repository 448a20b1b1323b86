"""DuckDB SQL equivalents of the time series queries that don't require solving a linear system."""

_VALID_COUNTS = "(SELECT * FROM market_counts WHERE COLUMNS(*) IS NOT NULL AND bin_index BETWEEN 0 AND 8)"
_POINTS = f"(SELECT market_id, bin_index, year, sum(track_count)::BIGINT AS y FROM {_VALID_COUNTS} GROUP BY ALL)"
_BAND_COLUMNS_SQL = ", ".join(
    f"(sum(y) FILTER (bin_index = {band}))::BIGINT AS band_{band}" for band in range(9)
)
_FOURIER_TERMS_SQL = ", ".join(
    f"round({trig_func}(2 * pi() * {order} * (ds - DATE '1970-01-01') / 14610), 9) + 0 AS {trig_func}{order}"
    for order in (1, 2, 3)
    for trig_func in ("sin", "cos")
)

PIVOT_BAND_COUNTS = (
    f"SELECT market_id, year, {_BAND_COLUMNS_SQL} FROM {_POINTS} GROUP BY ALL"
)

UNPIVOT_BAND_SERIES = f"""
SELECT market_id, bin_index, year, make_date(year, 1, 1) AS ds, y, coalesce(y, 0) AS y_filled
FROM (SELECT DISTINCT market_id, year, unnest(range(9))::INT AS bin_index FROM {_POINTS})
LEFT JOIN {_POINTS} USING (market_id, year, bin_index)
"""

ITS_DESIGN_TERMS = f"""
SELECT market_id, bin_index, year, make_date(year, 1, 1) AS ds, y, (year >= 2000)::INT AS step,
       greatest(year - 2000, 0) AS ramp, (year IN (1966, 1993))::INT AS event, {_FOURIER_TERMS_SQL}
FROM {_POINTS}
"""
