"""DuckDB reference implementations of the component queries that do not require eigenvectors."""

from itertools import combinations

from styledrift.schemas import FEATURES

FEATURE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, covar_samp(x, y) AS covariance,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM tracks)
    """ for a, b in combinations(sorted(FEATURES), 2))
