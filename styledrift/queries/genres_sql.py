"""DuckDB SQL equivalents of the genre queries."""

_QUOTED_TAG_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""

# Each quoted tag is rewritten as a standard JSON string and then decoded.
TAG_LISTS = rf"""(
    SELECT id, CASE WHEN len(decoded) = coalesce(list_count(decoded), 0) THEN decoded END AS tags
    FROM (
        SELECT id, CASE WHEN regexp_full_match(genres, '\s*\[\s*({_QUOTED_TAG_PATTERN}\s*(,\s*{_QUOTED_TAG_PATTERN}\s*)*)?\]\s*') THEN
            list_transform(regexp_extract_all(genres, '{_QUOTED_TAG_PATTERN}'), lambda token: try(json_extract_string(
                '"' || token[2:-2].replace('\\', '\').replace('\"', '"').replace('\''', '''')
                                  .replace('"', '\"') || '"', '$')))
            END AS decoded
        FROM genre_tracks
    )
)"""

TRACK_TAGS = (
    f"(SELECT DISTINCT id, unnest(tags) AS tag FROM {TAG_LISTS} WHERE id IS NOT NULL)"
)

_BASKETS_CTE = f"""
WITH RECURSIVE baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, id, tags FROM {TAG_LISTS} WHERE tags IS NOT NULL
)"""

_MINING_CTES = f"""{_BASKETS_CTE},
held AS MATERIALIZED (SELECT DISTINCT basket, unnest(tags) AS tag, count(*) OVER () AS n FROM baskets),
holding(basket, items) AS (
    SELECT basket, [tag] FROM held QUALIFY 200 * count(*) OVER (PARTITION BY tag) >= n
    UNION ALL
    SELECT basket, list_append(items, tag) FROM holding JOIN held USING (basket) WHERE tag > items[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY items, tag) >= n
),
sets AS MATERIALIZED (
    SELECT items, array_to_string(items, ' , ') AS tags, len(items)::INT AS n_tags, count(*) AS freq,
           (SELECT count(*) FROM baskets) AS n
    FROM holding GROUP BY items
),
rules AS MATERIALIZED (
    SELECT given.items, given.tags AS antecedent, consequent, whole.freq, whole.n, given.freq AS given_freq,
           whole.freq / given.freq AS confidence, whole.freq / given.freq / (single.freq / single.n) AS lift
    FROM (SELECT *, unnest(items) AS consequent FROM sets) whole
    JOIN sets given ON given.items = list_filter(whole.items, lambda tag: tag <> consequent)
    JOIN sets single ON single.items = [consequent]
),
confident AS (SELECT * FROM rules WHERE 5 * freq >= 2 * given_freq),
links AS (
    SELECT antecedent AS source, consequent AS target, freq, confidence, lift FROM confident WHERE len(items) = 1
),
edges AS (
    SELECT row_number() OVER (ORDER BY confidence DESC, source, target)::INT AS rank, source, target, confidence, lift
    FROM links QUALIFY rank <= 50
)"""


def _grouped_basket_tags_sql(group_expr: str) -> str:
    """Build the ``held`` CTE of exploded basket tags, with year-based group key ``part`` and its basket count ``n``."""
    return f"""{_BASKETS_CTE},
    held AS MATERIALIZED (
        SELECT DISTINCT basket, {group_expr} AS part, unnest(tags) AS tag, count(*) OVER (PARTITION BY {group_expr}) AS n
        FROM baskets JOIN (SELECT DISTINCT id, year FROM tracks) USING (id)
    )"""


PAIR_RULES = f"{_MINING_CTES} SELECT * FROM links"

MINE_GENRE_ASSOCIATIONS = f"{_MINING_CTES} SELECT * FROM edges"

PARSE_GENRE_LISTS = f"""
SELECT id, tags, len(tags)::INT AS n_tags, len(list_distinct(tags))::INT AS n_distinct FROM {TAG_LISTS}
"""

FREQUENT_GENRE_SETS = (
    f"{_MINING_CTES} SELECT tags, n_tags, freq, freq / n AS support FROM sets"
)

TOP_GENRE_SETS = f"""{_MINING_CTES}
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY freq DESC, tags)::INT AS rank, tags, freq
FROM (
    SELECT 'all' AS scope, * FROM sets
    UNION ALL
    SELECT ['singles', 'pairs', 'triples'][n_tags], * FROM sets WHERE n_tags <= 3
)
QUALIFY rank <= 20
"""

TOP_GENRE_SETS_BY_DECADE = f"""{_grouped_basket_tags_sql("year - year % 10")},
common AS MATERIALIZED (SELECT * FROM held QUALIFY 200 * count(*) OVER (PARTITION BY part, tag) >= n),
holding(basket, part, n, items) AS (
    SELECT basket, part, n, [tag] FROM common
    UNION ALL
    SELECT basket, h.part, h.n, list_append(items, tag) FROM holding h JOIN common USING (basket)
    WHERE tag > items[-1] AND len(items) < 3
),
sets AS (
    SELECT part AS decade, len(items)::INT AS n_tags, array_to_string(items, ' , ') AS tags, count(*) AS freq, n
    FROM holding GROUP BY part, items, n HAVING 200 * count(*) >= n
)
SELECT decade, n_tags, row_number() OVER (PARTITION BY decade, n_tags ORDER BY freq DESC, tags)::INT AS rank,
       tags, freq, freq / n AS support
FROM sets QUALIFY rank <= 20
"""

GENRE_RULES = f"{_MINING_CTES} SELECT antecedent, consequent, freq, freq / n AS support, confidence, lift FROM confident"

FIRST_GENRE_RULES = f"""{_MINING_CTES}
SELECT row_number() OVER (ORDER BY items, consequent)::INT AS rank,
       antecedent, consequent, freq, freq / n AS support, confidence, lift
FROM confident QUALIFY rank <= 20
"""

GENRE_RULE_DEGREES = f"""{_MINING_CTES}
SELECT tag, count(*) FILTER (incoming) AS in_degree, count(*) FILTER (NOT incoming) AS out_degree, count(*) AS degree
FROM (SELECT source AS tag, false AS incoming FROM edges UNION ALL SELECT target, true FROM edges)
GROUP BY tag
"""

GENRE_RULE_FAMILIES = f"""{_MINING_CTES},
linked AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT source, target FROM links UNION ALL SELECT target, source FROM links)
),
reached(tag, other) AS (
    SELECT source, source FROM linked UNION SELECT tag, target FROM reached JOIN linked ON other = source
)
SELECT tag, min(other) AS family, count(*) AS family_size, (SELECT count(*) FROM linked WHERE source = tag) AS n_links
FROM reached GROUP BY tag
"""

GENRE_RULE_SHIFT = f"""{_grouped_basket_tags_sql("year >= 2000")},
singles AS (SELECT part, tag AS source, count(*) AS given_freq FROM held GROUP BY ALL),
pairs AS (
    SELECT a.part, a.n, a.tag AS source, b.tag AS target, count(*) AS freq
    FROM held a JOIN held b USING (basket) WHERE a.tag <> b.tag GROUP BY ALL
),
rules AS (
    SELECT source, target,
           coalesce(max(freq) FILTER (NOT part), 0) AS freq_before, coalesce(max(freq) FILTER (part), 0) AS freq_after,
           list(part ORDER BY part) FILTER (200 * freq >= n AND 5 * freq >= 2 * given_freq) AS holds_in
    FROM pairs JOIN singles USING (part, source) GROUP BY ALL
)
SELECT r.source, target, freq_before, freq_after,
       freq_before / early.given_freq AS confidence_before, freq_after / late.given_freq AS confidence_after,
       CASE holds_in WHEN [false] THEN 'faded' WHEN [true] THEN 'new' ELSE 'lasting' END AS status
FROM rules r
LEFT JOIN singles early ON early.source = r.source AND NOT early.part
LEFT JOIN singles late ON late.source = r.source AND late.part
WHERE len(holds_in) > 0
"""

GENRE_THRESHOLD_SWEEP = f"""{_MINING_CTES},
grid AS (
    SELECT support_permille, unnest([20, 40, 50, 80]) AS confidence_percent
    FROM (SELECT unnest([5, 10, 20, 50]) AS support_permille)
)
SELECT support_permille, confidence_percent,
       (SELECT count(*) FROM sets WHERE 1000 * sets.freq >= support_permille * sets.n) AS n_sets,
       count(freq) AS n_rules, count(*) FILTER (len(items) = 1) AS n_pair_rules
FROM grid LEFT JOIN rules ON 1000 * freq >= support_permille * n AND 100 * freq >= confidence_percent * given_freq
GROUP BY support_permille, confidence_percent
"""

SUGGEST_GENRES = f"""{_MINING_CTES},
pooled AS (SELECT id, flatten(list(tags)) AS tags FROM baskets WHERE id IS NOT NULL GROUP BY id)
SELECT id, consequent AS tag, max(confidence) AS confidence, count(*) AS n_rules
FROM pooled JOIN confident ON list_has_all(tags, items) AND NOT list_contains(tags, consequent)
GROUP BY ALL
"""
