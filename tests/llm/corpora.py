"""Helpers for building small test corpora. All text is synthetic."""

import duckdb
import numpy as np

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "rank",
        "tie",
        "document",
        "words",
        "hash",
        "start",
        "end",
        "spans",
        "node",
        "digest",
        "group",
        "kept",
    ),
    *(
        "shard",
        "slot",
        "position",
        "ids",
        "n_tokens",
        "n_words",
        "score",
        "item",
        "source_group",
        "x0",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\v\f ",
        "one",
        "  two  spaces   and\ttabs\n\n\nlines \n",
        "it's they'll 'quoted' x'y",
    ),
    *(
        "no\u00a0break \u00a0 \u2003 em\u3000 \u0085 next",
        "é é à ß ǅ İ ﬁ",
        "𝄞 🙂🙂 日本語のテキスト。",
        "\x00nul\x00 \x1c \x7f",
    ),
    *(
        "a▁b ▁ ▁▁",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "12345 1.5e3 #$% a|b",
        "=" * 300 + " " * 200 + "x" * 500,
    ),
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that rarely overlap between seeds."""
    syllables = np.array(
        [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouü"]
    )
    rng = np.random.default_rng(seed)
    sampled_syllables = rng.choice(syllables, (n_words, 4)).tolist()
    return [
        "".join(word[:length])
        for word, length in zip(sampled_syllables, rng.integers(2, 5, n_words))
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_words(words: list[str], positions, prefix: str = "new") -> list[str]:
    """Return a copy of ``words`` with placeholders at the given positions."""
    return [
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()
