"""Small test corpora. All text is synthetic."""

import random

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "row",
    "row_id",
    "digest",
    "found",
    "matches",
    "kept",
    "size",
    "part",
    "_salt",
    "count",
]
SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{name} string" for name in ["text", "lang", "source", *CLASHING_COLUMNS]),
    ]
)


def make_text(
    seed, n_words: int, syllables: str = "ka ro mi tu len sor ap ine vel dun"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_edits(text: str, n_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE  two\tthree",
    "one two three",
    " one two three",
    "12345 ... !!!",
    "nul\x00inside and no-break spaces \x1c\x85",
    "Ünïcode İstanbul ΟΔΟΣ straße 日本語のテキスト 🙂🙂 é",
    "it's <|endoftext|> we'll  \n\n Next.\nLine,, x",
    "x" * 5_000,
    make_text("long", 120_000),
]

# Edge-case texts, then a duplicate row, an ID shared by two texts, null IDs and min/max long IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, make_text(50, 30))] * 2,
    (51, make_text(51, 30)),
    (51, make_text(52, 30)),
    (None, make_text(53, 30)),
    (None, make_text(50, 30)),
    (None, None),
    (-(2**63), make_text(54, 30)),
    (2**63 - 1, make_text(54, 30)),
]


def make_documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, plus ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, None, None)[:4] + tuple(CLASHING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, partitions), SCHEMA
    )


def collect_tuples(df, *columns) -> list[tuple]:
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
