"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly tion ble sh wh".split(),
    "de": "sch ein ung ber ge keit lich ver zu ä ö ü ß pf tz ach".split(),
    "ru": "ко ра ни то ва ли ст по не да ски ов ет жи".split(),
}
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
    "ru": "и в не на я что он с".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block bucket cell component component_id contaminated count edits end fingerprint first host
    ids is_first item_id kept key leaks partition path probe quality rank row rule score shard
    size slot spans start text_hash ticket tile verdict weight word
""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences from a language's common words and syllables."""
    rng, parts = random.Random(f"{seed}{lang}"), []
    for _ in range(num_words):
        if rng.random() < 0.35:
            word = rng.choice(COMMON_WORDS[lang])
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        is_sentence_start = not parts or parts[-1].endswith((". ", ".\n"))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
    return "".join(parts).rstrip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    rows = [(*row, "en")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([row[2] for row in rows], pa.string()),
        "source": pa.array([row[2] and "web" for row in rows], pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate ids and rows."""
    return [
        (1, None, None),
        (2, "", "en"),
        (3, " \t\n\x0b\x0c\r ", "en"),
        (4, "One", "en"),
        (5, "Ünï CÖDE 🍺🍺 ▁mark▁ \x00 x y  ", None),
        (6, generate_text(6, 120), "en"),
        (6, generate_text(6, 120), "en"),
        (7, generate_text(6, 120), "en"),
        (8, generate_text(8, 90, "de"), "de"),
        (8, generate_text(80, 90, "ru"), "ru"),
        (None, generate_text(9, 100), "en"),
        (None, generate_text(8, 90, "de"), "de"),
        (None, None, None),
        (10, generate_text(10, 70_000), "en"),
        (11, "a" * 30_000, "en"),
        (-12, "ab " * 5_000, "en"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus an unsortable map."""
    extra_columns = {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"notes": F.create_map(F.lit("a"), F.lit(1))})


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
