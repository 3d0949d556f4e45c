"""Builders for small test corpora. All texts, addresses and labels are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.plain import Rows

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "address arrival block content count decoded digest draw first hashes host ids item key lang_pred n_tokens path "
    "payload place position row score set_id size start statistics stratum text_hash verdict words"
).split() + ["a.b c"]

SYLLABLES = {
    "xa": "ba ke li mo nu ra se ti".split(),
    "xb": "sch ung ei zw ö pf ck ä".split(),
    "xc": "я ко ни ст".split(),
}


def words(seed: object, count: int, language: str = "xa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(seed: object, count: int = 80, language: str = "xa") -> str:
    return " ".join(
        word + "." * (index % 9 == 8)
        for index, word in enumerate(words(seed, count, language))
    )


def make_low_quality_text(seed: int) -> str:
    transforms = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 20,
    ]
    return " ".join(map(transforms[seed % 3], words(seed, 40)))


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_edge_case_rows() -> Rows:
    """Build rows covering nulls, blanks, very long texts and words, and duplicate ids, texts and rows."""
    long_text = make_text("long", 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, make_text("a")),
        (4, make_text("a")),
        (4, make_text("b")),
        (5, make_text("a").upper()),
        (None, make_text("a")),
        (None, make_text("c")),
        (None, None),
        (-7, long_text),
        (2**63 - 2, f"{long_text} and a different end"),
        (8, "".join(words("word", 6_000))),
        (9, "Ünï\u00a0cödé \0 😀 ΟΔΟΣ İ"),
        (10, "ünï\u00a0cödé \0 😀 ΟΔΟΣ İ"),
        (11, "12 34 ?!"),
    ]


def table(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame. Columns ending in ``_id``, ``quality`` or ``count`` are int64, and the rest are strings."""
    numeric_suffixes = ("_id", "quality", "count")
    schema = pa.schema(
        {
            name: pa.int64() if name.endswith(numeric_suffixes) else pa.string()
            for name in columns.split()
        }
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return table(spark, "doc_id text", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def to_multiset(result: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison, converting lists to tuples."""
    if isinstance(result, DataFrame):
        result = [
            row.values()
            for row in (result.select(*columns) if columns else result)
            .toArrow()
            .to_pylist()
        ]
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in result
    )
