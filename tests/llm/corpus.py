"""Helpers for building test documents. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi ren tu sa vel dor in es é pra gön li ash bo nu ter".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    id key row all size kept group tile party weight node component count first stop cuts result
    passages emptied pool ids shard votes counts target sequence licenses digest a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words\n\ntwo words\n",
    "\x00 nul\x00s \u00a0 no\u00a0break\u2003space \u2028 \x85",
    "E\u0301 É İstanbul ΟΔΟΣ 東京タワー 👩\u200d👩\u200d👧 <|endoftext|> it's I'LL 12,345.67",
    "x" * 20_000,
    "a " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    """Return ASCII-lowercased word shingles. Fewer than ``width`` words form a single shingle."""
    words = split_words((text or "").encode().lower().decode())
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def random_words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences and lines."""
    words = random_words(rng, count)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() for start in range(0, count, 9)
    ]
    return "".join(
        f"{sentence}.{rng.choice('   ' + chr(10))}" for sentence in sentences
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: excessive symbols, all caps, a keyword list or repeated words."""
    words = random_words(rng, count)
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(word for word in words if word not in _FUNCTION_WORDS),
            " ".join(word for word in words[:5] for _ in range(count // 5)),
        ]
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns from ``CLASHING_NAMES``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CLASHING_NAMES
        if name not in schema.names
    ]
    return (
        spark.createDataFrame(arrow_table, ddl).coalesce(3).select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_edge_case_ids(values: Sequence) -> list[tuple]:
    """Enumerate the values, then repeat the last row as is, with a null value and with a null ID."""
    last_id = len(values) - 1
    return [
        *enumerate(values),
        (last_id, values[last_id]),
        (last_id, None),
        (None, values[last_id]),
    ]


def find_component_roots(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    roots = list(range(count))
    for src, dst in edges:
        if roots[src] != roots[dst]:
            min_root, max_root = sorted((roots[src], roots[dst]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots
