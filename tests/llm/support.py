"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatworth.llm.corpus import GROUP_BYTES_CONF
from flatworth.session import setting
from tests.support import TINY_LIMITS, frame

DOCUMENT = {"doc_id": "bigint", "text": "string"}
LABEL = {"doc_id": "bigint", "label": "int"}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "group precedence rank row kept label n_words count score matches piece shard slot host rule listed".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words from a large vocabulary, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeiklmnorstué", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


PASSAGE = generate_text(-1000, 70)

# Covers null, empty, short and very long texts, unusual whitespace, duplicate texts, boundary ids and a duplicate id.
EDGE_CASE_CORPUS = {
    -(2**63): PASSAGE,
    1: None,
    2: "",
    3: " \t\r\n\x0b\x0c",
    4: "Two words",
    5: "two\nWORDS ",
    6: PASSAGE,
    7: f"{generate_text(7, 30)}\n{PASSAGE.replace(' ', '  \t')}\u00a0glued\x00 ж🏠",
    8: generate_text(8, 20_000),
    9: "x" * 3000 + " " + "x" * 3000 + "y",
    10: "ha " * 300,
    11: generate_text(11, 60),
    2**63 - 1: f"{generate_text(12, 25)} {PASSAGE}",
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_CORPUS.items(),
    (6, PASSAGE),
    (11, "shorter"),
    (11, None),
    (None, generate_text(11, 60)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame with extra columns to expose column name collisions."""
    return add_conflicting_columns(frame(spark, DOCUMENT, rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the group, block and broadcast size limits so that a few hundred short texts exceed them."""
    with ExitStack() as stack:
        for key, value in {**TINY_LIMITS, GROUP_BYTES_CONF: "32768"}.items():
            stack.enter_context(setting(spark, key, value))
        yield
