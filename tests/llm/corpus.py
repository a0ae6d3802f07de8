"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ta re mi so lun ka ver pho din ge bra osk".split()
FUNCTION_WORDS = "the of and to in a is it".split()

# Column names the operators use internally, added to inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    """bucket chars counts digest draw fingerprint identity is_content kept lines
    n_tokens odds page payload place rank rest row row_no score scores signals spans total votes
    words""".split()
)


def generate_text(
    num_words: int, seed: int = 0, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences and paragraphs of synthetic words."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if i % 12 == 0 else word
        ends_sentence = i % 12 == 11 or i == num_words - 1
        parts += [word, "." * ends_sentence, "\n" if i % 48 == 47 else " "]
    return "".join(parts).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "two words",
    "ÉCOLE İstanbul ß \u212a",
    "no\u00a0break\u2028here\x1c\x85 and \x00 nul",
    "😀 𝔘𝔫𝔦 漢字かな \ufeff ١٢٣",
    "x" * 100_000,
    "\n".join(["same line"] * 3000),
    generate_text(30_000, seed=1),
]

# Covers null, duplicate and boundary ids, as well as fully duplicated rows.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "another text under a used id"),
    (None, "one"),
    (None, "a text without any id at all"),
    (None, None),
    (-(2**63), "two words"),
    (2**63 - 1, generate_text(60, seed=2)),
]


def documents(spark, rows: list[tuple], clashing: bool = True) -> DataFrame:
    """Build a three-partition (`doc_id`, `text`) DataFrame, with extra columns if `clashing`."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(3)
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    return docs.withColumns(extra_columns) if clashing else docs


def pages(spark, rows: list[tuple]) -> DataFrame:
    """Build a (`page_id`, `url`, `html`) DataFrame with extra conflicting columns."""
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "text"]}
    )


def index_by_id(rows: list[dict], column: str, key: str = "doc_id") -> dict:
    return {row[key]: row[column] for row in rows}
