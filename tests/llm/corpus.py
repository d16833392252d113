"""Small synthetic corpora for the tests. All words, including the toxic ones, are made up."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.llm.tables import DOCUMENTS
from tests.helpers import make_dataframe

SYLLABLES = {
    "aa": "ka lo mi nu ta ri se".split(),
    "bb": "zor wyx qu ghe bäd pf schü".split(),
    "cc": "да не то ли ро ве му".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "123 456 !!!",
    "É é İ ΟΔΟΣ é ́x",
    "emoji 🙂🙂 and 漢字かな and a \x00 byte",
    "it's <|endoftext|> <s> </s>\r\nnext\x1fline\u0085end",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row line site pos col node bucket part rank count found score word positions lines".split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random words in the given synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, changes: int = 1) -> str:
    """Return the text with `changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[str | dict | None], **shared_values
) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. `doc_id` defaults to the zero-based row index."""
    records = [
        {"doc_id": index, **(row if isinstance(row, dict) else {"text": row})}
        for index, row in enumerate(rows)
    ]
    return make_dataframe(spark, DOCUMENTS, records, **shared_values).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names, which an operator must tolerate and leave unchanged."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def has_clashing_columns(row) -> bool:
    return all(row[name] == name for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"])


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
