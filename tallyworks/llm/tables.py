"""Corpus table schemas and the fold assignment used to hold out documents for evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from tallyworks.sources.schemas import Table

# One row per document, with its language tag and source site.
DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    required=("doc_id",),
)

# One row per manually labelled document; each label is 0 or 1.
LABELS = Table(
    "labels",
    {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    required=("doc_id",),
)

# One row per embedding vector.
EMBEDDINGS = Table(
    "embeddings",
    {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    required=("vec_id",),
)

# One row per fetched web page, with its raw HTML.
PAGES = Table(
    "pages",
    {"page_id": "bigint", "url": "string", "html": "string"},
    required=("page_id",),
)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold` of `num_folds` equal folds. The split is reproducible in any tool."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
