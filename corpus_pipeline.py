"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is
written as Parquet to shared storage and read back, so losing an executor only reruns its active tasks.
Every stage accepts an empty table, and the first four preserve all input columns regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tallyworks.llm import language_id, line_dedup, simhash, toxicity
from tallyworks.llm.packing.pieces import tokenize_and_split
from tallyworks.llm.packing.sequences import pack_pieces
from tallyworks.llm.tables import DOCUMENTS, LABELS
from tallyworks.llm.tokenizer_files import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from tallyworks.sources.readers import read_table
from tallyworks.sources.workspace import stage

# Low enough to keep a text that is evenly split between two or three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in `lang`.

    Rows with a null `lang` are scored like any other, and duplicate rows are kept or dropped together.
    If `lang` is null in every row, there are no known languages and the result is empty.
    """
    prediction = language_id.identify_language(
        language_id.train_language_profiles(docs), "text"
    )
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled subset of `docs`.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are no
    toxic training examples, all rows are kept.
    """
    model = toxicity.train_toxicity_model(docs, read_table(spark, sf_dir, LABELS))
    return docs.filter(
        toxicity.score_toxicity(model, "text")["score"] < toxicity.TOXICITY_THRESHOLD
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute `n_chars`.

    Articles copied across many sources are not treated as boilerplate; the next stage deduplicates them.
    All rows are kept, even if the text is null or ends up empty.
    """
    cleaned_df = line_dedup.remove_boilerplate(docs, spare_copies=True)
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate cluster.

    Null and blank texts form a single cluster. Exact duplicate rows are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    A null or empty text yields one piece containing only the end-of-document id. Other columns are dropped.
    """
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces_df).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
