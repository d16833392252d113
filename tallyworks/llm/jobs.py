"""Corpus jobs, each of which applies one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, crc32, length, lit

from tallyworks.llm import language_id, line_dedup, simhash, toxicity
from tallyworks.llm.embedding_dedup import (
    MIN_COSINE,
    PivotIndexConfig,
    find_near_duplicate_vectors,
)
from tallyworks.llm.minhash import MinHash, fingerprint_to_hex
from tallyworks.llm.ngrams import kneser_ney
from tallyworks.llm.packing.pieces import SEQUENCE_TOKENS, tokenize_and_split
from tallyworks.llm.packing.sequences import pack_pieces
from tallyworks.llm.sentence_pieces import codec
from tallyworks.llm.sentence_pieces.model import PieceModel
from tallyworks.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES, in_fold
from tallyworks.llm.tokenizer_files import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    PIECE_TOKENIZER,
    resolve_tokenizer_path,
)
from tallyworks.llm.warc.reader import locate_records, read_records, resolve_revisits
from tallyworks.llm.warc.records import payload_digest
from tallyworks.llm.warc.writer import write_archives
from tallyworks.sources.readers import read_table
from tallyworks.sources.workspace import create_temp_folder


def document_languages(
    spark: SparkSession, data_dir: str, penalty: float = language_id.LANGUAGE_PENALTY
) -> DataFrame:
    """Identify the primary language and language mixture of each document.

    Profiles are trained on three quarters of the documents; the rest are marked `held_out`.
    """
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn("held_out", in_fold(2, 4))
    profiles = language_id.train_language_profiles(docs.filter(~col("held_out")))
    scored = docs.withColumn(
        "found", language_id.identify_language(profiles, "text", penalty)
    )
    return scored.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, minhash: MinHash = MinHash()
) -> DataFrame:
    """Compute a compact MinHash fingerprint for each document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return docs.select(
        "doc_id", fingerprint_to_hex(minhash.fingerprint("text")).alias("fingerprint")
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Compute each document's SimHash and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", fingerprint_to_hex(array("fingerprint")))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to packaged WARC files, then read them back and return the record metadata."""
    folder = f"{output_dir}/page_archives" if output_dir else create_temp_folder(spark)
    manifest = write_archives(
        read_table(spark, data_dir, PAGES), folder, min_revisit_bytes
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": payload_digest("payload"),
    }
    records = (
        read_records(locate_records(manifest))
        .withColumns(payload_cols)
        .drop("payload", "url", "captured_at")
    )
    return resolve_revisits(records, *payload_cols).select(
        "page_id",
        *payload_cols,
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def embedding_groups(
    spark: SparkSession,
    data_dir: str,
    min_cosine: float = MIN_COSINE,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Compute each embedding's near-duplicate count and group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, EMBEDDINGS), min_cosine, index
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    toxic_from: float = toxicity.TOXICITY_THRESHOLD,
    max_examples: int = toxicity.MAX_EXAMPLES,
) -> DataFrame:
    """Return each document's toxicity probability, with the words and examples that explain it.

    Labels for a third of the documents are excluded from training; those documents are marked `held_out`.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    labels = read_table(spark, data_dir, LABELS)
    held_out = in_fold(1, 3)
    model = toxicity.train_toxicity_model(
        docs, labels.filter(~held_out), max_examples=max_examples
    )
    predicted = (col("found.score") >= toxic_from).cast("int").alias("predicted")
    scored = docs.withColumns(
        {"held_out": held_out, "found": toxicity.score_toxicity(model, "text")}
    )
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        predicted,
        "found.words",
        "found.neighbours",
    )


def documents_without_boilerplate(
    spark: SparkSession, data_dir: str, min_sites: int = line_dedup.MIN_SITES
) -> DataFrame:
    """Remove lines shared by many sources from each document."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    cleaned = line_dedup.remove_boilerplate(
        docs, min_sites=min_sites, count_as="lines_removed"
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_OF_DOCUMENT_ID,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, DOCUMENTS),
        resolve_tokenizer_path(tokenizer),
        end_id,
        capacity,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer: str = PIECE_TOKENIZER
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    model = PieceModel.from_file(resolve_tokenizer_path(tokenizer))
    encoded = codec.encode(
        read_table(spark, data_dir, DOCUMENTS), model, verify_as="round_trip"
    )
    n_tokens = array_size("token_ids").cast("bigint")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "token_ids", "round_trip"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = kneser_ney.NGRAM_ORDER
) -> DataFrame:
    """Compute each document's log probability and perplexity under an n-gram model of the corpus.

    The model is trained on nine tenths of the documents; the rest are marked `held_out`.
    """
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn("held_out", in_fold(0, 10))
    model = kneser_ney.train(docs.filter(~col("held_out")), order)
    scored = docs.withColumn("found", kneser_ney.score(model, "text")).select(
        "doc_id", "held_out", "found.*"
    )
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
