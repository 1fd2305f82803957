"""Jobs that each apply a single operator to an entire corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packhouse.llm import corpus, packing, pieces
from packhouse.llm.batches import sanitize_text
from packhouse.llm.chat import format_conversations
from packhouse.llm.embeddings import find_near_duplicate_vectors
from packhouse.llm.fingerprints import MinHash
from packhouse.llm.licenses import scan_licenses
from packhouse.llm.simhash import find_near_duplicate_groups
from packhouse.llm.token_counts import count_tokens
from packhouse.llm.token_ids import tokenize_into_pieces

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MinHash fingerprints so that documents can later be compared without their text."""
    fingerprint = MinHash().fingerprint("text").alias("fingerprint")
    return _read_texts(spark, folder).select("doc_id", fingerprint)


def encoded_documents(
    spark: SparkSession, folder: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode every document as SentencePiece ids, and flag whether they decode to the same text."""
    return pieces.round_trip(_read_texts(spark, folder), model).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text")).alias("round_trips"),
    )


def near_duplicate_documents(
    spark: SparkSession, folder: str, max_distance: int = 4, shingle_words: int = 4
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ by at most ``max_distance`` bits."""
    groups_df = find_near_duplicate_groups(
        _read_texts(spark, folder), max_distance, shingle_words
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    model: str = PIECE_MODEL,
    context_tokens: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    return count_tokens(_read_texts(spark, folder), model).select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_tokens).alias("over_limit"),
    )


def packed_pieces(
    spark: SparkSession,
    folder: str,
    tokenizer: str = PACKING_TOKENIZER,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Build the manifest that maps each document piece to its position in a training sequence."""
    return packing.build_manifest(_read_texts(spark, folder), tokenizer, max_tokens)


def training_sequences(
    spark: SparkSession,
    folder: str,
    tokenizer: str = PACKING_TOKENIZER,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack all documents into training sequences, and return each sequence's token ids."""
    pieces_df = tokenize_into_pieces(_read_texts(spark, folder), tokenizer, max_tokens)
    return packing.assemble_sequences(packing.pack(pieces_df, max_tokens))


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = corpus.TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on two thirds of the labels, and score every document."""
    scored_df = corpus.toxicity_model(spark, folder).score(_read_texts(spark, folder))
    return _select_predictions(scored_df, corpus.TOXICITY_HOLD_OUT, threshold)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation as training text with its loss mask spans."""
    return format_conversations(corpus.read(spark, folder, "conversations"))


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = corpus.QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality classifier on four fifths of the labels, and score every document."""
    scored_df = corpus.quality_model(spark, folder).score(
        corpus.read(spark, folder, "documents")
    )
    return _select_predictions(scored_df, corpus.QUALITY_HOLD_OUT, threshold)


def near_duplicate_embeddings(
    spark: SparkSession, folder: str, min_cosine: float = 0.93
) -> DataFrame:
    """Group each label's vectors by cosine similarity, and mark one representative per group."""
    return find_near_duplicate_vectors(
        corpus.read(spark, folder, "embeddings"), min_cosine
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licences and report the matching sentence identifiers."""
    texts_df = corpus.read(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(texts_df).drop("text")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_partitioned_documents(spark, folder).select("doc_id", "text")


def _select_predictions(
    scored_df: DataFrame, hold_out: corpus.HoldOut, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", hold_out.applies.alias("held_out"), "score", predicted
    )
