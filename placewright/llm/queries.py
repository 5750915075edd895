"""Queries that run each operator with production parameters on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.llm.corpus import read_table, tokenizer_file
from placewright.llm.language_id import fit_languages, predict_languages
from placewright.llm.line_dedup import remove_boilerplate
from placewright.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from placewright.llm.neighbours import find_nearest_neighbours
from placewright.llm.packing import tokenize_into_pieces, pack_pieces
from placewright.llm.piece_encoding import PieceModel, encode_and_decode
from placewright.llm.quality_classifier import fit_quality, grade_quality
from placewright.llm.quality_rules import evaluate_quality
from placewright.llm.toxicity import fit_severity, grade_severity

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 1,024-token sequences, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. One fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = predict_languages(docs, fit_languages(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score", "spans"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model = PieceModel.load(tokenizer_file(PIECE_VOCABULARY))
    return encode_and_decode(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and return each document's text and removed line count."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_removed_lines", "text"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, searching all embeddings."""
    return find_nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, and return each document's expected severity and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    predictions = grade_severity(
        docs, fit_severity(docs, read_table(spark, data_dir, "labels"), "toxic")
    )
    return predictions.select(
        "doc_id", "expected_severity", "toxic_probability", "kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and its results for the base rules and the outlier check by language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, and return each document's expected quality grade and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    predictions = grade_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels"), "quality")
    )
    return predictions.select("doc_id", "expected_grade", "tail_probability", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
