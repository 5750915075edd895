"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Intermediate results are materialized as Parquet tables in
the cluster's shared directory, so executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewright.llm.batches import temp_column_name
from placewright.llm.corpus import WORD, read_table, tokenizer_file
from placewright.llm.line_dedup import remove_boilerplate
from placewright.llm.near_duplicates import drop_near_duplicates
from placewright.llm.packing import tokenize_into_pieces, pack_pieces
from placewright.llm.quality_rules import drop_low_quality
from placewright.llm.queries import BYTE_VOCABULARY
from placewright.llm.toxicity import drop_toxic, fit_severity
from placewright.scratch import write_scratch_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the `labels` table.

    Null and empty texts are scored as having no words, and long texts are not truncated. Rows are scored
    independently, including duplicates, and all columns are preserved. If no document is labelled, none are dropped.
    """
    return drop_toxic(
        docs, fit_severity(docs, read_table(spark, sf_dir, "labels"), "toxic")
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers within their language and source.

    Null and empty texts are dropped, and long texts are not truncated. A null language or source forms its own group.
    Duplicate rows get the same result, and all columns are preserved.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, except from the first document that contains them.

    A document is dropped if this removes all its words. All others are kept with their columns, including duplicates
    and documents that were already empty, and `n_chars` is recomputed. Long texts are not truncated.
    """
    removed_count_col = temp_column_name()
    cleaned_df = remove_boilerplate(docs, count=removed_count_col).filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(WORD)
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).drop(
        removed_count_col
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Texts without words never match another document and are kept. Duplicate rows are reduced to one, with all columns.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence.

    A null or empty text yields only the EOS token, long texts are split, and duplicate rows are each packed.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file(BYTE_VOCABULARY)).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


# Every stage returns an empty DataFrame for empty input.
STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = write_scratch_table(stage(spark, docs, sf_dir))
    return docs
