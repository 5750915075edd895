"""Remove boilerplate lines that appear on many different sites.

Raw line frequency is a weak signal, since a single site can repeat a line any number of times. Instead, the distinct
site count is estimated with one HyperLogLog sketch per line. Sketches have a fixed size and merge before the shuffle,
so a line that appears on every page costs no more than any other. Only lines near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.functions.reuse import evaluate_once
from placewright.llm.batches import temp_column_name
from placewright.llm.corpus import make_document_key, join_verdicts
from placewright.operators.skew import salted_join
from placewright.scratch import write_scratch_table

MIN_SITES = 5
_WHITESPACE = " \t\n\x0b\x0c\r"
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = True,
    count: str = "n_removed_lines",
    precision: int = 9,
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites and record the number removed in the column named by `count`.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept. With `keep_first`, a line
    is kept in the document with the smallest `doc_id` that contains it, so a widely copied article is not lost
    entirely. Each sketch has 2**`precision` registers.

    Null sites are not counted, but their documents are still cleaned. Null and empty texts are unchanged, a text
    with every line removed becomes empty, and long texts are not truncated. Null ids sort last. Duplicate rows get
    identical results, and empty input gives empty output. Other columns pass through, except one named by `count`.
    """
    lines, _ = write_scratch_table(_explode_lines(docs, site_col))
    boilerplate, _ = write_scratch_table(
        _find_boilerplate_lines(lines, min_sites, precision)
    )
    matches = salted_join(
        lines, boilerplate, ["line"], spread_by=["document", "number"]
    )
    if keep_first:
        matches = matches.filter("document <> first_document")
    key_col = temp_column_name()
    removed_col = temp_column_name()
    removals, _ = write_scratch_table(
        matches.groupBy(F.col("document").alias(key_col)).agg(
            F.collect_set("number").alias(removed_col)
        )
    )
    joined = join_verdicts(
        docs, removals, make_document_key("text") == F.col(key_col), "left"
    )
    cleaned_text = F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
        _remove_lines(F.col(removed_col))
    )
    removed_count = F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long")
    return joined.withColumns({"text": cleaned_text, count: removed_count}).drop(
        key_col, removed_col
    )


def _remove_lines(line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(evaluate_once(F.split("text", "\n"), get_remaining_lines), "\n")


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line, with its `document` key, line `number`, and `site` and `line` hashes."""
    site_hash = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    keyed_docs = docs.select(
        make_document_key("text").alias("document"), site_hash.alias("site"), "text"
    )
    exploded = keyed_docs.select(
        "document", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).filter(
        "line <> ''"
    )
    return trimmed.withColumn("line", F.unhex(F.md5("line")))


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return each `line` found on at least `min_sites` sites, with its `first_document`."""
    error_margin = math.ceil(
        _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites
    )
    approx_counts = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"),
        F.min("document").alias("first_document"),
    )
    candidates, _ = write_scratch_table(
        approx_counts.filter(F.col("sites") >= min_sites - error_margin)
    )
    above_margin = F.col("sites") >= min_sites + error_margin
    borderline_lines = salted_join(
        lines,
        candidates.filter(~above_margin),
        ["line"],
        spread_by=["document", "number"],
    )
    exact_counts = borderline_lines.groupBy("line", "first_document").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        candidates.filter(above_margin)
        .unionByName(exact_counts.filter(F.col("sites") >= min_sites))
        .drop("sites")
    )
