"""Approximate similarity join on the Jaccard similarity of text trigrams.

MinHash LSH assigns similar texts to shared buckets, and small bitmaps prune most pairs in a bucket without comparing
their texts. Hot buckets form when many texts share most of their words, such as the tenants of one building,
so the join runs in two passes to avoid generating every pair in a hot bucket:

1. Each target is paired with one representative donor per bucket and scored against the most promising one. A single
   match is enough, so this resolves nearly every target that has many matches.
2. The remaining targets are scored against all their candidates. In a hot bucket, these are the donors that share
   one of their rarest trigrams. This prefix filter (Xiao et al., "Efficient similarity joins", 2008) drops no matches.

Every join here has an explicit strategy hint. The planner estimates a checkpoint's size from its compressed source
text, so without hints it broadcasts sketches that are a hundred times larger than estimated.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.functions.reuse import with_column_evaluated_once
from placewright.functions.text import trigrams
from placewright.operators.skew import broadcast_if_small, salted_join
from placewright.scratch import materialize, materialize_with_count
from placewright.session import get_size_limit

_HASHES_PER_BUCKET = 7
# The probability that two texts exactly at the similarity threshold share no bucket.
_MISS_PROBABILITY = 0.01
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
_MAX_RANKED_TRIGRAMS = 50_000
_PAIRING_COST = 20


def find_similar_texts(
    targets: DataFrame, donors: DataFrame, threshold: float
) -> DataFrame:
    """Return at most one row per target `text`, with a `donor_text` whose exact `similarity` meets the threshold.

    Both inputs must have unique `text` values of at least three characters. A target with a qualifying donor is
    matched with a probability of at least 99%.
    """
    is_hot = f"donors > {get_size_limit(targets.sparkSession, 'textsPerBucket')}"
    targets = materialize(_compute_sketches(targets, threshold))
    donors = materialize(_compute_sketches(donors, threshold))
    donor_entries = _in_buckets(donors)
    first_donor = F.min(F.struct("id", "size", *_BITMAP_COLUMNS)).alias("first")
    buckets, num_hot_buckets = materialize_with_count(
        donor_entries.groupBy("bucket").agg(F.expr("count(*) donors"), first_donor),
        is_hot,
    )
    candidates_by_target = _find_candidates(
        _in_buckets(targets), buckets.select("bucket", "first.*"), threshold
    ).groupBy("target_id")
    best_candidates = candidates_by_target.agg(
        F.min(F.struct("difference", "donor_id"))["donor_id"].alias("donor_id")
    )
    matched_df = materialize(
        _score_pairs(best_candidates, targets, donors).filter(
            F.col("similarity") >= threshold
        )
    )

    unmatched_df = materialize(
        targets.join(matched_df.hint("merge"), "text", "left_anti")
    )
    if not num_hot_buckets:
        remaining_candidates = _find_candidates(
            _in_buckets(unmatched_df), donor_entries, threshold
        )
    else:
        hot_buckets = buckets.filter(is_hot).select("bucket", "donors")
        flagged_entries = salted_join(
            donor_entries,
            broadcast_if_small(hot_buckets, num_hot_buckets),
            ["bucket"],
            "left",
            spread_by=["id"],
        )
        hot_candidates = _find_hot_bucket_candidates(
            unmatched_df, donors, hot_buckets, num_hot_buckets, threshold
        )
        remaining_candidates = _find_candidates(
            _in_buckets(unmatched_df),
            flagged_entries.filter("donors IS NULL"),
            threshold,
        ).union(hot_candidates)
    return matched_df.union(
        _score_pairs(
            remaining_candidates.select("target_id", "donor_id").distinct(),
            unmatched_df,
            donors,
        )
        .filter(F.col("similarity") >= threshold)
        .groupBy("text")
        .agg(F.max(F.struct("similarity", "donor_text")).alias("best"))
        .select("text", "best.donor_text", "best.similarity")
    )


def _compute_sketches(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text with an `id`, its trigram count `size`, its MinHash `buckets`, and a bitmap of its trigrams."""
    collision_probability = min(threshold**_HASHES_PER_BUCKET, 1 - _MISS_PROBABILITY)
    num_bands = math.ceil(
        math.log(_MISS_PROBABILITY) / math.log(1 - collision_probability)
    )
    # Multiplying by an odd number permutes the 64-bit hashes.
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 64, size=(num_bands, _HASHES_PER_BUCKET), dtype=np.uint64
        )
        | 1
    )
    field_names = ["size", "buckets", *_BITMAP_COLUMNS]

    @F.arrow_udf(
        f"size int, buckets array<bigint>, {', '.join(f'{word} bigint' for word in _BITMAP_COLUMNS)}"
    )
    def sketch(hashed_trigrams: pa.Array) -> pa.Array:
        sizes = hashed_trigrams.value_lengths().to_numpy()
        hashes = hashed_trigrams.flatten().to_numpy().view(np.uint64)
        offsets = np.cumsum(sizes) - sizes
        bucket_keys = np.zeros((len(sizes), num_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bucket_keys[:, band] += np.minimum.reduceat(hashes * multiplier, offsets)
        # Each trigram flips one of 256 bits, so shared trigrams cancel out when two bitmaps are XORed.
        bits = np.uint64(1) << (hashes & 63)
        bitmap = [
            np.bitwise_xor.reduceat(bits * (hashes >> 62 == word), offsets).view(
                np.int64
            )
            for word in range(4)
        ]
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            bucket_keys.view(np.int64).ravel(), num_bands
        ).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), bucket_lists, *bitmap], field_names
        )

    sketches = sketch(
        F.transform(trigrams("text"), lambda trigram: F.xxhash64(trigram))
    )
    # The id is a hash, so it is deterministic across tasks. Hash collisions only add candidates.
    return texts.withColumn("sketch", sketches).selectExpr(
        "xxhash64(text) AS id", "text", "sketch.*"
    )


def _in_buckets(sketches: DataFrame) -> DataFrame:
    return sketches.selectExpr(
        "explode(buckets) AS bucket", "id", "size", *_BITMAP_COLUMNS
    )


def _find_candidates(
    target_entries: DataFrame, donor_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return same-bucket target-donor pairs that may be similar, with a lower bound on their trigram `difference` ratio."""

    def prefix_columns(entries: DataFrame, side: str) -> DataFrame:
        return entries.selectExpr(
            "bucket",
            *[f"{name} AS {side}_{name}" for name in ("id", "size", *_BITMAP_COLUMNS)],
        )

    # Each bit that differs between two bitmaps implies at least one trigram that occurs in only one of the texts.
    hamming_distance = " + ".join(
        f"bit_count(target_{word} ^ donor_{word})" for word in _BITMAP_COLUMNS
    )
    difference = f"greatest({hamming_distance}, abs(target_size - donor_size)) / (target_size + donor_size)"
    # The planner does not account for each text exploding into many entries, so it might wrongly broadcast them.
    targets = prefix_columns(target_entries, "target")
    donors = prefix_columns(donor_entries, "donor").hint("merge")
    return (
        salted_join(
            targets, donors, ["bucket"], spread_by=["target_id"], row_cost=_PAIRING_COST
        )
        .selectExpr("target_id", "donor_id", f"{difference} AS difference")
        .filter(F.col("difference") <= (1 - threshold) / (1 + threshold) + 1e-9)
    )


def _score_pairs(pairs: DataFrame, targets: DataFrame, donors: DataFrame) -> DataFrame:
    """Return the `text`, `donor_text` and exact Jaccard `similarity` for each pair of ids."""
    donor_texts = donors.selectExpr(
        "id AS donor_id", "text AS donor_text", "size AS donor_size"
    ).hint("merge")
    target_texts = targets.select(
        F.col("id").alias("target_id"),
        "text",
        "size",
        trigrams("text").alias("trigrams"),
    )
    pairs_with_donors = salted_join(
        materialize(pairs), donor_texts, ["donor_id"], spread_by=["target_id"]
    )
    shared_count = F.expr(
        "size(filter(trigrams, trigram -> contains(donor_text, trigram)))"
    )
    overlap_df = with_column_evaluated_once(
        pairs_with_donors.join(target_texts.hint("merge"), "target_id"),
        "shared",
        shared_count,
    )
    return overlap_df.selectExpr(
        "text", "donor_text", "shared / (size + donor_size - shared) AS similarity"
    )


def _find_hot_bucket_candidates(
    targets: DataFrame,
    donors: DataFrame,
    hot_buckets: DataFrame,
    num_hot_buckets: int,
    threshold: float,
) -> DataFrame:
    """Run `_find_candidates` over all donors in the hot buckets, pairing only texts that share a rare trigram."""
    hot_targets = _filter_to_buckets(
        targets, broadcast_if_small(hot_buckets.select("bucket"), num_hot_buckets)
    )
    hot_donors = _filter_to_buckets(
        donors,
        broadcast_if_small(
            _in_buckets(hot_targets).select("bucket").distinct(), num_hot_buckets
        ),
    )
    trigram_counts = materialize(_most_frequent_trigrams(hot_donors))
    return _find_candidates(
        _split_by_rare_trigrams(hot_targets, trigram_counts, threshold, is_target=True),
        _split_by_rare_trigrams(hot_donors, trigram_counts, threshold, is_target=False),
        threshold,
    )


def _filter_to_buckets(sketches: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep the texts that are in any of the given buckets, and restrict their `buckets` arrays to those buckets."""
    entries = salted_join(_in_buckets(sketches), buckets, ["bucket"], spread_by=["id"])
    buckets_by_id = entries.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    return materialize(sketches.drop("buckets").join(buckets_by_id.hint("merge"), "id"))


def _most_frequent_trigrams(texts: DataFrame) -> DataFrame:
    """Return a capped table of trigram counts. Omitted trigrams rank as rarest; any consistent order stays exact."""
    trigram_counts = (
        texts.select(F.explode(trigrams("text")).alias("trigram"))
        .groupBy("trigram")
        .count()
    )
    return trigram_counts.orderBy(F.desc("count"), "trigram").limit(
        _MAX_RANKED_TRIGRAMS
    )


def _split_by_rare_trigrams(
    texts: DataFrame, trigram_counts: DataFrame, threshold: float, is_target: bool
) -> DataFrame:
    """Explode buckets like `_in_buckets`, splitting each by rare trigram so that similar texts still share a bucket.

    With trigrams sorted by ascending frequency, the first one shared by two similar texts lies within a short prefix
    of the smaller text and a longer prefix of the larger. Either side may be larger, so each emits both prefixes.
    """
    ranked_trigrams = (
        texts.select("text", F.explode(trigrams("text")).alias("trigram"))
        .join(F.broadcast(trigram_counts), "trigram", "left")
        .groupBy("text")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coalesce(count, 0), trigram))).trigram AS ranked"
            )
        )
    )

    def build_prefix_sql(min_overlap_ratio: float) -> str:
        return (
            f"slice(ranked, 1, int(size(ranked) * {1 - min_overlap_ratio}D + 1e-6) + 1)"
        )

    long_prefix = build_prefix_sql(threshold)
    short_prefix = build_prefix_sql(2 * threshold / (1 + threshold))
    prefixes = (
        f"array({long_prefix}, {short_prefix})"
        if is_target
        else f"array({short_prefix}, {long_prefix})"
    )
    return (
        materialize(
            texts.join(
                ranked_trigrams.selectExpr("text", f"{prefixes} AS prefixes").hint(
                    "merge"
                ),
                "text",
            )
        )
        .selectExpr("*", "posexplode(prefixes) AS (larger_side, prefix)")
        .withColumn("trigram", F.explode("prefix"))
        .withColumn("bucket", F.explode("buckets"))
        .selectExpr(
            "xxhash64(bucket, larger_side, trigram) AS bucket",
            "id",
            "size",
            *_BITMAP_COLUMNS,
        )
    )
