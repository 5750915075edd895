"""End-to-end pipeline tests on a synthetic corpus with injected defects. An invented word marks toxic content."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from placewright.llm.corpus import tokenizer_file
from placewright.llm.queries import BYTE_VOCABULARY
from placewright.scratch import write_scratch_table
from tests.llm.support import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
)


def write_corpus(spark, output_dir, rows, labels):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return docs_df


def test_each_stage_removes_only_its_target_defect(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 150) for doc_id in range(40)} | {
        None: random_text(rng, 150),
        40: LONG_TEXT,
    }
    footer = random_text(rng, 25)
    with_footer = {doc_id: f"{text}\n{footer}" for doc_id, text in clean.items()}
    toxic = {doc_id: f"{random_text(rng, 150)} vileblot" for doc_id in range(100, 120)}
    low_quality = {
        200: None,
        201: "",
        202: "too short",
        203: random_text(rng, 150).upper().replace(" ", " ### "),
    }
    only_boilerplate = {250: footer}
    duplicates = {300: clean[5], 301: f"{clean[6]} more"}
    corpus = with_footer | toxic | low_quality | only_boilerplate | duplicates
    rows = [
        (doc_id, text, "xx", f"site {(doc_id or 0) % 5}")
        for doc_id, text in corpus.items()
    ]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(30), *range(100, 115)]
    ]
    docs_df = write_corpus(
        spark, tmp_path, [*rows, rows[1], (None, None, None, None)], labels
    )

    expected_dtypes = docs_df.dtypes
    remaining_ids = {row[0] for row in rows}
    for (stage_name, stage), expected_removed in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, only_boilerplate, duplicates]
    ):
        docs_df, _ = write_scratch_table(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= expected_removed.keys()
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids, stage_name
        assert docs_df.dtypes == expected_dtypes
    assert_extra_columns_preserved(docs_df.collect())
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    token_bytes_by_doc = dict.fromkeys(clean, b"")
    for piece in (
        corpus_pipeline.packing(spark, docs_df, str(tmp_path))
        .orderBy("piece")
        .collect()
    ):
        token_bytes_by_doc[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_VOCABULARY))
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        for doc_id, data in token_bytes_by_doc.items()
    }
    assert decoded_texts == clean | {0: with_footer[0]}


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
