"""Test the jobs and pipeline on the test corpus, and the pipeline on synthetic edge cases."""

from __future__ import annotations

import zlib
from collections import Counter

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfrank.core.scratch import materialize
from shelfrank.llm import jobs, sql
from shelfrank.llm.__main__ import main
from shelfrank.llm.corpus import get_tokenizer_path
from tests.llm.made_up import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def load_held_out_rows(result_df, data_dir: str, table_name: str) -> pd.DataFrame:
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    is_held_out = result_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    assert "held_out" not in result_pdf or (result_pdf.held_out == is_held_out).all()
    return result_pdf[is_held_out].merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (jobs.spelling_variants, sql.SPELLING_VARIANTS_SQL),
        (jobs.filter_interactions, sql.FILTER_INTERACTIONS_SQL),
    ],
    ids=["components", "spellings", "filters"],
)
def test_job_matches_reference_sql(spark, medium_shop, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.read_parquet(f"{medium_shop}/{name}.parquet").create_view(name)
    expected = connection.sql(statement).fetchall()
    assert to_sorted_tuples(job(spark, medium_shop).collect()) == to_sorted_tuples(
        expected
    )


def test_cli_writes_job_output(spark, small_shop, tmp_path):
    main(["document_fingerprints", "--data", small_shop, "--output", str(tmp_path)])
    output_pdf = pd.read_parquet(tmp_path / "document_fingerprints")
    assert list(output_pdf) == ["doc_id", "hashes", "positions"]
    assert len(output_pdf) == len(pd.read_parquet(f"{small_shop}/documents.parquet"))


def test_language_accuracy_on_held_out_data(spark, medium_shop):
    rows = load_held_out_rows(
        jobs.language_predictions(spark, medium_shop), medium_shop, "documents"
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, medium_shop):
    rows = load_held_out_rows(
        jobs.toxicity_scores(spark, medium_shop), medium_shop, "labels"
    )
    positive_rates = rows.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.5 and positive_rates[0] < 0.03


def test_quality_accuracy_on_held_out_data(spark, medium_shop, large_shop):
    for data_dir in (medium_shop, large_shop):
        scores = load_held_out_rows(
            jobs.compression_quality_scores(spark, data_dir), data_dir, "labels"
        )
        assert (scores.predicted == scores.quality).mean() > 0.95
    verdicts = load_held_out_rows(
        jobs.quality_verdicts(spark, medium_shop), medium_shop, "labels"
    )
    assert (
        verdicts.kept == ((verdicts.quality == 1) & ~verdicts.base_failed)
    ).mean() > 0.98


def test_mixed_corpus_matches_nonuniform_target_weights(spark, large_shop):
    mixed_df = jobs.mixed_corpus(spark, large_shop).selectExpr(
        "source", "rate", "length(text) size"
    )
    source_stats = (
        mixed_df.toPandas().groupby("source").agg({"size": "sum", "rate": "first"})
    )
    weights = source_stats.index.map(
        lambda name: jobs.TARGET_MIX.weights.get(name, 1)
    ).to_numpy()
    shares = source_stats["size"].to_numpy() / source_stats["size"].sum()
    assert shares == pytest.approx(weights / weights.sum(), abs=0.03)
    assert source_stats.rate.min() < 0.6 and source_stats.rate.max() > 3.5


def test_packing_plan_uses_minimum_sequences_and_has_valid_checksums(spark, small_shop):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(jobs.PACKING_TOKENIZER)))
    texts = pd.read_parquet(f"{small_shop}/documents.parquet").set_index("doc_id").text
    plan = jobs.packing_plan(spark, small_shop).toPandas()
    assert plan.sequence_id.nunique() == -(-plan.length.sum() // 4096)
    for row in plan.itertuples():
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        token_bytes = b"".join(
            n.to_bytes(4, "little") for n in ids[row.start : row.start + 4096]
        )
        assert (row.ids_crc32, 4 * row.length) == (
            zlib.crc32(token_bytes),
            len(token_bytes),
        )


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {
        n: "\n".join(generate_text(100 + 9 * n + line, 20) for line in range(4))
        for n in range(60)
    }
    partial_duplicate = f"{generate_text(5, 30)}\n{clean_texts[2]}"
    near_duplicate = clean_texts[3].replace("\n", " ")
    texts = [
        *clean_texts.items(),
        (100, clean_texts[1]),
        (101, partial_duplicate),
        (102, near_duplicate),
    ]
    rows = [(n, text, "aa", "rare" if n < 10 else None, len(text)) for n, text in texts]
    docs = add_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results.append(docs.collect())
    assert all(
        result[0].__fields__ == list(corpus_pipeline.DOCUMENT_COLUMNS)
        for result in results[:-1]
    )

    input_counts = Counter(row[0] for row in rows + make_edge_case_rows())
    after_language_filter, after_line_dedup, after_near_dedup, after_mixing = (
        Counter(row.doc_id for row in r) for r in results[:-1]
    )
    assert sorted(input_counts - after_language_filter) == [
        9000,
        9001,
        9002,
        9004,
        9006,
    ]
    assert after_language_filter - after_line_dedup == {100: 1}
    (shortened,) = (row for row in results[1] if row.doc_id == 101)
    assert (shortened.text, shortened.n_chars) == (
        generate_text(5, 30),
        len(generate_text(5, 30)),
    )
    assert after_line_dedup - after_near_dedup == {102: 1, 9020: 1}
    assert (
        after_mixing.keys() <= after_near_dedup.keys()
        and sum(after_mixing[n] for n in range(10)) > 50
    )
    assert Counter(row.doc_id for row in results[-1] if row.piece == 0) == after_mixing


def test_drops_only_texts_without_letters_when_no_language_labels_exist(spark):
    docs = create_documents_df(
        spark, [(1, "no language is known"), (2, "12 !"), (3, None)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "unused")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
