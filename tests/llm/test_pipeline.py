"""Tests for the corpus pipeline. The injected test documents are synthetic."""

import pytest

import corpus_pipeline
from growthledger.llm.queries import benchmark_leaks, read_table
from growthledger.llm.simhash import near_duplicate_groups
from tests.llm.support import documents, collect_doc_ids, with_clashing_columns
from tests.support import collect_sorted_rows

# Document IDs from the `planted` fixture that each stage should retain.
EXPECTED_RETAINED_IDS = {
    "language_id": [4, 5, 6, 7, 7, 8, None],
    "toxicity": [1, 2, 3, 4, 6, 7, 7, 8, None],
    "simhash_near_dedup": [1, 3, 4, 5, 6, 7, None],
    "benchmark_decontamination": [1, 2, 3, 4, 5, 7, 7, 8, None],
}


@pytest.fixture(scope="module")
def planted(spark, medium_dir):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    uncontaminated_df = labelled_df.join(
        benchmark_leaks(spark, medium_dir).filter("NOT contaminated"), "doc_id"
    )
    clean_df = uncontaminated_df.filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 800"
    ).orderBy("n_chars")
    clean_texts = [row.text for row in clean_df.collect()][::10]
    item_text = read_table(spark, medium_dir, "benchmark").first().text
    rows = [
        (1, None),
        (2, ""),
        (3, "12 34 ..."),
        (4, f"{clean_texts[0]} " * 1_000),
        (5, f"{clean_texts[1]} idiot scum, you clown"),
    ]
    rows += [
        (6, f"{clean_texts[2]} {item_text.upper()}"),
        (7, clean_texts[3]),
        (7, clean_texts[3]),
        (8, clean_texts[3].upper()),
        (None, clean_texts[4]),
    ]
    return with_clashing_columns(documents(spark, rows))


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_filter_stage_retains_expected_documents(spark, medium_dir, planted, name):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, planted, medium_dir)
    assert filtered_df.dtypes == planted.dtypes
    assert collect_doc_ids(filtered_df) == EXPECTED_RETAINED_IDS[name]


def test_single_source_mix_samples_each_nonempty_document_once_or_twice(
    spark, medium_dir, planted
):
    mixed_df = corpus_pipeline.mix_to_weights(spark, planted, medium_dir)
    copy_counts = dict(collect_sorted_rows(mixed_df.groupBy("doc_id").count()))
    assert copy_counts.pop(7) in (2, 3, 4)
    assert list(copy_counts) == [3, 4, 5, 6, 8, None] and set(copy_counts.values()) <= {
        1,
        2,
    }


def test_pipeline_filters_deduplicates_and_mixes_corpus(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    mixed_df = corpus_pipeline.run(spark, medium_dir)
    distinct_df = mixed_df.filter("copy = 0").drop("copy")
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert (
        distinct_df.exceptAll(docs_df).isEmpty()
        and 0.6 * docs_df.count() < distinct_df.count() < mixed_df.count()
    )
    assert near_duplicate_groups(distinct_df).filter("doc_id != component_id").isEmpty()
    assert distinct_df.join(
        benchmark_leaks(spark, medium_dir).filter("contaminated"), "doc_id"
    ).isEmpty()
    toxic_df = read_table(spark, medium_dir, "labels").filter("toxic = 1")
    assert distinct_df.join(toxic_df, "doc_id").count() < 0.1 * toxic_df.count()


def test_empty_corpus_returns_no_rows(spark, medium_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read_table(spark, medium_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_run_resumes_from_checkpoint_unless_corpus_changed(
    spark, small_dir, tmp_path, monkeypatch
):
    corpus_dir = str(tmp_path / "corpus")
    checkpoint_dir = str(tmp_path / "store")
    stage_calls = []
    for table_name in corpus_pipeline.TABLES:
        read_table(spark, small_dir, table_name).limit(10).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )

    def passthrough_stage(spark, docs_df, sf_dir):
        stage_calls.append("first")
        return docs_df

    def fail_once_stage(spark, docs_df, sf_dir):
        stage_calls.append("second")
        if stage_calls.count("second") == 1:
            raise InterruptedError
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, checkpoint_dir)
    assert corpus_pipeline.run(spark, corpus_dir, checkpoint_dir).count() == 10
    assert stage_calls == ["first", "second", "second"]

    read_table(spark, small_dir, "documents").limit(5).write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_dir, checkpoint_dir).count() == 15
