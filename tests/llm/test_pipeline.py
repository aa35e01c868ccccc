import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from monthfold.llm import queries, sql
from monthfold.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, documents
from tests.support import to_multiset


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, sample_dir):
    clean_rows = run_corpus_sql(
        sample_dir,
        "SELECT DISTINCT text FROM documents JOIN labels USING (doc_id) "
        "WHERE quality = 1 AND toxic = 0 AND n_chars > 1000 ORDER BY hash(text) LIMIT 4",
    )[1]
    first, second, third, fourth = (text for (text,) in clean_rows)
    # Synthetic low-quality, toxic and duplicate documents.
    low_quality = [*enumerate(EDGE_CASE_TEXTS), (10, first.upper())]
    toxic = [(20, f"{third} Stupid idiot. Pathetic moron. Worthless scum.")]
    duplicates = [(31, first), (32, f"{first} Again."), (40, second)]
    valid = [(30, first), (40, second), (None, fourth)]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("kept", "score", "component_id", "offset", "row")
    }
    docs_df = documents(spark, low_quality + toxic + duplicates + valid).withColumns(
        conflicting_columns
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        filters, [toxic + duplicates + valid, duplicates + valid, valid], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(filtered_df) == to_multiset(
            [(*row, *["mine"] * 5) for row in expected_rows]
        )
        docs_df = filtered_df
    assert {row.doc_id for row in pack(spark, docs_df, sample_dir).collect()} == {
        30,
        40,
        None,
    }


def test_downstream_stages_handle_null_empty_and_long_texts(spark, sample_dir):
    base_query = "SELECT string_agg(text, ' ' ORDER BY doc_id) FROM documents JOIN labels USING (doc_id)"
    [(long_text,)] = run_corpus_sql(
        sample_dir, f"{base_query} WHERE toxic = 0 AND quality = 1"
    )[1]
    docs_df = documents(spark, [None, "", " ", long_text[:200_000]])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert {row.doc_id for row in stage(spark, docs_df, sample_dir).collect()} == {
            0,
            1,
            2,
            3,
        }


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_filters_and_deduplicates_sample_corpus(spark, sample_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    high_quality_ids = {
        row[0] for row in run_corpus_sql(sample_dir, sql.QUALITY_VERDICTS)[1] if row[-1]
    }
    cluster_by_doc = {
        row[0]: row[2]
        for row in run_corpus_sql(sample_dir, sql.TEXT_NEAR_DUPLICATES)[1]
    }
    assert packed_ids <= high_quality_ids and len(
        {cluster_by_doc[doc_id] for doc_id in packed_ids}
    ) == len(packed_ids)
    labels = run_corpus_sql(sample_dir, "SELECT doc_id, toxic FROM labels")[1]
    representatives = [
        (n, toxic)
        for n, toxic in labels
        if n in high_quality_ids and cluster_by_doc[n] == n
    ]
    assert (
        np.mean([n in packed_ids for n, toxic in representatives if not toxic]) > 0.98
    )
    assert np.mean([n in packed_ids for n, toxic in representatives if toxic]) < 0.15
