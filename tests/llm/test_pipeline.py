from __future__ import annotations

import random

import pytest

import corpus_pipeline
from forgepulse.llm.queries import read_table
from forgepulse.llm.tables import checkpoint_step
from tests.llm.corpus import (
    assert_columns_preserved,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_rows


def generate_synthetic_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "ru", "sha", "to", "vi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(4)
    benchmark_text = generate_synthetic_text(rng, 30)
    long_text = generate_synthetic_text(rng, 4000)
    clean_texts = [generate_synthetic_text(rng, 100) for _ in range(4)]
    texts = [
        *enumerate(clean_texts[:3]),
        *[(10, None), (11, ""), (12, "404 :-)"), (13, "これは別の言語です")],
        *[(20, clean_texts[0]), (20, clean_texts[0]), (None, clean_texts[1])],
        *[(30, long_text), (31, long_text + " ka"), (32, long_text.upper())],
        *[(40, f"{clean_texts[3]}\n{benchmark_text}."), (41, benchmark_text)],
    ]
    rows = [
        (doc_id, text, "xx" if doc_id != 13 else None, None, -1)
        for doc_id, text in texts
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    input_df = docs_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "score", "kept", "n_hit", "after"
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_step(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(
            sorted((doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")), key=str)
        )
    assert doc_ids_by_stage == [
        [0, 1, 2, 20, 20, 30, 31, 32, 40, 41, None],
        [1, 2, 20, 30, 31, 32, 40, 41],
        [1, 2, 20, 30, 40, 41],
        [1, 2, 20, 30, 40],
    ]
    assert collect_rows(docs_df.filter("n_chars != -1"), "text", "n_chars") == [
        (f"{clean_texts[3]}\n.", len(clean_texts[3]) + 2)
    ]
    assert_columns_preserved(docs_df)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_unfiltered_edge_case_rows(spark, awkward_corpus, stage):
    docs_df = read_table(spark, awkward_corpus, "documents")
    null_id_df = docs_df.withColumn("doc_id", docs_df["doc_id"] + None)
    assert (
        0
        < stage(spark, docs_df.union(docs_df).union(null_id_df), awkward_corpus).count()
        <= 3 * docs_df.count()
    )


def test_pipeline_outputs_token_ids_that_round_trip(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus)
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
    assert result_df.filter("NOT round_trips OR n_tokens = 0").isEmpty()
    assert result_df.count() >= read_table(spark, corpus, "documents").count() * 0.4
