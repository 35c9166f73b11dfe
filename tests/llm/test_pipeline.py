"""End-to-end tests for the corpus pipeline."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm.corpus import TABLES
from tallymill.llm.tokenising import DEFAULT_VOCABULARY_FILE, TOKENIZER_DIR_ENV_VAR
from tallymill.plans.lineage import store
from tests.llm.support import (
    assert_clashing_columns_intact,
    frame,
    generate_text,
    with_clashing_columns,
)
from tests.support import SimulatedCrash, get_data_file_mtimes, collect_rows


def test_each_stage_processes_previous_stage_output(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 100)
    third = generate_text(3, 60)
    passage = generate_text(4, 60)
    rows = [
        (1, f"{first}\n{passage}", "b"),
        (1, f"{first}\n{passage}", "b"),
        (2, f"{first} again {passage}", "b"),
        (3, f"{second}\t{passage}", "a"),
        (None, third, None),
        (4, "buy now " * 50, "a"),
        (5, None, None),
    ]
    docs = with_clashing_columns(
        frame(
            spark,
            [(i, text, None, source, None) for i, text, source in rows],
            TABLES["documents"],
        )
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = store(stage(spark, docs, "unused")).frame
        assert_clashing_columns_intact(docs)
    *intermediate_dfs, encoded_df = results.values()
    assert all(df.dtypes == input_dtypes for df in intermediate_dfs)
    filtered, deduped, trimmed, mixed = (
        Counter(collect_rows(df.select("doc_id", "text"))) for df in intermediate_dfs
    )

    assert filtered == Counter(row[:2] for row in rows[:5])
    assert deduped == Counter(rows[i][:2] for i in (0, 3, 4))
    assert trimmed == Counter([rows[0][:2], (3, f"{second}\t"), (None, third)])
    assert mixed == {rows[0][:2]: 1, (3, f"{second}\t"): 3, (None, third): 2}
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)
    )
    assert (
        Counter(
            (i, tokenizer.decode(ids))
            for i, ids in collect_rows(encoded_df.select("doc_id", "token_ids"))
        )
        == mixed
    )


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1, 200_000), ""]], ids=["empty", "long"]
)
def test_pipeline_handles_empty_input_and_long_documents(spark, tmp_path, texts):
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(texts)]
    frame(spark, rows, TABLES["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert collect_rows(result.select("doc_id", "n_chars")) == [
        (0, len(text)) for text in texts[:1]
    ]


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    rows = [
        (1, generate_text(1, 50), "en", "a", None),
        (2, "too short", "en", "a", None),
    ]
    documents = frame(spark, rows, TABLES["documents"])
    table_path = str(tmp_path / "documents.parquet")
    documents.write.parquet(table_path)
    (first_stage, *_, last_stage), checkpoint_dir = (
        corpus_pipeline.STAGES,
        tmp_path / "results",
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], crash)]
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(checkpoint_dir))
    checkpoint_mtimes = get_data_file_mtimes(checkpoint_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, last_stage])
    row_counts = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), str(checkpoint_dir)
    )
    assert row_counts == {"documents": 2, "quality_rules": 1, "bpe_encoding": 1}
    assert (
        checkpoint_mtimes
        and get_data_file_mtimes(checkpoint_dir / "quality_rules") == checkpoint_mtimes
    )

    documents.write.parquet(table_path, mode="append")
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(checkpoint_dir))
