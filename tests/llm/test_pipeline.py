"""End-to-end tests for the corpus pipeline. The email address in the test data is fake."""

import corpus_pipeline
from campuslake.runtime import materialise
from tests.helpers import collect_by_key
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_words, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, draw, tmp_path):
    clean_text, duplicate_text, item_text, pii_prefix, long_text = (
        " ".join(generate_words(draw, size)) for size in (80, 80, 20, 80, 50_000)
    )
    texts = [
        clean_text,
        duplicate_text,
        f"{duplicate_text} more",
        f"{' '.join(generate_words(draw, 60))} {item_text}",
        f"{pii_prefix} ann@example.com",
        long_text,
    ]
    texts += [clean_text.upper(), *EDGE_CASE_DOCUMENTS]
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = table(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    table(spark, [(1, item_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    outputs, current_df = {}, docs_df
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = current_df = materialise(
            stage(spark, current_df, str(tmp_path))
        )
        assert current_df.dtypes == docs_df.dtypes or name == "tokens"

    assert {
        name: sorted(row.doc_id for row in output_df.collect())
        for name, output_df in outputs.items()
    } == {
        "quality": [0, 0, 1, 2, 3, 4, 5],
        "near_duplicates": [0, 1, 3, 4, 5],
        "decontamination": [0, 1, 4, 5],
        "personal_data": [0, 1, 4, 5],
        "tokens": [0, 1, 4, 5],
    }
    redacted, encoded = (
        collect_by_key(outputs[name], "doc_id") for name in ("personal_data", "tokens")
    )
    assert (redacted[4].text, redacted[4].n_chars, redacted[5].text) == (
        f"{pii_prefix} <EMAIL>",
        len(pii_prefix) + 8,
        long_text,
    )
    assert encoded[4].decoded.endswith("<</w> email</w> ></w>") and encoded[
        4
    ].n_tokens == len(encoded[4].ids)


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "ids", "decoded", "n_tokens"],
        [],
    )
