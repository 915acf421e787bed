"""The quality query gives its verdicts and base measures first, in a fixed order."""
from orderlens.llm import queries


def test_columns_and_base_rule(spark, tmp_path):
    rows = [(1, "too short"), (2, None), (3, " ".join(f"word{i}" for i in range(40)))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_quality(spark, str(tmp_path))
    assert found.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    assert {(r.doc_id, r.n_words, r.base_failed) for r in found.collect()} == {(1, 2, True), (2, 0, True), (3, 40, False)}
