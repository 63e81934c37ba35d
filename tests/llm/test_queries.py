"""Corpus jobs over a small data folder of the test's own."""

from stationlake.llm import queries


def test_tokens_are_written_before_they_are_decoded(spark, scratch, tokenizers_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", str(tokenizers_dir))
    folder = f"{scratch}/tokens"
    spark.createDataFrame([(1, "one text"), (2, None), (2, "one text")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = queries.bpe_round_trip(spark, folder)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted((r.doc_id, r.n_tokens) for r in found.collect()) == [(1, 2), (2, 0), (2, 2)]
