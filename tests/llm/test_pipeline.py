"""The whole corpus pipeline on a folder of documents made up for the test."""

import random

import corpus_pipeline
from stationlake.llm.tokenizer import load, read_text, tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _row long, found_row string, own_found_row int"


def _folder(spark, scratch, rows, labels):
    table = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), 7, "x", 1) for i, t in rows], COLUMNS)
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return table


def test_stages_keep_clean_documents_and_other_columns(spark, scratch, tokenizers_dir):
    draw = random.Random(3)

    def text(n):
        return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    clean, passage = [text(60) for _ in range(120)], text(100)
    rows = list(enumerate(clean)) + [(200 + i, "$$$ ||| ### @@@ " * 20 + text(5)) for i in range(40)]
    rows += [(300, clean[0]), (301, clean[1].replace(" ", "  ")), (302, clean[2] + " end")]  # copies
    rows += [(310, f"{text(50)} {passage} {text(50)}"), (311, f"{text(50)} {passage} {text(50)}"), (320, None), (None, text(60)), (5, clean[5])]
    docs = _folder(spark, scratch, rows, [(i, int(i < 200), 0) for i, _ in rows if i is not None and i < 300])
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, scratch))
        kept[name] = docs
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    ids = {name: sorted(r.doc_id if r.doc_id is not None else -1 for r in d.select("doc_id").distinct().collect()) for name, d in kept.items()}
    assert not set(range(200, 240)) & set(ids["quality classifier"]) and set(range(120)) <= set(ids["quality classifier"])
    assert set(ids["quality classifier"]) - set(ids["exact dedup"]) == {300, 301}
    assert set(ids["exact dedup"]) - set(ids["near dedup"]) <= {302}
    assert ids["near dedup"] == ids["repeated passages"] == ids["packing"]
    cut = {r.doc_id: r for r in kept["repeated passages"].collect()}
    assert all(passage not in cut[i].text and cut[i].n_chars == len(cut[i].text) for i in (310, 311))
    assert all(cut[i].text == clean[i] and cut[i]["_row"] == 7 for i in range(3, 120))
    library = load(read_text(tokenizer_file("byte_bpe_50k.json", tokenizers_dir)))
    tokens = sum(len(library.encode(r.text or "", add_special_tokens=False)) for r in kept["repeated passages"].collect())
    assert kept["packing"].selectExpr("sum(piece_tokens)").first()[0] == tokens


def test_empty_tables(spark, scratch, tokenizers_dir):
    _folder(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
