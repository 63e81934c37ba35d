"""Passages of earlier documents in made-up texts, against comparing every window of words."""

import random

import pytest

from stationlake.llm import word_repeats

WORDS, NO_ID = 13, 1 << 62


def _expected(rows):
    split = [(NO_ID if i is None else i, (t or "").encode().split()) for i, t in rows]
    earliest, found = {}, []
    for doc, words in split:
        for i in range(len(words) - WORDS + 1):
            window = tuple(words[i:i + WORDS])
            earliest[window] = min(doc, earliest.get(window, doc))
    for doc, words in split:
        gone = {j for i in range(len(words) - WORDS + 1) if earliest[tuple(words[i:i + WORDS])] < doc for j in range(i, i + WORDS)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        found.append((doc, len(words), len(gone), kept))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    passage = [f"w{i}" for i in range(40)]
    texts = [" ".join(draw.choice("ab") for _ in range(draw.randint(0, 60))) for _ in range(30)]
    for _ in range(30):  # parts of one passage between other words
        start = draw.randrange(20)
        texts.append(" ".join([str(draw.random()), *passage[start:start + draw.randint(10, 40)], str(draw.random())]))
    texts += [None, "", "  ", " ".join(passage), "\n".join(passage) + " é", "long " + " ".join(map(str, range(200_000)))]
    texts += ["another " + " ".join(map(str, range(150_000, 200_100)))]
    return [*enumerate(texts), (33, texts[33]), (33, texts[40]), (None, texts[41]), (None, texts[41])]


@pytest.mark.parametrize("most", [4096, 2])  # with the second one, parts are divided further
def test_removed_passages_match_brute_force(spark, rows, most, monkeypatch):
    found = word_repeats.earlier_passages
    monkeypatch.setattr(word_repeats, "earlier_passages", lambda texts, words: found(texts, words, most))
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, start int")
    kept = word_repeats.remove_earlier_passages(table, WORDS).collect()
    assert sorted((NO_ID if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in kept) == _expected(rows)


def test_empty_table(spark):
    assert word_repeats.remove_earlier_passages(spark.createDataFrame([], "doc_id long, text string"), WORDS).count() == 0
