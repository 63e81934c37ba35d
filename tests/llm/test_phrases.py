"""Collocations of made-up texts, against counting every phrase."""

import random
import re
from collections import Counter

import pytest

from stationlake.llm import phrases


def _expected(rows, least, most):
    counts, totals, found = {}, Counter(), []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(
                tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and b >= often[q[i:j]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in inner:
                score, cut = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    words = ["Rain", "rain", "snow", "of", "the", "é", "日本", "wind\x00", "a-b", "\x1c"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", " ? "]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 80))) for _ in range(60)]
    texts += ["hail storm " * 3000, "", None, " . ", "rain"]  # a long text, odd ones
    return [(t, draw.choice(["en", "de", None])) for t in texts] + [(texts[0], "en")] * 3


@pytest.mark.parametrize("least", [1, 5])
def test_collocations_match_counting(spark, rows, least):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int")
    assert sorted(map(tuple, phrases.ranked(phrases.collocations(table, least), 50).collect())) == _expected(rows, least, 50)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
