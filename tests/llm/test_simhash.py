"""SimHash groups of made-up texts, against comparing all fingerprints."""

import re

import pytest
import xxhash

from stationlake.llm import simhash


def _fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"word{i}" for i in range(3000))
    texts = [None, "", " \n", "One two", "one  two", long, long + " end", long.upper(), "three four five six seven", "é \x1c x y z"]
    return [*enumerate(texts, 1), (8, long), (None, long), (None, "no id at all"), (3, " \n")]


def test_fingerprints_and_groups(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fp string, row int")
    found = simhash.near_duplicates(table, 4, 4).collect()
    known = [(i, _fingerprint(t)) for i, t in rows]
    group = {fp: {fp} for _, fp in known}
    for _ in known:
        for a in group:
            group[a] = set().union(*(group[b] for b in group if (a ^ b).bit_count() <= 4))
    smallest = {fp: min((i for i, f in known if f in group[fp] and i is not None), default=None) for _, fp in known}
    expected = sorted((i or 0, f"{fp:016x}", smallest[fp] or 0) for i, fp in known)
    assert sorted((r.doc_id or 0, r.fingerprint, r.component_id or 0) for r in found) == expected
    assert len({(r.doc_id, r.row) for r in found if r.kept}) == len(set(map(frozenset, group.values())))
