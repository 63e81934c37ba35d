"""Number of tokens of every text, by a table of frequent words and a cache of the others.

No word is shuffled: each task looks words up in a small broadcast table, then in its worker's
cache, and encodes only what neither knows.
"""

from __future__ import annotations

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.llm.tokenizer import read_text, word_encoder
from stationlake.llm.words import WordCache, cut

_caches: dict[int, WordCache] = {}


def specials_of(definition: str) -> tuple[str, ...]:
    """Strings that the tokenizer turns into one special token wherever they stand in a text."""
    return tuple(t["content"] for t in json.loads(definition).get("added_tokens", []))


def frequent_words(docs: DataFrame, specials: tuple[str, ...], size: int, longest: int = 64) -> list[str]:
    """The ``size`` most frequent words of all texts, but for those of ``longest`` characters or more."""
    def count(batches):
        for b in batches:
            pieces, codes, _ = cut(b.column("text"), specials)
            short = np.array([len(p) < longest for p in pieces], bool)
            yield batch(word=list(itertools.compress(pieces, short)), n=np.bincount(codes, minlength=len(pieces))[short])

    counted = map_batches(texts_of(docs).select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(size).collect()]


def token_counts(docs: DataFrame, tokenizer: str, table_size: int = 20_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is the path of a JSON tokenizer definition; counts are those of its library
    without tokens added at the ends. The table of frequent words holds at most ``table_size``
    words, the most frequent ones of all texts; it changes the speed, never a count. Null and
    empty texts have 0 bytes and 0 tokens, repeated rows one result each, and an empty table
    gives an empty result.
    """
    definition = read_text(tokenizer)
    specials = specials_of(definition)
    frequent = frequent_words(docs, specials, table_size)
    lengths = [len(ids) // 4 for ids in word_encoder(definition)(frequent)]
    shared = docs.sparkSession.sparkContext.broadcast((definition, dict(zip(frequent, lengths))))

    def count(batches):
        text, table = shared.value
        cache = _caches.get(key := hash(text))
        if cache is None:
            encode = word_encoder(text)
            cache = _caches[key] = WordCache(lambda words: [len(ids) // 4 for ids in encode(words)], table)
        for b in batches:
            pieces, codes, starts = cut(b.column("text"), specials)
            ends = np.concatenate([[0], np.cumsum(np.array(cache(pieces), np.int64)[codes])])[starts]
            yield batch(doc_id=b.column("doc_id"), n_bytes=pc.binary_length(b.column("text")).cast(pa.int64()),
                        n_tokens=np.diff(ends))

    return map_batches(texts_of(docs).select("doc_id", "text"), count, "doc_id long, n_bytes long, n_tokens long")
