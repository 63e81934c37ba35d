"""Texts are encoded in small parts, each row once."""

import pyarrow as pa

from stationlake.llm import bpe


def test_parts_of_a_large_batch_are_small_and_complete():
    texts = pa.record_batch({"doc_id": pa.array(range(8000)), "text": pa.array([f"{i:01000}" for i in range(8000)])})
    parts = list(bpe.slices(texts))
    assert max(p.nbytes for p in parts) <= 2 << 20
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([texts]))
    assert [p.num_rows for p in bpe.slices(texts.slice(0, 0))] == []
