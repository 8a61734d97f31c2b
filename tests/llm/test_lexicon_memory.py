"""Test that word lookup memory scales with the batch size rather than the lexicon size."""

from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm import bpe
from tillwise.llm.pretokens import WordSplitter


def test_lookup_does_not_build_hash_table_over_lexicon(monkeypatch):
    known_words = {
        "word": [f" {n}" for n in range(1000)],
        "ids": [[n] for n in range(1000)],
    }
    lexicon = SimpleNamespace(rows=pa.record_batch(known_words))
    monkeypatch.setattr(pc, "index_in", Mock(wraps=pc.index_in))
    batch = pa.record_batch({"doc_id": [1], "text": [" 7 new 7 12"]})
    (encoded_batch,) = bpe._encode_known_words(WordSplitter(), lexicon, batch)
    assert encoded_batch["runs"].to_pylist() == [[[7], [7, 12]]]
    assert encoded_batch["rare"].to_pylist() == [[" new"]]
    assert [len(call.args[1]) for call in pc.index_in.call_args_list] == [3]
