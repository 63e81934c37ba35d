"""Encoding single words gives the same ids as the tokenizer library, mostly without its slower way."""

from array import array

from stationlake.llm import tokenizer
from stationlake.llm.tokenizer import load, read_text, tokenizer_file, word_encoder

WORDS = [" word", "Word.", " señor,", " end.\nNext", " a\n b", "***", " it's", "it'.", "'s", "", " ", "\n", " x\n\ny", " 12th.", " a²", "x\r\ny",
         " слово.", "ªb", "a_b", " a_", "<|endoftext|>", " a<|endoftext|>", " a`~^$+=|<>", "ǅ.", " a\x85b"]


def test_ids_equal_those_of_the_library(tokenizers_dir):
    definition = read_text(tokenizer_file("byte_bpe_50k.json", tokenizers_dir))
    found = [array("i", ids).tolist() for ids in word_encoder(definition)(WORDS)]
    assert found == [load(definition).encode(w, add_special_tokens=False).ids for w in WORDS]


def test_words_before_punctuation_or_a_line_break_go_to_the_model(tokenizers_dir, monkeypatch):
    definition = read_text(tokenizer_file("byte_bpe_50k.json", tokenizers_dir))
    library, slow = load(definition), []

    class Watched:
        model = library.model

        def encode_batch_fast(self, words, **settings):
            slow.extend(words)
            return library.encode_batch_fast(words, **settings)

    monkeypatch.setattr(tokenizer, "load", lambda _: Watched())
    word_encoder(definition)([" word,", "Word...", " end.\nNext", " it's"])
    assert slow == [" it's"]
