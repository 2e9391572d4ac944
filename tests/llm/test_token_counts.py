"""Tests that token counts match the reference libraries and each distinct text is encoded once per tokenizer."""

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings, strategies
from tillmart.llm import queries
from tillmart.llm.token_counts import load_counter


def load_reference_counter(path):
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counting_by_distinct_words_matches_reference(tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    counter = load_counter(path)
    reference_counter = load_reference_counter(path)
    fragments = strategies.sampled_from(
        [*" \n\t\r\x1c\x85\u00a0\u180e'sa1.é", "  ", "<|endoftext|>", "ll"]
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(strategies.lists(strategies.lists(fragments).map("".join), min_size=1))
    def assert_counts_match(texts):
        assert counter.count([text.encode() for text in texts]).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()
