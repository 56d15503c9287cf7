"""Token counts against the tokenizer library, on texts made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from kharcha.llm import token_counts

ALPHABETS = ["abcde'strvelmd ", "aàáâÀÉéß'İΣσς ", "0123456789٣Ⅷ½ a'", "́̈aeiou　\u0085 ​﻿\x1c\t\n", "!'?..,-_'s're'll ", "漢字かなカナ한글ไทย हिन्दी 😀"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(token_counts.read_tokenizer())


def lengths(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def made_up_texts(count):
    pick = random.Random(7)
    texts = ["", " ", "'", "it's 'tis we'll 'll", "a<|endoftext|>b<|startoftext|>", "<|endoftext|", "ꟜA", "ab" * 3000]
    for _ in range(count):
        texts.append("".join(pick.choices(pick.choice([*ALPHABETS, "".join(ALPHABETS)]), k=pick.choice([1, 3, 9, 40, 200]))))
    return texts


def test_counts_equal_the_library(library):
    texts = made_up_texts(5000)
    assert token_counts.counter(token_counts.read_tokenizer()).count(texts).tolist() == lengths(library, texts)


def test_slices_and_forgotten_states_change_nothing(library, monkeypatch):
    monkeypatch.setattr(token_counts, "READ", 50)
    monkeypatch.setattr(token_counts, "KNOWN_STATES", 20)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 5)
    texts = made_up_texts(300)
    assert token_counts.TokenCounter(token_counts.read_tokenizer()).count(texts).tolist() == lengths(library, texts)


def test_chunks_are_entered_in_the_state_that_reading_on_leads_to():
    kinds = np.random.default_rng(8).integers(0, 6, 64 * 40).astype(np.uint8)
    state, states = token_counts.ENDED, []
    for i, kind in enumerate(kinds.tolist()):
        if i % 64 == 0:
            states.append(state)
        state = int(token_counts.NEXT[state, kind])
    assert token_counts.entered_in(kinds.reshape(-1, 64)).tolist() == states


def test_rows_of_documents(documents, library):
    rows = [(1, "Grüße an alle"), (2, None), (2, ""), (None, "word " * 2049), (5, "word " * 2048), (5, "word " * 2048)]
    found = token_counts.count_tokens(documents(rows), token_counts.read_tokenizer()).collect()
    assert [tuple(r) for r in found] == [
        (i, len((t or "").encode()), n, n > 2048) for (i, t), n in zip(rows, lengths(library, [t or "" for _, t in rows]))
    ]
    assert token_counts.count_tokens(documents([]), token_counts.read_tokenizer()).count() == 0
