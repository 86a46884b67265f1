"""The token automaton against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe

TEXTS = [None, "", " \n ", "Don't STOP, it's 3.14!", "ΣΑΣ İstanbul é", "<|endoftext|>x <|startoftext|>", "漢字 😀", "aaa aaaaaaa", "x" * 3000]


@pytest.fixture(scope="module")
def paths():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_labels_match_the_library(make, paths):
    library = Tokenizer.from_file(paths)
    library.no_truncation()
    library.no_padding()
    rng = random.Random(0)
    texts = TEXTS + ["".join(rng.choice("aeinorst hld'.") for _ in range(rng.randrange(60))) for _ in range(500)]
    docs = make([(i, text, None) for i, text in enumerate(texts)])
    rows = bpe.encode_documents(docs, bpe.read_tokenizer(paths)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids == " ".join(map(str, ids))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_equal_symbols_merge_from_the_left():
    automaton = bpe.TokenAutomaton({"a": 0, "a.": 1, "aa": 2, "aa.": 3}, [("a", "a"), ("a", "a.")], ".")
    assert automaton.encode("aaaa") == [2, 3]
    assert automaton.encode("aaa") == [2, 1]
