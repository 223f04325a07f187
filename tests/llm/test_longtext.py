"""Encoding in pieces against the tokenizer's own result for the whole text."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from txrisk.llm import longtext

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(PATH), reason="TOKENIZER_DIR is not set")

PARTS = [
    "the", "ing", "INTER", "nation", "al", "'s", "'re", "'", "'l", "l", "s", "#", "!!", "12", "7", "é", "é", "́", "ß", "İ", "Σ", "日本", "😀", "👨‍👩‍👧",
    "<|endoftext|>", "<|END", "\x1c", " ", "\x85", " ", "\n", "a" * 9,
]


def whole(texts):
    own = Tokenizer.from_file(PATH)
    ids = [own.encode(text or "", add_special_tokens=False).ids for text in texts]
    return [(i, own.decode(i, skip_special_tokens=False)) for i in ids]


def test_words_and_pieces_give_the_tokenizers_own_ids():
    rng = random.Random(5)
    own = longtext.WordTokenizer(PATH)
    for round_ in range(120):
        parts = rng.sample(PARTS, rng.randrange(1, 8))
        if round_ % 3:  # without white space, pieces are cut inside words
            parts = [p for p in parts if not p.isspace()] or ["a"]
        text = "".join(rng.choices(parts, k=rng.randrange(200)))
        [(ids, decoded)] = whole([text])
        assert own.encode([text]) == [(" ".join(map(str, ids)), decoded)], text
        pieces = [own.encode_piece(*piece) for piece in longtext.cut(text, rng.choice([7, 20, 64]))]
        assert own.join_all(pieces).ids.tolist() == ids, text


def test_long_and_odd_texts_in_a_table(spark):
    texts = ["Hello,  World's", None, "", " \n", "ab" * 3000, "ab" * 3000, "one two " * 900, "x" * 500 + " end", "<|endoftext|>" * 90]
    rows = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    want = whole(texts)
    got = longtext.encode_and_decode(rows, PATH, piece_chars=400).collect()
    assert sorted((r.doc_id, r.n_tokens, r.ids, r.decoded) for r in got) == sorted((i // 2, len(w[0]), *w) for i, w in enumerate(want))
    got = longtext.encode_and_decode(rows, PATH, summarize=True, piece_chars=400).collect()
    digests = [[sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)] for ids, text in want]
    assert sorted((r.doc_id, r.ids, r.decoded) for r in got) == sorted((i // 2, *d) for i, d in enumerate(digests))
    assert longtext.encode_and_decode(rows.limit(0), PATH).collect() == []
