"""Alignment of two tokenizers against a loop over token pairs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from txrisk.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def plain(texts):
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    alphabet = alignment.byte_alphabet()
    tokens = []
    for text in texts:
        sides = [], []
        if text:
            for i in byte_level.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(alphabet[c] for c in byte_level.id_to_token(i))))
            for i in pieces.encode(text):
                piece = pieces.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = [], []
        tokens.append(sides)
    groups = []
    for sides in tokens:
        ends = []
        for side in sides:
            at, own = 0, []
            for _, token in side:
                at += len(token)
                own.append(at)
            ends.append(own)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups.append([[[i for (i, _), e in zip(side, own) if low < e <= high] for side, own in zip(sides, ends)] for low, high in zip([0, *cuts], cuts)])
    counts = Counter()
    for own in groups:
        counts.update({(a, b) for left, right in own for a in left for b in right})
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for i, (sides, own) in enumerate(zip(tokens, groups)):
        links = [(a, b) for left, right in own for a in left for b in right]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        yield (
            i,
            *map(len, sides),
            len(own),
            len(links),
            sum(counts[link] == highest[link[0]] for link in links),
            sum(counts[link] for link in links),
            sha256(written.encode()).hexdigest() if written else "",
        )


TEXTS = [
    "Hello, world's  end \n\n\tTab", "Hello, world's  end \n\n\tTab", None, "", " ", "a", "▁ not restored", "<|endoftext|> and <s>",
    "\x1c's \x00 null", "日本語のテキスト 😀 é é", "0123456789 " * 40, "aXb9" * 700, "x" * 5000, " " * 3000 + "end", "Hello, world",
    *["the same line again"] * 60,
]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_links_equal_those_of_a_loop(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, name string")
    paths = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = [tuple(row) for row in alignment.align_tokenizers(rows.repartition(3), *paths).collect()]
    assert sorted(got) == list(plain(TEXTS))


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_wide_groups_are_summed_up_alike(monkeypatch):
    own = alignment.Aligner(*(os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    texts = [t or "" for t in TEXTS]
    usual = own.align(texts)
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    for one, other in zip(usual, own.align(texts)):
        assert list(map(str, one)) == list(map(str, other))


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_an_endless_run_of_blanks_is_tokenized():
    own = alignment.Aligner(*(os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    n_a, n_b, n_groups, _ = own.align([" " * 1_500_000 + "x"]).measures[:, 0]
    assert n_a > n_b > 0 and n_groups > 0


def test_an_empty_table_stays_empty(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(rows, "unused", "unused").collect() == []
