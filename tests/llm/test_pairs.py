"""Jaccard join, embeddings and benchmark passages against brute force over all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from txrisk.llm import decontamination, embeddings, jaccard
from txrisk.llm.components import connected_components
from txrisk.llm.words import shingle_hashes

WORDS = [f"w{i}" for i in range(400)]


def components(nodes, links):
    """Smallest node reachable from every node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def gram_set(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited_texts(seed=1):
    """Made-up documents: groups of edited copies around the threshold, a shared passage, odd texts."""
    rng = random.Random(seed)
    passage = rng.choices(WORDS, k=40)
    texts = [None, "", " \n\t", "one", "one", "ONE", "one two", "one two", "a b c", "A b C", "a b d"]
    for size in (12, 30, 60, 150, 400):
        base = rng.choices(WORDS, k=size)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, size // 20])):
                at = rng.randrange(len(copy))
                copy[at : at + rng.choice([0, 1])] = [rng.choice(WORDS)]
            texts.append(" ".join(copy))
    for _ in range(30):
        texts.append(" ".join(rng.choices(WORDS, k=15) + passage + rng.choices(WORDS, k=15)))
    return texts


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8)])
def test_join_equals_all_pairs(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 8)  # so that groups are cut into blocks
    texts = edited_texts()
    rows = [(i, t) for i, t in enumerate(texts)]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), size, threshold).collect()
    sets = [gram_set(t, size) for t in texts]
    limit = Fraction(threshold).limit_denominator(100)
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= limit * len(sets[a] | sets[b])
    ]
    want = components(range(len(texts)), links)
    counts = np.bincount(np.array(links).ravel(), minlength=len(texts))
    assert {r["doc_id"]: (r["n_shingles"], r["n_links"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), counts[i], want[i]) for i in range(len(texts))
    }


def test_linked_sets_share_leading_grams():
    rng = np.random.default_rng(2)
    for threshold in (Fraction(9, 10), Fraction(8, 10)):
        for n in (5, 10, 17, 40, 120, 700):
            for _ in range(60):
                common = rng.integers(0, 2**63, n, dtype=np.uint64)
                # As many n-grams of their own as the threshold allows, dealt to either side.
                extra = int(n / threshold) - n
                own = rng.integers(0, 2**63, extra, dtype=np.uint64)
                cut = rng.integers(0, extra + 1)
                a, b = np.unique(np.concatenate([common, own[:cut]])), np.unique(np.concatenate([common, own[cut:]]))
                (a, for_a), (b, for_b) = (jaccard.leading_grams(x, threshold) for x in (a, b))
                assert np.intersect1d(a, b).size >= max(for_a, for_b) >= 1


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(3)
    for threshold in (Fraction(9, 10), Fraction(8, 10)):
        for n in (5, 10, 17, 40, 120, 700):
            for _ in range(60):
                common = rng.integers(0, 2**63, n, dtype=np.uint64)
                own = rng.integers(0, 2**63, int(n / threshold) - n, dtype=np.uint64)
                cut = rng.integers(0, len(own) + 1)
                a, b = np.unique(np.concatenate([common, own[:cut]])), np.unique(np.concatenate([common, own[cut:]]))
                if len(own):
                    assert np.intersect1d(jaccard.part_keys(a, threshold), jaccard.part_keys(b, threshold)).size


def test_shared_passages_join_no_neighbourhoods(spark, monkeypatch):
    # Made-up texts: each one shares a half with the text before it and the other half with the next.
    passages = [" ".join(f"p{i}w{k}" for k in range(60)) for i in range(40)]
    rows = [(i, f"{passages[i]} {passages[(i + 1) % 40]}") for i in range(40)]
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 8)
    sizes, visits = [], jaccard._visits
    monkeypatch.setattr(jaccard, "_visits", lambda leading, grouped, large: sizes.append(large.count()) or visits(leading, grouped, large))
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()
    assert sizes == [0] and all(r["n_links"] == 0 for r in found)


def test_common_phrases_hold_no_neighbourhood_together(spark, monkeypatch):
    # Made-up texts: pairs of near copies that all end with one phrase and are taken for neighbours.
    texts = [" ".join(f"t{i}w{k}" for k in range(60)) + " a phrase in all texts" for i in range(20)]
    rows = [(2 * i + k, text + " end" * k) for i, text in enumerate(texts) for k in range(2)]
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 8)
    monkeypatch.setattr(jaccard, "part_keys", lambda grams, threshold: np.ones(1, np.uint64))
    sizes, visits = [], jaccard._visits
    monkeypatch.setattr(jaccard, "_visits", lambda leading, grouped, large: sizes.append(large.count()) or visits(leading, grouped, large))
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()
    assert sizes == [0]
    assert {r["doc_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (1, i - i % 2) for i in range(40)}


def test_join_of_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, class string, part string"
    assert jaccard.join_similar(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "x", "y")] * 3 + [(None, "a b c d e f", None, None)]
    found = jaccard.join_similar(spark.createDataFrame(rows, schema)).collect()
    assert [(r["n_links"], r["component_id"]) for r in found] == [(3, 1)] * 4


def test_one_row_of_every_component_stays_without_ids(spark):
    # Made-up texts: near copies differ in their last word.
    near = lambda name: [" ".join(f"{name}{i}" for i in range(40)) + end for end in ("", " x", " y")]
    rows = [(None, "a text of its own without any id")]
    rows += [(None, t) for t in near("p") + near("p")]
    rows += [(i, t) for i, t in zip((None, 8, 7), near("q"))] + [(None, near("q")[2])]
    rows += [(5, t) for t in near("r")]
    kept = jaccard.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"][0], r["doc_id"] or 0) for r in kept) == [("a", 0), ("p", 0), ("q", 7), ("r", 5)]
    assert {tuple(r) for r in kept} <= set(rows)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    links = [*chain, *star, (200, 201), (201, 200), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similar_embeddings_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 16)  # so that cells are cut into blocks
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 24))
    vectors = [c + rng.standard_normal(24) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.25, 0.3)]
    vectors += [centres[0] + rng.standard_normal(24) * 0.15 for _ in range(80)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(n + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embeddings.link_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))]
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= counts).all() and got.sum() >= 0.999 * counts.sum()
    want = components(range(len(rows)), links)
    assert sum(found[i]["component_id"] != want[i] for i in range(len(rows))) <= 1
    assert all(found[i]["kept"] == (found[i]["component_id"] == i) for i in range(len(rows)))


def test_embeddings_of_an_empty_table(spark):
    assert embeddings.link_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_benchmark_passages_are_found_at_any_place(spark):
    rng = random.Random(5)
    items = [" ".join(rng.choices(WORDS, k=rng.randrange(12, 70))) for _ in range(40)] + [None, "", "two words"]
    rows, want = [], set()
    for i in range(400):
        body = rng.choices(WORDS, k=rng.choice([0, 3, 50, 300]))
        if i % 2:
            item = rng.randrange(40)
            at = rng.randrange(len(body) + 1)
            passage = items[item].split()
            if len(passage) > 40 and i % 4 == 1:
                passage[0] = "changed"
            body[at:at] = [w.upper() for w in passage]
            want.add((i, item))
        rows.append((i, "\n".join(body)))
    rows += [(1000, None), (1001, ""), (1002, "just two words here"), (1003, "two and words")]
    want.add((1002, 42))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    clean = {r["doc_id"] for r in decontamination.remove_contaminated(docs, bench).collect()}
    assert clean == {i for i, _ in rows} - {i for i, _ in want}
    assert decontamination.find_benchmark_passages(docs, bench.limit(0)).count() == 0


def test_similarity_does_not_depend_on_the_number_of_passes(spark, monkeypatch):
    rng = random.Random(8)
    stem = rng.choices(WORDS, k=20)
    items = [" ".join(stem + rng.choices(WORDS, k=20)) for _ in range(12)]
    texts = [" ".join(w if k != 30 else "changed" for k, w in enumerate(t.split())) for t in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    find = lambda: {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_benchmark_passages(docs, bench, 0.5).collect()}
    once = find()
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 3)
    assert len(once) >= 12 and find() == pytest.approx(once)


def test_fingerprint_index_misses_nothing_within_the_radius():
    rng = np.random.default_rng(6)
    prints = rng.integers(0, 2**63, 50, dtype=np.uint64)
    near = [p ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, decontamination.RADIUS, replace=False))) for p in prints for _ in range(20)]
    windows = np.array([*near, *rng.integers(0, 2**63, 500, dtype=np.uint64)], dtype=np.uint64)
    got = set(zip(*map(np.ndarray.tolist, decontamination.ItemIndex(prints).search(windows))))
    close = np.bitwise_count(windows[:, None] ^ prints[None, :]) <= decontamination.RADIUS
    assert got == set(map(tuple, np.argwhere(close).tolist()))


def test_shingles_of_short_texts():
    words = np.array([5, 6], dtype=np.uint64)
    assert len(shingle_hashes(words, 3)) == 1 and len(shingle_hashes(words[:0], 3)) == 0
