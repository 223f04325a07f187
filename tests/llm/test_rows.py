"""Sharding, mixing and the whole pipeline on small made-up corpora."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from txrisk.llm import mixing, sharding


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    for good, bad, draws in ((30, 70, 20), (4 * 10**9, 6 * 10**9, 10**7)):
        got = np.array([sharding.draw_hypergeometric(rng, good, bad, draws) for _ in range(3000)], dtype=float)
        share, total = good / (good + bad), good + bad
        spread = (draws * share * (1 - share) * (total - draws) / (total - 1)) ** 0.5
        assert abs(got.mean() - draws * share) < 5 * spread / 3000**0.5
        assert got.std() == pytest.approx(spread, rel=0.07)
    assert sharding.draw_hypergeometric(rng, 0, 5, 3) == 0 and sharding.draw_hypergeometric(rng, 5, 0, 3) == 3


def test_communication_matrix_has_exact_margins():
    blocks = [0, 17, 5, 903, 1, 64]
    matrix = np.array(sharding.communication_matrix(blocks, 7, seed=3))
    assert matrix.sum(axis=1).tolist() == blocks and np.ptp(matrix.sum(axis=0)) <= 1 and (matrix >= 0).all()


def test_shards_are_gapless_and_repeatable(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 37)
    rows = [(i, "same" if i % 3 else str(i), i % 2) for i in range(1000)] + [(5, "same", 1)] * 20 + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = [tuple(r) for r in sharding.shuffle_into_shards(docs, 7).collect()]
    slots = defaultdict(list)
    for _, _, shard, slot in found:
        slots[shard].append(slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter(f[:2] for f in found) == Counter(r[:2] for r in rows)
    again = [tuple(r) for r in sharding.shuffle_into_shards(docs.repartition(9), 7).collect()]
    assert Counter(again) == Counter(found)
    assert sharding.shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_shards_are_written_with_their_texts(spark, tmp_path, monkeypatch):
    tables = {}
    write = sharding.written
    monkeypatch.setattr(sharding, "written", lambda df, name, **how: tables.setdefault(name, write(df, name, **how)))
    rows = [(i, f"text {i} é", "aa", "s", 0) for i in range(100)] + [(None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    listed = {r["doc_id"]: r for r in sharding.shard_documents(spark, str(tmp_path), 4).collect()}
    shards = tables["shards"].collect()
    assert Counter((r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"]) for r in shards) == Counter(rows)
    for r in shards:
        found, data = listed[r["doc_id"]], (r["text"] or "").encode()
        assert (found["shard"], found["slot"]) == (r["shard"], r["slot"])
        assert (found["size"], found["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def plain_targets(sizes, weights, repeats=3):
    """Share by weight, cap, and share the excess again until nobody is above the cap."""
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:
        shares = sum(weights[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and left * weights[s] / shares > repeats * sizes[s]} if shares else set()
        if not over:
            return target | {s: left * weights[s] / shares for s in sizes if s not in full}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
        full |= over


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 50)
    rng = random.Random(2)
    rows = []
    for source, n in ((None, 3), ("a", 900), ("b", 4), ("B", 200), ("c", 60), ("é", 1)):
        rows += [(len(rows) + i, " ".join(["w"] * rng.choice([0, 1, 5, 40])), source) for i in range(n)]
    rows += [rows[10]] * 5 + [(None, None, "a"), (7000, "x " * 900, "empty"), (7001, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.queue_documents(docs).collect()
    assert sum(r["rows"] for r in found) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"] * r["rows"]
        taken[r["source"]] += r["size"] * r["rows"] * r["copies"]
        target[r["source"]] = r["target"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = plain_targets(sizes, {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)})
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        largest = max(r["size"] * r["rows"] for r in found if r["source"] == source)
        assert abs(taken[source] - target[source]) <= largest + 1
    assert sum(taken.values()) <= sum(sizes.values())
    mixed = Counter(tuple(r) for r in mixing.mix_sources(docs).collect())
    counts = Counter(rows)
    copies = {(r["doc_id"], r["source"], r["size"]): r["copies"] for r in found}
    assert mixed == +Counter({r: n * copies[r[0], r[2], len((r[1] or "").split())] for r, n in counts.items()})
    assert mixing.queue_documents(docs.limit(0)).count() == 0 and mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_interleaves_sources_and_repeats(spark):
    rows = [(i, f"{i} " * 10, "ab"[i % 2]) for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sent = Counter()
    for r in mixed:
        sent[r["source"]] += 1
        assert abs(2 * sent["a"] - sent["b"]) <= 2
    # Source b is sent once as a whole before any of its documents comes again.
    again = [r["doc_id"] for r in mixed if r["source"] == "b"]
    assert len(set(again[:200])) == 200 and len(again) > 260


def test_listed_words_are_those_of_the_written_mix(spark, tmp_path, monkeypatch):
    tables = {}
    write = mixing.written
    monkeypatch.setattr(mixing, "written", lambda df, name, **how: tables.setdefault(name, write(df, name, **how)))
    rows = [(i, "w " * (i % 7), "aab"[i % 3], "aa", 0) for i in range(300)] + [(None, None, None, None, None)]
    rows += [rows[5]] * 3 + [(None, "no id", None, None, None)]
    schema = "doc_id long, text string, source string, lang string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    listed = mixing.mix_documents(spark, str(tmp_path)).collect()
    words = Counter()
    for r in tables["mix"].select("row.*").collect():
        words[r["doc_id"]] += len(r["text"].split())
    taken = Counter()
    for r in listed:
        taken[r["doc_id"]] += r["taken"]
    assert len(listed) == len(rows) and +taken == words and words


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    rng = random.Random(4)
    words = {"aa": [f"the{i}ing" for i in range(300)], "bb": [f"où{i}é" for i in range(300)]}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, text(lang := "ab"[i % 2] * 2, 60), lang, f"s{i % 3}", 0) for i in range(240)]
    item = text("aa", 30)
    rows += [(300, f"{text('aa', 20)} {item} {text('aa', 20)}", "aa", "s1", 0)]
    rows += [(310 + i, rows[i][1] + " more", "aa", "s2", 0) for i in range(10)]
    rows += [(400, None, None, None, None), (401, "", "aa", "s1", 0), (402, "12 34 %%", "bb", "s1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in schema.split(", ")]
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = set(range(240))
    assert kept["language"] == clean | {300} | set(range(310, 320))
    assert kept["near_duplicates"] == clean | {300}
    assert kept["benchmark"] == clean
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.collect()} == kept["mix"] and result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_a_mix_keeps_columns_of_any_name(spark, tmp_path):
    rows = [(i, "one two", "a", 5, 6.0, "x") for i in range(4)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, order int, finish double, row string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(r["taken"] for r in mixing.mix_documents(spark, str(tmp_path)).collect()) == [2, 2, 2, 2]
