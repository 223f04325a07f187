"""The dataset manifest against a plain recomputation of every tree."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from txrisk.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Index string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars, _ = row
    n_chars = None if n_chars is None else n_chars + more
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The last node, and each first node's siblings by level as (left, right)."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for k in run:
                for i in below[k]:
                    ways[i].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        below = [[i for k in run for i in below[k]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], ways


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for own in trees.values():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
    built = {name: climb([leaf(row) for row in trees[name]]) for name in names}
    root, tops = climb([built[name][0] for name in names])
    for name, top in zip(names, tops):
        subroot, ways = built[name]
        for row, way in zip(trees[name], ways):
            altered = row[0] is not None and crc32(str(row[0]).encode()) % 7 == 0
            folded = now = leaf(row, int(altered))
            for left, right in way + top:
                folded = digest(left, folded, right)
            proof = digest(*(left + right for left, right in way + top))
            yield row[0], leaf(row), subroot, root, proof, folded, now == leaf(row)


def rows_of(n, lang):
    return [(i, f"text {i} é", lang(i), None if i % 5 == 0 else "web", None if i % 3 == 0 else i, "x") for i in range(n)]


CASES = {
    "one row": rows_of(1, lambda i: "de"),
    "a hot group and odd rows": rows_of(150, lambda i: [None, "", "en", "en", "en", "é", "z"][i % 7])
    + [(None, None, None, None, None, None), (3, "", "en", "a", 4, None), (3, "", "en", "a", 4, None)],
    "many small groups": rows_of(70, lambda i: f"l{i}"),
}


@pytest.mark.parametrize("levels", [2, 12])
@pytest.mark.parametrize("case", CASES)
def test_every_row_is_checked_against_the_root(spark, case, levels):
    rows = CASES[case]
    # Some rows are altered for the test.
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    before, after = ([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + more, F.col("text")] for more in (0, 1))
    found = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, manifest.row_digest(after))
    checked = manifest.check_rows(docs, "doc_id", "lang", manifest.row_digest(before), found, levels)
    got = sorted(map(tuple, checked.collect()), key=repr)
    assert got == sorted(plain(rows), key=repr)


def test_an_empty_table_has_no_rows(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert manifest.check_rows(rows, "doc_id", "lang", F.lit("a"), F.lit("b")).collect() == []
