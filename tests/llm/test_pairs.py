"""Operators on pairs against brute-force versions. All rows are made up for the tests."""

import math
import random
import time

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from corpus_pipeline import one_of_each
from tidepool.llm.components import components
from tidepool.llm.embeddings import similar_vectors
from tidepool.llm.simhash import near_duplicates, near_links

DOCS = "doc_id long, text string, bits string, key int"  # the last two clash with working columns


def grouped(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(50, 90)] + [(7, i) for i in range(100, 130)] + [(3, 3), (1, 2), (2, 1), (1, 2)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    want = {n: r for n, r in grouped({x for pair in links for x in pair}, links).items() if n != r}
    assert {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()} == want


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_of_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abcdefghij", k=300)) for _ in range(40)]
    texts += [t + " x" for t in texts[:20]] + [texts[0]] * 5 + [None, "", " \n", "One two", "ÀB c d e", "w " * 5000]
    rows = [(i, t, "b", 1) for i, t in enumerate(texts, 10)]
    got = near_duplicates(spark.createDataFrame(rows + [(None, "one", "", 0)], DOCS)).collect()
    marks = {i: fingerprint(t) for i, t, *_ in rows}
    want = grouped(marks, [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4])
    assert {r.doc_id: (r.bits % 2 ** 64, r.component_id) for r in got if r.doc_id is not None} == {
        i: (marks[i], want[i]) for i in marks}
    assert len(got) == len(rows) + 1
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    texts = [" ".join(random.Random(i).choices("abcdefghij", k=50)) for i in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (3, texts[1]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    kept = one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[3], rows[5], rows[7]], key=str)


def test_no_near_fingerprint_is_missed_across_shards(spark):
    rng = random.Random(3)
    codes = [rng.getrandbits(64) for _ in range(3000)]
    codes += [c ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4, 4, 4, 5) for c in codes[:150]]
    codes = list(set(codes))
    near = np.array(codes, np.uint64)
    pairs = [(int(near[i]), int(near[j])) for i in range(len(near)) for j in np.flatnonzero(np.bitwise_count(near ^ near[i]) <= 4) if i < j]
    signed = [(int(np.uint64(c).astype(np.int64)),) for c in codes]
    found = near_links(spark.createDataFrame(signed, "bits long"), 4, shard_rows=500, sample_rows=1000).collect()
    assert grouped(codes, [(r.a % 2 ** 64, r.b % 2 ** 64) for r in found]) == grouped(codes, pairs)


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base] + [base[:k] + rng.normal(size=(k, 16)) * 0.15 for k in (60, 30, 20, 20)]).astype(np.float32)
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(np.concatenate([vectors, vectors[:15] * 2, vectors[:9]]))]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [math.inf] * 16, [1.0, 1.0], [1e-30] * 16]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    sound = {i: (np.array(v, float) / np.linalg.norm(np.array(v, float)), y) for i, v, y in rows
             if v and y is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, (v, y) in sound.items() for b, (w, z) in sound.items() if a < b and y == z and len(v) == len(w) and v @ w >= 0.98]
    root, got = grouped([r[0] for r in rows], links), {r.vec_id: r for r in similar_vectors(frame, block_rows=20).collect()}
    assert len(got) == len(rows)
    true = sum(r.n_links for r in got.values()) / 2
    assert 0.97 * len(links) <= true <= len(links)
    degree = {i: sum(i in pair for pair in links) for i in root}
    assert all(r.n_links <= degree[i] for i, r in got.items())
    assert np.mean([r.component_id == root[i] for i, r in got.items()]) > 0.97
    assert similar_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.35, 0.7])
def test_links_within_a_large_group_of_near_copies(spark, share):
    rng, count = np.random.default_rng(6), 1200
    vectors = rng.normal(size=(count, 32))
    group = int(share * count)
    vectors[:group] = vectors[0] + rng.normal(size=(group, 32)) * 0.13 * np.linalg.norm(vectors[0]) / np.sqrt(32)
    vectors = vectors.astype(np.float32)
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.98).sum() - count
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), block_rows=500)
    assert true > group and 0.97 * true <= sum(r.n_links for r in found.collect()) <= true


def shingles(line):
    words = line.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
