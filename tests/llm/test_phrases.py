"""Phrases against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidepool.llm import phrases
from tidepool.llm.phrases import collocations, common_phrases


def expected(docs, least, top, longest=5):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total["und" if lang is None else lang] += len(words)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p, a in common.items():
            score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("block", [4 << 20, 300])
def test_phrases_equal_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    rng = random.Random(1)
    vocabulary = ["a", "B", "c d", "É", "été", "of", "the", "x" * 40, "$", "\U0001f600"]
    docs = [(rng.choice(["en", "en", "de", None, ""]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"])
                                                              for _ in range(rng.choice([1, 30, 90])))) for _ in range(120)]
    docs += [("en", "one two three four five six")] * 9 + [("en", None), ("en", ""), (None, " . "), ("fr", "only once")]
    frame = spark.createDataFrame([(*d, "block", 1) for d in docs], "lang string, text string, data string, n int")  # clashing names
    got = [tuple(r) for r in collocations(*common_phrases(frame, least=5), top=40).collect()]
    assert sorted(got) == sorted(expected(docs, 5, 40)) and len({r[0] for r in got}) == 4


def test_no_text_gives_no_phrases(spark):
    assert collocations(*common_phrases(spark.createDataFrame([("en", None)], "lang string, text string"))).count() == 0
    assert collocations(*common_phrases(spark.createDataFrame([], "lang string, text string"))).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", 1, "a", 3 * 10**12 + 1), ("en", 1, "b", 2 * 10**12 + 7), ("en", 2, "a b", 10**12 + 3)],
                                   "lang string, size int, phrase string, n long")
    totals = spark.createDataFrame([("en", 9 * 10**14 + 11)], "lang string, words long")
    want = 1000 * (10**12 + 3) * (9 * 10**14 + 11) // ((3 * 10**12 + 1) * (2 * 10**12 + 7))
    assert [r.score for r in collocations(counts, totals).collect()] == [want]


def test_phrases_with_one_fingerprint_stay_apart():
    runs = phrases._Runs(b"a b\nc d\na b\n", "en", 2)
    runs.prints[2] = np.zeros(3, np.uint64)
    found, counts = runs.phrases(np.ones(3, bool), 2)
    assert dict(zip(found, counts.tolist())) == {"a b": 2, "c d": 1}


def spelled(texts, least, longest=5):
    """The rows that blocks of one text each spell out, by way of one part."""
    blocks = [(i, "en", len(t), pa.compress(t, "zstd", asbytes=True)) for i, t in enumerate(texts)]

    def answers(sent, answer):
        table = answer(pa.Table.from_batches(sent)).to_pylist()
        return [[v for row in table if row["block"] == i for k, v in row.items() if k != "block" and v] for i in range(len(texts))]

    def batch(*rows):
        return [pa.record_batch([pa.array(column) for column in zip(*rows)], [str(i) for i in range(len(rows[0]))])] if rows else []

    common = answers(list(phrases._send(1)(batch(*blocks))), phrases._common(least))
    own = answers(list(phrases._offer(1, longest)(batch(*((*b, c) for b, c in zip(blocks, common) if c)))), phrases._assign(least))
    rows = phrases._spell(longest)(batch(*((*b[1:], o) for b, o in zip(blocks, own) if o)))
    return [tuple(row.values()) for r in rows for row in r.to_pylist()]


def test_a_common_phrase_is_spelled_by_one_block():
    rows = spelled([b"one two three\nrare %d\n" % i for i in range(20)], 20)
    assert sorted(rows) == sorted([("en", k, " ".join(["one", "two", "three"][i:i + k]), 20) for k in (1, 2, 3) for i in range(4 - k)] + [("en", 1, "rare", 20)])


def test_phrases_with_one_fingerprint_in_several_blocks_are_counted_apart(monkeypatch):
    whole = phrases._Runs.__init__

    def alike(self, data, lang, longest):
        whole(self, data, lang, longest)
        self.prints[2] = np.full_like(self.prints[2], 7)

    monkeypatch.setattr(phrases._Runs, "__init__", alike)
    found = Counter()
    for _, size, phrase, n in spelled([b"a b\nc d\na b\n", b"a b\n", b"c d\n"], 2):
        found[size, phrase] += n
    assert found == {(2, "a b"): 3, (2, "c d"): 2, (1, "a"): 3, (1, "b"): 3, (1, "c"): 2, (1, "d"): 2}
