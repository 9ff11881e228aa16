"""Spelling variants against all pairs. All words are made up for the tests."""

import random
import zlib
from collections import Counter

from tidepool.llm.spelling import spelling_variants, count_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, factor=5):
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = form if form and counts[form] >= factor * n else None
        rows[word] = [n, len(near), forms[word], counts.get(forms[word])]
    for word in rows:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word].append(root)
    return {w: tuple(r) for w, r in rows.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    letters = "abé÷"
    words = {"".join(rng.choices(letters, k=rng.choice([6, 6, 7, 8, 9, 13]))) for _ in range(250)}
    for word in sorted(words)[:120]:
        at = rng.randrange(len(word) + 1)
        words |= {word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:], word[:-1]}
    counts = {w: rng.choice([5, 6, 25, 26, 125, 130, 700]) for w in sorted(words)}
    counts |= {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "aaaaaaaaa": 625, "aaaaaaaaaa": 3125}
    rows = [(w, n) for w, n in counts.items()] + [("zzzzzzzz", 4), (None, 9)]
    frame = spark.createDataFrame(rows, "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(frame).collect()}
    assert got == expected(counts)
    assert spelling_variants(frame.limit(0)).count() == 0


def test_words_and_planted_misspellings(spark):
    docs = [(1, "Straßen ÉCOLES été, na\u00efvement Kelvin\u212A x1abcdefg", 0), (2, None, 0), (None, "ABCDEF abcdef", 0), (3, "", 0)]
    docs += [(i, "Gardening gardens", 1) for i in range(100, 400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, word int")  # the last clashes with a working column
    plain = {r.word: r.n for r in count_words(frame).collect()}
    assert plain == {"abcdef": 2, "abcdefg": 1, "gardening": 300, "gardens": 300, "straßen": 1, "Écoles": 1,
                     "na\u00efvement": 1, "kelvin": 1}
    want = []
    for i, text, _ in docs[4:]:
        for run in text.lower().split():
            h = zlib.crc32(f"{i}:{run}".encode())
            want.append(run[:h % len(run)] + run[h % len(run) + 1:] if h % 9 == 0 else run)
    got = {r.word: r.n for r in count_words(frame.where("doc_id > 99"), one_in=9).collect()}
    assert got == Counter(w for w in want if len(w) > 5) and len(got) > 2
