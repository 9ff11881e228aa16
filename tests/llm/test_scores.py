"""Scoring, tokenising and packing operators. All rows are made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tidepool.llm import language, licences, quality, rules, tokens, toxicity
from tidepool.llm.packing import pack
from tidepool.llm.samples import fold

ODD = [None, "", " \n\t", "a", "1 2 3", "Ünï çødé 한글 ΑΣ ̈x", "x" * 30_000, "one two\n" * 3000, "a \x1c b", "it's  we'll\n\n ok "]
DOCS = "doc_id long, text string, score string, kept string"  # the last two clash with added columns


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "k") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None)], DOCS)


def test_byte_pairs_match_tiktoken_and_decode(spark, docs):
    pairs = tokens.BytePairs.read_ranks(tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("own", pat_str=tokens.BYTE_SPLIT, special_tokens={},
                              mergeable_ranks={token: i for i, token in enumerate(pairs.tokens)})
    done = tokens.decode_bytes(tokens.encode_bytes(docs, pairs), pairs).collect()
    assert len(done) == docs.count()
    for r in done:
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def test_long_texts_are_encoded_in_slices(monkeypatch):
    pairs = tokens.BytePairs.read_merges(tokens.tokenizer_file("word_bpe_49k.json"))
    ranks = tokens.BytePairs.read_ranks(tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    words = ["It's", "ΟΔΟΣ", "é", "́x", "7 8", " ", "\n", " ", "\x1c", "don't!", "tail  ", "日本"]
    text = pa.array([" ".join(random.Random(8).choices(words, k=3000))])
    whole = [next(tokens.word_encoder(pairs)(text)), next(tokens.byte_encoder(ranks)(text))]
    monkeypatch.setattr(tokens.slices, "__defaults__", (50,))
    assert whole == [next(tokens.word_encoder(pairs)(text)), next(tokens.byte_encoder(ranks)(text))]
    assert len(list(tokens.slices(text[0].as_py()))) > 50


def test_packing_keeps_every_id_once_and_fills_sequences(spark, docs):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    rng = random.Random(1)
    more = [(100 + i, " ".join(rng.choices(["red", "Blue!", "green7"], k=rng.randrange(200))), "", "") for i in range(300)]
    docs = docs.where("doc_id <> 3").union(spark.createDataFrame(more, DOCS)).repartition(5)
    rows = pack(docs, tokens.BytePairs.read_merges(path), end=2, capacity=256, windows=4).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc in docs.collect():
        own = sorted(by_document[doc.doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == plain.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    sizes = []
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        sizes.append(sum(r.length for r in own))
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
    assert max(sizes) == 256 and sum(size < 256 for size in sizes) <= 1


def test_surface_counts_against_a_plain_version(spark):
    rng = random.Random(2)
    texts = ODD + ["\n".join(" ".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(12)) for _ in range(40)]
    rows = rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), [0.0] * 8).collect()
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {w for w in windows if w in {*(v for v in set(windows) if sum(v == x for x in windows) > 1)}} if len(words) < 500 else {*windows}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        repeated = len({i + k for i, w in enumerate(windows) if w in again for k in range(5)})
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words)) and r.kept == (not r.base_failed)


def test_ratio_separates_junk_from_trusted_text(spark):
    good = [(i, f"the river {i} runs down to the sea and the boats go home", 1) for i in range(200)]
    junk = [(500 + i, f"BUY!! NOW!! {i} CHEAP!! PILLS!! BUY!! NOW!! best!! deal!! on!! pills!! today!!", 0) for i in range(100)]
    docs = spark.createDataFrame([r[:2] for r in good + junk], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + junk], "doc_id long, quality int")
    assert {r.doc_id for r in rules.judge_documents(docs, labels).where("kept").collect()} == {r[0] for r in good}
    assert rules.judge_documents(docs, labels.limit(0)).where("kept").count() == 300
    assert rules.judge_documents(docs.limit(0), labels).count() == 0


def test_all_good_documents_outside_the_held_out_fold_are_trusted(spark):
    labels = spark.range(100_000).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    assert 36_000 < rules.trusted_ids(labels).count() < 39_000


def test_rules_catch_held_out_junk_and_keep_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = rules.document_rules(spark, folder).where("NOT base_failed").join(labels.where(fold("doc_id", 4) == 2), "doc_id").toPandas()
    assert judged[judged.quality == 0].kept.mean() < 0.05 and judged[judged.quality == 1].kept.mean() > 0.995


def held_out(spark, folder, table):
    rows = table.where("held_out").select("doc_id", "score", "predicted").toPandas()
    return rows.merge(spark.read.parquet(f"{folder}/labels.parquet").toPandas(), on="doc_id")


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    good = held_out(spark, folder, quality.document_quality(spark, folder))
    assert (good.predicted == good.quality).mean() > 0.97
    toxic = held_out(spark, folder, toxicity.document_toxicity(spark, folder))
    assert (toxic.predicted == toxic.toxic).mean() > 0.97
    names = language.document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").toPandas()
    assert (names.lang_pred == names.lang).mean() > 0.97


def test_odd_texts_have_defined_scores(spark, docs):
    models = [quality.add_quality(docs, quality.train([("Good words here.", 1), ("$$$ ###", 0)])), quality.add_quality(docs, None),
              toxicity.add_toxicity(docs, toxicity.train([("kind words", 0), ("vile words", 1)])), toxicity.add_toxicity(docs, None)]
    for scored in models:
        rows = scored.collect()
        assert len(rows) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows) and rows[0].kept == "k"
        assert [r.score for r in rows[:3]] == [0, 0, 0]
        assert scored.limit(0).count() == 0
    trees = language.train([("the cat sat on the mat", "en"), ("der Hund und die Katze", "de")])
    rows = language.add_language(docs, trees).collect()
    assert [r.lang_pred for r in rows[:5]] == ["und", "und", "und", rows[3].lang_pred, "und"] and rows[3].lang_pred != "und"
    assert {r.lang_pred for r in language.add_language(docs, None).collect()} == {"und"}


def test_code_lengths_come_from_probabilities():
    trees = language.train([("abracadabra " * 9, "x"), ("hocus pocus " * 9, "y")])
    size = int(trees.symbol_of.max()) + 1
    assert np.allclose(np.exp2(-trees.bits.reshape(-1, size, 2)).sum(1), 1, atol=1e-4)
    bits = trees.code_lengths(pa.array(["abra", "pocus", "abra"]))
    assert bits[0, 0] < bits[0, 1] and bits[1, 1] < bits[1, 0] and (bits[0] == bits[2]).all()


def test_licences_are_found_and_prose_is_not(spark):
    texts = ["Some prose.\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
             "He got the license of the house under the terms of the work", "Licensed under CC BY-NC 4.0.", *ODD]
    rows = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in rows} == {(0, 1, "mit"), (1, 0, "gpl"), (3, 0, "cc-by-nc")}


def test_likelihood_ratios_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(30))) for _ in range(40)] + [None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    single = {r.w: r.h for r in spark.createDataFrame([(w,) for w in "abcdefgh"], "w string").selectExpr("w", "xxhash64(w) h").collect()}
    both = [(a, b, single[a], single.get(b)) for a in single for b in [*single, None]]
    pairs = {(r.a, r.b): r.h for r in spark.createDataFrame(both, "a string, b string, x long, y long").selectExpr("a", "b", "xxhash64(x, y) h").collect()}

    def counts(some):
        found = Counter()
        for words in ((t or "").split() for t in some):
            found.update(single[w] % 64 for w in words)
            found.update(pairs[pair] % 64 for pair in zip(words, [*words[1:], None]))
        return found

    raw, good = counts(texts), counts(texts[:15])
    want = [round(math.log((good[i] + 5) / (raw[i] * good.total() / raw.total() + 5)), 3) for i in range(64)]
    assert rules.log_ratios(frame, frame.where("doc_id < 15"), buckets=64) == want
