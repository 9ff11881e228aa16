"""Token ids of whole texts: byte-level byte-pair encoding with its inverse, and a word tokenizer.

Ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import chunks
from tidepool.session import ship_package
from tidepool.sources.tables import read_table

#: The split pattern that belongs to the byte-level rank files.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""

#: The split pattern of the word tokenizer.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

#: A blank between two words: both split patterns cut before it.
_CUT = regex.compile(r"(?<=\S) (?=\S)").search

#: Characters of a long text that are encoded at once.
SLICE = 1 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """Parts of a text, cut at the first place after ``size`` characters where its pieces end as well."""
    start = 0
    while len(text) - start > size and (cut := _CUT(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Splits texts by a pattern that names kinds of characters in brackets only.

    In texts of Latin-1 characters alone, the kinds are short lists, and the standard
    module finds the same pieces in half the time.
    """
    latin, every = pattern, "".join(map(chr, range(256)))
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        latin = latin.replace(kind, re.escape("".join(regex.findall(kind, every))))
    short, full = re.compile(latin).findall, regex.compile(pattern).findall
    return lambda text: (short if len(text.encode("latin-1", "ignore")) == len(text) else full)(text)


class PieceEncoder:
    """Splits texts into pieces by a pattern and remembers the ids of recent short pieces.

    Each text is prepared and split once, and only new pieces are merged. A long text goes
    through in slices, so its pieces are never all in memory.
    """

    def __init__(self, pairs: BytePairs, pattern: str, prepare: Callable[[str], str] = str, remember: int = 250_000):
        self.pairs, self.split, self.prepare = pairs, splitter(pattern), prepare
        self.remember, self.known = remember, {}

    def _encode(self, texts: list[str | None]) -> Iterator[bytes]:
        pieces = [self.split(self.prepare(text)) if text else [] for text in texts]
        found = set(chain.from_iterable(pieces))
        new = list(found.difference(self.known))
        if len(self.known) + len(new) > self.remember:
            self.known.clear()
            new = list(found)
        self.known.update(zip(new, self.pairs.encode(new)))
        for own in pieces:
            yield b"".join(map(self.known.__getitem__, own))
        for piece in [p for p in new if len(p) > 64]:
            del self.known[piece]

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        for part in chunks(texts):
            given = part.to_pylist()
            if len(given) == 1:
                yield b"".join(chain.from_iterable(map(self._encode, ([some] for some in slices(given[0] or "")))))
            else:
                yield from self._encode(given)


class BytePairs:
    """Byte-pair merges: of all pairs of neighbours in a piece, the one of the lowest rank merges first.

    ``pairs`` maps two token ids (the left one shifted by 32 bits) to the rank of their
    merge and ``made`` that rank to the new id. ``first`` has the ids of single bytes,
    ``last`` those of a piece's last byte.
    """

    def __init__(self, pairs: dict[int, int], made: np.ndarray, first: np.ndarray, last: np.ndarray,
                 tokens: list[bytes]):
        self.rank_of, self.made, self.first, self.last, self.tokens = pairs, made, first, last, tokens
        keys = np.array(sorted(pairs), np.int64)
        slot = self._slot(keys)
        order = np.argsort(slot, kind="stable")
        self.keys = np.append(keys[order], -1)
        self.ranks = np.append(np.array([pairs[k] for k in keys.tolist()], np.int64)[order], len(made))
        self.begin = np.searchsorted(slot[order], np.arange((1 << 20) + 1)).astype(np.int32)
        self.deepest = int(np.diff(self.begin).max())

    @classmethod
    def read_ranks(cls, path: str) -> BytePairs:
        """A rank file: a token in base 64 and its rank, which is also its id, in every line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        return cls(pairs, np.arange(len(tokens)), single, single, tokens)

    @classmethod
    def read_merges(cls, path: str) -> BytePairs:
        """A tokenizer's JSON file with a vocabulary, ordered merges and a mark at the end of words."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, mark = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]  # bytes written as themselves
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        single = [np.array([ids[letters[b] + end] for b in range(256)], np.int64) for end in ("", mark)]
        return cls({(ids[a] << 32) | ids[b]: i for i, (a, b) in reversed([*enumerate(merges)])},
                   np.array([ids[a + b] for a, b in merges], np.int64), *single, [])

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of every piece, each merged on its own."""
        raw = [p.encode() for p in pieces]
        size = np.array([len(p) for p in raw], np.int64)
        out: list[bytes] = [b""] * len(raw)
        for width in (1, 4, 8, 16, 32):
            fits = np.flatnonzero((size > (width // 2 if width > 4 else width // 4)) & (size <= width))
            for at in range(0, len(fits), 1 << 13):
                some = fits[at:at + (1 << 13)].tolist()
                for i, ids in zip(some, self._merge_many([raw[i] for i in some], width)):
                    out[i] = ids
        for i in np.flatnonzero(size > 32).tolist():
            out[i] = self._merge_one(raw[i])
        return out

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return ((key * 0x9E3779B97F4A7C1 & 0x7FFFFFFFFFFFFFFF) >> 43).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; the number of ranks where there is no such merge."""
        key = np.where(right < 0, -2, (left << 32) | right)
        slot = self._slot(key)
        at, stop = self.begin[slot], self.begin[slot + 1]
        rank = np.full(len(key), len(self.made))
        rest = np.flatnonzero(at < stop)
        for step in range(self.deepest):
            place = at[rest] + step
            hit = self.keys[place] == key[rest]
            rank[rest[hit]] = self.ranks[place[hit]]
            rest = rest[~hit & (place + 1 < stop[rest])]
        return rank

    def _merge_many(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """Merges short pieces side by side, each in a row of its own.

        A row holds a segment tree over the byte positions. A leaf is the rank of the pair
        that starts there, and every node has the smallest rank below it, leftmost first. A
        merge takes the root's position, joins it with its live right neighbour, and updates
        the leaves that this touches.
        """
        n, none = len(pieces), len(self.made) * width
        size = np.fromiter(map(len, pieces), np.int64, n)
        place = np.arange(width)
        live = place < size[:, None]
        row = width + 1  # one more column, which stands for the end
        ids = np.full((n, row), -1, np.int64)
        ids[:, :width][live] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        ends = np.fromiter((p[-1] for p in pieces), np.int64, n)
        ids[np.arange(n), size - 1] = self.last[ends]
        following = np.minimum(np.where(live, place + 1, width), size[:, None])
        following = np.concatenate([np.where(following == size[:, None], width, following), np.full((n, 1), width)], 1)
        previous = np.tile(np.arange(-1, width), (n, 1))
        tree = np.empty((n, 2 * width), np.int64)
        tree[:, width:] = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width) * width + place
        node = width
        while node > 1:
            tree[:, node // 2:node] = np.minimum(tree[:, node:2 * node:2], tree[:, node + 1:2 * node:2])
            node //= 2
        ids, following, previous, flat = ids.ravel(), following.ravel(), previous.ravel(), tree.ravel()

        def update(rows: np.ndarray, at: np.ndarray, rank: np.ndarray | int) -> None:
            base, at = rows * (2 * width), at + width
            flat[base + at] = rank * width + at - width
            for _ in range(width.bit_length() - 1):
                at = at >> 1
                left = base + 2 * at
                flat[base + at] = np.minimum(flat[left], flat[left + 1])

        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows):
            rank, at = np.divmod(flat[rows * (2 * width) + 1], width)
            here = rows * row
            gone = following[here + at]
            after = following[here + gone]
            new = self.made[rank]
            ids[here + at], ids[here + gone] = new, -1
            following[here + at], previous[here + after] = after, at
            before = previous[here + at]
            ranks = self._rank(np.concatenate([new, ids[here + before]]), np.concatenate([ids[here + after], new]))
            update(rows, gone, len(self.made))
            update(rows, at, ranks[:len(rows)])
            has = before >= 0
            update(rows[has], before[has], ranks[len(rows):][has])
            rows = rows[flat[rows * (2 * width) + 1] < none]
        kept = ids >= 0
        ends = (np.cumsum(kept.reshape(n, row).sum(1)) * 4).tolist()
        packed = ids[kept].astype("<u4").tobytes()
        return (packed[a:b] for a, b in zip([0, *ends], ends))

    def _merge_one(self, piece: bytes) -> bytes:
        """The same for one long piece, in plain Python."""
        width = 1 << (len(piece) - 1).bit_length()
        none, get, made = len(self.made) * width, self.rank_of.get, self.made.tolist()
        first = self.first.tolist()
        ids = [first[b] for b in piece[:-1]] + [int(self.last[piece[-1]])]
        following, previous = [*range(1, len(piece) + 1)], [*range(-1, len(piece))]
        tree = [none] * (2 * width)

        def leaf(at: int, after: int) -> int:
            rank = get((ids[at] << 32) | ids[after]) if after < len(piece) else None
            return none if rank is None else rank * width + at

        for at in range(len(piece)):
            tree[width + at] = leaf(at, at + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = following[at]
            after = following[gone]
            ids[at], ids[gone], following[at], previous[after] = made[rank], -1, after, at
            before = previous[at]
            changed = [(gone, none), (at, leaf(at, after))] + ([(before, leaf(before, at))] if before >= 0 else [])
            for node, value in changed:
                node += width
                tree[node] = value
                while node > 1:
                    node >>= 1
                    a, b = tree[2 * node], tree[2 * node + 1]
                    value = a if a < b else b
                    if tree[node] == value:
                        break
                    tree[node] = value
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def byte_encoder(pairs: BytePairs) -> PieceEncoder:
    """Encodes every byte of a text; a piece holds the blank before it."""
    return PieceEncoder(pairs, BYTE_SPLIT)


def encode_bytes(docs: DataFrame, pairs: BytePairs, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the packed byte-pair ids of every whole text; a null text is empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_encoder(shared.value)
        for batch in batches:
            yield pa.array(encoder(batch), pa.binary())

    return docs.withColumn(ids, encode(text))


def decode_bytes(docs: DataFrame, pairs: BytePairs, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that packed ids stand for; null ids are empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((shared.value.decode(x.as_py() or b"") for x in batch), pa.binary())

    return docs.withColumn(decoded, decode(ids))


def byte_pair_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and SHA-256 of the byte-pair ids of every document, and the SHA-256 of what they decode to."""
    pairs = BytePairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    done = decode_bytes(encode_bytes(docs, pairs), pairs)
    return done.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_encoder(pairs: BytePairs) -> PieceEncoder:
    """Encodes lower-cased words, single digits and runs of signs; white space gives no ids."""
    return PieceEncoder(pairs, WORD_SPLIT, _plain)


def _plain(text: str) -> str:
    """Composed, lower-case letters. A sigma stays the same wherever it stands in a word."""
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
