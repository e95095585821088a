"""Byte-pair encoding and decoding with a word-level vocabulary file.

Words are merged with a segment tree over the ranks of neighbouring pairs: a leaf holds
``rank * width + position`` of the pair that starts there, so the root is the leftmost pair
of the lowest rank. A merge changes three leaves and the paths above them. The trees of many
words are merged at the same time, one merge for each word in a step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from feedyard.llm.batches import SpanHash, parts, ranges

NONE = np.int64(1) << 60
SPACE, LETTER, NUMBER, OTHER = range(4)
# Letters and numbers of Unicode 16, which Python may not know yet: first, last.
NEW_LETTERS = ((0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
               (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
               (0x116D0, 0x116E3), (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16130, 0x16139), (0x16D40, 0x16D6C),
               (0x16D70, 0x16D79), (0x18CFF, 0x18CFF), (0x1CCF0, 0x1CCF9), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5FA))
# Capitals added since Unicode 16: first, last, lower case of the first.
NEW_CAPITALS = ((0x1C89, 0x1C89, 0x1C8A), (0xA7CB, 0xA7CB, 0x264), (0xA7CC, 0xA7CC, 0xA7CD), (0xA7CE, 0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2, 0xA7D3),
                (0xA7D4, 0xA7D4, 0xA7D5), (0xA7DA, 0xA7DA, 0xA7DB), (0xA7DC, 0xA7DC, 0x19B), (0x10D50, 0x10D65, 0x10D70), (0x16EA0, 0x16EB8, 0x16EBB))


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its class and its lower case (0 where that is several characters)."""
    kinds, lower = np.full(0x110000, OTHER, np.uint8), np.arange(0x110000, dtype=np.uint32)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"[\p{Z}\t-\r\x85]+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    new = {c for first, last in NEW_LETTERS for c in range(first, last + 1)}
    for c, ch in enumerate(every):
        if unicodedata.category(ch) == "Cn" and c not in new:
            kinds[c] = OTHER
        if (small := ch.lower()) != ch:
            lower[c] = ord(small) if len(small) == 1 else 0
    for first, last, small in NEW_CAPITALS:
        lower[first:last + 1] = np.arange(small, small + last - first + 1)
    return kinds, lower


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class WordBPE:
    """Encoder and decoder for a BPE vocabulary with word ends, lower case, without white space.

    Its results equal those of the ``tokenizers`` library for the same file, without added
    special tokens. ``cache`` is the number of slots for recent words (a power of two).
    """

    KEPT = 8  # ids a slot of the cache can hold

    def __init__(self, path: str, cache: int = 1 << 20):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        vocab, end = data["model"]["vocab"], data["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + end] for c in letters], np.int64)
        pairs = [(vocab[a] * self.size + vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(data["model"]["merges"])]
        pairs.sort()
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        names = [b""] * self.size
        for token, i in (vocab | self.special).items():
            names[i] = token.encode() + b" "
        self.names = np.frombuffer(b"".join(names), np.uint8)
        self.name_sizes = np.array([len(x) for x in names], np.int64)
        self.name_starts = np.cumsum(self.name_sizes) - self.name_sizes
        self._split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._keys = np.zeros(cache, np.uint64)
        self._counts = np.zeros(cache, np.int64)
        self._ids = np.zeros(cache * self.KEPT, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids start and the last end."""
        plain, owners, marks = [], [], []
        for i, text in enumerate(texts):
            for k, piece in enumerate(self._split.split(text) if "<|" in text else [text]):
                if k % 2:
                    marks.append((len(plain), self.special[piece]))
                else:
                    plain.append(piece)
                    owners.append(i)
        ids, bounds = self._encode_plain(plain)
        if marks:
            at = np.array([m[0] for m in marks])
            ids = np.insert(ids, bounds[at], [m[1] for m in marks])
            bounds = bounds + np.searchsorted(at, np.arange(len(bounds)), side="left")
            firsts = np.searchsorted(np.array(owners), np.arange(len(texts)))
            # A mark stands before the piece it is followed by, in the same text.
            bounds = np.append(bounds[firsts], len(ids))
        return ids, bounds

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """UTF-8 bytes of the tokens' names, each followed by a space."""
        return self.names[ranges(self.name_starts[ids], self.name_sizes[ids])]

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        kinds, lower = _characters()
        texts = [t if t.isascii() else unicodedata.normalize("NFC", t).replace("İ", "i̇") for t in texts]
        points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts])
        points = lower[points]
        kind = kinds[points]
        before = np.concatenate(([np.uint8(SPACE)], kind[:-1]))
        edge = (kind != before) | (kind == NUMBER)
        quotes = np.flatnonzero((points == 39) & (before != OTHER))
        if len(quotes):
            padded = np.append(points, [10, 10])
            one, two = padded[quotes + 1], padded[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            edge[quotes[short | long] + 1] = False
            edge[quotes[short] + 2] = True
            edge[quotes[long] + 3] = True
        edges = np.flatnonzero(edge)
        inside = kind[edges] != SPACE
        starts, stops = edges[inside], np.append(edges[1:], len(points))[inside]
        firsts = np.searchsorted(starts, np.concatenate(([0], ends)))
        counts, ids = self._words(points, starts, stops)
        return ids, np.concatenate(([0], np.cumsum(counts)))[firsts]

    def _words(self, points: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids for each word, and the ids; words seen lately come from the cache."""
        keys = SpanHash(points).whole(starts, stops)
        slots = (keys & np.uint64(len(self._keys) - 1)).astype(np.int64)
        known = (self._keys[slots] == keys) & (self._counts[slots] > 0)
        counts = self._counts[slots]
        missing = np.flatnonzero(~known)
        _, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        new = missing[first]
        new_counts, new_ids = self._merge(points, starts[new], stops[new])
        new_starts = np.cumsum(new_counts) - new_counts
        counts[missing] = new_counts[which]
        at = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int32)
        found = np.flatnonzero(known)
        ids[ranges(at[found], counts[found])] = self._ids[ranges(slots[found] * self.KEPT, counts[found])]
        ids[ranges(at[missing], counts[missing])] = new_ids[ranges(new_starts[which], counts[missing])]
        fits = np.flatnonzero(new_counts <= self.KEPT)
        _, last = np.unique(slots[new[fits]], return_index=True)
        fits = fits[last]
        into = slots[new[fits]]
        self._keys[into], self._counts[into] = keys[new[fits]], new_counts[fits]
        self._ids[ranges(into * self.KEPT, new_counts[fits])] = new_ids[ranges(new_starts[fits], new_counts[fits])]
        return counts, ids

    def _merge(self, points: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as spans of code points: number of ids of each word, and the ids."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        chars = points[ranges(starts, stops - starts)]
        text = chars.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "replace")
        data = np.frombuffer(text, np.uint8)
        widths = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
        sizes = np.add.reduceat(widths, np.cumsum(stops - starts) - (stops - starts))
        begins = np.cumsum(sizes) - sizes
        symbols = self.inner[data]
        symbols[begins + sizes - 1] = self.final[data[begins + sizes - 1]]
        counts, out = np.ones(len(starts), np.int64), symbols.copy()
        depth = np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for d in np.unique(depth[sizes > 1]).tolist():
            rows = np.flatnonzero((depth == d) & (sizes > 1))
            step = max(1, (1 << 18) >> d)
            for i in range(0, len(rows), step):
                own = rows[i:i + step]
                merge = self._merge_trees if len(own) > 4 or d < 8 else self._merge_tree
                for words in [own] if merge == self._merge_trees else own[:, None]:
                    counts[words], ids = merge(symbols, begins[words], sizes[words], 1 << d)
                    out[ranges(begins[words], counts[words])] = ids
        return counts, out[ranges(begins, counts)].astype(np.int32)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of ids, NONE if the pair doesn't merge, and the id it merges to."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE), self.merged[at]

    def _merge_trees(self, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of up to ``width`` symbols, each in a segment tree of its own."""
        n, stride = len(begins), width + 1
        own = np.repeat(np.arange(n), sizes)
        place = ranges(np.zeros(n, np.int64), sizes)
        tokens = np.full((n, stride), -1, np.int64)
        tokens[own, place] = symbols[ranges(begins, sizes)]
        after = np.tile(np.minimum(np.arange(1, stride + 1), width), (n, 1))
        ahead = np.tile(np.arange(-1, width), (n, 1))
        after[np.arange(n), sizes - 1] = width  # the last column stands for "none"
        tree = np.full((n, 2 * width), NONE)
        left, right = tokens[:, :-1], tokens[:, 1:]
        real = np.nonzero(right >= 0)
        rank, _ = self._pair(left[real], right[real])
        tree[real[0], width + real[1]] = np.where(rank < NONE, rank * width + real[1], NONE)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level = half
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            at = tree[rows, 1] % width
            gone = after[rows, at]
            _, tokens[rows, at] = self._pair(tokens[rows, at], tokens[rows, gone])
            tokens[rows, gone] = -1
            following = after[rows, at] = after[rows, gone]
            ahead[rows, following] = at
            previous = ahead[rows, at]
            has_previous = previous >= 0
            tree[rows, width + gone] = NONE
            for i, j, real in ((at, following, following < width), (np.maximum(previous, 0), at, has_previous)):
                r = rows[real]
                rank, _ = self._pair(tokens[r, i[real]], tokens[r, j[real]])
                tree[r, width + i[real]] = np.where(rank < NONE, rank * width + i[real], NONE)
            last = following >= width
            tree[rows[last], width + at[last]] = NONE
            for leaf in (gone, at, np.where(has_previous, previous, at)):
                node = (leaf + width) >> 1
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node >> 1
            rows = rows[tree[rows, 1] < NONE]
        left = tokens >= 0
        return left.sum(1), tokens[left]

    def _merge_tree(self, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for a single long word, with plain lists."""
        n, none = int(sizes[0]), int(NONE)
        tokens = symbols[begins[0]:begins[0] + n].tolist()
        after, ahead = [*range(1, n), -1], [*range(-1, n - 1)]
        rank, _ = self._pair(np.array(tokens[:-1]), np.array(tokens[1:]))
        tree = [none] * (2 * width)
        tree[width:width + n - 1] = np.where(rank < NONE, rank * width + np.arange(n - 1), NONE).tolist()
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        known = self._pair_lookup()

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node := node >> 1:
                value = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < none:
            at = tree[1] % width
            gone = after[at]
            tokens[at], tokens[gone] = known[tokens[at] * self.size + tokens[gone]][1], -1
            after[at] = following = after[gone]
            put(gone, none)
            if following >= 0:
                ahead[following] = at
            for i, j in ((at, following), (ahead[at], at)):
                if i >= 0:
                    pair = known.get(tokens[i] * self.size + tokens[j]) if j >= 0 else None
                    put(i, pair[0] * width + i if pair else none)
        ids = [t for t in tokens if t >= 0]
        return np.array([len(ids)]), np.array(ids)

    @lru_cache(1)
    def _pair_lookup(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))


@lru_cache(2)
def encoder(path: str) -> WordBPE:
    """The encoder of a vocabulary file, kept with its cache as long as the Python worker lives."""
    return WordBPE(path)


def vocabulary_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of the vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(documents: DataFrame, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every text, and return its token count and digests of ids and decoded text.

    One row per input row, repeated rows included, with the columns doc_id, n_tokens,
    ids_sha256 (ids as little-endian unsigned 32-bit integers) and decoded_sha256. A null
    text counts as empty and has no tokens. Other columns are left out. No row leaves its task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for part in parts(batch, "text"):
                ids, bounds = bpe.encode([t or "" for t in part.column("text").to_pylist()])
                names = bpe.decode(ids)
                name_bounds = np.concatenate(([0], np.cumsum(bpe.name_sizes[ids])))[bounds]
                raw, spans = ids.astype("<u4"), list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in spans]),
                    pa.array([hashlib.sha256(names[a:max(a, b - 1)]).hexdigest() for a, b in zip(name_bounds[:-1].tolist(), name_bounds[1:].tolist())]),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"))
            .mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, to check a tokenised copy against its texts."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path())
