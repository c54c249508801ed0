"""Byte-level BPE over batches of pre-tokens held as ragged numpy arrays.

All pre-tokens of a batch merge in step: every round finds each sequence's
lowest-ranked neighbouring pair and applies it at all its places at once, until no
pair of any sequence has a rank.  The symbols that survive are the tokens.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level BPE model.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from functools import cache
from hashlib import blake2b
from itertools import chain

import numpy as np

#: White space as the scheme sees it: Unicode's White_Space.
_SPACE = "\t\n\v\f\r \x85\xa0                　"
#: Pre-tokens of the byte-level scheme.
PRE_TOKEN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: The same where every number is a decimal digit, in the faster standard syntax.
_PLAIN_PRE_TOKEN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w{_SPACE}]|_)+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_NO_RANK = np.int32(2**31 - 1)
_SLOTS = 1 << 18
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text handled at a time.
AT_ONCE = 1 << 22


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one named by the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PairMerger:
    """The merge table of one vocabulary; small enough to send with a task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        vocabulary = model["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.size = max(vocabulary.values()) + 1
        self.bytes = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", ())}
        left, right = (np.array([vocabulary[p[i]] for p in pairs], np.uint64) for i in (0, 1))
        self.merged = np.array([vocabulary["".join(p)] for p in pairs], np.int32)
        self.keys, self.ranks = np.full(_SLOTS, 2**64 - 1, np.uint64), np.full(_SLOTS, _NO_RANK)
        keys = left * np.uint64(self.size) + right
        for rank, (key, slot) in enumerate(zip(keys.tolist(), self._slot(keys).tolist())):
            while self.ranks[slot] != _NO_RANK:
                slot = (slot + 1) % _SLOTS
            self.keys[slot], self.ranks[slot] = key, rank

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> np.uint64(46)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) * np.uint64(self.size) + right.astype(np.uint64)
        slot = self._slot(keys)
        ranks = np.where(self.keys[slot] == keys, self.ranks[slot], _NO_RANK)
        rest = np.flatnonzero((self.keys[slot] != keys) & (self.ranks[slot] != _NO_RANK))
        while len(rest):
            slot[rest] = (slot[rest] + 1) % _SLOTS
            at = slot[rest]
            hit = self.keys[at] == keys[rest]
            ranks[rest[hit]] = self.ranks[at[hit]]
            rest = rest[~hit & (self.ranks[at] != _NO_RANK)]
        return ranks

    def merge(self, data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-tokens of ``sizes`` bytes (none empty) lying back to back, and how many each has."""
        symbols = self.bytes[np.frombuffer(data, np.uint8)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        counts, done = np.zeros(len(sizes), np.int64), []
        ranks = self._pair_ranks(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            open_ = lowest != _NO_RANK
            if not open_.all():
                keep = np.repeat(open_, lengths)
                counts[owner[starts[~open_]]] = lengths[~open_]
                done.append((owner[~keep], symbols[~keep]))
                symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
                lowest, lengths = lowest[open_], lengths[open_]
                if not len(symbols):
                    break
            hit = ranks == np.repeat(lowest, lengths)
            index = np.flatnonzero(hit)
            # in a run of overlapping equal pairs every second one merges, from the left
            head = np.concatenate(([True], np.diff(index) != 1))
            if not head.all():
                first = index[np.maximum.accumulate(np.where(head, np.arange(len(index)), 0))]
                index = index[(index - first) % 2 == 0]
            symbols = symbols.copy()
            symbols[index] = self.merged[ranks[index]]
            keep = np.ones(len(symbols), bool)
            keep[index + 1] = False
            moved = np.cumsum(keep)[index] - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            near = np.concatenate((moved, moved[moved > 0] - 1))
            near_next = np.minimum(near + 1, len(symbols) - 1)
            inside = (near_next > near) & (owner[near] == owner[near_next])
            ranks[near] = np.where(inside, self._rank(symbols[near], symbols[near_next]), _NO_RANK)
        if not done:
            return np.zeros(0, np.int32), counts
        owners, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(owners, kind="stable")], counts

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        ranks = np.full(len(symbols), _NO_RANK)
        if len(symbols) > 1:
            ranks[:-1] = np.where(owner[1:] == owner[:-1], self._rank(symbols[:-1], symbols[1:]), _NO_RANK)
        return ranks


@cache
def _other_numbers() -> frozenset[str]:
    """Numbers that are not decimal digits."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("No", "Nl"))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of ragged pieces, back to back."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _visible(data: np.ndarray) -> np.ndarray:
    """False for the bytes of white space."""
    seen = (data != 32) & ((data < 9) | (data > 13))
    for char in _SPACE:
        if char > "\x7f":
            code = char.encode()
            at = np.flatnonzero(data[: len(data) - len(code) + 1] == code[0])
            for k, byte in enumerate(code[1:], 1):
                at = at[data[at + k] == byte]
            for k in range(len(code)):
                seen[at + k] = False
    return seen


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range.

    Short ranges take theirs from one running sum over all bytes.  Such sums coincide for
    some long patterned ranges, so these are hashed one by one.
    """
    powers, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=total[1:])
    h = (total[ends] - total[starts]) * inverse[starts]
    h = (h ^ (h >> np.uint64(32))) * _SPREAD + (ends - starts).astype(np.uint64)
    for i in np.flatnonzero(ends - starts > _LONG):
        h[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return h


#: Bytes of a long range.
_LONG = 64


_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95


@cache
def _all_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _all_powers(1 << max(20, (size - 1).bit_length()))
    return up[:size], down


class TextEncoder:
    """Tokens of whole texts given as one buffer.

    A single space between two visible characters always starts a pre-token, so texts
    are cut there and every different piece is merged once for the whole buffer.
    """

    def __init__(self, merger: PairMerger):
        self.merger = merger
        self.special = re.compile("(" + "|".join(map(re.escape, merger.special)) + ")") if merger.special else None

    def _merge_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts without special strings, and the byte of all texts each one's pre-token starts at."""
        text = "".join(texts)
        if text.isascii() or _other_numbers().isdisjoint(set(text)):
            split = _PLAIN_PRE_TOKEN.findall
        else:
            import regex

            split = regex.compile(PRE_TOKEN).findall
        sizes = np.fromiter(map(len, chain.from_iterable(map(split, texts))), np.int64)
        data = text.encode()
        if len(data) != len(text):
            bounds = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
            sizes = np.diff(bounds[np.concatenate(([0], np.cumsum(sizes)))])
        ids, counts = self.merger.merge(data, sizes)
        return ids, np.repeat(np.cumsum(sizes) - sizes, counts)

    def _merge_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, after_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of different pieces back to back, and where each piece's begin."""
        alone = ~after_gap
        if self.special:
            raw = data.tobytes()
            for string in self.merger.special:
                at = [m.start() for m in re.finditer(re.escape(string.encode()), raw)]
                alone |= np.searchsorted(at, ends) > np.searchsorted(at, starts)
        order = np.concatenate((np.flatnonzero(~alone), np.flatnonzero(alone)))
        joined = np.flatnonzero(~alone)
        sizes = (ends - starts)[joined]
        # pieces that start with a gap's space are one text whose gaps lie just there
        text = data[spread(starts[joined], sizes)].tobytes().decode()
        ids, at = self._merge_texts([text] if text else [])
        numbers = [np.diff(np.searchsorted(at, np.concatenate(([0], np.cumsum(sizes)))))]
        singles = [data[a:b].tobytes().decode() for a, b in zip(starts[alone], ends[alone])]
        parts = [p for s in singles for p in enumerate(self.special.split(s) if self.special else [s])]
        plain = [p for k, p in parts if k % 2 == 0]
        single_ids, at = self._merge_texts(plain)
        lengths = np.fromiter((len(p.encode()) for p in plain), np.int64, len(plain))
        counts = np.diff(np.searchsorted(at, np.concatenate(([0], np.cumsum(lengths))))).tolist()
        if len(plain) == len(singles):
            numbers.append(np.array(counts, np.int64))
        else:
            mixed, begin, n = [], 0, iter(counts)
            per_piece: list[int] = []
            for k, part in parts:
                if k == 0:
                    per_piece.append(0)
                if k % 2:
                    mixed.append([self.merger.special[part]])
                else:
                    size = next(n)
                    mixed.append(single_ids[begin : begin + size])
                    begin += size
                per_piece[-1] += len(mixed[-1])
            single_ids = np.concatenate(mixed)
            numbers.append(np.array(per_piece, np.int64))
        ids, count = np.concatenate((ids, single_ids)), np.concatenate(numbers)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(count) - count
        size = np.empty(len(order), np.int64)
        size[order] = count
        return ids.astype(np.int32), np.stack((place, size))

    def encode(self, data: np.ndarray, offsets: np.ndarray, with_ids: bool = True) -> tuple[np.ndarray | None, np.ndarray]:
        """Token ids of all texts back to back (if asked for) and each text's number of them.

        Text i is UTF-8 from ``offsets[i]`` to ``offsets[i + 1]`` of ``data``.
        """
        ids, counts, begin = [], [], 0
        while begin < len(offsets) - 1:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + AT_ONCE, side="right")) - 1)
            part = data[offsets[begin] : offsets[end]]
            some, count = self._encode(part, offsets[begin : end + 1] - offsets[begin], with_ids)
            ids.append(some)
            counts.append(count)
            begin = end
        if not counts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return (np.concatenate(ids) if with_ids else None), np.concatenate(counts)

    def _encode(self, data: np.ndarray, offsets: np.ndarray, with_ids: bool) -> tuple[np.ndarray | None, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        seen = _visible(data)
        gap = np.zeros(len(data), bool)
        gap[1:-1] = (data[1:-1] == 32) & seen[:-2] & seen[2:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        gap[inner] = False  # a text's first or last character is no gap
        gap[inner - 1] = False
        cut = gap.copy()
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        _, first, same = np.unique(piece_hashes(data, starts, ends), return_index=True, return_inverse=True)
        ids, places = self._merge_pieces(data, starts[first], ends[first], gap[starts[first]])
        number = places[1][same]
        total = np.concatenate(([0], np.cumsum(number)))
        counts = np.diff(total[np.searchsorted(starts, offsets)])
        return (ids[spread(places[0][same], number)] if with_ids else None), counts
