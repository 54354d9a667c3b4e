"""Benchmark passages inside documents, found despite small edits.

A passage of ``m`` characters with at most ``e`` edits still shares ``m + 1 - (e + 1) * q`` of its
``q``-character pieces with the original, all of them shifted by nearly the same distance. So
shared pieces are counted per passage and per band of shifts (bands overlap, so that no group of
close shifts is cut in two); bands that reach the bound are aligned to count their edits.

Pieces that occur twice in a passage, as in a row of dashes, say little about where it lies and are not
counted; the bound is lower by their number.

Passages may start anywhere. The index holds slightly shorter ones that start every few bytes, so that
every passage contains one of them whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokenizing import in_byte_batches

#: Bytes of one piece (q).
GRAM = 12
#: Bytes that one replaced word may change in an item too short to have a passage beside that word: so many, or
#: as many as the item's longest word has, up to the second number.
WORD, LONG_WORD = 12, 20
#: Benchmark text held by a task at a time; a larger benchmark is searched block by block.
BLOCK_BYTES = 700_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], "u8")
_TABLE_BITS = 22
#: Pairs of equal pieces that are counted at a time.
_PAIRS = 1 << 21


def _letters() -> np.ndarray:
    """Byte to byte: A-Z in lower case, white space as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table


def _gram_codes(text: np.ndarray) -> np.ndarray:
    """A 64-bit code for the GRAM bytes from each position on."""
    if len(text) < GRAM:
        return np.zeros(0, "u8")
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text).data, strides=(1,))
    codes = words[: len(text) - GRAM + 1] * _MIX[0]
    codes ^= words[GRAM - 8 :] * _MIX[1]
    codes *= _MIX[0]
    return codes


class PassageIndex:
    """The pieces of a block of benchmark items, cut so that every passage of ``window`` bytes holds a whole cut."""

    def __init__(self, items: list[tuple[str, str]], window: int, edit_share: float):
        letters, self.passages, self.items, self.starts = _letters(), [], [], []
        edits, bound = [], []
        step = max(1, window // GRAM)
        for item, text in items:
            data = letters[np.frombuffer(text.replace("\0", " ").encode(), np.uint8)]
            size = len(data) if len(data) <= window else window - step + 1
            # The most edits for which the bound still asks for a shared piece.
            most = min(int(min(len(data), window) * edit_share), max(0, size // GRAM - 1))
            cuts = [(at, size, most, size + 1 - (most + 1) * GRAM) for at in range(0, len(data) - size + 1, step)]
            if 3 * GRAM <= len(data) <= 2 * window + LONG_WORD:
                # Edits side by side spoil fewer pieces than edits apart.
                longest = max(map(len, data.tobytes().split()), default=0)
                word = min(max(WORD, longest), LONG_WORD, len(data) // 3)
                cuts.append((0, len(data), word, len(data) + 2 - 2 * GRAM - word))
            for at, length, most_edits, least_shared in cuts:
                self.passages.append(data[at : at + length])
                self.items.append(item)
                self.starts.append(at)
                edits.append(most_edits)
                bound.append(least_shared)
        self.lengths = np.array([len(p) for p in self.passages], np.int64)
        edits, bound = np.array(edits, np.int64), np.array(bound, np.int64)
        codes = [_gram_codes(p) for p in self.passages]
        self.owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        self.at = np.concatenate([np.arange(len(c)) for c in codes]) if codes else np.zeros(0, np.int64)
        codes = np.concatenate(codes) if codes else np.zeros(0, "u8")
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], self.owner[order]
        # Equal pieces of a passage stand side by side now.
        again = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
        once = np.ones(len(codes), bool)
        once[1:] &= ~again
        once[:-1] &= ~again
        self.codes, self.owner, self.at = codes[once], owner[once], self.at[order][once]
        # Where too few pieces are left for the bound, fewer edits are allowed; under GRAM pieces, nothing is left to find.
        left = np.bincount(self.owner, minlength=len(edits))
        bound = bound - np.bincount(owner[~once], minlength=len(edits))
        self.edits = np.where(bound > 0, edits, np.minimum(edits, np.maximum(left // GRAM - 1, 0)))
        self.bound = np.where(bound > 0, bound, left - self.edits * GRAM)
        self.bound[left < GRAM] = np.iinfo(np.int64).max
        self.gap = int(self.edits.max(initial=0)) + 1
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.codes >> np.uint64(64 - _TABLE_BITS)] = True

    def _count(self, hits: np.ndarray, low: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared pieces per passage and band; each hit equals ``times`` pieces of the index from ``low`` on."""
        where = np.repeat(hits, times)
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        owner = self.owner[entry]
        shift = where - self.at[entry] + self.lengths.max(initial=0)
        band = shift // self.gap  # a band is two gaps wide: counted with its own gap and the one before
        return np.unique(np.concatenate([(owner << 40) | band, (owner << 40) | (band - 1)]), return_counts=True)

    def _candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the smallest shift of each band in which they share enough pieces with the text."""
        codes = _gram_codes(text)
        hits = np.flatnonzero(self.seen[codes >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(self.codes, codes[hits], side) for side in ("left", "right"))
        ends = np.cumsum(high - low)
        cuts = np.searchsorted(ends, np.arange(_PAIRS, ends[-1] if len(ends) else 0, _PAIRS))
        found = [self._count(*part) for part in zip(*(np.split(x, cuts) for x in (hits, low, high - low)), strict=True)]
        keys, counts = found[0]
        if len(found) > 1:
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([c for _, c in found]))
        keys = keys[counts >= self.bound[keys >> 40]]
        return keys >> 40, (keys & ((1 << 40) - 1)) * self.gap - self.lengths.max(initial=0)

    def _fewest_edits(self, text: np.ndarray, owner: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Edits that turn each passage into a part of the text within its band, all bands at once."""
        width = 4 * self.gap
        start, steps = shift - self.gap, np.arange(width)
        longest = int(self.lengths.max())
        padded = np.zeros((len(self.passages), longest), np.uint8)
        for row, passage in enumerate(self.passages):
            padded[row, : len(passage)] = passage
        cost = np.zeros((len(owner), width), np.int64)
        best = np.zeros(len(owner), np.int64)
        for i in range(longest):
            at = start[:, None] + i + steps
            there = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], 0)
            new = cost + (there != padded[owner, i][:, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - steps, axis=1) + steps
            done = self.lengths[owner] == i + 1
            best[done] = cost[done].min(axis=1)
        return best

    def search(self, texts: list[str]) -> list[list[dict]]:
        """Per text, the items found in it: passages matched, and the fewest edits of one."""
        data = [t.encode() for t in texts]
        apart = b"\0" * self.gap  # more than any passage may be edited, so that no match spans two texts
        starts = np.cumsum([0, *(len(d) + self.gap for d in data)])
        text = _letters()[np.frombuffer(apart.join([*data, b""]), np.uint8)]
        owner, shift = self._candidates(text)
        found: list[dict] = [{} for _ in texts]
        for at in range(0, len(owner), 4096):
            own, moved = owner[at : at + 4096], shift[at : at + 4096]
            edits = self._fewest_edits(text, own, moved)
            middle = np.clip(moved + self.gap + self.lengths[own] // 2, 0, max(0, len(text) - 1))
            for passage, doc, n in zip(own, np.searchsorted(starts, middle, "right") - 1, edits, strict=True):
                if n <= self.edits[passage]:
                    known = found[doc].setdefault(self.items[passage], {"passages": set(), "edits": int(n)})
                    known["passages"].add(self.starts[passage])
                    known["edits"] = min(known["edits"], int(n))
        return [[{"item": k, "passages": len(v["passages"]), "edits": v["edits"]} for k, v in sorted(own.items())] for own in found]


def leaked_items(
    text: Column, benchmark: DataFrame, window: int = 100, edit_share: float = 0.05, min_bytes: int = 40, item_col: str = "item_id", text_col: str = "text"
) -> Column:
    """Benchmark items of which a passage occurs in a text: an array of (item, passages, edits).

    A passage is any ``window`` bytes of an item (the whole item if it is shorter) and may be changed by
    edits of up to ``edit_share`` of its length; in items of up to about two windows, one word may be
    replaced instead. Case and kinds of white space do not count. ``passages`` counts the places,
    a few bytes apart, at which matching passages start. Items
    under ``min_bytes`` are too short to prove a leak and are not searched for, nor are passages that
    do little but repeat a short piece; passages that do so in part may have fewer edits. A null or empty
    text, or an empty benchmark, gives an empty array. Repeated items are searched once.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    items = items.where(F.octet_length("text") >= min_bytes).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    kind = "array<struct<item: string, passages: int, edits: int>>"
    arrow = pa.list_(pa.struct([("item", pa.string()), ("passages", pa.int32()), ("edits", pa.int32())]))

    def search_for(own: list[tuple[str, str]]) -> Column:
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = PassageIndex(own, window, edit_share)
            for batch in batches:
                groups = in_byte_batches(t.as_py() or "" for t in batch)
                yield pa.array([found for texts in groups for found in index.search(texts)], arrow)

        return F.arrow_udf(search, kind)(text)

    # One block of the benchmark at a time reaches the driver, a few MB each.
    number = F.pmod(F.xxhash64("item", "text"), F.lit(max(1, blocks)))
    found = [search_for([tuple(r) for r in items.where(number == b).collect()]) for b in range(blocks)]
    return F.concat(*found) if found else F.array().cast(kind)


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """One row per document and benchmark item found in it: id, ``item_id``, ``passages``, ``edits``."""
    found = docs.select(id_col, F.explode(leaked_items(F.col(text_col), benchmark, **search)).alias("leak"))
    return found.select(id_col, F.col("leak.item").alias("item_id"), "leak.passages", "leak.edits")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **search) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    return docs.where(F.size(leaked_items(F.col(text_col), benchmark, **search)) == 0)
