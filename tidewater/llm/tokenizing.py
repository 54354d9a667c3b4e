"""Exact tokenizer results for whole texts, at the price of their distinct words.

Byte-pair tokenizers first cut a text by a pattern and then encode each part by itself. A place
before a space that a visible character follows is always such a cut, whatever stands before it,
so the pieces between these places can be encoded alone; so is a place before a line break that
follows a visible character, and one between a letter or number and a full stop or the like. Most
pieces are words seen before, with or without such marks.
Only new words go to the tokenizer, many at a time.
"""

from __future__ import annotations

import gc
import json
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from types import ModuleType
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Characters of pieces remembered by one Python worker before it starts afresh (about 300 MB).
MEMORY_CHARS = 12_000_000
#: Longer pieces are cut again, before the first white space of a run.
LONG_PIECE = 10_000
#: Words encoded as one text.
WORDS_AT_ONCE = 500

_WIDE_GAP = re.compile(r" (?:\s|$)")
_BEFORE_WORD = re.compile(r"(?= \S)")
_LINE_END = re.compile(r"\n(?<=\S\n)")
_BEFORE_GAP = re.compile(r"(?<=\S)(?=[\n\r\t ])")
_CLOSING = ".,;:!?*#%&$|"
#: Letters that neither lower-casing nor composing changes, whatever other such letter stands beside them.
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")


def pieces_of(texts: Iterable[str]) -> pa.ListArray:
    """The pieces of each text; each but the first stands for itself with one space before it, or without if it begins with a line break."""
    kind = pa.list_(pa.large_string())
    found = [pa.array([], kind)]
    for wide, run in groupby(texts, lambda text: _WIDE_GAP.search(text) is not None):
        if wide:
            cut = map(_BEFORE_WORD.split, run)
            found.append(pa.array([[first, *(piece[1:] for piece in others)] for first, *others in cut], kind))
        else:
            found.append(pc.split_pattern(pa.array([_LINE_END.sub(" \n", text) for text in run], pa.large_string()), " ").cast(kind))
    return pa.concat_arrays(found)


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def small_letter_settings(settings: dict) -> dict | None:
    """Settings of a tokenizer that gives words of small letters, one space between them, the same tokens in half the time.

    It neither normalises nor searches for words. None if the settings given might change or cut such words.
    """
    normaliser, cutter = settings.get("normalizer"), settings.get("pre_tokenizer") or {}
    steps = normaliser["normalizers"] if normaliser and normaliser["type"] == "Sequence" else [normaliser] * bool(normaliser)
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if not all(step == spaces or step["type"] in ("NFC", "Lowercase") for step in steps):
        return None
    match cutter.get("pretokenizers"):
        case [{"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True}, {"type": "ByteLevel"} as to_bytes]:
            before, letters, _ = pattern.partition(r"[\p{L}]+|")
            if not letters or re.fullmatch(r"('[a-z]+\|)*", before) is None or to_bytes["use_regex"] or to_bytes["add_prefix_space"]:
                return None
        case _:
            return None
    at_spaces = {"type": "Split", "pattern": {"String": " "}, "behavior": "Removed", "invert": False}
    return settings | {"normalizer": None, "pre_tokenizer": cutter | {"pretokenizers": [at_spaces, to_bytes]}}


@contextmanager
def _no_cycle_search() -> Iterator[None]:
    """Words and ids form no reference cycles; to search millions of them for some would take a fifth of the time."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class PieceEncoder:
    """Token counts of texts, or with ``ids`` their token ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, ids: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids = ids
        self._known: dict[str, int | bytes] = {}
        self._alone: dict[str, int | bytes] = {}  # of texts' first pieces and of marks behind words
        self._chars = 0
        # Tokens that end a word, or else those that begin one with its space.
        settings = json.loads(tokenizer_json)
        quick = small_letter_settings(settings)
        self._quick = Tokenizer.from_str(json.dumps(quick)) if quick else None
        suffix = settings["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._at_end = bool(suffix)
        self._marks = np.zeros(max(vocabulary.values()) + 1, bool)
        self._marks[[n for token, n in vocabulary.items() if (token.endswith(suffix) if suffix else token[0] == "Ġ")]] = True

    def _total(self, values: Iterable) -> int | bytes:
        return b"".join(values) if self._ids else sum(values)

    def _encode(self, texts: list[str]) -> list[int | bytes]:
        """Values of texts that are encoded alone, long ones in parts."""
        if max(map(len, texts), default=0) > LONG_PIECE:
            return [self._total(self._encode_all(_BEFORE_GAP.split(t))) for t in texts]
        return self._encode_all(texts)

    def _encode_all(self, texts: list[str]) -> list[int | bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded] if self._ids else list(map(len, encoded))

    def _encode_words(self, words: list[str], tokenizer: Tokenizer) -> list[int | bytes]:
        """Values of words of letters only, each with a space before it, encoded as one text and told apart by their marks."""
        ids = np.array(tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(self._marks[ids]) + self._at_end
        cuts = np.concatenate([[0], cuts] if self._at_end else [cuts, [len(ids)]])
        if len(cuts) != len(words) + 1 or cuts[0] != 0 or cuts[-1] != len(ids):
            return self._encode([" " + w for w in words])
        if not self._ids:
            return np.diff(cuts).tolist()
        data, cuts = ids.tobytes(), (4 * cuts).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Add different pieces, none of which is known yet. They stay in order, as neighbours in memory are read faster."""
        known, alone = self._known, self._alone
        heads, closed = [], []
        for piece in pieces:
            head = piece.rstrip(_CLOSING)
            if len(head) == len(piece):
                heads.append(piece)
            elif head and head[-1].lower()[-1].isalnum():  # lower case may add a mark, which joins the full stop
                if head not in known:
                    heads.append(head)
                closed.append((piece, head, piece[len(head) :]))
            else:
                heads.append(piece)
        small, words, others = [], [], []
        for head in dict.fromkeys(heads):
            if self._quick and _SMALL_LETTERS.fullmatch(head):
                small.append(head)
            elif head.isalpha():
                words.append(head)
            else:
                others.append(head)
        for some, tokenizer in ((small, self._quick), (words, self._tokenizer)):
            for at in range(0, len(some), WORDS_AT_ONCE):
                own = some[at : at + WORDS_AT_ONCE]
                known.update(zip(own, self._encode_words(own, tokenizer), strict=True))
        known.update(zip(others, self._encode([w if w[:1] == "\n" else " " + w for w in others]), strict=True))
        self._learn_alone({closing for _, _, closing in closed})
        known.update({piece: known[head] + alone[closing] for piece, head, closing in closed})

    def _learn_alone(self, texts: set[str]) -> None:
        new = list(texts.difference(self._alone))
        self._chars += sum(map(len, new))
        self._alone.update(zip(new, self._encode(new), strict=True))

    def totals(self, texts: list[str]) -> list[int | bytes]:
        """One value per text."""
        with _no_cycle_search():
            return self._totals(texts)

    def _totals(self, texts: list[str]) -> list[int | bytes]:
        known, alone = self._known, self._alone
        cut = pieces_of(texts)
        ends, pieces = cut.offsets.to_numpy(), cut.flatten()
        firsts = _strings(pieces.take(pa.array(ends[:-1])))
        is_other = np.ones(len(pieces), bool)
        is_other[ends[:-1]] = False
        ends = ends - np.arange(len(ends))  # without the first pieces
        # Arrow finds the different pieces, so that each is looked up once for all texts.
        places = pieces.filter(pa.array(is_other)).dictionary_encode()
        distinct = _strings(places.dictionary)
        new = [piece for piece in distinct if piece not in known]
        self._chars += sum(map(len, new))
        self._learn(new)
        self._learn_alone(set(firsts))
        own = list(map(known.__getitem__, distinct))
        values = pa.array(own, pa.large_binary() if self._ids else pa.int64()).take(places.indices)
        firsts = [alone[first] for first in firsts]
        if self._chars > MEMORY_CHARS:
            self._forget(distinct, own)
        if not self._ids:
            sums = np.concatenate([[0], np.cumsum(values.to_numpy())])[ends]
            return [first + n for first, n in zip(firsts, np.diff(sums).tolist(), strict=True)]
        _, offsets, data = values.buffers()
        cuts = np.frombuffer(offsets, np.int64)[ends].tolist() if len(values) else [0] * len(ends)
        data = memoryview(data or b"")
        return [first + data[a:b] for first, a, b in zip(firsts, cuts, cuts[1:], strict=False)]

    def _forget(self, pieces: list[str], values: list[int | bytes]) -> None:
        """Remember only these pieces, the latest, among which are the common words; nothing if they are too many."""
        self._known.clear()
        self._alone.clear()
        self._chars = sum(map(len, pieces))
        if self._chars > MEMORY_CHARS // 2:
            self._chars = 0
        else:
            self._known.update(zip(pieces, values, strict=True))


def encoder_for(tokenizer_json: str, ids: bool = False) -> PieceEncoder:
    """This worker's encoder for a tokenizer. It outlives the task, so that the next one knows most words already."""
    memory = sys.modules.setdefault("tidewater_worker_memory", ModuleType("tidewater_worker_memory"))
    key = f"encoder_{ids}"
    known = getattr(memory, key, None)
    if known is None or known[0] != tokenizer_json:
        known = (tokenizer_json, PieceEncoder(tokenizer_json, ids))
        setattr(memory, key, known)
    return known[1]


def in_byte_batches(texts: Iterable[str], most: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``most`` characters, so that one encoding call has a bounded size."""
    batch: list[str] = []
    size = 0
    for text in texts:
        if batch and size + len(text) > most:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read once where the job starts and shipped to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
