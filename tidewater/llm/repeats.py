"""Removal of long byte strings that occur more than once in a corpus.

Sample suffixes stand for all strings near them. Samples whose gram occurs once need no further
look; those whose whole surroundings occur again are repeated throughout. The rest, where a
repeated passage begins, ends or was edited, is sorted in shards that share grams: the order of
suffixes is induced from that of the suffixes one byte shorter, by a stable pass through a queue
per byte value, and every neighbour's common prefix is induced with it. The bytes of a shard and
what is found in it are kept on disk; memory holds about 40 bytes per sample.

Where a text repeats a short piece over and over, every few bytes would need a sample. One period of
such a run is sampled, and the rest is known to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir, shuffle_partitions

#: Bytes of the string that marks a sample suffix.
GRAM = 32
#: Strings of a text that are sampled at a time, so that memory does not grow with its length.
BLOCK = 1 << 20
#: Stands where a sample has no byte; never part of UTF-8.
_NONE = 0xFF

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "u8")


def sample_suffixes(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that stand for all strings of ``length`` bytes of a text.

    Each string is represented by the place in it whose next GRAM bytes have the smallest hash
    (the first of equals), so equal strings are represented at the same place in them. Returns
    for every sample its position, the first string it represents, and the hash of its gram;
    the strings of a sample start at consecutive positions.
    """
    starts = len(data) - length + 1
    if starts < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "i8")
    grams, within = len(data) - GRAM + 1, length - GRAM + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    code = words[:grams] * _MIX[0]
    for i in (1, 2, 3):
        code ^= code >> np.uint64(29)
        code += words[8 * i : 8 * i + grams]
        code *= _MIX[i]
    code ^= code >> np.uint64(32)
    # The smallest of each run of ``within`` grams, with its position in the low half.
    blocks = -(-grams // within) * within
    ranked = np.full(blocks, np.iinfo("u8").max, "u8")
    ranked[:grams] = (code & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype="u8")
    ranked = ranked.reshape(-1, within)
    ahead = np.minimum.accumulate(ranked, axis=1).ravel()
    behind = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[:starts], ahead[within - 1 : within - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[first], first, code[chosen[first]].view("i8")


def periodic_runs(at: np.ndarray, first: np.ndarray, end: np.ndarray, gram: np.ndarray, length: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Samples that may be left out as their strings repeat the text shortly before, and what is repeated there.

    Returns a mask of the samples to keep, and the ranges ``(start, end)`` of first bytes of repeated
    strings. Equal grams at equal distances of at most GRAM bytes mean that the text has this
    period; a string left out equals the one a period earlier, and the earliest of them stays.
    """
    keep, known = np.ones(len(at), bool), []
    step = np.diff(at)
    linked = (gram[1:] == gram[:-1]) & (step <= GRAM)
    if not linked.any():
        return keep, known
    same = linked[1:] & linked[:-1] & (step[1:] == step[:-1])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]])))
    # ``same[i]`` joins the samples i, i + 1 and i + 2.
    for low, high in zip(edges[::2].tolist(), (edges[1::2] + 1).tolist(), strict=True):
        period = int(step[low])
        begin = low + int(np.searchsorted(first[low : high + 1], at[low] + period))
        stop = low + int(np.searchsorted(end[low : high + 1], at[high] + GRAM - length + 1, "right"))
        if stop - begin > 2:
            keep[begin:stop] = False
            known.append((int(first[begin]) - period, int(end[stop - 1])))
    return keep, known


def _samples(docs: DataFrame, length: int) -> DataFrame:
    """Per sample: its gram's hash, the hash of all bytes it stands for, and where it lies.

    ``start`` is the first string it represents, ``span`` how many, ``lead`` the bytes from there
    to the sample itself. What is known to be repeated within its text is given twice, with a gram of its own.
    """
    names = ["doc", "gram", "around", "start", "span", "lead"]
    schema = pa.schema([(n, pa.int64()) for n in names[:4]] + [("span", pa.int32()), ("lead", pa.int16())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in names]
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                whole = (text.as_py() or "").encode()
                for offset in range(0, max(1, len(whole) - length + 1), BLOCK):
                    data = whole[offset : offset + BLOCK + length - 1]
                    at, start, gram = sample_suffixes(data, length)
                    end = np.append(start[1:], len(data) - length + 1)[: len(start)]
                    keep, known = periodic_runs(at, start, end, gram, length)
                    at, start, end, gram = at[keep], start[keep], end[keep], gram[keep]
                    view = memoryview(data)
                    around = np.array([xxh64_intdigest(view[a : b + length - 1]) for a, b in zip(start.tolist(), end.tolist(), strict=True)], "u8")
                    for part, values in zip(parts, (np.full(len(at), doc), gram, around.view("i8"), start + offset, end - start, at - start), strict=True):
                        part.append(values)
                    for a, b in known * 2:
                        own = np.array([xxh64_intdigest(f"{doc}:{a + offset}")], "u8").view("i8")
                        for part, value in zip(parts, (doc, own[0], 0, a + offset, b - a, 0), strict=True):
                            part.append(np.array([value]))
            if parts[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p), f.type, safe=False) for p, f in zip(parts, schema, strict=True)], schema=schema)

    return docs.select("doc", "text").mapInArrow(find, "doc long, gram long, around long, start long, span int, lead short")


class Shard:
    """Samples sorted together; column ``c`` holds the bytes ``length - 1 - c`` behind each sample's first one."""

    def __init__(self, length: int):
        self.length, self.width = length, 2 * length - GRAM
        self.before = length - GRAM  # most bytes ahead of a sample
        self.file, self.blocks, self.rows = TemporaryFile(), [], 0

    def add(self, texts: list[bytes], leads: list[int]) -> None:
        """Store samples; a text starts ``lead`` bytes before its sample."""
        block = np.full((len(texts), self.width), _NONE, np.uint8)
        for row, (text, lead) in enumerate(zip(texts, leads, strict=True)):
            block[row, self.before - lead : self.before - lead + len(text)] = np.frombuffer(text, np.uint8)
        self.blocks.append((self.rows * self.width, len(texts)))
        self.rows += len(texts)
        self.file.write(np.ascontiguousarray(block.T).data)

    def _column(self, at: int) -> np.ndarray:
        self.file.flush()
        out = np.empty(self.rows, np.uint8)
        done = 0
        for offset, rows in self.blocks:
            self.file.seek(offset + at * rows)
            done += self.file.readinto(memoryview(out)[done : done + rows])
        return out

    def repeated(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each distance ahead of the samples, from 0 on, the rows whose string from there is also another's."""
        order, common = np.arange(self.rows), np.zeros(self.rows, np.uint8 if self.length < 255 else np.uint16)
        for at in range(self.width - 1, -1, -1):
            byte = self._column(at)[order]
            queue = np.argsort(byte, kind="stable")
            before, here = queue[:-1], queue[1:]
            same = byte[before] == byte[here]
            prefix = np.zeros_like(common)
            prefix[1:][same] = np.minimum(_lowest(common, before[same] + 1, here[same]), self.length - 1) + 1
            order, common = order[queue], prefix
            if at <= self.before:
                full = common >= self.length
                full[:-1] |= full[1:]
                yield self.before - at, np.sort(order[full])


def _lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first..last]`` for each pair, from minima over powers of two."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    out, width = np.empty(len(first), values.dtype), 1
    for step in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == step)
        out[own] = np.minimum(values[first[own]], values[last[own] - width + 1])
        values = np.minimum(values[:-width], values[width:]) if len(values) > width else values
        width *= 2
    return out


def _edges(docs: DataFrame, samples: DataFrame, length: int) -> DataFrame:
    """``(doc, start, end)`` of repeated strings around samples that share a gram, but not all their surroundings."""
    places = samples.groupBy("doc").agg(F.collect_list(F.struct("gram", "start", "span", "lead", "single")).alias("places"))
    texts = docs.join(places, "doc").select("id", "doc", F.encode("text", "UTF-8").alias("data"), F.explode("places").alias("at"))
    cut = F.substring("data", (F.col("at.start") + 1).cast("int"), F.col("at.span") + length - 1)
    # The id is not needed here, but with it these documents are shuffled just as they are for the cut, and only once.
    pieces = texts.select("at.gram", "id", "doc", "at.start", "at.span", "at.lead", "at.single", cut.alias("data"))
    found = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = Shard(length), []
        for batch in batches:
            doc, start, span, lead, single, data = batch.columns[2:]
            shard.add(data.to_pylist(), lead.to_pylist())
            known.append([np.asarray(c) for c in (doc, start, span, lead, single.cast(pa.int8()))])
        if not known:
            return
        doc, start, span, lead, single = (np.concatenate(c) for c in zip(*known, strict=True))
        # Strings found so far whose neighbour one byte ahead may be found next: their last start.
        last = np.full(shard.rows, -1, np.int64)
        for ahead, rows in shard.repeated():
            at = lead[rows] - ahead
            rows = rows[(at >= 0) & (at < span[rows]) & (single[rows] == 1)]
            here = np.zeros(shard.rows, bool)
            here[rows] = True
            ended = np.flatnonzero(~here & (last >= 0))
            if len(ended):
                first = start[ended] + lead[ended] - ahead + 1
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[ended], first, last[ended] + length)], schema=found)
                last[ended] = -1
            new = rows[last[rows] < 0]
            last[new] = start[new] + lead[new] - ahead
        left = np.flatnonzero(last >= 0)
        if len(left):
            first = start[left] + lead[left] - shard.before
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[left], first, last[left] + length)], schema=found)

    shards = pieces.repartition(shuffle_partitions(docs.sparkSession), "gram")
    return shards.mapInArrow(sort, "doc long, start long, end long")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc, start, end)`` byte ranges, possibly overlapping, that cover all repeated strings of ``length`` bytes.

    Expects the columns ``id``, ``doc``, a key of the row, and ``text``.
    """
    checkpoint_dir(docs.sparkSession)
    samples = _samples(docs, length)
    # Enough to tell, with a combining aggregate, whether a gram repeats and whether its surroundings vary.
    grams = samples.groupBy("gram").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")).where("n > 1")
    shared = samples.join(grams.select("gram", (F.col("low") != F.col("high")).alias("varied")), "gram").checkpoint()
    varied = shared.where("varied").groupBy("gram", "around")
    varied = varied.agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "span", "lead")).alias("place")).checkpoint()
    edges = _edges(docs, varied.select("gram", "place.*", (F.col("n") == 1).alias("single")), length)
    again = varied.where("n > 1").select("gram", "around")
    whole = shared.where("not varied").unionByName(shared.where("varied").join(again, ["gram", "around"], "left_semi").select(shared.columns))
    return whole.select("doc", "start", (F.col("start") + F.col("span") + length - 1).alias("end")).unionByName(edges)


def _cut(text: Column, spans: Column) -> Column:
    """The bytes outside the spans, the number of bytes inside, and the number of separate runs."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data = (text.as_py() or "").encode()
            kept, end, runs = [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
                if span[0] > end or not runs:
                    kept.append(data[end : span[0]])
                    runs += 1
                end = max(end, span[1])
            kept = b"".join([*kept, data[end:]])
            out.append({"kept": kept, "n_removed": len(data) - len(kept), "n_spans": runs})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return F.arrow_udf(cut, "kept binary, n_removed long, n_spans long")(text, spans)


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Returns per document its id, ``n_bytes``, ``kept`` (the remaining bytes; cuts may split a
    character), ``n_removed`` and ``n_spans`` (separate runs cut out). Matches never cross
    documents; null is the empty text. Every copy is cut, the first one too, and rows that repeat
    a document count as copies of it.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("id", "text"))
    # Equal rows share a key; each of them still counts as an occurrence.
    spans = repeated_spans(docs, length).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = docs.join(spans, "doc", "left").select("id", "text", _cut(F.col("text"), F.col("spans")).alias("cut"))
    return cut.select(F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")
