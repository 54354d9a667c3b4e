"""Removal of repeated and nearly repeated lines across documents.

Two lines are near copies if one word inserted, removed or replaced turns one into the other. Each
line emits a key for every way to leave out one word, and for every gap where the other line
may have a word more; near copies share such a key, so the earliest line of each key decides,
and no pairs within a key are formed.

Most lines have no near copy, and a cheaper test finds them first: one edit leaves the first or the
last half of a line as it was. Only lines that share a half with another one emit keys, and only
those for edits in the other half.

Longer lines may differ in a tenth of their words. All ways to leave out that many would be too many keys, so
such lines are compared with all earlier ones that have the same words in one of four short parts, two at
each end.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import unused
from tidewater.session import checkpoint_dir

#: Hashes that tell lines apart: of all words, of the first half and of the last half.
_LINE = ["whole", "first_half", "last_half"]
#: Hashes of the parts by which lines of at least ``_MANY`` words find others that differ in several words.
_PARTS = ["first_part", "second_part", "last_part", "last_but_one"]
_PART, _MANY = 8, 20
#: Lines of few words are compared too if they have this length; letters of scripts without blanks count threefold.
_LONG = 40
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


def _plain(line: Column) -> Column:
    """The line in lower case with one blank between words."""
    line = F.lower(line)
    for blank in "\t\x0B\f\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return line


def _is_long(value: Column, n: Column, min_words: int) -> Column:
    """Whether a plain line of ``n`` words is long enough to be called a copy, by its words or else by its letters."""
    letters = F.char_length(value) + 2 * F.regexp_count(value, F.lit(_UNSPACED))
    return F.when(n >= min_words, True).when(F.octet_length(value) < _LONG, False).otherwise(letters >= _LONG)


def is_comparable(line: Column, min_words: int = 5) -> Column:
    """Whether a line is long enough to be called a copy of another one."""
    words = F.filter(F.split(_plain(line), " "), lambda w: w != "")
    return _is_long(F.array_join(words, " "), F.size(words), min_words)


def _all_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Per line its place, number of words, whether it is ``long`` enough to compare, and hashes of the whole and of its halves.

    Halves have half the words, rounded down. Lines with an odd number of words also compare with
    lines of one word more, whose halves are longer by a word: ``first_more`` and ``last_more``.
    """
    lines = docs.select("id", "doc", F.posexplode("lines").alias("line", "value"))
    lines = lines.select(F.struct("id", "doc", "line").alias("place"), _plain(F.col("value")).alias("value"))
    single = F.when(F.contains("value", F.lit("  ")), F.regexp_replace("value", " {2,}", " ")).otherwise(F.col("value"))
    lines = lines.select("place", F.trim(single).alias("value"))
    blanks = F.octet_length("value") - F.octet_length(F.replace("value", F.lit(" "), F.lit("")))
    lines = lines.select("place", "value", F.when(F.col("value") == "", 0).otherwise(blanks + 1).alias("n"))

    def part(words: Column) -> Column:
        return F.xxhash64(F.call_function("substring_index", F.col("value"), F.lit(" "), words))

    def within(end: int, words: int) -> Column:
        outer = F.call_function("substring_index", F.col("value"), F.lit(" "), F.lit(end))
        return F.when(F.col("n") >= _MANY, F.xxhash64(F.call_function("substring_index", outer, F.lit(" "), F.lit(words))))

    half, odd = F.floor(F.col("n") / 2).cast("int"), F.col("n") % 2 == 1
    return lines.select(
        "place",
        "n",
        _is_long(F.col("value"), F.col("n"), min_words).alias("long"),
        F.xxhash64("value").alias("whole"),
        part(half).alias("first_half"),
        part(-half).alias("last_half"),
        F.when(odd, part(half + 1)).alias("first_more"),
        F.when(odd, part(-half - 1)).alias("last_more"),
        *(within(*at).alias(c) for c, at in zip(_PARTS, [(_PART, _PART), (2 * _PART, -_PART), (-_PART, -_PART), (-2 * _PART, _PART)], strict=True)),
    )


def _sharing_a_part(lines: DataFrame) -> DataFrame:
    """Places (``id``, ``doc``, ``line``) of the lines that agree with another one in a half of their words or a short part.

    ``same_start`` and ``same_end`` tell which half, if any.
    """
    # The lowest bits of a key tell what it stands for, the others are its hash.
    kinds = [(1, ("first_half", "first_more")), (2, ("last_half", "last_more")), (3, _PARTS)]
    keys = [F.col(c).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit(kind)) for kind, columns in kinds for c in columns]
    # A line has several keys; its number takes less room beside each than its place.
    keyed = lines.select("number", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    kind = F.col("key").bitwiseAND(F.lit(3))
    sharing = keyed.join(shared, "key").groupBy("number").agg(F.bool_or(kind == 1).alias("same_start"), F.bool_or(kind == 2).alias("same_end"))
    return lines.select("number", "first.*").join(sharing, "number").drop("number")


def _edit_keys(lines: DataFrame) -> DataFrame:
    """``(rank, key)``: lines share a key exactly if one word edit lies between them, or none.

    Edits are sought behind the half that a line shares with another one, or before it.
    """
    n = F.size("words")
    from_end = F.transform("words", lambda w, i: F.xxhash64(n - i, w))
    # One more position than words, for the gap behind the last word. What holds for the whole line is computed before
    # it is taken apart.
    whole = F.reduce(from_end, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h)).alias("all")
    line = ["rank", "same_start", "same_end", "n", "all"]
    lines = lines.repartition("rank").select(*line[:3], n.alias("n"), whole, F.concat("words", F.array(F.lit(None).cast("int"))).alias("words"))
    placed = lines.select(*line, F.posexplode("words").alias("i", "word"))
    placed = placed.withColumns({"head": F.xxhash64("i", "word"), "tail": F.xxhash64(F.col("n") - F.col("i"), "word")})
    so_far = Window.partitionBy("rank").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({"heads": F.bit_xor("head").over(so_far), "tails": F.bit_xor("tail").over(so_far)})
    placed = placed.where("same_start and i >= n div 2 or same_end and i < (n + 1) div 2")
    before = F.col("heads").bitwiseXOR(F.col("head"))
    behind = F.col("all").bitwiseXOR(F.col("tails"))
    without = F.when(F.col("i") < F.col("n"), F.xxhash64("i", before, behind))
    gap = F.when(F.col("i") < F.col("n"), F.xxhash64("i", before, behind.bitwiseXOR(F.col("tail")))).otherwise(F.xxhash64("i", before, F.lit(0).cast("long")))
    return placed.select("rank", F.explode(F.array(without, gap)).alias("key")).where("key is not null")


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether at most one word edit lies between two word lists: what they share at both ends leaves no more."""
    shorter = F.least(F.size(a), F.size(b))

    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(F.slice(x, 1, shorter), F.slice(y, 1, shorter), lambda v, w: v != w), True)
        return F.when(differs == 0, shorter).otherwise(differs - 1)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _as_letters(words: Column) -> Column:
    """A word list as a string with one of about 50,000 characters for each word, so that the distance of strings counts words."""
    codes = F.transform(words, lambda w: F.lpad(F.hex(F.pmod(w, F.lit(0xD7FF)) + 1), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _with_several_edits(close: DataFrame) -> DataFrame:
    """``rank`` of the lines of many words that differ in up to a tenth of them from any earlier line with a part in common.

    A line is compared with the earlier ones of its parts until one is near enough. No pairs are stored.
    """
    ends = [F.slice("words", 1, _PART), F.slice("words", _PART + 1, _PART), F.slice("words", -_PART, _PART), F.slice("words", -2 * _PART, _PART)]
    long = close.where(F.size("words") >= _MANY).select("rank", "words", F.array_distinct(F.array(*map(F.xxhash64, ends))).alias("parts"))
    shared = long.select(F.explode("parts").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    lines = long.select("rank", F.size("words").alias("n"), _as_letters(F.col("words")).alias("letters"), "parts")
    lines = lines.select("rank", "n", "letters", F.explode("parts").alias("key")).join(shared, "key")
    line, other = lines.alias("line"), lines.alias("other")
    most = F.floor(F.greatest("line.n", "other.n") / 10).cast("int")
    near = (F.col("other.rank") < F.col("line.rank")) & (F.abs(F.col("line.n") - F.col("other.n")) <= most)
    near = near & (F.call_function("levenshtein", F.col("line.letters"), F.col("other.letters"), most) >= 0)
    return line.join(other, (F.col("line.key") == F.col("other.key")) & near, "left_semi").select("rank").distinct()


def _near_copies(docs: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Places (``first``) of the lines that are near copies of an earlier one; ``lines`` are distinct."""
    read = docs.sparkSession.read.parquet
    # Numbers in the order of the places make short keys.
    ranked = _sharing_a_part(lines).orderBy("id", "doc", "line").withColumn("rank", F.monotonically_increasing_id())
    ranked.write.parquet(f"{path}/ranked")
    ranked = read(f"{path}/ranked")
    own = ranked.groupBy("doc").agg(F.collect_list(F.struct("line", "rank", "same_start", "same_end")).alias("wanted"))
    texts = F.transform("wanted", lambda at: F.struct(at.alias("line"), F.get("lines", at["line"]).alias("value")))
    found = docs.join(own, "doc").select(F.explode(texts).alias("at")).select("at.line.*", F.split(_plain(F.col("at.value")), " ").alias("words"))
    hashes = F.transform(F.filter("words", lambda w: w != ""), lambda w: F.hash(w))
    found = found.select("rank", "same_start", "same_end", hashes.alias("words"))
    found.distinct().write.parquet(f"{path}/words")
    close = read(f"{path}/words")
    _edit_keys(close.where("same_start or same_end")).write.parquet(f"{path}/keys")
    keys = read(f"{path}/keys")
    earliest = keys.groupBy("key").agg(F.min("rank").alias("earlier"), F.max("rank").alias("latest")).where("earlier < latest").drop("latest")
    copies = keys.join(earliest, "key").where("earlier < rank").groupBy("rank").agg(F.min("earlier").alias("earlier"))
    known = close.select(F.col("rank").alias("earlier"), F.col("words").alias("earlier_words"))
    copies = copies.join(close, "rank").join(known, "earlier").where(_one_edit_apart(F.col("words"), F.col("earlier_words")))
    copies = copies.select("rank").union(_with_several_edits(close))
    return ranked.join(copies, "rank", "left_semi").select(F.struct("id", "doc", "line").alias("first"))


def repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """``(doc, removed)``: per document with any, the numbers (from 0) of the lines that repeat an earlier line.

    Lines of at least ``min_words`` words are compared by these, in lower case; long lines of fewer words,
    as in scripts without blanks, only count as repeated if they are equal. Earlier means a
    smaller document ``id``, then a smaller line number. Expects ``id``, a key ``doc`` of the row and
    its ``lines``.
    """
    spark, path = docs.sparkSession, f"{checkpoint_dir(docs.sparkSession)}/lines-{uuid4().hex}"
    _all_lines(docs, min_words).write.parquet(f"{path}/all")
    places = spark.read.parquet(f"{path}/all").where("long")
    more = [F.max(c).alias(c) for c in ("first_more", "last_more", *_PARTS)] + [F.max("n").alias("words")]
    distinct = places.groupBy(*_LINE).agg(F.min("place").alias("first"), F.count("*").alias("n"), *more)
    distinct.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    # One word is too much of a line with few words.
    # Stored, so that what the search shuffles is not kept while the texts are cut.
    _near_copies(docs, distinct.where(F.col("words") >= min_words), path).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near").withColumn("near", F.lit(True))
    judged = distinct.join(near, "first", "left").where("near or n > 1")
    judged = judged.select(*_LINE, "near", F.col("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"))
    repeated = places.select("place.doc", "place.line", *_LINE).join(judged, _LINE).where("near or doc != first_doc or line != first_line")
    return repeated.groupBy("doc").agg(F.collect_set("line").alias("removed"))


def _later_copies(docs: DataFrame) -> DataFrame:
    """``doc`` of the rows (``id``, ``doc``, ``text``, a hash) whose text a row with a smaller id has too."""
    first = docs.groupBy("text").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    return docs.join(first, "text").where("id > first").select("doc").distinct()


def dedup_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text", drop_copies: bool = False) -> DataFrame:
    """The documents without lines that repeat an earlier line, exactly, up to one word, or in lines of
    20 words and more up to a tenth of the words.

    All columns are kept; ``text`` loses the repeated lines, and ``removed_lines`` tells how many
    (an input column of that name is replaced). Lines under ``min_words`` words are too short to
    be called copies and always stay, unless they are long in letters: these go if they repeat exactly. Null and empty texts stay as they are. Rows that repeat both
    id and text count as one document and keep the same lines. With ``drop_copies``, documents go whose
    whole text is that of an earlier one and of which lines are removed, short lines included.
    """
    doc, lines, gone, copy = (unused(docs, name) for name in ("_doc", "_lines", "_gone", "_copy"))
    marked = docs.withColumns({doc: F.xxhash64(id_col, text_col), lines: F.split(text_col, "\n")})
    others = [c for c in docs.columns if c not in (text_col, "removed_lines")]
    removed = repeated_lines(marked.select(F.col(id_col).alias("id"), F.col(doc).alias("doc"), F.col(lines).alias("lines")), min_words)
    if drop_copies:
        texts = marked.select(F.col(id_col).alias("id"), F.col(doc).alias("doc"), F.xxhash64(text_col).alias("text"))
        removed = removed.join(_later_copies(texts).withColumn(copy, F.lit(True)), "doc", "left")
    # Only the lines cross the join; the text is put together from them again.
    # The columns stand as in the input of repeated_lines, so that one shuffle can serve both joins.
    first = [id_col, doc, lines]
    removed = removed.withColumnsRenamed({"doc": doc, "removed": gone})
    joined = marked.select(*first, *(c for c in others if c != id_col)).join(removed, doc, "left")
    if drop_copies:
        joined = joined.where(F.col(copy).isNull())
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone))
    cut = F.when(F.col(gone).isNull(), F.col(lines)).otherwise(F.transform(left, lambda i: F.get(lines, i)))
    out = joined.select(*others, F.array_join(cut, "\n").alias(text_col), F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))
    return out.select(*(c for c in docs.columns if c != "removed_lines"), "removed_lines")
