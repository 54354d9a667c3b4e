"""Quality rules for documents: fixed rules, then robust outliers among documents of a kind.

Documents of one language and source resemble each other in word length, symbols, capitals,
punctuation and repeated lines. The minimum-covariance-determinant estimate finds their centre
and spread from the half of them that lies closest together, so that junk cannot shift it;
documents at a large Mahalanobis distance are rejected. Everything runs as column expressions
and combining aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm import unused
from tidewater.session import checkpoint_dir

#: Statistics compared between documents, each with the spread that is harmless in any group.
SPREADS = {"word_length": 0.06, "symbols": 0.02, "capitals": 0.02, "punctuation": 0.015, "repeated_lines": 0.15}
#: Median, and value exceeded with probability 1e-6, of chi-squared with one degree of freedom per statistic.
CHI2_MEDIAN, CHI2_CUT = 4.3515, 35.89

_BREAK = r"[\x20\x09-\x0D]+"


def _repeated_words(words: Column, doc: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in 3-word windows that occur twice or more in the text."""
    windows = F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        )
    )
    doc = doc.withColumn("_windows", windows)
    # Most texts repeat no window; only the others are sorted to find which.
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    doc = doc.withColumn("_ordered", F.when(some, ordered))
    place = F.col("_ordered")
    twice = F.filter(place, lambda x, j: (F.get(place, j - 1)["h"] == x["h"]) | F.coalesce(F.get(place, j + 1)["h"] == x["h"], F.lit(False)))
    covered = F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return doc.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long")).drop("_windows", "_ordered")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the compared statistics.

    Words are runs of characters other than ASCII white space; a null text has none.
    """
    text = F.coalesce(text_col, F.lit(""))
    words = F.filter(F.split(text, _BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    docs = docs.withColumns({"_words": words, "_lines": lines})
    docs = _repeated_words(F.col("_words"), docs)
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_n_lines": F.size("_lines"),
            "_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "_punctuation": F.regexp_count(text, F.lit(r"[\p{P}\p{S}]")),
        }
    )
    chars = F.greatest("word_chars", F.lit(1))
    docs = docs.withColumns(
        {
            "word_length": F.log(chars / F.greatest("n_words", F.lit(1))),
            "symbols": F.col("n_symbols") / chars,
            "capitals": F.col("_capitals") / chars,
            "punctuation": F.col("_punctuation") / chars,
            "repeated_lines": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        }
    )
    return docs.drop("_words", "_lines", "_n_lines", "_capitals", "_punctuation")


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns, F.lit(0.0))


def _whitening(groups: DataFrame, scale: Column) -> DataFrame:
    """Per group the centre and the matrix that turns deviations into independent ones of unit size.

    This is the inverse of the lower Cholesky factor of the covariance, whose entries stand in
    columns ``c_i_j``; every statistic's harmless spread is added to its variance.
    """
    size, spreads = range(len(SPREADS)), list(SPREADS.values())
    for i in size:
        for j in range(i + 1):
            entry = F.coalesce(F.col(f"c_{j}_{i}") * scale, F.lit(0.0)) + (spreads[i] ** 2 if i == j else 0.0)
            rest = entry - _sum([F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)])
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in size:
        for i in range(j, len(SPREADS)):
            rest = F.lit(1.0) if i == j else -_sum([F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)])
            groups = groups.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    return groups.select("kind", *(f"m_{i}" for i in size), *(f"w_{i}_{j}" for i in size for j in range(i + 1)))


def _distance(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance from the group's centre."""
    away = [F.col(name) - F.col(f"m_{i}") for i, name in enumerate(SPREADS)]
    unit = [_sum([F.col(f"w_{i}_{j}") * away[j] for j in range(i + 1)]) for i in range(len(SPREADS))]
    return docs.join(groups, "kind", "left").select(*docs.columns, _sum([u * u for u in unit]).alias("distance"))


def _covariances(near: Column) -> list[Column]:
    """Aggregates for the centre and covariance of the rows for which ``near`` holds."""
    own = [F.when(near, F.col(name)) for name in SPREADS]
    pairs = [F.covar_pop(own[i], own[j]).alias(f"c_{i}_{j}") for j in range(len(own)) for i in range(j + 1)]
    return [*(F.avg(x).alias(f"m_{i}") for i, x in enumerate(own)), *pairs]


def mark_outliers(docs: DataFrame, kinds: list[str], share: float = 0.5, steps: int = 4) -> DataFrame:
    """Add ``distance`` from the robust centre of the documents that agree in the columns ``kinds`` (null is a value).

    Starting from medians, each step keeps the ``share`` of a group's documents closest to the
    centre and takes centre and covariance from them, which can only shrink the determinant.
    The spread is then scaled so that the median distance is that of normal data. Expects the
    columns of ``text_statistics``.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.withColumn("kind", F.to_json(F.struct(*(F.col(k).cast("string").alias(f"k{i}") for i, k in enumerate(kinds)))))
    fitted = docs.select("kind", *SPREADS)
    size = len(SPREADS)
    start = [F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(SPREADS)]
    none = [F.lit(0.0).alias(f"c_{i}_{j}") for j in range(size) for i in range(j + 1)]
    groups = _whitening(fitted.groupBy("kind").agg(*start).select("*", *none), F.lit(1.0)).checkpoint()
    for step in range(steps + 1):
        placed = _distance(fitted, groups)
        middle = placed.groupBy("kind").agg(F.percentile_approx("distance", share).alias("radius"))
        if step < steps:
            near = placed.join(middle, "kind").groupBy("kind").agg(*_covariances(F.col("distance") <= F.col("radius")))
            covariances = near.checkpoint()
            groups = _whitening(covariances, F.lit(1.0)).checkpoint()
    scale = placed.groupBy("kind").agg((F.percentile_approx("distance", 0.5) / CHI2_MEDIAN).alias("scale"))
    groups = _whitening(covariances.join(scale, "kind"), F.greatest("scale", F.lit(1.0))).checkpoint()
    return _distance(docs, groups).drop("kind")


def judge(docs: DataFrame, text_col: str = "text", kinds: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add the counts of ``text_statistics``, ``base_failed`` and ``kept`` to the documents.

    ``base_failed``: under 50 words, or over half of the words in repeated 3-word windows. Of the
    others, ``kept`` are those whose distance from their group is not exceptional. Repeated rows
    are judged alike. Input columns named like an added one are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = text_statistics(docs, text_col).withColumn("base_failed", failed).drop(text_col).checkpoint()
    passed = mark_outliers(counted.where("not base_failed"), list(kinds)).withColumn("kept", F.col("distance") <= CHI2_CUT)
    return passed.drop("distance", *SPREADS).unionByName(counted.where("base_failed").withColumn("kept", F.lit(False)).drop(*SPREADS))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns; rows that repeat a document share its fate."""
    row = unused(docs, "_row")
    marked = docs.withColumn(row, F.xxhash64(id_col, text_col))
    rejected = judge(marked.select(row, text_col, *kinds), text_col, kinds).where("not kept").select(row).distinct()
    return marked.join(rejected, row, "left_anti").select(docs.columns)
