"""Personal data in texts: format rules, widened by a trained judge of looser candidates.

Generators propose every span that could be an e-mail address, IP address, payment card or phone
number. Those that meet the strict format rules count as found; some others are certainly wrong,
such as card numbers whose check digit fails. From these two groups boosted trees learn what found spans
look like, by shape and surroundings and without the marks the rules decide by. Candidates of neither
group are added if they pass a threshold set on held-out ones of known kind, however common they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_HOST = re.compile(r"[A-Za-z0-9-]++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Looser forms: an address written out, and grouped digits with any usual separator.
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?[\[({]\s?at\s?[\])}]\s?[A-Za-z0-9-]{1,63}(?:\s?(?:\.|[\[({]\s?dot\s?[\])}])\s?[A-Za-z0-9-]{1,63}){1,4}", re.I)
_GROUPED = re.compile(r"(?<![0-9])\(?[0-9]{1,4}\)?(?:[\x20./-]{1,2}\(?[0-9]{2,7}\)?){1,6}(?![0-9])|(?<![0-9])[0-9]{9,19}(?![0-9])")

#: A calendar date at the start of grouped digits.
_DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9](?![0-9])|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}(?![0-9])")

#: What the trees see of a candidate.
FEATURES = ("email", "ip", "card", "digits", "groups", "longest", "shortest", "length", "letter_before", "letter_after", "at_edge", "others_near")
_SPAN = "struct<kind: string, start: int, end: int, strict: boolean, wrong: boolean, features: array<double>>"


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that meet the format rules, leftmost and without overlap within a kind.

    Takes time in proportion to the text: each character run is read once, from its ``@``, first
    digit or ``+``.
    """
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    if not _DIGIT.search(text):
        return found
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            own = parts[i : i + 4]
            size = sum(map(len, own)) + 3
            if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in own):
                found.append(("ip", start, start + size))
            start += size + 1
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Further candidates, of high recall; they may overlap each other."""
    for m in re.finditer("@", text):
        start = m.start()
        while start and m.start() - start < 64 and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start() and (host := _HOST.match(text, m.end())):
            yield "email", start, host.end()
    if re.search(r"[\[({]\s?at\s?[\])}]", text, re.I):
        yield from (("email", *m.span()) for m in _SPELLED.finditer(text))
    if _DIGIT.search(text):
        for m in _GROUPED.finditer(text):
            digits = len(re.sub("[^0-9]", "", m[0]))
            if m[0].count(".") == 3 and digits <= 12:
                yield "ip", *m.span()
            elif 13 <= digits <= 19:
                yield "card", *m.span()
            elif 9 <= digits <= 15:
                yield "phone", *m.span()


def _is_wrong(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a loose candidate is certainly no personal data of its kind.

    That is a host without a domain, an IP part over 255, a failed check digit, a date, or digits inside a
    longer word or code.
    """
    span = text[start:end]
    if kind == "email":
        return "@" in span and "." not in span.partition("@")[2]
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return True
    groups = re.findall("[0-9]+", span)
    if kind == "ip":
        return any(int(g) > 255 for g in groups)
    return not _luhn("".join(groups)) if kind == "card" else bool(_DATE.match(span))


def _features(text: str, kind: str, start: int, end: int, near: int) -> list[float]:
    """Shape and surroundings; country codes, plus signs and check digits are left out, as rules decide by them."""
    groups = re.findall("[0-9]+", text[start:end])
    if kind == "phone" and len(groups) > 3:
        groups = groups[-3:]
    sizes = [len(g) for g in groups] or [0]
    before, after = text[start - 1 : start], text[end : end + 1]
    length = end - start if kind == "email" else sum(sizes)
    marks = [before.isalpha(), after.isalpha(), not before or not after, min(near, 5)]
    return [float(x) for x in (kind == "email", kind == "ip", kind == "card", sum(sizes), len(groups), max(sizes), min(sizes), length, *marks)]


def candidates_in(text: str) -> list[dict]:
    """All candidates of a text; loose ones only where no strict span lies."""
    strict = strict_spans(text)
    taken = sorted((s, e) for _, s, e in strict)
    spans, at = [(*span, True, False) for span in strict], 0
    for kind, start, end in sorted(set(_loose_spans(text)), key=lambda s: s[1]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if all(s >= end or e <= start for s, e in taken[at : at + 4]):
            spans.append((kind, start, end, False, _is_wrong(text, kind, start, end)))
    near = len(spans) - 1
    return [{"kind": k, "start": s, "end": e, "strict": ok, "wrong": bad, "features": _features(text, k, s, e, near)} for k, s, e, ok, bad in spans]


def candidates(text: Column) -> Column:
    """``candidates_in`` as a column of arrays; null has none."""
    places = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    item = pa.struct([*places, ("strict", pa.bool_()), ("wrong", pa.bool_()), ("features", pa.list_(pa.float64()))])

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([candidates_in(t.as_py() or "") for t in texts], pa.list_(item))

    return F.arrow_udf(find, f"array<{_SPAN}>")(text)


def accepted_candidates(spans: DataFrame, precision: float = 0.98) -> DataFrame:
    """The loose spans (rows of ``row`` and ``span``) that the trained judge accepts, with their ``score``.

    All candidates that are strict or known to be wrong train the trees and set the thresholds: per kind, the
    lowest score from which at least ``precision`` of the held-out fifth, picked by hash, are strict spans.
    Where a kind has no such score, or strict or wrong spans are lacking, nothing is added. Candidates
    that look alike to the trees are counted once with their number as weight, which keeps the training table small.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rows = spans.select("row", "span.*")
    held_out = (F.pmod(F.xxhash64("row", "kind", "start"), F.lit(5)) == 0).alias("held_out")
    known = rows.where("strict or wrong").groupBy("kind", "features", F.col("strict").cast("double").alias("label"), held_out)
    known = known.agg(F.count("*").cast("double").alias("n")).withColumn("features", array_to_vector("features")).checkpoint()
    nothing = rows.where("false").select("row", "kind", "start", "end", F.lit(0.0).alias("score"))
    training = known.where("not held_out")
    if training.select("label").distinct().count() < 2:
        return nothing
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1, weightCol="n").fit(training)
    score = F.round(vector_to_array("probability")[1], 3).alias("score")
    judged = model.transform(known.where("held_out")).select("kind", "label", "n", score).groupBy("kind", "score")
    judged = judged.agg(F.sum(F.col("label") * F.col("n")).alias("strict"), F.sum("n").alias("n")).collect()  # at most 1001 scores a kind
    thresholds = {}
    for kind in KINDS:
        right = total = 0
        for r in sorted((r for r in judged if r.kind == kind), key=lambda r: -r.score):
            right, total = right + r.strict, total + r.n
            if right >= precision * total:
                thresholds[kind] = r.score
    if not thresholds:
        return nothing
    least = F.create_map(*(F.lit(x) for pair in thresholds.items() for x in pair))
    loose = rows.where("not strict and not wrong").withColumn("features", array_to_vector("features"))
    scored = model.transform(loose).select("row", "kind", "start", "end", score)
    return scored.where(F.col("score") >= least[F.col("kind")])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **judge) -> DataFrame:
    """Per document its id and the spans ``strict`` and ``added``: arrays of (start, kind number, kind, end) in order.

    Positions are code points, ends exclusive. Of added spans that overlap, the best scored one
    stays. Null and empty texts have no spans; repeated rows are searched alike.
    """
    checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), candidates(F.col(text_col)).alias("found")).checkpoint()
    order = F.array(*map(F.lit, KINDS))

    def placed(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).cast("int").alias("nth"), s["kind"].alias("kind"), s["end"].alias("end"))

    accepted = accepted_candidates(found.select("row", F.explode("found").alias("span")), **judge)
    best = accepted.groupBy("row").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("rank"), "start", "end", "kind"))).alias("best"))
    apart = F.reduce(
        "best",
        F.slice("best", 1, 0),
        lambda kept, s: F.when(F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), kept).otherwise(F.array_append(kept, s)),
    )
    added = best.select("row", F.array_sort(F.transform(apart, placed)).alias("added"))
    strict = F.array_sort(F.transform(F.filter("found", lambda s: s["strict"]), placed))
    out = found.join(added, "row", "left")
    return out.select(id_col, strict.alias("strict"), F.coalesce("added", F.slice(strict, 1, 0)).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; spans that overlap an earlier one are merged into it."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.struct(s["end"].alias("at"), F.concat(done["out"], between, F.lit("<"), s["kind"], F.lit(">")).alias("out"))
        return F.when(s["start"] >= done["at"], new).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    return F.reduce(spans, begin, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
