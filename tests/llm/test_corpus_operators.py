"""The corpus operators against brute force, on small made-up documents that include odd rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import time
from collections import Counter
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import decontamination, line_dedup, main_text, packing, personal_data, quality, repeats, simhash, token_counts, tokenizing, warc
from tidewater.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, _doc int, kept string"


def _texts() -> list[str | None]:
    """Invented prose with exact copies, copies changed by a word, and odd texts."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgé") for _ in range(draw.randint(2, 9))) for _ in range(150)]
    texts: list = ["\n".join(" ".join(draw.choices(words, k=draw.randint(3, 30))) for _ in range(draw.randint(1, 12))) for _ in range(40)]
    for i in range(0, 12, 2):
        texts += [texts[i], texts[i].replace(texts[i].split()[4], "changed", 1), "x " + texts[i][30:]]
    return [*texts, None, "", "  \n\t ", "one", "two  spaces　wide\n\n end ", "a" * 700, "İ!! <|endoftext|> 's", "ab " * 3000, "Ünï 漢字。"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns of their own whose names some operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", "s", i, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_path(name))


def _ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def test_token_counts(docs, none, texts):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, _path("byte_bpe_50k.json")).collect()}
    assert {i: r.n_tokens for i, r in rows.items()} == {i: len(_ids("byte_bpe_50k.json", t)) for i, t in enumerate(texts)}
    assert all(rows[i].n_bytes == len((t or "").encode()) and rows[i].over_limit == (rows[i].n_tokens > 1024) for i, t in enumerate(texts))
    assert token_counts.count_tokens(none, _path("byte_bpe_50k.json")).count() == 0


def test_known_words_around_a_line_break_are_not_encoded_again(monkeypatch):
    encoder = tokenizing.PieceEncoder(tokenizing.read_tokenizer(_path("byte_bpe_50k.json")), ids=True)
    encoder.totals(["one two three.\nFour five"])
    encoded: list = []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    text = "one five two.\nFour three"
    assert encoder.totals([text]) == [np.array(_ids("byte_bpe_50k.json", text), "<u4").tobytes()]
    assert encoded == []


def test_words_of_small_letters_are_encoded_without_normalising():
    encoder = tokenizing.PieceEncoder(tokenizing.read_tokenizer(_path("word_bpe_49k.json")), ids=True)
    encoder.totals(["one"])
    normalised: list = []
    encoder._tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, **_: normalised.extend(texts) or [])
    text = "one übergroß naïvely xqzjk the s t ll ÿþð"
    assert encoder.totals([text]) == [np.array(_ids("word_bpe_49k.json", text), "<u4").tobytes()]
    assert normalised == []


def test_settings_that_may_change_or_cut_small_letters_have_no_short_way():
    settings = json.loads(tokenizing.read_tokenizer(_path("word_bpe_49k.json")))
    cutter = settings["pre_tokenizer"]
    split, to_bytes = cutter["pretokenizers"]
    other = split | {"pattern": {"Regex": r"ing|[\p{L}]+|[\p{N}]"}}
    assert tokenizing.small_letter_settings(settings)
    assert tokenizing.small_letter_settings(settings | {"normalizer": {"type": "StripAccents"}}) is None
    assert tokenizing.small_letter_settings(settings | {"pre_tokenizer": cutter | {"pretokenizers": [other, to_bytes]}}) is None
    assert tokenizing.small_letter_settings(settings | {"pre_tokenizer": None}) is None


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("ids", [True, False])
def test_a_full_memory_keeps_the_latest_words_and_changes_no_result(monkeypatch, texts, name, ids):
    monkeypatch.setattr(tokenizing, "MEMORY_CHARS", 60)
    encoder = tokenizing.PieceEncoder(tokenizing.read_tokenizer(_path(name)), ids)
    given = [t or "" for t in texts] + ["e\u0301té Σας ΣΑΣ ǅ don't I'LL x1y2 a\u0301. b.\u0301 \n\n c\n", "\n", " ", " a", "a ", "a\n b"]
    expected = [np.array(_ids(name, t), "<u4").tobytes() if ids else len(_ids(name, t)) for t in given]
    assert [n for t in given for n in encoder.totals([t])] == expected
    assert encoder.totals(given) == expected
    assert encoder.totals([]) == []
    encoder.totals(["a " + "long" * 10 + " words"])
    encoder.totals(["a few words " + "more" * 5])
    assert "words" in encoder._known and "long" * 10 not in encoder._known


def test_packing_holds_every_token_once(docs, none, texts):
    rows = packing.pack(docs, _path("word_bpe_49k.json"), end_id=1, capacity=2048).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        found[r.doc_id] = found.get(r.doc_id, b"") + bytes(r.ids)
    assert found == {i: np.array([*_ids("word_bpe_49k.json", t), 1], "<u4").tobytes() for i, t in enumerate(texts)}
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert packing.pack(none, _path("word_bpe_49k.json"), end_id=1).count() == 0


def test_near_duplicates(docs, none, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = np.array([r.fingerprint for r in sorted(rows, key=lambda r: r.doc_id)], "i8")
    close = np.bitwise_count((prints[:, None] ^ prints[None]).view("u8")) <= 2
    label = np.arange(len(prints))
    while (new := np.where(close, label, len(label)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)] == label.tolist()
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == set(label.tolist())
    assert simhash.near_duplicates(none).count() == 0


def test_repeated_strings(docs, none, texts):
    data = [(t or "").encode() for t in texts]
    for length in (40, 200):
        seen = Counter(d[p : p + length] for d in data for p in range(len(d) - length + 1))
        rows = repeats.remove_repeats(docs, length).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own, cut = data[r.doc_id], bytearray(len(data[r.doc_id]))
            for p in range(len(own) - length + 1):
                if seen[own[p : p + length]] > 1:
                    cut[p : p + length] = b"\1" * length
            assert bytes(r.kept) == bytes(b for b, gone in zip(own, cut, strict=True) if not gone)
            assert (r.n_removed, r.n_spans) == (sum(cut), sum(1 for run in bytes(cut).split(b"\0") if run))
    assert repeats.remove_repeats(none).count() == 0


def test_texts_that_repeat_a_short_piece(spark):
    draw = random.Random(8)
    noise = "".join(draw.choices("klmnopqrst", k=500))
    texts = ["a" * 10_000_000, noise + "a" * 200, "a" * 199, noise[:150] + "xy " * 400_000 + noise[300:], "y xy " + "xy " * 70]
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.remove_repeats(own).select("doc_id", "n_removed", "n_spans").collect()}
    assert rows == {0: (10_000_000, 1), 1: (400, 1), 2: (0, 0), 3: (1_200_200, 1), 4: (len(texts[4]), 1)}


def test_line_dedup(docs, none, texts):
    known: list[list[bytes]] = []

    def near(a: list[bytes], b: list[bytes]) -> bool:
        most = max(1, max(len(a), len(b)) // 10 if min(len(a), len(b)) >= 20 else 1)
        if abs(len(a) - len(b)) > most:
            return False
        cost = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, cost[0] = cost[0], i
            for j, y in enumerate(b, 1):
                last, cost[j] = cost[j], min(last + (x != y), cost[j] + 1, cost[j - 1] + 1)
        return cost[-1] <= most

    want = {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words = line.lower().encode().split()
            if len(words) < 5 or not any(near(words, k) for k in known):
                kept.append(line)
            if len(words) >= 5:
                known.append(words)
        want[i] = None if text is None else "\n".join(kept)
    out = line_dedup.dedup_lines(docs)
    assert out.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: r.text for r in out.collect()} == want
    assert line_dedup.dedup_lines(none).count() == 0


def test_cutting_lines_does_not_hold_the_search_for_near_copies(docs, capsys):
    line_dedup.dedup_lines(docs).explain()
    assert "levenshtein" not in capsys.readouterr().out


def test_long_lines_may_differ_in_a_tenth_of_their_words(spark):
    words = [f"word{i}" for i in range(50)]
    three = [*words[:5], "new", *words[5:20], *words[21:40], "other", *words[41:]]
    six = [w if i % 9 else "changed" for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(three) + "\nEnd.", " ".join(six), " ".join(words[:12] + ["tail"] * 30), None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()}
    assert left == dict(enumerate(texts)) | {1: "End."}


def test_long_lines_are_compared_with_every_earlier_one_that_shares_a_part(spark):
    # The first line has the opening of the others and the second their ending, so neither part leads to the third first.
    words = [f"word{i}" for i in range(40)]
    changed = [w if i not in (10, 25) else "changed" for i, w in enumerate(words)]
    texts = [" ".join(own) for own in (words[:16] + ["x"] * 24, ["y"] * 24 + words[24:], words, changed)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()}
    assert left == dict(enumerate(texts)) | {3: ""}


def test_long_lines_without_blanks_are_compared(spark):
    chinese, other, thai = "这一行没有空格但是很长所以也要和别的行比较。", "另外一行也没有空格并且和前面的那一行完全不同。", "บรรทัดนี้ยาวแต่ไม่มีช่องว่างระหว่างคำ"
    texts = [f"{chinese}\n{thai}\n短行", f"{other}\n{chinese}\n短行", f"{thai}\nfour words are short"]
    rows = spark.createDataFrame([*enumerate(texts), (3, "four words are short")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.dedup_lines(rows).collect()}
    assert left == {0: texts[0], 1: f"{other}\n短行", 2: "four words are short", 3: "four words are short"}


def test_copies_leave_no_scraps(spark):
    long = "one line that is long enough to be compared with others"
    poem = "\n".join(f"verse {i} of it" for i in range(20))
    texts = [f"{long}\nShort end.", f"{long}\nShort end.", f"{long}\nOther end.", f"{poem}\n{long}", f"{poem}\n{long}", f"{long}\nand a second line that no other document holds\nEnd."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_lines(spark, rows, "").collect()}
    assert left == {0: texts[0], 3: poem, 5: "and a second line that no other document holds\nEnd."}


def test_quality_rules(spark, none):
    draw = random.Random(2)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(400)]
    good = [" ".join(draw.choices(words, k=120)) + "." for _ in range(60)]
    noisy = [" ".join(w + "$$$ | &" for w in draw.choices(words, k=80)) for _ in range(6)]
    odd = [None, "", "few words", "a b c " * 40]
    rows = [(i, t, None, "s") for i, t in enumerate(good + noisy + odd)]
    judged = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, r in judged.items() if r.kept] == sorted(range(60), key=list(judged).index)
    assert [judged[66 + i].base_failed for i in range(4)] == [True] * 4
    assert (judged[69].n_words, judged[69].n_repeat_words, judged[60].n_symbols) == (120, 120, 80 * 5)
    assert quality.judge(none).count() == 0


def test_benchmark_leaks(spark, docs, none):
    draw = random.Random(3)
    passage = " ".join("".join(draw.choice("klmnopqrst") for _ in range(5)) for _ in range(50))
    edited = passage[:100] + "?" + passage[103:]
    texts = ["intro " * 9 + passage + " outro", edited.upper().replace(" ", "\n"), passage[45:205], passage[:45], "clean " * 90, None, ""]
    benchmark = spark.createDataFrame([(7, passage), (7, passage), (8, None), (9, "short")], "item_id int, text string")
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(own, benchmark).collect()} == {(0, "7"), (1, "7"), (2, "7")}
    assert {r.doc_id for r in decontamination.without_leaks(own, benchmark).collect()} >= {3, 4, 5, 6}
    assert decontamination.leaks(docs, benchmark.where("false")).count() == 0 == decontamination.leaks(none, benchmark).count()


def test_passages_start_anywhere():
    draw = random.Random(4)
    words = ["".join(draw.choice("klmnopqrst") for _ in range(draw.randint(3, 9))) for _ in range(80)]
    item, short = " ".join(words[:60]), " ".join(words[60:])[:120]
    index = decontamination.PassageIndex([("long", item), ("short", short)], 100, 0.05)
    copies = ["before " + item[at : at + 100] + " behind" for at in range(0, len(item) - 99, 7)]
    edited = [c[:30] + "?" + c[31:50] + "?!" + c[50:70] + c[71:] for c in copies]
    assert all([f["item"] for f in found] == ["long"] for found in index.search(copies + edited))
    replaced = [short.replace(f" {w} ", " changed ") for w in short.split()[1:-1]]
    assert all([f["item"] for f in found] == ["short"] for found in index.search(replaced))
    assert index.search([item[:60], short[:60], " ".join(sorted(words))]) == [[], [], []]


def test_passages_equal_brute_force():
    draw = random.Random(6)
    words = ["".join(draw.choice("klmnopqrst") for _ in range(draw.randint(3, 9))) for _ in range(60)]
    items = {str(i): " ".join(draw.choices(words, k=25)) for i in range(12)}

    def edits(passage: str, text: str) -> int:
        """Fewest edits that turn the passage into any part of the text."""
        cost = [0] * (len(text) + 1)
        for i, a in enumerate(passage, 1):
            last, cost[0] = cost[0], i
            for j, b in enumerate(text, 1):
                last, cost[j] = cost[j], min(last + (a != b), cost[j] + 1, cost[j - 1] + 1)
        return min(cost)

    texts = []
    for item in items.values():
        part = list(item[10:115])
        for _ in range(draw.randint(0, 14)):
            part[draw.randrange(len(part))] = draw.choice("?!")
        texts.append(" ".join(draw.choices(words, k=8)) + " " + "".join(part) + " " + " ".join(draw.choices(words, k=8)))
    found = decontamination.PassageIndex(list(items.items()), 100, 0.05).search(texts)
    for text, own in zip(texts, found, strict=True):
        # Every passage of 100 bytes with up to 5% edits must be found; nothing may be found that has more than its cuts allow.
        fewest = {k: min(edits(v[at : at + 100], text) for at in range(0, len(v) - 99, 5)) for k, v in items.items()}
        part = {k: min(edits(v[at : at + 93], text) for at in range(0, len(v) - 92, 8)) for k, v in items.items()}
        names = {f["item"] for f in own}
        assert {k for k, n in fewest.items() if n <= 5} <= names
        assert all(part[k] <= 5 or edits(items[k], text) <= decontamination.LONG_WORD for k in names)


def test_rows_of_dashes_prove_no_leak():
    rule = "-" * 120
    index = decontamination.PassageIndex([("rule", f"Question {rule} what is the answer to this one, and why")], 100, 0.05)
    began = time.process_time()
    texts = ["-" * 10_000_000, (rule[:80] + "\n") * 50_000, f"so {rule} what is the answer to this one, and why not"]
    assert [[f["item"] for f in found] for found in map(index.search, ([t] for t in texts)) for found in found] == [[], [], ["rule"]]
    assert time.process_time() - began < 30


def test_archive_folders_on_s3():
    system, path = warc.file_system("s3a://bucket/folder?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/folder")


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "x" * 200), (2, None, "x" * 200), (3, "u\r\nInjected: 1", "short"), (4, "v", "short"), (5, "w", None), (6, "é", "ü" * 90)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{checkpoint_dir(spark)}/archive-test"
    rows = {r.page_id: r for r in warc.read_records(warc.write_archives(pages, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {2: ("revisit", 1)} | {i: ("response", None) for i in (1, 3, 4, 5, 6)}
    for p in pages.collect():
        payload = (p.html or "").encode()
        assert rows[p.page_id].payload_bytes == len(payload) and rows[p.page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert rows[p.page_id].payload is None if p.page_id == 2 else bytes(rows[p.page_id].payload) == payload


def test_personal_data(spark, none):
    # Addresses and numbers made up for the test.
    texts = ["mail a.b@x.example.com or +1 (555) 010-9999 now", "host 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111 7", None, "", "nothing 2.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.strict] for r in personal_data.find_personal_data(docs).collect()}
    assert found[0] == [("email", "a.b@x.example.com"), ("phone", "+1 (555) 010-9999")]
    assert found[1] == [("ip", "10.0.0.25")]  # parts over 255 are dropped
    assert found[2] == found[3] == found[4] == found[5] == []
    hidden = docs.join(personal_data.find_personal_data(docs), "doc_id").where("doc_id = 0").select(personal_data.redact(F.col("text"), F.col("strict")))
    assert hidden.first()[0] == "mail <email> or <phone> now"
    assert personal_data.find_personal_data(none).count() == 0


def test_common_numbers_in_other_forms_are_added(spark):
    # Numbers and addresses made up for the test.
    draw = random.Random(2)
    number = lambda: f"({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    texts = [f"call +1 {number()} today" for _ in range(200)] + [f"call {number()} today" for _ in range(200)]
    texts += [f"write to user{i}@mail.example.com today" for i in range(200)] + [f"write to user{i} [at] mail [dot] example [dot] com today" for i in range(100)]
    texts += [f"code ab{draw.randint(10**11, 10**12)}f today" for _ in range(150)] + [f"on 2026-03-{i % 28 + 1:02} 10.30 today" for i in range(100)]
    texts += [f"log in as user{i}@host today" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [s.kind for s in r.added] for r in personal_data.find_personal_data(docs).collect()}
    assert sum(added[i] == ["phone"] for i in range(200, 400)) >= 190
    assert sum(added[i] == ["email"] for i in range(600, 700)) >= 90
    assert not any(added[i] for i in (*range(200), *range(400, 600), *range(700, len(texts))))


def test_rare_kinds_are_judged_however_common_others_are(spark):
    # Candidates made up for the test: very many addresses, few phone numbers.
    def spans(kind, first, n, verdict, feature):
        span = [F.lit(kind).alias("kind"), F.lit(0).alias("start"), F.lit(9).alias("end"), F.lit(verdict == "strict").alias("strict")]
        span += [F.lit(verdict == "wrong").alias("wrong"), F.array(F.lit(float(kind == "email")), F.lit(feature)).alias("features")]
        return spark.range(first, first + n).select(F.col("id").alias("row"), F.struct(*span).alias("span"))

    rows = spans("email", 0, 1_000_000, "strict", 1.0).union(spans("email", 1_000_000, 1_000_000, "wrong", 0.0))
    rows = rows.union(spans("phone", 2_000_000, 40, "strict", 1.0)).union(spans("phone", 2_000_040, 40, "wrong", 0.0))
    rows = rows.union(spans("phone", 2_000_080, 5, "open", 1.0)).union(spans("phone", 2_000_085, 5, "open", 0.0))
    assert {r.row for r in personal_data.accepted_candidates(rows).collect()} == set(range(2_000_080, 2_000_085))


def test_main_text():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use</div>
    <article><h1>Head &amp; more</h1><p>First  <b>bold<br>line<p>Second <a href="a>b">link</a> text.<ul><li>One<li>Two</ul>
    <script>if (a < b) "</p>";</script></article><section id="comments"><p>Reader says a lot of things here</p></section><footer>(c)</footer>"""
    assert main_text.main_text_of(page) == "Head & more\n\nFirst bold line\n\nSecond link text.\n\nOne\n\nTwo"
    assert [main_text.main_text_of(p) for p in ("", "<", "plain words", "<nav>only menu</nav>")] == ["", "<", "plain words", ""]


def test_main_text_inside_marked_layouts():
    story = "<h1>Head</h1><p>A first paragraph with some text to read.</p><p>And a second one, just as long as that.</p>"
    around = '<div class="site-footer">Imprint of the page</div><form><p>Your name</p></form>'
    want = "Head\n\nA first paragraph with some text to read.\n\nAnd a second one, just as long as that."
    for start, end in [
        ('<div class="content no-sidebar">', "</div>"),
        ('<div id="page" class="has-sidebar">', "</div>"),
        ('<div class="sidebar">', "</div>"),
        ('<form action="/page">', "</form>"),
        ('<div class="widget"><article>', "</article></div><div class='related'>" + "<p>Words on other pages. </p>" * 9 + "</div>"),
    ]:
        assert main_text.main_text_of(f"<html><body>{start}{story}{end}{around}</body></html>") == want, start
    comments = '<div id="comments">' + '<article class="comment-body"><p>Reader says a thing.</p></article>' * 9 + "</div>"
    assert main_text.main_text_of(f"<body><div>{story}</div>{comments}</body>") == want


def test_main_text_keeps_every_part_of_the_article():
    story = [f"<p>{f'Words of part {i} to read. ' * 12}</p>" for i in range(2)]
    menu = '<div><a href="/">Home</a> <a href="/about">About</a></div>'
    want = "\n\n".join(f"Words of part {i} to read. " * 11 + f"Words of part {i} to read." for i in range(2))
    assert main_text.main_text_of(f"<body>{menu}<article>{story[0]}</article><article>{story[1]}</article></body>") == want
    apart = f"<body>{menu}<div><h1>The headline</h1></div><div>{''.join(story)}</div><div><p>The last words.</p></div></body>"
    assert main_text.main_text_of(apart) == f"The headline\n\n{want}\n\nThe last words."


@pytest.mark.parametrize("part", ["<a ", "<div ", '<a href="x> ', '<a x="', "<!-- ", "<p>a</b></i></div>", "<div></x></y>", "<b '\">"])
def test_malformed_pages_take_time_in_proportion(part):
    started = time.process_time()
    main_text.main_text_of("<div>" * 50_000 + part * (1_000_000 // len(part)))
    assert time.process_time() - started < 30


def test_columns_of_the_input_keep_their_values(spark, texts):
    names = ["_doc", "_LINES", "removed", "copy", "_gone", "_copy", "_row"]
    rows = [(i, t, "en", "s", *range(i, i + len(names))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} long" for n in names))
    for found in (line_dedup.dedup_lines(docs), line_dedup.dedup_lines(docs, drop_copies=True), quality.keep_good(docs)):
        kept = found.select("doc_id", *names).collect()
        assert kept and all(tuple(r)[1:] == tuple(range(r.doc_id, r.doc_id + len(names))) for r in kept)
