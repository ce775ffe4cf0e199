"""Text operators against brute force, library results and round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm import (byte_bpe, decontamination, html_text, jaccard_join, language, private_data, quality,
                        repeated_passages, token_counts, warc)
from quarry.llm.weak_labels import fit_reliabilities, posterior

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, extra string"


def sha(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: random pieces, copies, near copies, nulls, empty and long texts."""
    rng = random.Random(11)
    bits = ["a", "th", "the ", " ", "  ", "\n", "é", "漢", "😀", "\xa0", "12", ".", "'s", "<|endoftext|>", "1.2.3.4", "x@y.com", "+1 (555) 010-0199"]
    words = [f"w{i}" for i in range(60)]
    texts = ["".join(rng.choice(bits) for _ in range(rng.choice((1, 5, 40)))) for _ in range(120)]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice((1, 2, 5, 20, 60)))]
        for _ in range(rng.choice((1, 2, 5))):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 2))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "a" * 5000, "ab " * 2000]
    return [(i, text, "kept") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    for row in token_counts.count_tokens(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json")).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), row.text
        assert row.n_bytes == len((row.text or "").encode()) and row.extra == "kept"


def test_encoding_equals_the_library_and_decodes(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.encode_texts(docs, path, keep_ids=True).collect():
        ids = library.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens) == (ids, len(ids)), row.text
        assert (row.ids_sha256, row.decoded_sha256) == (sha(",".join(map(str, ids)).encode()), sha((row.text or "").encode()))


def test_ordinary_words_are_encoded_by_joining_halves(monkeypatch):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.Codec(byte_bpe.read_ranks(path))
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=codec.ranks, special_tokens={})
    joined, join = [], byte_bpe.Codec.join
    monkeypatch.setattr(byte_bpe.Codec, "join", lambda self, left, right: joined.append(1) or join(self, left, right))
    rng = random.Random(4)
    parts = ["tion", "heit", "é", "ou", "th", "ing", "ß", "a", "re", "x", "漢字", "qu"]
    words = [" " * rng.randint(0, 1) + "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)] + ["ab" * 3000, "z" * 5001]
    for word in words:
        assert codec.encode(word.encode()) == library.encode_ordinary(word), word
    assert len(joined) > 3000


def test_other_columns_of_encoded_texts_are_kept(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    df = spark.createDataFrame([("a b", 1, "x", 7)], "text string, _encoded int, row string, n_tokens int")
    row = byte_bpe.encode_texts(df, path).collect()[0]
    assert (row._encoded, row.row, row.n_tokens, row.text) == (1, "x", 2, "a b")
    assert not byte_bpe.encode_texts(df.where("false"), path, keep_ids=True).collect()


def test_groups_equal_brute_force(docs, rows):
    sets = {}
    for i, text, _ in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    first = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if first[a] < first[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    first[b], changed = first[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), first[i]) for i in sets}


def test_sets_at_the_threshold_share_blocks():
    rng = np.random.default_rng(7)
    for percent in (80, 90):
        blocks = jaccard_join.Blocks(percent)
        for n in (10, 15, 31, 32, 64, 100, 129, 700, 2000):
            elements = np.sort(rng.integers(0, 1 << 63, n, dtype=np.uint64))
            for _ in range(20):
                part = np.sort(rng.choice(elements, -(-n * percent // 100), replace=False))
                assert len(np.intersect1d(blocks.keys(elements), blocks.keys(part)))


def test_repeats_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PORTION_BYTES", 5000)
    rng = random.Random(3)
    parts = ["".join(rng.choice("abc é") for _ in range(n)) for n in (30, 49, 50, 51, 60, 90, 300) for _ in range(4)]
    texts = ["".join(rng.choice(parts)[rng.choice((0, 0, 3)):] + rng.choice(("", "x")) for _ in range(rng.randrange(5))) for _ in range(80)]
    texts += [None, "", "a" * 400, "a" * 90, "ab" * 80, "ba" * 30]
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[j:j + 50] for j in range(len(data) - 49)]
        for j, string in enumerate(strings):
            if seen.setdefault(string, i) < i:
                gone[j:j + 50] = b"\1" * 50
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(bytes(b for b, g in zip(data, gone) if not g)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.doc_id: tuple(r)[1:5] for r in repeated_passages.remove_repeats(df).collect()} == want


def test_rows_without_an_id_come_last_and_large_ids_stay_exact(spark):
    passage = "a passage of more than fifty bytes that all the rows have in common"
    ids = [None, 2 ** 53 + 1, 2 ** 53 + 2, 5]
    df = spark.createDataFrame([(i, passage) for i in ids], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.n_removed for r in repeated_passages.remove_repeats(df).collect()}
    assert got == {5: 0, 2 ** 53 + 1: len(passage), 2 ** 53 + 2: len(passage), None: len(passage)}


def test_quality_measures_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        repeated = {j + k for j in range(len(words) - 4) if windows[tuple(words[j:j + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(40)) for _ in range(90)]
    junk = [text.replace(" ", "%%% ") for text in prose[:8]]  # deliberately corrupted texts
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(prose[8:] + junk)], SCHEMA)
    kept = quality.keep_good_texts(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == set(range(82))


def test_quality_rules_drop_words_repeated_in_a_row(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=40)) for _ in range(95)]
    # Deliberately corrupted texts: each word two or three times in a row.
    stutters = [" ".join(" ".join([word] * rng.randint(2, 3)) for word in rng.sample(words, 15)) for _ in range(5)]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(prose + stutters)], SCHEMA)
    assert {r.doc_id for r in quality.keep_good_texts(df).collect()} == set(range(95))


def test_reliable_rules_outweigh_an_unreliable_objection():
    """The last of four rules objects at random; the others agree with each other on which texts are junk."""
    rng = random.Random(8)
    votes = Counter()
    for _ in range(4000):
        good = rng.random() < 0.8
        votes[tuple(int(good == (rng.random() < 0.95)) for _ in range(3)) + (int(rng.random() < 0.7),)] += 1
    model = fit_reliabilities(list(votes.items()), 4, prior=0.8, rates=(0.6, 0.98))
    assert posterior(*model, (1, 1, 1, 0)) > 0.9 and posterior(*model, (1, None, 1, 0)) > 0.5
    assert posterior(*model, (0, 0, 0, 1)) < 0.1 and posterior(*model, (0, 0, None, 1)) < 0.5


def test_quality_verdicts_weigh_objections(spark):
    """Prose without any known function word is kept: one rule objects to it, but the others approve."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randint(3, 8)))
    prose = [" ".join(rng.choice(("the", "of", *(word() for _ in range(6)))) for _ in range(60)) for _ in range(300)]
    foreign = [" ".join(word() for _ in range(60)) for _ in range(15)]
    junk = [" ".join(word() + "%%%" for _ in range(60)) for _ in range(30)]  # deliberately corrupted texts
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(prose + foreign + junk)], SCHEMA)
    assert {r.doc_id for r in quality.keep_good_texts(df).collect()} == set(range(315))


def test_private_data_is_found_and_redacted(spark):
    # Made-up addresses, numbers and a made-up token.
    text = 'write me@a.example.com or +1 (555) 010-0199, 10.0.0.256, 10.0.0.7; 4111 1111 1111 1111; token = "ab12cd34ef56ab78cd90ef12"'
    df = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "é a@b a@b.c_d@e.f", "x")], SCHEMA)
    found = {r.doc_id: r for r in private_data.find_private_data(df).collect()}
    spans = [(private_data.KINDS[s.kind_order], text[s.start:s.end]) for s in found[1].private_spans]
    assert spans == [("email", "me@a.example.com"), ("phone", "+1 (555) 010-0199"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"),
                     ("secret", "ab12cd34ef56ab78cd90ef12")]
    assert [(s.start, s.end) for s in found[4].base_spans] == [(6, 11), (11, 17)]
    clean = {r.doc_id: r.text for r in private_data.redact_private_data(df).collect()}
    assert clean[1] == 'write <EMAIL> or <PHONE>, 10.0.0.256, <IP>; <CARD>; token = "<SECRET>"' and (clean[2], clean[3]) == (None, "")


def private_spans_by_definition(text):
    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(part) <= 255 for part in m.split("."))),
             (r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, accept) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if accept(m.group()))


def test_private_data_equals_brute_force(spark, rows):
    rng = random.Random(12)
    # Made-up pieces of addresses and numbers, joined at random; the last text has more matches than are placed together.
    bits = ["a.b@", "@x", ".org", "1", "42", "255", "256", ".", " ", "-", "+4", "(0)", "4111 1111 1111 1111", "4111111111111112", "é", "😀", "\n"]
    texts = [text for _, text, _ in rows] + ["".join(rng.choices(bits, k=30)) for _ in range(400)] + ["é a@b.c " * 1500]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.doc_id: [tuple(span) for span in r.base_spans] for r in private_data.find_private_data(df).collect()}
    assert got == {i: private_spans_by_definition(text) for i, text in enumerate(texts)}


def test_secrets_are_told_from_other_codes(spark):
    """Labelers disagree on long numbers, dated names and hashes; all keys are made up for the test."""
    rng = random.Random(13)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    secrets = [f'see token = "{key(40)}" here' for _ in range(20)] + [f"password: {key(24)}" for _ in range(10)]
    others = [f"the number {rng.randrange(10 ** 15, 10 ** 16)} was drawn" for _ in range(30)]
    others += [f"in report-2026-{i:02}-summary-final we said" for i in range(10, 30)]
    df = spark.createDataFrame([(i, text, "x") for i, text in enumerate(secrets + others)], SCHEMA)
    found = {r.doc_id for r in private_data.find_private_data(df).where("exists(private_spans, s -> s.kind_order = 4)").collect()}
    assert found == set(range(len(secrets)))


def test_redaction_keeps_columns_with_clashing_names(spark):
    # A made-up address.
    df = spark.createDataFrame([(1, "to a@b.example", 5, 6, 7)], "doc_id long, text string, _text long, row long, private_spans long")
    assert [tuple(r) for r in private_data.redact_private_data(df).collect()] == [(1, "to <EMAIL>", 5, 6, 7)]


def test_leaked_items_are_found_with_edits(spark):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(500)]
    item = rng.sample(words, 30)
    changed = item[:7] + ["new"] + item[8:20] + item[21:]
    texts = [" ".join(words[:50] + item), "Before, " + ", ".join(changed).upper(), " ".join(item[:15]), None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    hits = df.select("doc_id", decontamination.leaked_items(df.text, items).alias("hits")).collect()
    assert {r.doc_id: [(h.item_id, h.edited_words) for h in r.hits] for r in hits} == {0: [(7, 0)], 1: [(7, 2)], 2: [], 3: [], 4: []}
    assert {r.doc_id for r in decontamination.drop_contaminated(df, items).collect()} == {2, 3, 4}


def test_leaked_items_are_found_in_accented_capitals(spark):
    texts = ["où l'été dernier était né à Orléans le célèbre élève", "die größte Straße führt über fünf schöne Brücken",
             "ılık İzmir ışıkları güneşli şehir için çok güzel"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    copies = ["OÙ L'ÉTÉ DERNIER ÉTAIT NÉ À ORLÉANS LE CÉLÈBRE ÉLÈVE", texts[1].upper(), "ILIK İZMİR IŞIKLARI GÜNEŞLİ ŞEHİR İÇİN ÇOK GÜZEL"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(copies)], SCHEMA)
    hits = df.select("doc_id", decontamination.leaked_items(df.text, items).alias("hits")).collect()
    assert {r.doc_id: [(h.item_id, h.edited_words) for h in r.hits] for r in hits} == {i: [(i, 0)] for i in range(3)}


def test_short_items_and_scripts_without_spaces_are_searched(spark):
    items = ["水在标准大气压下的沸点是多少摄氏度", "ประเทศไทยมีกี่จังหวัด", "Mount Everest", "Who wrote “Faust”?"]
    texts = ["问题：水在标准大气压下的沸点是几多摄氏度？答案是一百。", "คำถามประเทศไทยมีกี่จังหวัดครับ", "We saw MOUNT\xa0EVEREST and K2.", "who wrote «Faust», then", "Mount an Everest"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    hits = df.select("doc_id", decontamination.leaked_items(df.text, benchmark).alias("hits")).collect()
    assert {r.doc_id: [(h.item_id, h.edited_words) for h in r.hits] for r in hits} == {0: [(0, 2)], 1: [(1, 0)], 2: [(2, 0)], 3: [(3, 0)], 4: []}
    assert {r.doc_id for r in decontamination.drop_contaminated(df, benchmark).collect()} == {2, 3, 4}


def test_languages_of_held_out_texts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, base).where("held_out").join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id")
    known = found.where("lang is not null and lang_pred != 'und'")
    assert known.where("lang = lang_pred").count() >= 0.95 * known.count() > 0
    odd = spark.createDataFrame([("123", "en"), (None, "en"), ("", None), ("½ ²", "en")], "text string, lang string")
    assert {tuple(r.x) for r in odd.select(language.language_of(odd.text, [("en", " the of ")], spark).alias("x")).collect()} == {("und", 0.0)}


def test_main_text_of_unseen_layouts(spark):
    # Made-up pages.
    text = " ".join(["some words of the article"] * 8)
    page = (f'<html><body><nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies</p></div><div class="post-content"><h1>A &amp; B</h1>'
            f'<p>{text}<p>two\n  spaces</div><div class="comments"><p>{text}</p></div><footer>end</footer>')
    df = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(df).collect()}
    assert got == {1: f"A & B\n{text}\ntwo spaces", 2: "", 3: ""}


def test_paragraphs_of_long_articles_are_seen_like_those_of_short_ones():
    for n in (30, 199, 200, 700):
        root = html_text.parse("<article><h1>Title</h1>" + "<p>some words</p>" * n + "</article>")
        seen = [html_text.features(node)[11] for node in html_text.elements(root)]
        assert seen == [0, 1, 1] + [20] * n


def test_text_directly_inside_the_body_is_judged_too(spark):
    # Made-up pages.
    text = " ".join(["some words of the article"] * 8)
    pages = [f"<html><body>{text}<br>{text} <b>in bold</b></body></html>", f"<body><font size=2>{text}<p>{text}</p>{text}</font>",
             f'<body>{text}<hr><div class="footer">end</div></body>']
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(df).collect()}
    assert got == {0: f"{text} {text} in bold", 1: f"{text}\n{text}\n{text}", 2: text}


def test_warc_derivatives_refer_to_their_response():
    body = b"<title>T</title><p>Hello <b>you</b><p>there<a href='/x'>link</a>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.test/\r\n"
              b"WARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    metadata, conversion = (dict(zip(warc.FIELDS, values)) for values in warc.derive(record))
    assert conversion["content"] == "Hello you\ntherelink" and "outlink: /x" in metadata["content"]
    assert metadata["refers_to"] == conversion["refers_to"] == "<urn:uuid:1>" and conversion["source_digest"] == warc.digest(body)
    assert warc.derive(None) == warc.derive(b"broken") == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not jaccard_join.similar_groups(empty).collect() and not repeated_passages.remove_repeats(empty).collect()
    assert not quality.score_quality(empty).collect() and not private_data.find_private_data(empty).collect()
    assert not jaccard_join.keep_one_of_each_group(empty).collect()
