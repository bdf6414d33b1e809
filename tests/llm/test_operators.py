"""The text operators against plain versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from adfunnel.llm import (decontaminate, fingerprints, jobs, near_dedup, packing, pii, quality, secrets,
                          substring_dedup, url_filter)
from adfunnel.llm.common import WordHashes, plain_words

LINE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " \
       "seventeen eighteen nineteen twenty twentyone twentytwo twentythree"
BODY = " ".join(f"word{i * i % 977}" for i in range(400))
# Made-up personal data and credentials.
TEXTS = [
    (1, "write to ann.b@mail.example.com or +1 (375) 555-4393, card 4111 1111 1111 1111 at 10.0.0.255"),
    (2, 'the token = "0641917ea4e9feb9cda83477b57ac265" is mine'),
    (3, None), (4, ""), (5, BODY), (6, BODY), (7, BODY.replace("word4 ", "other ")),
    (7, BODY.replace("word4 ", "other ")), (8, "intro " + LINE + " outro"), (9, LINE), (None, "no id"), (11, "é " * 5000),
]
SCHEMA = "doc_id long, text string, source string, n_words long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", 0) for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_personal_data(docs, empty):
    found = {r["doc_id"]: r for r in rows(pii.find_personal_data(docs))}
    text = TEXTS[0][1]
    spans = {k: text[int(s):int(e)] for k, s, e in (x.split(":") for x in found[1]["spans"].split(","))}
    assert spans == {"email": "ann.b@mail.example.com", "phone": "+1 (375) 555-4393",
                     "card": "4111 1111 1111 1111", "ip": "10.0.0.255"}
    assert found[3]["spans"] == found[4]["spans"] == "" and found[3]["base_sha256"] == sha256(b"").hexdigest()
    assert rows(pii.find_personal_data(empty)) == []


def test_added_kinds_of_personal_data():
    assert pii.find_spans("see ftp://ann@host.example/x")["address"] == [(4, 26)]
    assert pii.find_spans("IBAN: GB82 WEST 1234 5698 7654 32.")["account"] == [(6, 33)]
    assert pii.find_spans("account of the year")["account"] == []


def test_fingerprints(docs, empty):
    found = rows(fingerprints.fingerprint_documents(docs))
    assert len(found) == len(TEXTS)
    order = sorted(((i if i is not None else -2**63, t or "") for i, t in TEXTS), key=lambda r: (-r[0], r[1]))
    edited = []
    for n, (_, text) in enumerate(order):
        half, after = len(text) // 2, order[(n + 1) % len(order)][1]
        edited.append(sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest())
    assert sorted(r["edited_sha256"] for r in found) == sorted(edited)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[5]["fingerprint"] == by_id[6]["fingerprint"] and by_id[5]["near_edited"] > 0.3
    whole, part = fingerprints.sketch(BODY * 3 + LINE), fingerprints.sketch(BODY)
    assert fingerprints.containment(whole, part) > 0.95
    assert rows(fingerprints.fingerprint_documents(empty)) == []


def test_fingerprints_of_short_texts_differ(spark):
    pick = random.Random(9)
    texts = ["".join(pick.choices("abcdefgh ", k=n)) for n in [10, 40] * 30]
    found = rows(fingerprints.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert len({r["fingerprint"] for r in found}) == 60 and {r["near_next"] for r in found} == {0.0}
    # In a collection, a hash above the threshold counts only while there is none below.
    whole = fingerprints.to_text(fingerprints.sketch(BODY))
    high = [s for s in map(fingerprints.sketch, texts) if s[0] >= 2**64 // fingerprints.SCALE]
    assert high and {fingerprints.merge(fingerprints.to_text(s), whole) for s in high} == {whole}


def test_quality(spark, small_dir, empty):
    tables = os.path.join(os.path.dirname(small_dir), "sf0.1")
    found = rows(jobs.quality_scores(spark, tables).join(
        spark.read.parquet(os.path.join(tables, "labels.parquet")), "doc_id").where("held_out"))
    for label, least in ((1, 0.9), (0, 0.7)):  # most of the good ones are kept and most of the bad ones found
        right = [r["predicted"] == label for r in found if r["quality"] == label]
        assert len(right) > 50 and sum(right) / len(right) > least
    assert quality.QualityModel(b"", b"").score(None) == 0.5
    assert rows(quality.score_quality(empty, quality.QualityModel(b"", b""))) == []


def test_quality_with_odd_labels(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int")
    for texts, labels in ((docs, none), (empty, none)):
        assert quality.train_quality(texts, labels).score("any text") == 0.5
    labels = spark.createDataFrame([(5, 1), (5, 1), (1, 0), (2, None), (3, 0), (4, 1), (8, 7), (77, 1), (None, 0)],
                                   "doc_id long, quality int")
    assert 0 <= quality.train_quality(docs, labels).score(BODY) <= 1


def test_rising_line_uses_weights():
    x = np.array([0.0, 1.0])
    assert quality.rising_line(x, np.array([1, 0]), np.array([1.4, 1.0]))[1] == pytest.approx((2.4 / 4.4,))
    assert quality.rising_line(x, np.array([0, 1]), np.ones(2)) == ((0.0, 1.0), pytest.approx((1 / 3, 2 / 3)))


@pytest.mark.parametrize("pass_bytes", [10**6, 60])
def test_benchmark_text(spark, docs, pass_bytes):
    items = [(1, LINE), (1, LINE), (2, "write to"), (3, None), (4, "!!"), (None, "OUTRO"), (5, "a b c d e f g h i j k")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in rows(decontaminate.find_benchmark_text(
        docs, benchmark, ["doc_id"], pass_bytes=pass_bytes))}
    assert (found[8]["n_words"], found[8]["n_hit"], found[8]["n_items"]) == (25, 24, 1)
    assert found[8]["items_sha256"] == sha256(b"1").hexdigest()
    assert (found[1]["n_hit"], found[5]["contaminated"], found[3]["n_words"]) == (2, False, 0)


def test_secrets(spark, docs, empty):
    found = {r["doc_id"]: r for r in rows(secrets.find_secrets(docs))}
    assert found[2]["spans"] == "assign:4:45,hex:13:45" and found[2]["n_live"] == 2
    assert found[3]["spans"] == "" and rows(secrets.find_secrets(empty)) == []
    clean = {r["doc_id"]: r["text"] for r in rows(secrets.redact_secrets(docs))}
    assert "0641917" not in clean[2] and clean[5] == BODY and clean[3] is None
    copied = spark.createDataFrame([(i, TEXTS[1][1], f"s{i}", 0) for i in range(4)], SCHEMA)
    assert all(r["n_live"] == 0 and r["n_examples"] == 2 for r in rows(secrets.find_secrets(copied)))


def test_near_copies(docs, empty):
    found = rows(near_dedup.find_near_copies(docs))
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert classes[5] == classes[6] == classes[7] == 5 and classes[8] == classes[9] == 8 and classes[3] == classes[4]
    assert sum(r["kept"] for r in found) == len({r["class_id"] for r in found})
    assert sorted(r["doc_id"] or 0 for r in rows(near_dedup.drop_near_copies(docs))) == [0, 1, 2, 3, 5, 8, 11]
    assert rows(near_dedup.find_near_copies(empty)) == []


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alignment_within_a_band():
    pick = random.Random(5)
    for _ in range(400):
        a = [pick.randrange(9) for _ in range(pick.randrange(30))]
        b = [w if pick.random() < 0.8 else pick.randrange(9) for w in a if pick.random() < 0.9]
        b[3:3] = [pick.randrange(9) for _ in range(pick.randrange(4))]
        edits, both = plain_edits(a, b), (np.array(a, "<u2"), np.array(b, "<u2"))
        for most in range(abs(len(a) - len(b)), 12):
            assert near_dedup._aligned(*both, most, columns=7) == (edits <= most)
        assert near_dedup.edit_similar(*both) == (edits <= 0.2 * max(len(a), len(b)) + 1e-9)


def test_near_copies_in_large_groups(spark):
    """Many copies with a few changed words are one class; texts that share only a passage are not."""
    pick = random.Random(6)
    base = [f"w{pick.randrange(5000)}" for _ in range(150)]
    near = [" ".join(w if pick.random() > 0.03 else "changed" for w in base) for _ in range(150)]
    other = [" ".join([*base[:60], *(f"v{pick.randrange(5000)}" for _ in range(60))]) for _ in range(150)]
    found = rows(near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(near + other)), "doc_id long, text string")))
    assert {r["class_id"] for r in found if r["doc_id"] < 150} == {0}
    assert len({r["class_id"] for r in found}) == 151


def test_near_copies_with_scattered_edits_and_in_short_texts(spark):
    """Texts meet however the allowed edits are spread, and however short they are."""
    pick = random.Random(7)
    texts = []
    for n in [*range(5, 16), *[100] * 20]:
        base = [f"w{pick.randrange(5000)}" for _ in range(n)]
        edited = [*base, "added"] if n < 16 else [w if i % 5 else f"v{i}" for i, w in enumerate(base)]
        texts += [" ".join(base), " ".join(edited)]
    found = rows(near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i // 2 * 2 for i in range(len(texts))}


@pytest.mark.parametrize("least", [0.5, 0.75, 0.8, 0.9])
def test_similar_texts_share_a_value(least):
    pick, similar, met = random.Random(8), 0, 0
    for _ in range(3000):
        a = [pick.randrange(5000) for _ in range(pick.randrange(1, 60))]
        b = list(a)
        for _ in range(pick.randrange(1 + int((1 - least) * len(a) * 1.3))):
            at = pick.randrange(len(b) + 1)
            b[at:at + pick.randrange(2)] = [pick.randrange(5000)] * pick.randrange(2)
        a, b = np.array(a, "<u2"), np.array(b, "<u2")
        if len(b) and near_dedup.edit_similar(a, b, least):
            similar += 1
            met += bool(np.intersect1d(near_dedup.order_sketch(a, least), near_dedup.order_sketch(b, least)).size)
    assert similar > 1000 and met >= 0.995 * similar


@pytest.mark.parametrize("slot", [near_dedup.SLOT, 2])
def test_near_copies_find_the_classes_of_all_pairs(spark, monkeypatch, slot):
    """Chains of edits, in which the ends are not similar, are classes as a comparison of all pairs finds them,
    also where groups are compared in several blocks."""
    monkeypatch.setattr(near_dedup, "SLOT", slot)
    pick, texts = random.Random(9), []
    for _ in range(12):
        text = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(8, 90))]
        for _ in range(8):
            texts.append(" ".join(text))
            text = [w if pick.random() > 0.12 else f"w{pick.randrange(5000)}" for w in text]
    hashes = WordHashes()
    words = [hashes.of(plain_words(t)).astype("<u2") for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and near_dedup.edit_similar(words[i], words[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = rows(near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(root))


def test_link_search_moves_only_texts_that_may_be_similar(spark, monkeypatch):
    """Texts that share no more than a passage are told apart by their word counts."""
    pick, moved = random.Random(10), []
    texts = [np.array([pick.randrange(1 << 16) for _ in range(200)], "<u2") for _ in range(12)]
    texts.append(np.concatenate([texts[3][:-5], texts[4][:5]]))
    words = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(texts)], "node long, words binary")
    members = spark.createDataFrame([(b, i, i, 13) for b in (1, 2) for i in range(13)], "bucket long, node long, root long, size long")
    keep = near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df: moved.append(keep(df)) or moved[-1])
    found = near_dedup._links(members, words, 0.8)
    assert {frozenset(r) for r in found.collect()} == {frozenset((3, 12))}
    assert {r["node"] for r in moved[0].collect()} == {3, 12}


def test_link_search_tells_long_texts_apart(spark, monkeypatch):
    """Word counts of long texts are fine enough to rule out others of the same length."""
    pick, moved = np.random.default_rng(11), []
    texts = [pick.integers(0, 1 << 16, n).astype("<u2") for n in (20, 24, 5000, 5001, 4095, 4097, 5000, 30)]
    texts.append(np.concatenate([texts[4][40:], texts[2][:100]]))
    words = spark.createDataFrame([(i, bytearray(t.tobytes())) for i, t in enumerate(texts)], "node long, words binary")
    members = spark.createDataFrame([(1, i, i, 9) for i in range(9)], "bucket long, node long, root long, size long")
    keep = near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df: moved.append(keep(df)) or moved[-1])
    found = near_dedup._links(members, words, 0.8)
    assert {frozenset(r) for r in found.collect()} == {frozenset((4, 8))}
    assert {r["node"] for r in moved[0].collect()} == {4, 8}


def test_near_copies_compare_only_texts_that_may_be_similar(spark, monkeypatch):
    """Of texts with a common passage, only those whose word counts leave a link possible are brought together."""
    pick, moved = random.Random(12), []
    passage = [f"w{i}" for i in range(70)]
    texts = [" ".join([*passage, *(f"v{pick.randrange(50000)}" for _ in range(60))]) for _ in range(40)]
    texts.append(texts[7].replace("w5 ", "changed "))
    keep = near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df: moved.append(keep(df)) or moved[-1])
    found = rows(near_dedup.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i % 40 if i != 40 else 7 for i in range(41)}
    asked = [df.count() for df in moved if df.columns == ["node", "pivot"]]
    assert asked[0] >= 30 and asked[1] <= 1


def test_word_counts_never_rule_out_similar_texts():
    """Also where the texts have different numbers of counts, or words that are repeated very often."""
    pick, similar = np.random.default_rng(13), 0
    for n in [*range(1, 70), *[127, 128, 255, 256, 300, 1023, 1024, 4100, 9000] * 4]:
        a = pick.integers(0, pick.choice([3, 300, 1 << 16]), n).astype("<u2")
        b = np.delete(a, pick.integers(0, n, pick.integers(0, n // 6 + 1)))
        b[pick.integers(0, max(len(b), 1), len(b) // 40)] = 7
        if near_dedup.edit_similar(a, b):
            similar += 1
            assert near_dedup.class_links([a, b], np.array([1, 2]))
    assert similar > 50


def test_packing_very_long_white_space(spark):
    from tokenizers import Tokenizer

    text = " " * 1_000_000 + "x <|endoftext|>"
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(
        text, add_special_tokens=False).ids
    found = rows(packing.pack_documents(spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")))
    mine = [r for r in found if r["doc_id"] == 1]
    assert {r["doc_tokens"] for r in mine} == {len(ids) + 1} == {sum(r["length"] for r in mine)}


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = sorted(rows(packing.pack_documents(docs.where("doc_id != 7"))), key=lambda r: (r["doc_id"], r["start"]))
    for doc, text in TEXTS:
        at, own = 0, [r for r in found if r["doc_id"] == doc]
        ids = [*reader.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        for r in own:
            part = b"".join(i.to_bytes(4, "little") for i in ids[at:at + r["length"]])
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids) or not own
    assert rows(packing.pack_documents(empty)) == []


def test_packing_knows_added_tokens(spark):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up: a page that spells out the mark between texts.
    text = "first page <|endoftext|> second page<|endoftext|>"
    found = rows(packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")))
    ids = [*reader.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT]
    assert 50256 in ids and {r["doc_tokens"] for r in found} == {len(ids)}
    for r in found:
        part = b"".join(i.to_bytes(4, "little") for i in ids[r["start"]:r["start"] + r["length"]])
        assert r["ids_crc32"] == zlib.crc32(part)


def test_packing_keeps_all_limits():
    packer = packing.Packer((100, 4, 50), waiting=8)
    placed = [p for i in range(60) for p in packer.add(i * 7 % 90 + 1, i * 7 % 90 // (1 + i % 3), i)] + [*packer.flush()]
    used = {}
    for example, _, length, sequence, offset in placed:
        tokens, segments, loss = used.get(sequence, (0, 0, 0))
        assert offset == tokens
        share = (example * 7 % 90 // (1 + example % 3)) / (example * 7 % 90 + 1)
        used[sequence] = tokens + length, segments + 1, loss + length * share
    assert all(t <= 100 and s <= 4 and x <= 50 + 1e-6 for t, s, x in used.values())


def test_repeated_passages(docs, empty):
    found = sorted(rows(substring_dedup.remove_repeats(docs.where("doc_id is not null"))), key=lambda r: r["doc_id"])
    seen, expected = {}, []
    for doc, text in sorted(((i, t or "") for i, t in TEXTS if i is not None), key=lambda r: r[0]):
        words, covered = text.split(), set()
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at:at + 20]), (doc, at)) < (doc, at):
                covered.update(range(at, at + 20))
        left = " ".join(w for i, w in enumerate(words) if i not in covered)
        expected.append((doc, len(words), len(covered), sha256(left.encode()).hexdigest()))
    assert [tuple(r.values()) for r in found] == expected
    assert rows(substring_dedup.remove_repeats(empty)) == []


def test_url_verdicts(spark):
    urls = ["http://WWW.Example.org/es/1?x", "https://a.org/es/1", "x://b.com/de/9", "no url", None, "http://forexample.org/es/"]
    urls += [f"http://b.com/de/{i}/" for i in range(30)] + ["http://b.com/fr/1"]
    found = rows(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), jobs.URL_RULES))
    by_id = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert by_id[0] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert by_id[1] == ("a.org", "/es/1", "org/", "allow") and by_id[2][2:] == ("com/de/", "block")
    assert by_id[3][:3] == by_id[4][:3] == ("", "", None) and by_id[5][2] == "org/" and len(found) == len(urls)


def test_pipeline_keeps_columns(spark, small_dir):
    docs = before = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.collect(), before.schema)
    assert 0.5 * before.count() < docs.count() < before.count()
    assert not any(re.search("AKIA[A-Z0-9]{14}", r["text"]) for r in docs.collect())
