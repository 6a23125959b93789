"""Corpus operators on small made-up rows, against brute force, libraries and exact round trips."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quench.llm import (
    bpe, components, decontaminate, language, licenses, near_dup, quality, shards, token_counts, token_files, warc,
)
from quench.llm.frames import shared_path

SCHEMA = "doc_id long, text string, lang string, source string, ids string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies, repeated rows, null, blank, long and non-Latin ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    rows = [None, "", " \n\t ", "one", "one two three", "ONE two\nthree", "日本語 テキスト", "12 34 !!", "a" * 3000]
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.choice([12, 60, 400]))
        rows.append(" ".join(words))
        for changes in (0, 1, 3):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a column whose name clashes with one that operators add."""
    return spark.createDataFrame([(k, t, "xx", None, "old") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def test_byte_bpe_equals_library_and_round_trips(documents, texts):
    path = bpe.vocabulary("byte_bpe_multi_50k.tiktoken")
    codec = bpe.ByteCodec.load(path)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    encoded = bpe.encode(documents, path, decoded=True)
    for row in bpe.decode(encoded.withColumnRenamed("decoded", "first"), path).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert row.decoded == row.first == text.encode()


@pytest.mark.parametrize("block", [1024, 3])
def test_near_duplicates_equal_all_pairs(documents, texts, monkeypatch, block):
    monkeypatch.setattr(near_dup, "BLOCK", block)

    def shingles(text, size=4):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in near_dup.near_duplicates(documents, size=4).collect()}
    assert {k: (r.n_shingles, r.component_id, r.kept) for k, r in found.items()} == {
        k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)
    }


def test_near_copies_that_are_not_linked_are_seldom_compared_in_full(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(130)]  # a made-up text, and copies of it with some words changed
    rows = []
    for i in range(300):
        copy = list(words)
        for k in rng.choice(130, 1 + i % 5, replace=False):
            copy[k] = f"changed{i}x{k}"
        rows.append((i, " ".join(copy)))
    compared, compare = [], near_dup._compare

    def counted(pairs, *others):
        compared.append(pairs.count())
        return compare(pairs, *others)

    monkeypatch.setattr(near_dup, "_compare", counted)
    found = near_dup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    sets = [{tuple(t.split()[k : k + 4]) for k in range(127)} for _, t in rows]
    root = list(range(300))
    for b in range(300):
        for a in range(b):
            if len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * 80 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert compared[1] < 300


def test_components_of_chain_and_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


def test_passages_of_long_and_short_items(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 30)  # several blocks
    items = [(1, "a b c d e f g h i j k l"), (2, "Short item"), (3, None), (10, "...")]
    rows = [
        (1, "x A b-c d e f g h i j! y"), (2, "a b c d e f g h i"), (3, "short ITEM short item"), (4, None),
        (5, "b c d e f g h i j k l"),
    ]
    found = decontaminate.find_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == {
        1: (12, 10, ["1"]), 2: (9, 0, []), 3: (4, 4, ["2"]), 4: (0, 0, []), 5: (11, 11, ["1"]),
    }


def test_passages_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "TRIED", 50)  # many runs
    rng, split = random.Random(8), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    make = lambda n, kinds: " ".join(rng.choices("abcdé"[:kinds], k=n))
    items = [make(rng.choice([1, 4, 9, 10, 14, 60]), rng.randint(1, 5)) for _ in range(25)] + ["a " * 300, "", "b c d " * 20]
    rows = [make(rng.choice([0, 3, 12, 80]), rng.randint(1, 5)) for _ in range(60)] + ["a " * 2000, "x" + " b c d" * 50]
    passages = []
    for k, item in enumerate(items):
        words = split.findall(item)
        passages += [(str(k), words[at : at + 10]) for at in range(max(len(words) - 9, min(1, len(words))))]
    expected = {}
    for k, row in enumerate(rows):
        words, hit, named = split.findall(row), set(), set()
        for item, passage in {(i, tuple(p)) for i, p in passages}:
            for at in range(len(words) - len(passage) + 1):
                if tuple(words[at : at + len(passage)]) == passage:
                    hit.update(range(at, at + len(passage)))
                    named.add(item)
        expected[k] = len(words), len(hit), sorted(named)
    found = decontaminate.find_passages(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected


def test_archives_round_trip_and_salvage(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", "x" * 70000)]
    path = shared_path(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        "urn:page:1": ("revisit", "urn:page:2", 9), "urn:page:2": ("response", None, 9),
        "urn:page:3": ("response", None, 0), "urn:page:4": ("response", None, 70000),
    }
    # Records damaged on purpose: a broken member, junk, and a plain record.
    members = [warc._record(k, "u", b"payload %d" % k, None, "2020-01-01T00:00:00Z") + b"\0" for k in range(4)]
    broken = members[1][:40] + b"\xff\xff" + members[1][42:]
    plain = zlib.decompress(members[3], 31)
    data = members[0] + broken + members[2] + b"junk" + plain
    rows = list(warc.salvage(data))
    assert [r.get("record_id", r["type"]) for r in rows] == ["urn:page:0", "gap", "urn:page:2", "gap", "urn:page:3"]
    assert [r["length"] for r in rows if r["type"] == "gap"] == [len(broken), 4]
    assert sum(r["length"] for r in rows) == len(data)


def test_archives_salvage_within_members():
    # Records damaged on purpose, all in one member.
    rng = np.random.default_rng(1)
    plain = [zlib.decompress(warc._record(k, "u", rng.bytes(3000), None, "2020-01-01T00:00:00Z") + b"\0", 31) for k in range(4)]
    sha256 = plain[3].replace(re.search(rb"sha1:\w+", plain[3])[0], b"sha256:" + hashlib.sha256(plain[3][-3004:-4]).hexdigest().encode())
    names = lambda data: [r.get("record_id", r["type"]) for r in warc.salvage(data)]
    ids = [f"urn:page:{k}" for k in range(4)]
    bad = plain[1][:-100] + b"?" * 96 + plain[1][-4:]
    member = gzip.compress(plain[0] + bad + plain[2] + sha256)
    assert names(member) == [ids[0], "gap", ids[2], ids[3]]
    assert names(gzip.compress(sha256.replace(b"sha256:", b"sha256:0"))) == ["gap"]
    assert names(gzip.compress(sha256.replace(b"sha256:", b"other:"))) == [ids[3]]
    whole = gzip.compress(b"".join(plain))
    assert names(whole[:-1500]) == [*ids[:3], "gap"]
    broken = whole[:-8] + b"\0" * 8  # all of it unpacks, but its checksum is wrong
    assert names(broken + member) == [*ids, "gap", ids[0], "gap", ids[2], ids[3]]
    assert [r["length"] for r in warc.salvage(broken + member) if r["type"] == "gap"] == [len(broken), len(member)]


def test_archives_hold_long_addresses():
    uri = "data:text/plain," + "x" * 100_000
    assert [r.get("uri") for r in warc.salvage(warc._record(1, uri, b"page", None, "2020-01-01T00:00:00Z") + b"\0")] == [uri]


def test_token_codes_give_any_token():
    ids = np.random.default_rng(2).choice([3, 255, 256, 65535, 65536, 2**31], 3000).astype(np.uint32)
    codes = token_files.Codes(token_files.pack(ids))
    assert [codes[k] for k in range(0, 3000, 7)] == ids[::7].tolist()
    assert all((codes.range(a, b) == ids[a:b]).all() for a, b in [(0, 3000), (511, 513), (2999, 3000), (5, 5)])


def test_words_are_encoded_as_in_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 20_000)  # some words are forgotten
    rng, path = random.Random(8), bpe.vocabulary("word_bpe_49k.json")
    parts = ["a", "The", "wörd", " ", " ", "\n", "'s", "'", "###", ",", "_", "5", "é", "e\u0301", "İ", "日本", "\x1c", "\xa0", "<|endoftext|>", "🙂", "ß"]
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = token_files.WordCodec(file.read())
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 9, 40]))) for _ in range(60)]
        for text, ids in zip(texts, codec.encode(texts), strict=True):
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_hold_all_documents_in_order(spark, texts):
    texts = [*texts, "a <|endoftext|> b", "<|startoftext|>", "Word### it's x.'s e\u0301 İ, DŽ. a_b __ (x) 12,5 ﬁ! \x1c y\x1dz", "ab% " * 9]
    documents = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    path, vocabulary = shared_path(spark, "test-tokens"), bpe.vocabulary("word_bpe_49k.json")
    token_files.write_tokens(documents, path, vocabulary, end_id=1)
    found = {r.doc_id: r for r in token_files.checksums(spark, path).collect()}
    read = {r.doc_id: r.ids for r in token_files.read_documents(spark, path).collect()}
    tokenizer = Tokenizer.from_file(vocabulary)
    start = 0
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(ids))
        assert read[k] == ids.tolist()
        start += len(ids)


def test_languages_and_mixed_text(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(k, make("abcde" if k % 2 else "vwxyz"), "ab" if k % 2 else "vz") for k in range(60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = make("abcde") + " " + make("vwxyz") + " " + make("vwxyz")
    tests = spark.createDataFrame([(1, make("abcde")), (2, mixed), (3, "12 …!"), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(tests, model).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["ab", "vz", "und", "und", "und"]
    assert [s.lang for s in found[2].spans] == ["ab", "vz"]


def test_rare_languages_are_learned_whole(spark):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(k, make("vwxyz" if k % 500 == 0 else "abcde"), "rare" if k % 500 == 0 else "usual") for k in range(2000)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    assert model.languages == ["rare", "usual"]
    found = language.identify(spark.createDataFrame([(1, make("vwxyz")), (2, make("abcde"))], "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "rare", 2: "usual"}


def test_languages_beyond_a_byte():
    counts = np.zeros((200, language.BUCKETS))
    _, _, bucket, _ = language._features(pa.array(["some words of the last one"]))
    counts[199, bucket] = 1000
    model = language.LanguageModel([f"l{k}" for k in range(200)], counts, np.ones(200, np.int64))
    assert model.label(pa.array(["some words of the last one"]))[1].tolist() == [199] * 6


def test_licences_by_line(spark):
    rows = [(1, "Some text.\nreleased under THE MIT license\nmore text"), (2, "The MIT licence is short."), (3, None), (4, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [m.license for m in r.licenses] for r in found} == {1: ["MIT"], 2: [], 3: [], 4: []}


def test_licences_within_text(spark):
    complete = dict(licenses.complete_texts())
    gpl = "licensed under the GNU General Public License, version 3"
    rows = [  # made-up documents around real notices
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("Released under the MIT License by Foo.", ["MIT"]),
        ("Foo\n\nCopyright 2020 Foo\n\n" + complete["MIT"], ["MIT"]),
        ("word " * 500 + "It is licensed under the\nApache License,\nVersion 2.0, as is " + "all else " * 500, ["Apache-2.0"]),
        (f"The book is {gpl}. See there.", ["GPL-3.0-only"]),
        (f"The book is {gpl} or later. See there.", ["GPL-3.0-or-later"]),
        (f"The book is {gpl[:-1]}2. See there.", []),
        ("Before. " + complete["GPL-3.0-only"] + " After.", ["GPL-3.0-only"]),
        (complete["Apache-2.0"].split("END OF TERMS")[0], ["Apache-2.0"]),
        (complete["MPL-2.0"].split("Exhibit A -")[0], ["MPL-2.0"]),
        ("Licensed under CC BY-SA 4.0. Released under the MIT License.", ["MIT", "CC-BY-SA-4.0"]),
        ("Licensed under it, the apache license was kind to the MIT people.", []),
    ]
    found = licenses.find_licenses(spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string"))
    assert {r.doc_id: [m.license for m in r.licenses] for r in found.collect()} == {k: names for k, (_, names) in enumerate(rows)}


@pytest.mark.parametrize("part_bytes", [2000, 64 << 20])
def test_shards_are_even_and_gapless(documents, texts, part_bytes):
    rows = shards.shard_by_bytes(documents, 5, part_bytes=part_bytes).collect()
    assert len(rows) == len(texts)
    size = {k: sum(r["size"] for r in rows if r.shard == k) for k in range(5)}
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in rows)
    for k in range(5):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))


def test_shards_keep_equal_texts_together_in_few_passes(spark, monkeypatch):
    """Pairs of copies share a shard; a text that is a third of all rows is spread, and a null id is a row too."""
    passes, count = [], shards._histogram
    monkeypatch.setattr(shards, "_histogram", lambda *x: passes.append(x) or count(*x))
    rows = [(k, f"text {k // 2}") for k in range(6000)] + [(k, "everywhere") for k in range(6000, 9000)] + [(None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_hash": F.lit(1), "_at": F.lit(2), "_ID": F.lit(3)})
    found = shards.shard_by_bytes(frame, 10).collect()
    assert len(found) == len(rows) and len(passes) <= 8
    size = [sum(r["size"] for r in found if r.shard == k) for k in range(10)]
    assert max(size) - min(size) <= 0.01 * sum(size) / 10 + 4 * max(r["size"] for r in found)
    places = {}
    for r in found:
        places.setdefault(r.text, set()).add(r.shard)
    assert all(len(at) == 1 for text, at in places.items() if text != "everywhere") and len(places["everywhere"]) > 2
    same = spark.createDataFrame([(1, "a")] * 50, "doc_id long, text string")  # repeated rows can't be told apart
    assert shards.shard_by_bytes(same, 4).select("shard").distinct().count() == 1


def test_columns_with_working_names_are_kept(spark):
    frame = spark.createDataFrame([(1, "one two", "mine")], "doc_id long, text string, _text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r._text) for r in decontaminate.find_passages(frame, none).select("n_words", "_text").collect()] == [(2, "mine")]


def test_quality_rejects_outliers_only(spark):
    rng = random.Random(4)
    text = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + mark for _ in range(120))
    rows = [(k, text("" if k % 10 else "###"), "en", "s") for k in range(200)] + [(200, None, None, None), (201, "a b " * 20, "en", "s")]
    found = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {k for k, r in found.items() if not r.kept} == {*range(0, 200, 10), 200, 201}
    assert found[201].base_failed and found[200].n_words == 0


def test_quality_rejects_junk_that_is_much_of_a_group(spark):
    rng = random.Random(6)
    text = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + mark for _ in range(120))
    rows = [(k, text("###" if k % 5 < 2 else ""), "en", "s") for k in range(1500)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {k for k in range(1500) if k % 5 < 2}


def test_edited_counts_equal_full_counts():
    codec, rng = bpe.ByteCodec.load(bpe.vocabulary("byte_bpe_50k.tiktoken")), random.Random(5)
    make = lambda n: "".join(rng.choices(["a", "b", " ", "  ", "\n", "'ll", "1", "é", "word", "!!", "the "], k=n))
    for size in [0, 1, 5, 50, 600] * 20:
        text = make(size)
        tree = token_counts.CountTree(codec, text)
        for _ in range(5):
            start, removed, inserted = rng.randrange(len(text) + 1), rng.choice([0, 3, 40, 1000]), make(rng.choice([0, 4, 200]))
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert (tree.text, tree.tokens) == (text, len(codec.encode([text])[0]))


def test_operators_take_empty_tables(spark, documents):
    none = documents.where(F.lit(False))
    assert near_dup.near_duplicates(none).count() == 0
    assert shards.shard_by_bytes(none, 4).count() == 0
    assert quality.judge(none).count() == 0
    assert language.identify(documents, language.train(none)).where("lang_pred <> 'und'").count() == 0
    assert decontaminate.find_passages(documents, none.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").count() == 0
    path = shared_path(spark, "test-empty")
    token_files.write_tokens(none, path, bpe.vocabulary("word_bpe_49k.json"), end_id=1)
    assert token_files.checksums(spark, path).count() == 0
