"""Corpus operators against plain Python on small tables, odd rows included."""

import hashlib
import os
import random
import re
import struct
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from blotter.llm import jaccard_join, repeated_strings, vector_forest
from blotter.llm.bpe import encode
from blotter.llm.components import connected_components
from blotter.llm.jaccard_join import near_copies, one_of_each
from blotter.llm.key_filter import key_filter, may_hold
from blotter.llm.licenses import LICENSES, find_licenses, known_licenses
from blotter.llm.order_minhash import fingerprints, likeness, with_next
from blotter.llm.packing import optimal_boundaries, pack
from blotter.llm.personal_data import KINDS, find, fit_field, mask, plain_spans
from blotter.llm.repeated_strings import cut_repeated
from blotter.llm.resampling import fit_sampler, kth_largest
from blotter.llm.vector_forest import near_vectors
from blotter.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, kept string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, and odd ones; the third column has a clashing name."""
    rng = random.Random(5)
    base, passage = words(rng, 300), " ".join(words(rng, 60))
    found = [" ".join(base), " ".join(base), " ".join(base[:140] + ["x"] + base[141:]), " ".join(words(rng, 50)) + " " + passage + " end",
             passage + " " + " ".join(words(rng, 80)), None, "", " \t\n", "two words", "Two  WORDS", "é" * 150 + "a" * 700, "ab " * 3000]
    rows = [(i, t, "k") for i, t in enumerate(found)]
    return [*rows, rows[3], (None, "no id here at all", None), (None, None, None)]


def docs_of(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_archives_come_back_and_repeat_no_payload(spark, scratch):
    pages = [(1, "http://a/ b", "x" * 1500), (3, None, "x" * 1500), (2, "u", "x" * 1500), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", "é")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/a")
    rows = {r.page_id: r for r in read_archives(spark, f"{scratch}/a").collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert [(rows[i].record_type, rows[i].refers_to) for i in (1, 2, 3, 4)] == [("revisit", 3), ("revisit", 3), ("response", None), ("response", None)]
    for name in (n for n in os.listdir(f"{scratch}/a") if n.startswith("part-")):
        data = open(f"{scratch}/a/{name}", "rb").read()
        if data:
            magic, size = struct.unpack("<II", data[:8])
            assert magic == 0x184D2A5D
            reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size])).stream_reader(data, read_across_frames=True)
            assert reader.read().startswith(b"WARC/1.1\r\n")


def test_archives_hold_a_bounded_number_of_records(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(23)], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"{scratch}/bounded", most=5)
    files = spark.read.format("binaryFile").load(f"{scratch}/bounded").where("length > 0")
    assert files.count() == 5 and sorted(r.page_id for r in read_archives(spark, f"{scratch}/bounded").collect()) == list(range(23))


def test_near_copies_match_all_pairs(spark, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, _ in texts if i is not None}
    low = {i: min(j for j in sets if i == j or sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])) for i in sets}
    got = {r.doc_id: r for r in near_copies(docs_of(spark, texts)).collect() if r.doc_id is not None}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), low[i]) for i, s in sets.items()}
    kept = one_of_each(docs_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({*low.values()})
    assert kept.columns == ["doc_id", "text", "kept"]


@pytest.mark.parametrize("full", [False, True])
def test_repeated_strings_match_brute_force(spark, texts, monkeypatch, full):
    """Also where the filter of keys lets all rows through, as it does once a corpus fills it."""
    if full:
        plain = repeated_strings.key_filter
        monkeypatch.setattr(repeated_strings, "key_filter", lambda *args: plain(*args) | ~np.uint64(0))
    length, data = 200, [(i, (t or "").encode()) for i, t, _ in texts]
    seen = {}
    for _, t in data:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    expected = []
    for doc_id, t in data:
        gone = {j for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for j in range(i, i + length)}
        expected.append((str(doc_id), bytes(b for i, b in enumerate(t) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    got = [(str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in cut_repeated(docs_of(spark, texts)).collect()]
    assert sorted(got) == sorted(expected)


def test_the_filter_of_keys_grows_with_them(spark):
    """A filter that fills up lets nearly every row through to the shuffle."""
    keys = spark.range(3_000_000).select(F.xxhash64("id").alias("key"))
    bits = key_filter(keys, "key")
    others = spark.range(3_000_000, 3_100_000).select(F.xxhash64("id").alias("key"))
    assert may_hold(bits, np.asarray(keys.limit(100_000).toArrow()["key"])).all()
    assert may_hold(bits, np.asarray(others.toArrow()["key"])).mean() < 0.02


def test_vectors_link_at_the_given_cosine(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    rows = [*base, *(base[:60] + 0.2 * rng.normal(size=(60, 16))), base[0], base[0] * 2]
    table = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    table += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in table[:len(rows)]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    assert [got[i].n_links for i in range(len(rows))] == list(near.sum(1) - 1)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))
    assert got[360].component_id == got[361].component_id == 0 and not got[361].kept


def test_vectors_of_a_dense_group_link(spark):
    """Half of the vectors are distinct near copies of one, with cosines around 0.92."""
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(10_000, 64)) / 8
    unit[:5000] = 0.92 ** 0.5 * unit[-1] / np.linalg.norm(unit[-1]) + 0.08 ** 0.5 * unit[:5000]
    unit = (unit / np.linalg.norm(unit, axis=1)[:, None]).astype(np.float32)
    got = near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<float>")).collect()
    links = np.array([r.n_links for r in sorted(got)])
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    assert abs(links - true).sum() < 0.001 * true.sum()
    assert {r.component_id for r in got if true[r.vec_id]} == {0}


def test_leaves_too_large_for_the_sample_are_split_again(spark, monkeypatch):
    """Near pairs, and a dense group of distinct near copies, in a table far larger than the sample."""
    monkeypatch.setattr(vector_forest, "SAMPLE", 200)
    monkeypatch.setattr(vector_forest, "LEAF", 100)
    monkeypatch.setattr(vector_forest, "DEALT", 700)
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(6_000, 64)) / 8
    unit[:1000] = unit[1000:2000] + 0.03 * rng.normal(size=(1000, 64))
    unit[5000:] = 0.92 ** 0.5 * unit[-1] / np.linalg.norm(unit[-1]) + 0.08 ** 0.5 * unit[5000:]
    unit = (unit / np.linalg.norm(unit, axis=1)[:, None]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id long, embedding array<float>")
    links = np.array([r.n_links for r in sorted(near_vectors(table).collect())])
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    assert (links <= true).all() and links[:5000].sum() > 0.99 * true[:5000].sum() > 0
    assert links[5000:].sum() > 0.99 * true[5000:].sum()
    whole = table.where("vec_id < 5000").select(F.struct("vec_id").alias("key"), F.col("embedding").alias("vector"), F.lit(7).cast("long").alias("leaf"))
    parts = vector_forest.split_large(whole, 0.25 * (0.2 / 64) ** 0.5)
    sizes = [r["count"] for r in parts.groupBy("leaf").count().collect()]
    assert max(sizes) <= 200 and parts.select("key").distinct().count() == 5000


def test_boundaries_waste_least_padding(spark, texts):
    assert optimal_boundaries({2: 5, 3: 1, 9: 4, 10: 2}, 2) == [3, 10]
    assert optimal_boundaries({}, 3) == []
    rng = random.Random(6)
    for _ in range(200):
        lengths = {n: rng.randint(1, 9) for n in rng.sample(range(300), rng.randint(1, 9))}
        buckets = rng.randint(1, 5)

        def padding(ends):
            return sum(n * (min(e for e in ends if e >= length) - length) for length, n in lengths.items())

        every = [(*some, max(lengths)) for k in range(buckets) for some in combinations(sorted(lengths)[:-1], k)]
        found = optimal_boundaries(lengths, buckets)
        assert len(found) <= buckets and padding(found) == min(map(padding, every))
    rows = pack(docs_of(spark, texts), budget=1000, buckets=3).collect()
    assert len(rows) == len(texts) and all(r.n_tokens <= r.bucket_tokens for r in rows)
    for batch in {r.batch_id for r in rows}:
        held = [r.bucket_tokens for r in rows if r.batch_id == batch]
        assert len(held) == 1 or sum(held) <= 1000


def test_batches_are_full_and_padded_to_a_real_length(spark):
    rows = [(i, "w " * (129 if i < 400 else 1001), None) for i in range(410)]
    got = pack(spark.createDataFrame(rows, DOCS).repartition(20), budget=12_900, buckets=2).collect()
    assert {(r.n_tokens, r.bucket_tokens) for r in got} == {(129, 129), (1001, 1001)}
    assert len({r.batch_id for r in got}) == 5


def test_whole_licences_are_known_in_any_spelling(spark):
    changed = "Copyright (c) 2020 Made Up\n\n" + LICENSES["MIT"].lower().replace(", ", " -- ").replace("sublicense", "sub-licence")
    rows = [(1, changed, None), (2, LICENSES["MIT"] + " And more.", None), (3, None, None), (4, "...", None), (5, LICENSES["ISC"], None)]
    got = {r.doc_id: r.license for r in find_licenses(docs_of(spark, rows), known_licenses(spark)).collect()}
    assert got == {1: "MIT", 2: None, 3: None, 4: None, 5: "ISC"}


def test_licence_files_are_known_in_their_own_layout(spark):
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    rows = [(i, f.read_bytes().decode(), None) for i, f in enumerate(files)]
    rows += [(100 + i, text.replace("\n", "\r\n"), None) for i, text, _ in rows]
    got = {r.doc_id: r.license for r in find_licenses(docs_of(spark, rows), known_licenses(spark)).collect()}
    assert len(files) == 8 and got == {i: files[i % 100].stem for i, _, _ in rows}


def test_resampling_keeps_clean_texts_held_out(spark):
    """Made-up clean texts share a vocabulary; made-up junk is strewn with signs."""
    rng = random.Random(2)
    vocabulary = words(rng, 200)
    rows = [(i, " ".join(w + "$$$" * (i % 5 == 0) for w in rng.choices(vocabulary, k=60)), None) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0), None) for i in range(400)], "doc_id long, quality int, toxic int")
    sampler = fit_sampler(docs_of(spark, rows), labels)
    kept = {r.doc_id for r in sampler.sample(docs_of(spark, rows)).collect()}
    assert kept == {r.doc_id for r in sampler.decisions().where("kept").collect()}
    later = range(400, 600)
    assert np.mean([(i in kept) == (i % 5 != 0) for i in later]) > 0.95
    assert fit_sampler(docs_of(spark, rows), labels.limit(0)).sample(docs_of(spark, rows)).count() == 600
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 1, 7, 3, 9]], "x double")
    assert [kth_largest(values, "x", k) for k in (1, 2, 4, 6)] == [9, 7, 3, 1]


def test_field_finds_numbers_that_patterns_miss(spark):
    """All numbers and addresses are made up for the test."""
    card = "4111111111111111"
    rows = [(i, f"pay {card} or mail a{i}@b.example from 10.0.0.{i} call +1 (017) 555-77{i:02} on day {i}", None) for i in range(60)]
    rows += [(100, f"first {card} then {card} 4012888888881881 end", None), (101, None, None), (102, "", None), (103, "no data, 12 of 30", None)]
    rows += [(104, f"{card} 4012888888881881", None)]
    docs = docs_of(spark, rows)
    field = fit_field(docs)
    got = {r.doc_id: r.spans for r in find(docs, field).collect()}
    assert [s.kind for s in got[7]] == list(KINDS) and got[101] == got[102] == got[103] == []
    assert [(s.start, s.end, s.plain) for s in got[100]] == [(6, 22, True), (28, 44, False), (45, 61, False)]
    assert [(s.kind, s.start, s.end, s.plain) for s in got[104]] == [("card", 0, 16, False), ("card", 17, 33, False)]
    masked = {r.doc_id: r.text for r in mask(docs, field).collect()}
    assert masked[100] == "first [card] then [card] [card] end" and masked[104] == "[card] [card]" and masked[101] is None
    assert plain_spans("1" * 100_000 + "a" * 100_000) == []


def test_encoding_matches_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(3)
    odd = ["<|endoftext|>a<|startoftext|>", "ΟΔΟΣ İx ǅ ﬁ ½ ²3", "é a\x1cb\x85c d​e", "don't WE'LL 'S", "z" * 5000, "日本語 текст 🙂👍🏽"]
    odd += ["".join(rng.choices("aàB ß'1\n._sté<|>", k=80)) for _ in range(100)]
    rows = [*texts, *((1000 + i, t, None) for i, t in enumerate(odd))]
    expected = []
    for i, t, _ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        expected.append((str(i), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in encode(docs_of(spark, rows), path).collect()) == sorted(expected)


def test_fingerprints_follow_the_next_document(spark, texts):
    rows = {r.doc_id: r for r in with_next(docs_of(spark, texts[:12])).collect()}
    plain = {i: t or "" for i, t, _ in texts[:12]}
    for i, text in plain.items():
        after, half = plain[(i - 1) % 12], len(text) // 2
        assert rows[i].edited == text[:len(text) - half] + after[:half] and rows[i].n_chars == len(text)
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1 and rows[2].near_next > 0.8 > rows[3].near_next


def test_fingerprints_see_small_changes_without_white_space():
    """Made-up texts in a script without spaces, and a long code."""
    rng = random.Random(8)
    for letters in ("".join(map(chr, range(0x4E00, 0x4F00))), "0123456789abcdef"):
        text, other = ("".join(rng.choices(letters, k=420)) for _ in range(2))
        own, changed, far = fingerprints(pa.array([text, text[:200] + "!" + text[201:], other]))
        assert likeness(own, changed) > 0.9 and likeness(own, far) < 0.3


def test_near_copies_of_very_long_texts_are_compared_in_blocks(spark, monkeypatch):
    """Made-up texts of one family, some of them linked only through others."""
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 5_000)
    rng = random.Random(9)
    base, rows = words(rng, 1000), []
    for i in range(24):
        rows.append((i, " ".join(base), None))
        at = 40 * i
        base[at:at + 40] = words(rng, 40)
    got = {r.component_id for r in near_copies(docs_of(spark, rows)).collect()}
    assert got == {0}


def test_crowded_families_lose_no_link(spark, monkeypatch):
    """Made-up texts: a long chain of loosely similar ones, some with a near copy, and two large groups of near copies that the chain touches."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 12)
    rng = random.Random(3)
    base, rows, groups = words(rng, 200), [], {}

    def add(group: str, text: list[str]) -> None:
        groups.setdefault(group, []).append(len(rows))
        rows.append((len(rows), " ".join(text), None))

    for i in range(120):
        add(f"chain {i}", base)
        if i % 7 == 0:
            add(f"chain {i}", base[:-1] + ["end"])
        if i in (40, 80):
            for _ in range(50):
                at = rng.randrange(200)
                add(f"chain {i}", base[:at] + words(rng, 1) + base[at + 1:])
        base = base[80:] + words(rng, 80)
    dealt = []
    plain = jaccard_join.by_band
    monkeypatch.setattr(jaccard_join, "by_band", lambda *args: dealt.append(plain(*args)) or dealt[-1])
    got = {r.doc_id: r.component_id for r in near_copies(docs_of(spark, rows)).collect()}
    assert got == {i: members[0] for members in groups.values() for i in members}
    copies = dealt[0].selectExpr("explode(deals) deal").selectExpr("sum(deal.last - deal.first + 1)").first()[0]
    assert copies < jaccard_join.BANDS * len(rows)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, 60 + i) for i in range(9)] + [(99, 99), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), 50: 50, **dict.fromkeys(range(60, 69), 50), 99: 99}


@pytest.mark.parametrize("operator", [near_copies, one_of_each, cut_repeated, pack, with_next, lambda d: find(d, fit_field(d))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
