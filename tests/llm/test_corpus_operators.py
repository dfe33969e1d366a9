"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.llm import decontamination, language, mixing, near_duplicates, personal_data
from lakeshore.llm import quality, repeats, secrets, sharding, top_k

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"


def _text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, a shared passage, and odd ones."""
    rng = random.Random(5)
    base, passage = [_text(rng, 300) for _ in range(6)], _text(rng, 70)
    edited = [b.split() for b in base for _ in range(3)]
    for words in edited:
        for at in rng.sample(range(300), 4):
            words[at] = "edited"
    mixed = [f"{_text(rng, 40)} {passage} {_text(rng, 40)}" for _ in range(10)]
    return base + base[:2] + [" ".join(w) for w in edited] + mixed + [None, "", " \n", "one two", "é 💥 ß", _text(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], [None, "b", "a", "a"][i % 4], None if i % 7 == 0 else len(t or ""), "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "no key", None, None, None, None)], SCHEMA).cache()


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert set(got) == set(range(len(texts)))
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := WORD.findall(t or "")) else set() for t in texts]
    for i, a in enumerate(grams):
        for j, b in enumerate(grams[:i]):
            similar = len(a & b) / max(1, len(a | b))
            if similar >= 0.85 or similar < 0.6 and texts[i] != texts[j]:
                assert (got[i] == got[j]) == (similar >= 0.85), (i, j, similar)


def test_edited_copies_meet_through_their_original(spark):
    rng = random.Random(2)
    original = _text(rng, 400).split()
    copies = [list(original) for _ in range(30)]
    for words in copies:
        for at in rng.sample(range(400), 6):
            words[at] = _text(rng, 1)
    rows = [(i, " ".join(w)) for i, w in enumerate([*copies, original])]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.class_id for r in classes.collect()} == {0}


def test_all_similar_texts_that_share_a_band_are_joined(spark):
    rng = random.Random(3)
    rows = []
    for family in range(40):
        original = _text(rng, 200).split()
        for _ in range(12):
            words = list(original)
            for at in rng.sample(range(200), 3):
                words[at] = "edited"
            rows.append((len(rows), family, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id int, family int, text string")
    weigh = near_duplicates.Weigher(near_duplicates.document_frequencies(docs))
    signed = docs.withColumn("bands", near_duplicates._signature(weigh)("text")["bands"]).cache()
    pairs = signed.alias("a").join(signed.alias("b"), "family").where(
        "a.doc_id < b.doc_id and arrays_overlap(a.bands, b.bands)").select(
        "a.doc_id", F.col("b.doc_id").alias("other"), near_duplicates._similarity(weigh)("a.text", "b.text").alias("s"))
    want = list(range(len(rows)))
    for a, b, similarity in pairs.collect():
        if similarity >= near_duplicates.SIMILARITY and want[a] != want[b]:
            least, most = sorted((want[a], want[b]))
            want = [least if c == most else c for c in want]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(want))


def test_repeated_passages_match_window_search(docs, texts):
    first: dict[tuple, int] = {}
    words = [WORD.findall(t or "") for t in texts]
    for i, w in enumerate(words):
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at:at + 50]), i)
    rows = {r.doc_id: r for r in repeats.without_repeats(docs).collect() if r.doc_id is not None}
    for i, w in enumerate(words):
        drop = {k for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for k in range(at, at + 50)}
        assert rows[i].text == " ".join(x for k, x in enumerate(w) if k not in drop)
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(drop))


def test_decontamination_finds_planted_items(spark, docs, texts):
    rng = random.Random(9)
    items = [(1, " ".join(texts[0].split()[100:130]), None), (2, texts[1][:80], texts[1][81:160]),
             (3, _text(rng, 30), None), (4, None, None), (None, "x", None)]
    table = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    hits = docs.select("doc_id", F.explode(decontamination.benchmark_hits(F.col("text"), table)).alias("h"))
    found = {(r.doc_id, r.h.item_id) for r in hits.collect()}
    assert {(0, 1), (6, 1), (1, 2), (7, 2)} <= found and not {i for _, i in found} - {1, 2}


def test_decontamination_ignores_case_and_attached_punctuation(spark):
    # Made-up questions for this test.
    items = [(1, "Welche Straße führt (von Köln) nach Süden?", None), (2, "what is 7 - 4, written as a word?", None)]
    texts = ["xx WELCHE STRASSE FÜHRT VON KÖLN NACH SÜDEN xx", "xx What is '7 - 4' written as a word xx", "-" * 200_000]
    table = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    docs = spark.createDataFrame([*enumerate(texts, 1)], "doc_id int, text string")
    hits = docs.select("doc_id", decontamination.benchmark_hits(F.col("text"), table)["item_id"].alias("items"))
    assert {r.doc_id: r["items"] for r in hits.collect()} == {1: [1], 2: [2], 3: []}


def test_top_k_matches_full_sort(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 8))] + [[0.5] * 8] * 40
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [1.0] * 3)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id bigint, e array<double>").select(
        "vec_id", top_k.integer_vector(F.col("e")).alias("vector"))
    got = top_k.top_k(rows, rows.where("vec_id % 50 = 0"), 5).collect()
    ids = np.array([*range(340), 903])
    x = np.floor(256 * np.array([*vectors, [1.0] * 3 + [0.0] * 5]))
    x[-1, 3:] = 0
    want = set()
    for q in range(0, 340, 50):
        score = x @ x[q]
        best = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:5]
        want |= {(q, r + 1, int(ids[j]), int(score[j])) for r, j in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert top_k.top_k(rows.limit(0), rows, 5).count() == 0


def test_shards_are_even_and_the_curve_is_continuous(spark, docs):
    rows = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], 4, "doc_id").collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    grid = spark.range(512).select(F.array(*[F.expr(f"cast(shiftright(id, {3 * i}) & 7 as int)") for i in range(3)]).alias("p"))
    path = sorted((r.c, r.p) for r in grid.select("p", sharding.curve_index(F.col("p"), 3, 3).alias("c")).collect())
    assert [c for c, _ in path] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(path, path[1:]))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs, mixing.curriculum(docs)).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses, numbers and names for this test.
    cases = {"mail a@b.example, ip 10.0.0.256 or 10.0.0.25": "email:5:16,ip:35:44",
             "💥 4539 1488 0343 6467 and 4539148803436468": "card:2:21",
             "+1 (523) 555-1055": "phone:0:17", "iban GB82 WEST 1234 5698 7654 32": "iban:5:32",
             "ssn 123-45-6789": "national_id:4:15", "code 123-45-6789": "", "": ""}
    table = spark.createDataFrame([(t,) for t in [*cases, None]], "text string")
    spans = personal_data.personal_data(F.col("text"))
    listed = personal_data.listed(spans, [k.name for k in personal_data.KINDS])
    got = {r.text: (r.found, r.clean) for r in table.select(
        "text", listed.alias("found"), personal_data.redact(F.col("text"), spans).alias("clean")).collect()}
    assert {t: found for t, (found, _) in got.items() if t is not None} == cases
    assert got[None] == ("", None) and got["ssn 123-45-6789"][1] == "ssn <national_id>"


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up sentences around the published example numbers.
    cases = {"IBAN DE89370400440532013000 Bitte": "5:27", "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "5:32",
             "IBAN GB82WEST12345698765432 12 May": "5:27", "DE12 34 DE89 3704 0044 0532 0130 00": "8:35",
             "NO93 8601 1117 947 MT84 MALT 0110 0001 2345 MTLC AST0 01S": "0:18,19:57",
             "DE89370400440532013000X": "", "DE89 3704 0044 0532 0130 01 X": ""}
    table = spark.createDataFrame([(t,) for t in cases], "text string")
    spans = F.filter(personal_data.personal_data(F.col("text")), lambda s: s["kind"] == "iban")
    got = {r.text: ",".join(f"{s.start}:{s.end}" for s in r.spans) for r in table.select("text", spans.alias("spans")).collect()}
    assert got == cases


def test_secrets_and_their_trigram_queries(spark):
    # Made-up credentials for this test.
    cases = {"Api_Key = 'abcdef1' token=abc": ["assign"], "xAKIA" + "Z" * 16: ["access"], "0f" * 12: ["hex"], "plain": []}
    table = spark.createDataFrame([*enumerate(cases), (None, "password: hunter22"), (9, None)], "doc_id int, text string")
    got = {r.text: [s.kind for s in r.secrets] for r in secrets.with_secrets(table).collect()}
    assert got == cases | {"password: hunter22": ["assign"], None: []}
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("ab(cd|ce)x*") == [[frozenset({"abc", "bcd"}), frozenset({"abc", "bce"})]]


def test_language_on_held_out_rows(spark, sf_mid):
    rows = language.document_languages(spark, sf_mid).join(
        spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    none = language.fit(spark.createDataFrame([], "text string, lang string"))
    odd = spark.createDataFrame([("12 !",), (None,), ("abc",)], "text string")
    assert {r[0] for r in odd.select(language.identify(F.col("text"), none)["language"]).collect()} == {"und"}


def test_ambiguous_texts_leave_and_clean_ones_stay(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up random letters for this test, in no language.
    noise = spark.createDataFrame([(-i, "".join(random.Random(i).choices("bcdfghjklmnpqrstvwxz ", k=600)), None)
                                   for i in range(1, 41)], docs.schema)
    kept = corpus_pipeline.known_language(spark, docs.union(noise), sf_mid)
    lettered = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert kept.where("doc_id >= 0").count() >= 0.995 * lettered
    assert kept.where("doc_id < 0").count() <= 20
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, sf_mid).count() == lettered


def test_resampling_prefers_good_documents(spark, sf_mid):
    rows = quality.document_resampling(spark, sf_mid)
    assert rows.where("selected").count() == int(rows.count() * quality.KEEP)
    share = rows.join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").groupBy("quality").agg(
        F.avg(F.col("selected").cast("int"))).collect()
    share = dict(map(tuple, share))
    assert share[1] > 0.9 and share[0] < 0.1
