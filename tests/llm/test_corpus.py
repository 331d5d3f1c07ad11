"""Corpus preparation on small rows made up here, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import multimodel.llm.language_model as lm
from multimodel.llm import (components, licenses, mixing, near_duplicates, nearest_vectors, packing,
                            quality_classifier, quality_rules, repeated_passages, url_filter)
from multimodel.llm.texts import map_texts

SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def rows():
    """Words from a small stock, with copies, near copies, a shared passage and odd texts."""
    draw = random.Random(3)
    stock = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(stock, k=draw.randint(30, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(stock, k=60))
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].upper(), texts[3] + "\n" + passage,
              passage + " " + texts[4], "", None, " \t\n", "one two", "One two", "word " * 5000]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_passages_equal_brute_force(docs, rows):
    spans = {r["doc_id"]: r["spans"] for r in repeated_passages.repeated_spans(docs).collect()}
    seen: set[bytes] = set()
    for doc, text, *_ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        left = bytes(b for b, g in zip(raw, gone) if not g)
        assert repeated_passages.remaining(raw, spans.get(doc, [])) == left
    kept = repeated_passages.remove_repeats(docs)
    assert kept.columns == docs.columns and {40, 41}.isdisjoint(r["doc_id"] for r in kept.collect())


def test_a_common_line_in_many_texts(spark):
    """The line of 60 bytes is too short to go, but with the bytes that follow it some passages repeat."""
    line, tails = "a line that very many of these invented texts have in common", [f"{k} " * 60 for k in range(7)]
    texts = [f"{i} opens text {i * 7919}. {line} {tails[i % 7][:30 + i % 5]}{i * 104729} ends {i}" * 2 for i in range(1500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    spans = {r["doc_id"]: r["spans"] for r in repeated_passages.repeated_spans(frame).collect()}
    seen: set[bytes] = set()
    for doc, text in enumerate(texts):
        raw, gone = text.encode(), bytearray(len(text))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        assert repeated_passages.remaining(raw, spans.get(doc, [])) == bytes(b for b, g in zip(raw, gone) if not g)


def test_near_duplicates_equal_brute_force(docs, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [(found[i]["n_shingles"], found[i]["component_id"]) for i in range(len(rows))] == [
        (len(s), r) for s, r in zip(sets, root)]
    assert near_duplicates.keep_one(docs).count() == len(set(root))


@pytest.mark.parametrize("percent, changed", [(80, [4]), (40, [15, 16, 17])])
def test_lower_thresholds_link_pairs_close_to_them(spark, percent, changed):
    draw, texts = random.Random(6), []
    for i in range(300):
        own = [f"w{i}k{k}" for k in range(204)]
        texts.append((2 * i, " ".join(own)))
        for k in range(draw.choice(changed)):
            own[10 + 12 * k] = "other"  # changes five of 200 shingles
        texts.append((2 * i + 1, " ".join(own)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["doc_id"] for r in near_duplicates.keep_one(frame, percent=percent).collect()} == set(range(0, 600, 2))
    if percent == 80:
        assert corpus_pipeline.drop_near_duplicates(spark, frame, "").count() == 300
        assert near_duplicates.keep_one(frame).count() == 600


def test_many_near_copies_stay_linked(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(700):
        own = list(words)
        own[draw.randrange(150)] = own[draw.randrange(150)] + f"x{i}"
        texts.append((i, " ".join(own)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r["component_id"] for r in found.select("component_id").distinct().collect()] == [0]


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = {r["node"]: r["root"] for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(1, 300)}


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2500, "a").when(F.col("id") < 2900, "b").alias("source"),
        (F.col("id") % 50 + 1).alias("size"))
    found = mixing.with_copies(rows, F.col("size"))
    assert found.where("copies > 3 or copies < 0").isEmpty()
    sums = found.groupBy("row.source").agg(F.first("target").alias("t"), F.sum(F.expr("copies * size")).alias("n"))
    assert all(abs(r["n"] - r["t"]) <= 51 for r in sums.collect())
    targets = sorted(r["t"] for r in sums.collect())
    assert sum(targets) == pytest.approx(rows.agg(F.sum("size")).first()[0])
    assert sorted(map(tuple, found.select("row.doc_id", "copies").collect())) == sorted(
        map(tuple, mixing.with_copies(rows.repartition(3), F.col("size")).select("row.doc_id", "copies").collect()))


def test_best_fit_places_every_piece_once():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    bins, offsets = packing.best_fit(lengths, 100)
    for b in range(bins.max() + 1):
        own = np.argsort(offsets[bins == b])
        sizes = lengths[bins == b][own]
        assert (offsets[bins == b][own] == np.cumsum(sizes) - sizes).all() and sizes.sum() <= 100
    assert bins.max() + 1 <= np.ceil(lengths.sum() / 100) * 1.05 + 1


def test_pieces_hold_the_tokenizers_own_ids(spark, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [r[1] for r in rows] + ["It's 42nd, isn't it?! <|endoftext|> ok", "ÀB\u0301c\u00a0d…e,f\x1cg"]
    found = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    ids: dict[int, list] = {}
    for r in found.orderBy("doc_id", "piece").collect():
        assert 0 < r["length"] <= packing.CAPACITY and r["start"] == len(ids.get(r["doc_id"], []))
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    for i, text in enumerate(texts):
        assert ids[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_packed_sequences_hold_all_tokens(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = {(r["doc_id"], r["piece"]): r["ids"] for r in packing.token_pieces(docs, path).collect()}
    packed = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    assert {(r["doc_id"], r["piece"]): bytes(r["ids"]) for r in packed} == ids and len(packed) == len(ids)
    sequences: dict[int, bytes] = {}
    for r in packed:
        assert len(sequences.get(r["sequence_id"], b"")) == 4 * r["offset"]
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], b"") + r["ids"]
    assert max(map(len, sequences.values())) <= 4 * packing.CAPACITY


def test_language_model_is_a_distribution(spark, docs):
    model = lm.train(lm.count(docs, order=3)[0], 3)
    contexts = [int.from_bytes(c, "big") << 8 for c in (b"abc", b"\n\n\n", b"zzz", b" ab")]
    asked = spark.createDataFrame([(c + b,) for c in contexts for b in range(256)], "value long")
    sums = lm.log_probabilities(model, asked).groupBy(F.shiftright("value", 8)).agg(F.sum(F.pow(F.lit(10.0), "log")))
    assert [r[1] for r in sums.collect()] == pytest.approx([1.0] * len(contexts))


def test_language_model_scores_do_not_depend_on_what_tasks_hold(docs):
    training = docs.where("doc_id % 3 > 0")
    counts = lm.count(training, order=3)[0]
    found = [{r["doc_id"]: r["score"] for r in lm.score(docs, lm.train(counts, 3, most)).collect()}
             for most in (0, 50, 1_000_000)]
    assert found[0] == pytest.approx(found[2]) and found[1] == pytest.approx(found[2])
    assert found[0][46] == found[0][47] == found[0][48] and max(found[0].values()) < 0
    untrained = lm.score(docs.where("text = ''"), lm.train(counts.limit(0), 3)).first()
    assert untrained["score"] == pytest.approx(-np.log10(256)) and untrained["source"] == "s1"


def test_classifier_learns_and_scores_odd_texts(spark):
    rows = [(i, ("BUY NOW!! " if i % 3 == 0 else "a calm line about trees ") * (i % 5 + 1), int(i % 3 > 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality_classifier.fit(frame.where("doc_id < 200"))
    scored = quality_classifier.score(frame.where("doc_id >= 200"), weights).collect()
    assert all((r["score"] > 0.5) == (r["label"] == 1) for r in scored)
    odd = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert len({r["score"] for r in quality_classifier.score(odd, weights).collect()}) == 1
    assert not quality_classifier.fit(frame.limit(0)).any()


def test_rules_keep_clean_texts_and_drop_marked_ones(spark):
    clean = "The river runs past the mill and the old stone bridge near town number %d in the valley below"
    rows = [(i, clean % i) for i in range(300)] + [(i, " ".join(f"w{i}k{k}$$$" for k in range(30))) for i in range(300, 330)]
    measured = map_texts(spark.createDataFrame(rows, "doc_id long, text string"), quality_rules.measure, quality_rules.MEASURES)
    found = {r["doc_id"]: r["accepted"] for r in quality_rules.judge(measured).collect()}
    assert all(found[i] == (i < 300) for i in found)
    assert quality_rules.judge(measured.limit(0)).isEmpty()


@pytest.mark.parametrize("symbols, lines", [(8, 60), (30, 30), (60, 8)])
def test_rules_drop_each_kind_of_junk_whatever_its_share(spark, symbols, lines):
    clean = "The river runs past the mill and the old stone bridge near town number %d in the valley below"
    texts = [clean % i for i in range(1500)]
    texts += [" ".join(f"word{i}k{k}$$" for k in range(30)) for i in range(symbols)]
    texts += ["\n".join([f"a line number {i}"] * 9) + "!" * 40 for i in range(lines)]
    measured = map_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                         quality_rules.measure, quality_rules.MEASURES)
    found = {r["doc_id"]: r["accepted"] for r in quality_rules.judge(measured).collect()}
    assert all(found[i] == (i < 1500) for i in found)


def test_measures_of_quality_equal_plain_counts(spark, docs, rows):
    texts = [r[1] or "" for r in rows] + ["a b\na b\n\n \na  b\n", "one two three four five six seven eight " * 3 + "nine # $"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in map_texts(frame, quality_rules.measure, quality_rules.MEASURES).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            covered.update(range(k, k + 8) if often[window] > 1 else ())
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_rules_keep_clean_texts_in_other_scripts(spark):
    clean = ["Река течёт мимо старой мельницы и каменного моста рядом с городом номер %d в широкой долине",
             "Το ποτάμι περνά από τον παλιό μύλο και τη γέφυρα κοντά στην πόλη %d στην κοιλάδα",
             "يمر النهر بجانب الطاحونة القديمة والجسر الحجري قرب المدينة رقم %d في الوادي",
             "नदी पुरानी चक्की और पत्थर के पुल के पास से शहर %d की घाटी में बहती है",
             "这条河流经过古老的磨坊和石桥,靠近山谷里的第%d座城市。人们每天早上都到河边散步,看看水面上的船只。"]
    english = "The river runs past the mill and the old stone bridge near town number %d in the valley below"
    rows = [(i, (clean[i % 5] if i < 50 else english) % i) for i in range(500)]
    rows += [(i, " ".join(f"w{i}k{k}$$$" for k in range(30))) for i in range(500, 530)]
    rows += [(530, "РЕКА ТЕЧЁТ МИМО СТАРОЙ МЕЛЬНИЦЫ")]
    measured = map_texts(spark.createDataFrame(rows, "doc_id long, text string"), quality_rules.measure, quality_rules.MEASURES)
    found = {r["doc_id"]: r for r in quality_rules.judge(measured).collect()}
    assert all(found[i]["accepted"] == (i < 500) for i in range(530))
    assert found[530]["n_upper"] == found[530]["n_letters"] == 27


def test_url_rules_and_models(spark):
    urls = [(i, f"https://site{i % 9}.example.com/en/{i}") for i in range(90)]
    urls += [(100 + i, f"http://casino-{i}.example.com/x") for i in range(20)]
    urls += [(200, None), (201, "no url"), (202, "https://A.Example.NET/en/1?x"), (203, "ftp://net"), (204, "x://b.org/fr/")]
    found = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert len(found) == len(urls)
    assert all(found[i]["verdict"] == "allow" for i in range(90))
    assert all(found[100 + i]["verdict"] == "block" for i in range(20))
    assert (found[202]["host"], found[202]["path"], found[202]["rule"]) == ("a.example.net", "/en/1", "example.net/en/")
    assert found[203]["rule"] is None and found[204]["verdict"] == "allow" and found[201]["host"] == ""


def test_url_models_know_other_spellings(spark):
    """Invented URLs: none of the blocked ones below holds a listed word on its own."""
    urls = [(i, f"https://{w}-{i}.example.com/en/{i}") for i, w in enumerate(["garden", "river", "school", "market"] * 60)]
    urls += [(1000 + i, f"http://{w}-{i}.example.com/x") for i, w in enumerate(["casino", "free-casino", "best-pills"] * 20)]
    urls += [(2000 + i, f"http://{w}{i}.example.com/x") for i, w in enumerate(["casinos", "mycasino", "bestpills", "casinno"] * 5)]
    urls += [(3000 + i, f"https://{w}{i}.example.com/en/{i}") for i, w in enumerate(["gardens", "rivers", "schools"] * 5)]
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge(spark.createDataFrame(urls, "page_id long, url string")).collect()}
    assert all(found[i] == "allow" for i in found if i < 1000 or i >= 3000)
    assert sum(found[i] == "block" for i in found if 2000 <= i < 3000) >= 16


def test_nearest_vectors_recall(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((3000, 16))
    vectors[1000:1400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(frame, frame.where("vec_id % 100 = 0"), k=10, block=1000).collect()
    hits = 0
    for q in range(0, 3000, 100):
        products = vectors @ vectors[q]
        products[q] = -np.inf
        best = np.lexsort((np.arange(3000), -products.round(9)))[:10]
        hits += len(set(best.tolist()) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert hits >= 0.9 * 300


def test_equal_vectors_come_in_the_order_of_their_ids(spark):
    vector = np.random.default_rng(1).standard_normal(16).tolist()
    frame = spark.createDataFrame([(i, vector) for i in range(1200)], "vec_id long, embedding array<double>").repartition(4)
    found = nearest_vectors.nearest(frame, frame.where("vec_id in (0, 7, 900)"), k=5, block=500).collect()
    assert {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 7, 900)} == {
        0: [1, 2, 3, 4, 5], 7: [0, 1, 2, 3, 4], 900: [0, 1, 2, 3, 4]}
    assert len({r["score"] for r in found}) == 1


def test_tables_may_hold_the_names_of_results(spark, docs):
    clashing = docs.where("doc_id < 3").selectExpr(
        "*", "1 as spans", "2 as n_words", "3 as quality", "4 as votes", "5 as component_id", "6 as size", "7 as copies",
        "8 as `row`", "9 as target", "10 as sequence_id", "11 as piece", "12 as label", "13 as License", "14 as `group`",
        "15 as Length")
    weights = np.zeros(2**quality_classifier.BITS + 1, np.float32)
    for same in (repeated_passages.remove_repeats, near_duplicates.keep_one, mixing.mix,
                 lambda df: quality_classifier.keep(df, weights, 0.5)):
        assert same(clashing).columns == clashing.columns and not same(clashing).isEmpty()
    scored = quality_classifier.score(clashing, weights)
    assert scored.columns.count("score") == 1 and scored.first()["score"] == 0.5
    judged = quality_rules.judge(map_texts(clashing, quality_rules.measure, quality_rules.MEASURES))
    assert judged.count() == 3 and judged.columns.count("quality") == 1
    assert licenses.scan(clashing).columns.count("license") == 1 and "License" not in licenses.scan(clashing).columns
    pieces = packing.token_pieces(clashing, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert packing.pack(pieces.checkpoint()).select("length", "group", "offset").count() == 3
    pages = clashing.selectExpr("*", "'http://a.b/c' as url", "1 as host", "2 as verdict", "3 as ratio")
    assert {r["host"] for r in url_filter.judge(pages).collect()} == {"a.b"}


def test_license_notices_are_found_in_place(spark):
    notice = licenses.TEMPLATES["MIT"]
    texts = [f"Some words.\n{notice}\nMore words, under the tree.", notice + " " + notice, "the under the license", None, ""]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = sorted((r["doc_id"], r["start"], r["end"]) for r in found if r["license"] == "MIT")
    size = len(notice) - 1  # without the full stop
    assert spans == [(0, 12, 12 + size), (1, 0, size), (1, size + 2, 2 * size + 2)]


def test_sentences_about_something_else_are_no_notices(spark):
    texts = ["He studied under the professor at MIT before getting a pilot license.",
             "Traders are licensed under the rules of the ISC and show its license.",
             "The film was released under the MIT roof with a license to thrill.",
             "She was released under the MIT program.", "Licensed under the terms of the MIT License."]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(4, "MIT")]


def test_license_notices_hold_the_name_of_the_license(spark):
    texts = ["Released under the BSD License.", "Licensed under CC BY-SA 4.0.", "Licensed under the Apache License, Version 1.1.",
             "Released under the BSD License. Released under the MIT License."]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    wrong = {(0, "MIT"), (1, "CC-BY-NC-4.0"), (2, "Apache-2.0")}
    assert wrong.isdisjoint((r["doc_id"], r["license"]) for r in found)
    assert [(r["start"], r["end"]) for r in found if r["doc_id"] == 3] == [(32, 62)]


def test_full_license_texts_and_usual_headers(spark):
    full = {name: text for name, text in licenses.all_templates() if len(text) > 500}
    texts = [(name, f"Read me first, and the rest of it.\nCopyright 2020 A. Writer\n{text}\nThe end of the file.")
             for name, text in full.items()]
    texts += [("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
              ("LGPL-3.0", "You can change it under the terms of the GNU Lesser General Public License as published by the Free "
               "Software Foundation, either version 3 of the License, or (at your option) any later version.")]
    found = licenses.scan(spark.createDataFrame(texts, "name string, text string")).collect()
    assert {"MIT", "ISC", "CC0-1.0", "Unlicense", "BSD-2-Clause"} <= set(full)
    assert sorted((r["name"], r["license"]) for r in found) == sorted((name, name) for name, _ in texts)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repeated_passages.repeated_spans(none).isEmpty() and near_duplicates.near_duplicates(none).isEmpty()
    assert mixing.mix(none).isEmpty() and licenses.scan(none).isEmpty()
    assert packing.packed_documents(none).isEmpty() and url_filter.judge(none.withColumn("url", F.lit(""))).isEmpty()
    vectors = none.selectExpr("doc_id as vec_id", "array(1.0D) as embedding")
    assert nearest_vectors.nearest(vectors, vectors).isEmpty()
    assert hashlib.sha256(repeated_passages.remaining(b"", [])).hexdigest().startswith("e3b0")
