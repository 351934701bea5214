"""Corpus operators against brute force, round trips and other tokenizers. All texts built here are made up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import (
    host_rules, language, licences, mixing, near_dedup, packing, slots, text, token_counts, warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \t\n\x0b\f\r ", "one", "a b", "A B", "a\xa0b c d", "x " * 3000, "é ü ñ ß " * 8, "🤖", "a b c d e f g h " * 4]


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row and a row of nulls."""
    docs = documents(spark, ODD_TEXTS)
    return docs.unionByName(docs.where("doc_id = 6")).unionByName(
        spark.createDataFrame([(None, None, None, None, None)], SCHEMA)).checkpoint()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def measure_plainly(value):
    value = value or ""
    words, seen, repeated_lines, repeated = WORD.findall(value), set(), 0, set()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated.update(range(i, i + 8))
    for line in value.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", value)), repeated_lines, len(repeated)


def test_words_are_hashed_like_single_words(monkeypatch):
    words = ["a", "aa", "é", "b\x00", "longer-word", "a"]
    hashes = text.hash_words(" \n".join(words).encode()).tolist()
    assert hashes[0] == hashes[5] and len(set(hashes)) == 5
    monkeypatch.setattr(text, "_PART", 10)
    assert text.hash_words(" \n".join(words).encode()).tolist() == hashes


def test_quality_measures_match_brute_force(spark, sf0001, odd_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").unionByName(odd_docs)
    for row in host_rules.judge_documents(docs).collect():
        assert tuple(row[m] for m in host_rules.MEASURES) == measure_plainly(row.text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.kept and row.base_failed)


def test_a_bad_host_loses_its_good_documents_too(spark):
    fine = " ".join(f"word{i}" for i in range(50))
    rows = [(i, fine if i % 10 == 0 else "spam", "en", "bad", 0) for i in range(200)]
    rows += [(i, fine, "en", f"good{i % 9}", 0) for i in range(200, 600)] + [(600, "spam", "en", "tiny", 0)]
    judged = host_rules.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.source for r in judged if r.kept} == {f"good{i}" for i in range(9)}
    rates = {r.source: r.host_failure_rate for r in judged}
    assert rates["bad"] > 0.8 and rates["tiny"] < 1  # one failure says less than 180


def test_held_out_languages_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_languages_of_odd_texts(spark, odd_docs, no_docs):
    rows = language.identify(odd_docs, language.fit_languages(odd_docs)).collect()
    for row in rows:
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or ""))
        assert 0 <= row.score <= 1
    nothing = language.identify(odd_docs, language.fit_languages(no_docs))
    assert nothing.where("lang_pred != 'und' or not rejected").count() == 0


def test_languages_of_few_texts_are_learned_and_numbers_are_no_letters(spark):
    finnish = [f"tämä on suomenkielinen lause numero {w} ja se toistuu" for w in "yksi kaksi kolme neljä viisi".split()]
    rows = [(i, finnish[i % 5], "fi") for i in range(20_000)] + [(i, f"this is an english sentence with word{i}", "en") for i in range(500)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert set(model.languages) == {"fi", "en"}
    assert model.predict(["½ ² Ⅷ", "tämä lause"])["lang_pred"].tolist() == ["und", "fi"]


def test_pipeline_stages_keep_columns_ids_and_copies(spark, sf0001):
    """Rows without an id, repeated rows and columns named like results go through all stages."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"kept": F.lit("mine"), "score": F.lit(7), "n_words": F.lit("x")})
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 10 > 0, F.col("doc_id"))).checkpoint()
    left = {r.text for r in docs.collect()}
    for stage in (host_rules.good_documents, language.documents_in_known_languages, near_dedup.without_near_duplicates, mixing.mixed):
        for given in (docs.limit(0), docs):
            docs = stage(given).checkpoint()
            assert docs.columns == given.columns and docs.where("kept != 'mine' or score != 7 or n_words != 'x'").isEmpty()
        assert docs.where("doc_id is null").count() > 5 and {r.text for r in docs.collect()} <= left
    rows = packing.packed_texts(docs).collect()
    assert len(rows) == docs.count() and all(r.n_tokens == len(WORD.findall(r.text)) for r in rows)
    assert len({r.text for r in rows}) < len(rows)
    placed = packing.pack(docs, text.word_count(F.col("text")), tokens_per_batch=4096, keep=["text"]).collect()
    batches = {r.bucket_length: r.batch for r in sorted(placed, key=lambda r: r.batch or 0)}
    copies = Counter((r.text, r.batch) for r in placed if batches[r.bucket_length] >= 2)
    assert copies and max(copies.values()) == 1


def groups_plainly(docs, width):
    sets = {}
    for row in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        n = min(width, len(words))
        sets[row.doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, odd_docs, width):
    rng = random.Random(7)
    base = [str(rng.randrange(10_000)) for _ in range(120)]
    edited = [" ".join(str(rng.randrange(10_000)) if rng.random() < 0.03 else w for w in base) for _ in range(60)]
    docs = odd_docs.where("doc_id is not null").unionByName(
        documents(spark, edited + edited[:5]).withColumn("doc_id", F.col("doc_id") + 100))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width=width).collect()}
    assert found == groups_plainly(docs.collect(), width)


@pytest.mark.parametrize("shingles", [1_000_000, 2_000])
def test_long_lists_and_blocks_do_not_change_groups(spark, sf0001, monkeypatch, shingles):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rng = random.Random(9)
    base = [str(rng.randrange(10_000)) for _ in range(100)]  # copies on both sides of the limit
    edited = [" ".join(str(rng.randrange(10_000)) if rng.random() < 0.05 else w for w in base) for _ in range(150)]
    docs = docs.select("doc_id", "text").unionByName(documents(spark, edited).select(F.col("doc_id") - 1000, "text").toDF("doc_id", "text"))
    expected = groups_plainly(docs.collect(), 2)
    assert 1 < len({group for i, (_, group) in expected.items() if i < 0}) < 150
    monkeypatch.setattr(near_dedup, "SHORT_LIST", 3)
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", shingles)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert found == expected


def test_a_table_loaded_twice_keeps_one_row_per_document(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", "g h i j k l"]).unionByName(
        spark.createDataFrame([(None, "m n", "en", "s", 0)], SCHEMA))
    kept = near_dedup.without_near_duplicates(docs.unionByName(docs)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["0", "2", "None", "None"]


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([1.0, 4, 5, 9, 20, 21]), np.array([9, 1, 7, 2, 1, 3])

    def padded(ends):
        return sum(min(e for e in ends if e >= x) * n for x, n in zip(lengths, counts))

    from itertools import combinations

    best = min(padded([*cut, 21]) for cut in combinations(lengths[:-1], 2))
    found = packing.best_boundaries(lengths, counts, 3)
    assert padded(found) == best and len(found) == 3
    assert packing.best_boundaries(lengths[:1], counts[:1], 3) == [1]


def test_batches_keep_their_budget(spark, sf0001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").unionByName(odd_docs)
    rows = packing.packed(docs).collect()
    assert len(rows) == docs.count() and all(r.padding >= 0 for r in rows)
    assert all((r.batch is None) == (r.n_tokens == 0) for r in rows)
    for (length, _), n in Counter((r.bucket_length, r.batch) for r in rows if r.n_tokens).items():
        assert n == 1 or n * length <= 32_768
    assert packing.packed(no_docs).count() == 0


def test_running_totals_do_not_depend_on_slices(spark):
    from txnrisk.llm.running import running_total

    df = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), "id", F.lit(2).alias("v"))
    one, many = (running_total(df, ["g"], F.floor(F.col("id") / n), ["id"], "v", "sum") for n in (10_000, 7))
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))
    assert one.where("g is null").agg(F.max("sum")).first()[0] == 668


def test_the_mix_meets_its_targets(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                                  F.sum("size").alias("size"), F.max("source_size").alias("of")).collect()
    assert all(r.size == r.of and abs(r.taken - r.target) < 0.05 * r.target <= 0.15 * r.size for r in rows)
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    assert mixing.mix(odd_docs).where("taken > 3 * size").count() == 0
    assert mixing.mixed(no_docs).count() == 0
    assert mixing.capped_targets([10, 100, 0], [5, 1, 1], 110) == [30, 80, 0]


def test_shards_are_even_and_rebalancing_moves_little(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = slots.shard_documents(docs, scratch_dir).collect()
    places = {}
    for row in rows:
        places.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 40
    sizes = Counter()
    for row in rows:
        sizes[row.virtual_slot] += row["size"]
    assert slots.shard_documents(docs, scratch_dir, 41).first().map_version == 2
    first, second = slots.SlotMap.load(spark, scratch_dir, 1), slots.latest_map(spark, scratch_dir)
    moved = {s for s in first.shard_of if first.shard_of[s] != second.shard_of[s]}
    assert second.version == 2 and 0 < sum(sizes[s] for s in moved) < 0.06 * sum(sizes.values())


def test_licence_texts_and_mentions(spark):
    wrapped = licences.SENTENCES["mit-grant"].replace("(the", "\n(the").replace("rights to", "rights\nto") + ":\n\n" + licences.SENTENCES["mit-notice"] + "."
    texts = [wrapped, "Words.\nReleased under the MIT License.\nmore", "released under the mit license", "Unlicensed.", None, "",
             "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.", "The MIT License is short."]
    found = [r.licences for r in licences.with_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["MIT"], ["MIT"], ["MIT"], [], [], [], ["Apache-2.0", "CC-BY-NC-4.0"], []]


def test_licences_in_wrapped_comments_and_after_other_headers(spark):
    grant, notice = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-notice"]
    header = " * " + grant.replace("whom the Software", "whom the\n * Software").replace("the Software without", "the\n * Software without")
    texts = [f"/*\n{header}:\n *\n * {notice}.\n */", f"{notice}.\n\n{grant}:\n\n{notice}.", f"{notice}.\n\n{grant}:",
             "It was never\nreleased under the MIT License"]
    found = licences.with_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.licence for r in found] == ["MIT", "MIT", None, None]
    assert found[1].licence_sentences == ["mit-notice", "mit-grant"]


def test_licences_with_names_and_of_other_families(spark):
    """The holders and programs named here are made up."""
    assert all(re.search(licences.HINT, re.sub(r"licensed\|released\|distributed\|available", "released", s)) for s in licences.SENTENCES.values())
    bsd = ".\n".join(licences.SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary"))
    gnu = ("{} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}\nPublic License as published by the "
           "Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.")
    eclipse = "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License {}\nwhich {} https://www.eclipse.org/legal/"
    cases = {
        bsd + ".\nNeither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.": "BSD-3-Clause",
        bsd + ".": "BSD-2-Clause",
        gnu.format("This library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        gnu.format("Sample Tool", "Affero General", "3"): "AGPL-3.0-or-later",
        gnu.format("This program", "General", "2"): "GPL-2.0-or-later",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        eclipse.format("2.0", "is available at"): "EPL-2.0",
        eclipse.format("v1.0", "accompanies this distribution, and is available at"): "EPL-1.0",
        "# SPDX-License-Identifier: LGPL-3.0-only\nimport os": "LGPL-3.0-only",
        "This project is licensed under the terms of the Mozilla Public License 2.0.": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "The Eclipse Public License 2.0 is long.": None,
    }
    found = licences.with_licences(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.licence for r in found] == list(cases.values())


def test_archives_return_every_page(spark, scratch_dir):
    pages = [(i, "http://x.example/a b\n", f"<p>{i % 7}</p>" * 30) for i in range(50)]
    pages += [(50, None, None), (51, "u", ""), (52, "u", "short"), (53, "u", "short"), (54, "u", "é\r\n\r\n" * 99)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), scratch_dir + "/a", "2025-01-01T00:00:00Z")
    rows = {r.page_id: r for r in warc.read_archives(spark, scratch_dir + "/a").collect()}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, _, h in pages}
    assert all(r.refers_to == (i % 7 if 7 <= i < 50 else None) for i, r in rows.items())
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in rows.values())


def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for given in (scores, {piece: -float(len(piece)) for piece in scores}):  # the second is full of ties
        bytes_ = [(f"<0x{i:02X}>", max(given.values())) for i in range(256)]
        exact = Tokenizer(models.Unigram([("<unk>", max(given.values())), *given.items(), *bytes_], unk_id=0, byte_fallback=True))
        exact.pre_tokenizer = pre_tokenizers.Metaspace()
        for row in token_counts.with_token_counts(odd_docs, given).collect():
            assert row.n_tokens == len(exact.encode(row.text or "").ids)
