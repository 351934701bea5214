"""Full sequences, spelling variants and row proofs. All texts built here are made up."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import full_sequences, manifest, spelling

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, start string, rank int, key string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, "s", "en", 0, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def test_sequences_hold_every_token_once(spark, sf0001, vocabulary):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(vocabulary + ".json")
    odd = documents(spark, [None, "", " " * 200_000, "word " * 9000, "x" * 20_000, "é🤖<|endoftext|>", "same", "same"])
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(
        odd.select(F.col("doc_id") - 100, "text").toDF("doc_id", "text"))
    packed = full_sequences.pack_pieces(full_sequences.token_pieces(docs, vocabulary)).checkpoint()
    rows = packed.collect()
    texts = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert row.start == len(texts.setdefault(row.doc_id, [])) and row.length == len(ids) and (row.piece == 0 or len(ids) == 2048)
        texts[row.doc_id] += ids
    assert texts == {r.doc_id: exact.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    held = {r.sequence_id: np.frombuffer(r.ids, dtype="<u4") for r in full_sequences.sequences(packed).collect()}
    assert all(held[r.sequence_id][r.offset : r.offset + r.length].tobytes() == bytes(r.ids) for r in rows)
    assert sum(map(len, held.values())) == sum(r.length for r in rows) and max(map(len, held.values())) <= 2048
    assert len(held) <= math.ceil(sum(r.length for r in rows) / 2048) + 1


def test_a_combination_is_the_fullest():
    rng = random.Random(5)
    for _ in range(200):
        left = dict(sorted(((rng.randrange(3, 40), rng.randrange(1, 4)) for _ in range(5)), reverse=True))
        longest, *others = [length for length, n in left.items() for _ in range(n)]
        sums = {0}
        for length in others:
            sums |= {s + length for s in sums}
        chosen = full_sequences.fullest_combination(left, 60)
        assert all(copies <= left[length] for length, copies in chosen.items()) and chosen[longest]
        assert sum(length * n for length, n in chosen.items()) == longest + max(s for s in sums if s <= 60 - longest)


def test_a_plan_uses_each_piece_once_and_stays_short():
    counts = {length: 1_000_000_007 // length for length in range(1, 400)}
    plan = full_sequences.plan_sequences(counts, 400)
    used = {}
    for repeats, chosen in plan:
        for length, copies in chosen.items():
            used[length] = used.get(length, 0) + repeats * copies
    assert used == counts and len(plan) < 400 * 31
    assert sum(r for r, _ in plan) <= 1.001 * sum(length * n for length, n in counts.items()) / 400 + 1


def test_packing_nothing_and_many_copies(spark, vocabulary):
    assert full_sequences.pack_pieces(full_sequences.token_pieces(documents(spark, []), vocabulary)).count() == 0
    copies = documents(spark, ["one two three"]).crossJoin(spark.range(3000)).drop("id")
    places = {(r.sequence_id, r.offset) for r in full_sequences.pack_pieces(full_sequences.token_pieces(copies, vocabulary)).collect()}
    assert len(places) == 3000


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


@pytest.mark.parametrize("alphabet", ["ab", "abcdéÀ"])
def test_near_words_match_brute_force(spark, alphabet):
    rng = random.Random(3)
    words = {"".join(rng.choice(alphabet) for _ in range(rng.choice([7, 8, 9, 12]))) for _ in range(500)}
    long = "".join(rng.choice(alphabet) for _ in range(50))
    words |= {long[:i] + rng.choice(alphabet) + long[i + rng.randrange(2) :] for i in range(46)} | {long[:48], long[:49], long[1:49]}
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n bigint")
    found = spelling.near_words(table).collect()
    assert len(found) == len({(r.word, r.near) for r in found})
    assert {(r.word, r.near) for r in found} == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_variants_follow_forms_to_the_root(spark):
    text = "Variant " * 3 + "variants " * 40 + "VARIANTEs " * 500 + "Übungen übungen " * 2 + "single alonely"
    docs = documents(spark, [text, None, "", "short", "x" * 100_000, "x" * 100_000])
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert found == {
        "variant": ("variants", "variantes", 3, 1, 40), "variants": ("variantes", "variantes", 40, 2, 500),
        "variantes": (None, "variantes", 500, 1, None), "x" * 100_000: (None, "x" * 100_000, 2, 0, None),
        "Übungen": (None, "Übungen", 2, 1, None), "übungen": (None, "übungen", 2, 1, None)}
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


def test_proofs_do_not_depend_on_blocks(spark):
    """Blocks of 8 nodes give the proofs that blocks of 4,096 give, over 1,000 leaves, repeated rows and nulls."""
    docs = documents(spark, [f"text {i}" for i in range(1000)]).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id") % 5))
    docs = docs.unionByName(docs.limit(20)).unionByName(spark.createDataFrame([(None,) * 8], SCHEMA)).withColumn(
        "received", F.when(F.col("doc_id") == 7, F.lit("forged")).otherwise(F.col("text"))).checkpoint()
    expected = sorted(map(str, manifest.verified_documents(docs, {"text": "received"}).collect()))
    found = manifest.verified_documents(docs, {"text": "received"}, levels=3).collect()
    assert sorted(map(str, found)) == expected and len(found) == 1021
    assert {r.doc_id for r in found if not r.verified} == {7}
    assert manifest.verified_documents(docs.limit(0), {}).count() == 0


def test_record_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "")], "a string, b string")
    digests = [r[0] for r in rows.select(manifest.record_digest("a", "b")).collect()]
    assert len(set(digests)) == 5 and zlib.crc32(digests[4].encode()) and digests[4] == manifest._digest(["2:é0:"])
