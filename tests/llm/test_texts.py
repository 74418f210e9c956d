"""SimHash groups, packing, decontamination and fingerprints against plain versions of themselves."""

import os
import random
from collections import defaultdict

import numpy as np
import xxhash

import corpus_pipeline
from cadenza.llm import simhash
from cadenza.llm.decontamination import benchmark_passages, without_benchmark
from cadenza.llm.fingerprint import digest, fingerprint, likeness
from cadenza.llm.packing import packed, tokenizer
from cadenza.llm.simhash import near_duplicate_groups, near_links, without_near_duplicates
from cadenza.llm.storage import stored
from cadenza.operators.components import connected_components
from made_text import prose


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_groups_match_brute_force(documents):
    base = prose(1, 400)
    texts = [base, base.upper(), base + " one more", base.replace("ocean", "OCEAN\n"), prose(2, 300), None, "", "two words", "É é x", "a " * 70_000]
    rows = {r.doc_id: r for r in near_duplicate_groups(documents(texts)).collect()}
    prints = {k: plain_simhash(t) for k, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in rows.items()} == prints
    assert {k: r.component_id for k, r in rows.items()} == components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)


def test_links_connect_every_near_pair_in_one_dense_ball(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 64)  # so that buckets are cut into tiles
    rng = random.Random(5)
    middle = rng.getrandbits(64)
    prints = {middle}
    for _ in range(900):
        flipped = rng.choice(sorted(prints)[:40])
        for _ in range(rng.randint(1, 4)):
            flipped ^= 1 << rng.randrange(64)
        prints.add(flipped)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, k) for k, p in enumerate(prints)]
    links = near_links(spark.createDataFrame(signed, "print long, id long"))
    found = {r.node: r.component for r in connected_components(links, stored).collect()}
    expected = components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: found.get(k, k) for k in expected} == expected


def test_one_document_of_each_group_stays(documents):
    docs = documents([prose(1, 50), prose(2, 50), prose(1, 50), prose(1, 50)])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, documents):
    a, b, c, d = (prose(k, 50) for k in (1, 2, 3, 4))
    docs = documents([a, a, a, b, b, c, d, d], ids=[None, 7, 7, None, None, 7, 9, 8])
    kept = [(r.doc_id, r.text) for r in without_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (None, b), (7, c), (8, d)], key=str)
    benchmark = spark.createDataFrame([(1, b), (2, c)], "item_id long, text string")
    clean = [(r.doc_id, r.text) for r in without_benchmark(docs, benchmark).collect()]
    assert sorted(clean, key=str) == sorted([(None, a), (7, a), (7, a), (9, d), (8, d)], key=str)


def test_packing_returns_every_token_once(documents, ranks):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    texts = [prose(k, 5 + 37 * k % 900) for k in range(60)] + [None, "", "  two  spaces\n\n x \t", "it's 100% été \U0001f600", prose(9, 3000)]
    rows = packed(documents(texts).coalesce(1), ranks, size=256, open_sequences=8).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        own = sorted(pieces[k], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in own]).tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert all(r.length == 256 for r in own[1:])
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert sum(r.length for r in own) <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.05 * total / 256 + 1


def test_added_tokens_and_very_long_white_space_are_encoded(documents, ranks):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    # Made-up texts: one spells the vocabulary's added token, the others hold a million blanks.
    texts = ["one<|endoftext|> two", " " * 1_000_000 + "x", "a" + "\n" * 1_100_000 + "b"]
    pieces = defaultdict(list)
    for r in packed(documents(texts), ranks).collect():
        pieces[r.doc_id].append(r)
    for k, text in enumerate(texts):
        ids = b"".join(r.token_ids for r in sorted(pieces[k], key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids + [2]
    assert 50256 in np.frombuffer(pieces[0][0].token_ids, "<u4")


def test_the_last_stage_returns_the_tokens(spark, documents, ranks, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(ranks))
    text = prose(21, 40)
    (row,) = corpus_pipeline.pack(spark, documents([text]), "").collect()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == [*tokenizer(ranks)(text), 2]


def test_columns_with_the_names_of_row_keys_survive(spark, documents):
    docs = documents([prose(1, 60), prose(1, 60), prose(2, 60)]).selectExpr("*", "doc_id AS _row", "'x' AS _ROW_")
    benchmark = spark.createDataFrame([(1, prose(2, 60))], "item_id long, text string")
    kept = without_benchmark(without_near_duplicates(docs), benchmark)
    assert kept.columns == docs.columns and [(r.doc_id, r._row, r._ROW_) for r in kept.collect()] == [(0, 0, "x")]


def test_the_whole_pipeline_on_a_small_folder(spark, documents, ranks, monkeypatch, scratch_dir):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(ranks))
    texts = [prose(k, 60) for k in range(40)] + [prose(20, 60), f"{prose(90, 30)} {prose(91, 30)}", None]
    texts[:12] = [f"{t} grobnik" for t in texts[:12]]  # a made-up insult
    tables = {
        "documents": documents(texts), "benchmark": spark.createDataFrame([(1, prose(91, 30))], "item_id long, text string"),
        "labels": spark.createDataFrame([(k, int(k < 12)) for k in range(40)], "doc_id long, toxic int"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(range(12, 40))
    for name, rows in tables.items():
        rows.limit(0).write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_replaced_words_do_not_hide_a_benchmark_item(spark, documents):
    item = prose(3, 30).split()
    changed = [w if k % 6 else "other" for k, w in enumerate(item)]
    short = prose(4, 8)
    texts = [
        f"{prose(11, 40)} {' '.join(item)} {prose(12, 40)}", f"{prose(13, 5)} {' '.join(changed).upper()}!", prose(14, 200), f"x {short} y", None, "",
        " ".join(item[:9]),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, short), (3, "the"), (4, None), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.doc_word, r.words, r.agreeing) for r in benchmark_passages(documents(texts), benchmark).collect()}
    assert found == {(0, 1): (40, 30, 30), (1, 1): found[(1, 1)], (3, 2): (1, 8, 8)}
    assert found[(1, 1)][2] == 25 - (found[(1, 1)][1] < 30)
    assert sorted(r.doc_id for r in without_benchmark(documents(texts), benchmark).collect()) == [2, 4, 5, 6]
    assert benchmark_passages(documents(texts), benchmark.limit(0)).count() == 0


def test_fingerprints_follow_edits(spark):
    text, other = prose(5, 400), prose(6, 400)
    edited = text[:-300] + other[:300]
    rows = spark.createDataFrame([(text, edited), (text, text), (text, other), (None, ""), ("x", None)], "a string, b string")
    near = [r[0] for r in rows.select(likeness(fingerprint(rows.a), fingerprint(rows.b))).collect()]
    assert near[1] == near[3] == 1 and near[1] > near[0] > near[2] and all(0 <= x <= 1 for x in near)
    assert digest(b"") == digest(b"")
