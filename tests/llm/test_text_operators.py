"""Each text operator against a brute-force version over small rows that the tests make up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import chat, decontaminate, fixity, jaccard, mixing, parts, passages, suffixes, topk, toxicity, urls

WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, source string"


def made_up_documents(seed: int, n: int = 60) -> list[tuple]:
    """Random texts with copies, changed copies, a passage that many share, nulls, empty and one-word texts."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(WORDS, k=30))
    texts: list = [None, "", " \n ", "one", "one", "ünï cödé " * 40]
    while len(texts) < n:
        words = rng.choices(WORDS, k=rng.choice([5, 14, 40, 120]))
        kind = rng.random()
        if kind < 0.25 and texts[-1]:
            words = texts[-1].split()
            words[rng.randrange(len(words))] = "changed"
        elif kind < 0.5:
            words.insert(rng.randrange(len(words)), passage)
        elif kind < 0.6:
            words = (rng.choice(texts) or "x").split()
        texts.append(" ".join(words))
    return [(i, text, rng.choice(["a", "a", "a", "b", None])) for i, text in enumerate(texts)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(items, width: int, first: dict, doc: int) -> list[bool]:
    gone = [False] * len(items)
    for i in range(len(items) - width + 1):
        if first[tuple(items[i : i + width])] < doc:
            gone[i : i + width] = [True] * width
    return gone


def first_seen(texts: dict, width: int) -> dict:
    first: dict = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - width + 1):
            first.setdefault(tuple(texts[doc][i : i + width]), doc)
    return first


def test_parts_hold_equal_bytes(spark):
    """Long texts with neighbouring ids, and many empty ones, are spread over parts."""
    sizes = {i: 900 if 200 <= i < 240 else 0 if i < 200 else 10 for i in range(600)}
    rows = [(i, "x" * n) for i, n in sizes.items()] + [(None, "first"), (599, "again")]
    dealt, _ = parts.in_parts(spark.createDataFrame(rows, "doc_id long, text string"), 3_000)
    got = sorted((r.part, -1 if r.doc_id is None else r.doc_id, len(r.text)) for r in dealt.collect())
    assert [(i, n) for _, i, n in got] == sorted((-1 if i is None else i, len(t)) for i, t in rows)
    by_part = Counter()
    for part, _, size in got:
        by_part[part] += size + parts.ROW_BYTES
    assert max(by_part.values()) <= 3_000 + 900 + parts.ROW_BYTES
    assert len({part for part, i, _ in got if i == 599}) == 1


@pytest.mark.parametrize("part_bytes", [2_000, 10**6])
def test_repeated_passages(spark, part_bytes):
    rows = made_up_documents(1)
    texts = {i: words_of(t) for i, t, _ in rows}
    first = first_seen(texts, 13)
    got = {r.doc_id: r for r in passages.without_repeats(spark.createDataFrame(rows, DOCS), part_bytes=part_bytes).collect()}
    assert got.keys() == texts.keys()
    for doc, words in texts.items():
        gone = covered(words, 13, first, doc)
        left = " ".join(w for w, x in zip(words, gone) if not x)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), sum(gone))
        assert got[doc].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()


@pytest.mark.parametrize("part_bytes", [2_000, 10**6])
def test_repeated_bytes(spark, part_bytes):
    rows = made_up_documents(2)
    texts = {i: (t or "").encode() for i, t, _ in rows}
    first = first_seen(texts, 50)
    got = {r.doc_id: r for r in suffixes.without_repeats(spark.createDataFrame(rows, DOCS), part_bytes=part_bytes).collect()}
    for doc, text in texts.items():
        gone = covered(text, 50, first, doc)
        assert (got[doc].n_bytes, got[doc].n_removed) == (len(text), sum(gone))
        assert got[doc].n_spans == sum(1 for x, _ in itertools.groupby(gone) if x)
        assert bytes(got[doc].kept) == bytes(b for b, x in zip(text, gone) if not x)


def test_suffix_index_levels_grow_geometrically():
    rng, index, seen = np.random.default_rng(1), suffixes.SuffixIndex(), set()
    for _ in range(64):
        batch = np.unique(rng.integers(0, 20_000, 200).astype(np.uint64))
        assert index.add(batch).tolist() == [x in seen for x in batch.tolist()]
        seen |= set(batch.tolist())
    assert len(index.levels) <= 8 and sum(map(len, index.levels)) == len(seen)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_documents(spark, words, percent):
    rows = made_up_documents(3, 120)
    sets = {}
    for doc, text, _ in rows:
        w = words_of(text)
        sets[doc] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    leader = {doc: doc for doc in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((leader[a], leader[b]))
            leader = {doc: low if x == high else x for doc, x in leader.items()}
    got = jaccard.near_duplicates(spark.createDataFrame(rows, DOCS), words, percent, part_bytes=3_000)
    assert {tuple(r) for r in got.collect()} == {(d, len(sets[d]), leader[d]) for d in sets}


@pytest.mark.parametrize("percent", [80, 90, 98])
def test_similar_sets_keep_a_common_key(percent):
    """Sets at the very limit of similarity share a key after the spare ones are dropped."""
    rng, classes = np.random.default_rng(5), jaccard.SizeClasses(percent)
    for size in [*range(1, 120), 150, 900]:
        base = rng.integers(0, 2**63, size).astype(np.uint64)
        out = size * (100 - percent) // 100
        pair = [np.sort(base), np.sort(base[out:])]
        keys, lists, spare = jaccard.shared_keys(np.concatenate(pair), np.array([0, size, 2 * size - out]), classes)
        count = Counter(keys.tolist())
        active = np.array([count[k] > 1 for k in keys.tolist()])
        kept, owner = jaccard.without_spare(keys[active], lists[active], spare)
        assert set(kept[owner == 0].tolist()) & set(kept[owner == 1].tolist()), size


def test_every_seed_pattern_with_two_changes_is_caught():
    fits = lambda seed, at, changed: all(bit == "0" or at + i not in changed for i, bit in enumerate(seed))
    for changed in itertools.combinations(range(decontaminate.OVERLAP_WORDS), 2):
        assert any(
            fits(seed, at, changed)
            for seed in decontaminate.SEEDS
            for at in range(decontaminate.OVERLAP_WORDS - len(seed) + 1)
        )


def test_decontamination_tolerates_changed_words(spark):
    rng = random.Random(7)
    item = rng.choices(WORDS, k=30)
    changed = ["x" if i % 6 == 5 else w for i, w in enumerate(item)]
    clean = rng.choices(WORDS, k=300)
    rows = [(1, " ".join(clean[:50] + item), "a"), (2, " ".join(changed), "a"), (3, " ".join(clean), "a"), (4, None, "a"), (5, "", "a")]
    items = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (8, None)], "item_id long, text string")
    got = decontaminate.overlaps(spark.createDataFrame(rows, DOCS), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 9), (2, 9)}
    assert [(r.first_word, r.end_word) for r in got if r.doc_id == 1] == [(50, 80)]


def test_short_items_match_brute_force(spark):
    rng = random.Random(11)
    items, rows = [], [(0, None, "a"), (1, "", "a")]
    for length in range(1, 14):
        item = [f"w{length}x{i}" for i in range(length)]
        items.append((length, " ".join(item)))
        for changes in range(min(3, length) + 1):
            for changed in itertools.islice(itertools.combinations(range(length), changes), 20):
                text = ["other" if i in changed else w for i, w in enumerate(item)]
                around = rng.choices(WORDS, k=3) if len(rows) % 2 else []
                rows.append((len(rows), " ".join(around + text + around), "a"))
    rows.append((len(rows), "w5x0 w5x1 w5x2 w5x3", "a"))
    expected = set()
    for (doc, text, _), (item_id, item) in itertools.product(rows, items):
        words, item = (text or "").split(), item.split()
        n = len(item)
        equal = [sum(a == b for a, b in zip(words[i : i + n], item)) for i in range(len(words) - n + 1)]
        if max(equal, default=0) * 10 >= 8 * n:
            expected.add((doc, item_id, max(equal), equal.index(max(equal))))
    table = spark.createDataFrame([*items, (99, ""), (98, None), items[2]], "item_id long, text string")
    got = decontaminate.overlaps(spark.createDataFrame(rows, DOCS), table).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in got} == {e[:3] for e in expected}
    assert {(r.doc_id, r.item_id, r.first_word) for r in got if r.item_id < 13} == {(d, i, at) for d, i, _, at in expected if i < 13}


def test_chat_round_trip(spark):
    # Made-up turns that quote the marks of the template.
    odd = "<|end|> a|> <\\| \\ <"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 1, "assistant", None), (2, None, None, "x"), (3, 0, "user", "q")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select("*", chat.parsed_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd), ("assistant", odd)] and got[1].trained == odd
    assert [tuple(t) for t in got[2].turns] == [("", "x"), ("assistant", "")]
    assert [got[i].valid for i in (1, 2, 3)] == [True, False, False]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-20, 20, (300, 8))
    vectors[50:150] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None)]
    table = spark.createDataFrame(rows, "id long, v array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table.filter("id % 20 = 0"), table, 5, block_rows=70).collect()}
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_url_rules(spark):
    rules = spark.createDataFrame([("a.com", "/", "block"), ("x.a.com", "/ok", "allow")], "host string, path string, verdict string")
    cases = {"http://A.com/p": "block", "http://x.a.com/ok/1?q": "allow", "http://x.a.com/no": "block", "http://ba.com/": "allow", "http://a.com": "allow", "a.com/": "allow", None: "allow"}
    rows = [(i, u, "old") for i, u in enumerate([*cases, "http://A.com/p"])]
    got = urls.judge(spark.createDataFrame(rows, "page_id long, url string, verdict string"), rules).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [*enumerate(cases.values()), (7, "block")]


def test_archive_audit_finds_each_damage(spark):
    pages = spark.range(3000).select("id", F.repeat(F.lit("x"), (F.col("id") % 900).cast("int")).alias("html"))
    record = fixity.warc_record(F.lit("http://a/"), F.col("html"), "2026-01-01T00:00:00Z")
    listed = pages.select("id", F.octet_length(record).cast("long").alias("length"), fixity.fingerprint(F.concat(record, F.col("id").cast("string"))).alias("digest"))
    laid = fixity.with_offsets(listed, "id")
    broken = laid.filter("id <> 7").withColumn("digest", F.when(F.col("id") == 2500, "0").otherwise(F.col("digest")))
    assert fixity.audit(laid, laid).count() == 0
    found = fixity.audit(laid, broken).join(laid, ["file", "offset"]).select("id", "status").collect()
    assert {tuple(r) for r in found} == {(7, "missing"), (2500, "altered")}
    assert fixity.audit(laid.filter("false"), laid.filter("false")).count() == 0


def test_archive_audit_takes_null_and_negative_keys(spark):
    rows = [(key, 100, f"digest {key}") for key in (None, -5_000, -1, 0, 7, 2_500)]
    laid = fixity.with_offsets(spark.createDataFrame(rows, "id long, length long, digest string"), "id")
    broken = laid.filter("id is null or id <> -5000").withColumn("digest", F.when(F.col("id").isNull(), "0").otherwise(F.col("digest")))
    found = fixity.audit(laid, broken).join(laid, ["file", "offset"]).select("id", "status").collect()
    assert {tuple(r) for r in found} == {(None, "altered"), (-5_000, "missing")}


def test_archive_audit_takes_ids_from_the_whole_range(spark):
    keys = [-(2**63), -(2**40), 3, 2**40, 2**62, 2**63 - 1]
    laid = fixity.with_offsets(spark.createDataFrame([(k, 100, str(k)) for k in keys], "id long, length long, digest string"), "id")
    broken = laid.filter(F.col("id") != keys[0]).withColumn("digest", F.when(F.col("id") == keys[-1], "0").otherwise(F.col("digest")))
    found = fixity.audit(laid, broken).join(laid, ["file", "offset"]).select("id", "status").collect()
    assert {tuple(r) for r in found} == {(keys[0], "missing"), (keys[-1], "altered")}


def test_archive_audit_equals_a_full_comparison(spark):
    rng = random.Random(3)
    copies = [[], []]
    for file, offset in itertools.product((-40, -1, 0, 5, 700), range(0, 3000, 100)):
        digest = str(rng.random())
        for rows in copies:
            if rng.random() > 0.03:
                rows.append((file, offset, 100, digest if rng.random() > 0.03 else "damaged"))
    tables = [spark.createDataFrame(rows, "file long, offset long, length long, digest string") for rows in copies]
    got = {(r.file, r.offset, r.digest, r.replica_digest) for r in fixity.audit(*tables, leaf_bytes=250, fanout=3).collect()}
    one, two = ({row[:2]: row[3] for row in rows} for rows in copies)
    assert got == {(*at, one.get(at), two.get(at)) for at in one.keys() | two.keys() if one.get(at) != two.get(at)}


def test_mix_meets_targets(spark):
    rows = made_up_documents(4, 200)
    docs = spark.createDataFrame([*rows, rows[20], (None, "a b", "b")], DOCS)
    documents, segments = mixing.mix(docs, (5, 2), block_words=16, chunk_rows=20)
    got = documents.toPandas()
    assert len(got) == 202 and (got.taken <= 3 * got["size"]).all()
    by_source = got.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(by_source.taken - by_source.target) <= 1).all()
    assert segments.count() == segments.select("slot", "doc_id", "copy", "lap").distinct().count()
    assert mixing.mix(docs.filter("false"), (1,))[0].count() == 0


def test_toxicity_learns_terms_and_exceptions(spark):
    # Made-up insults and harmless phrases that contain one.
    rng = random.Random(3)
    clean = [" ".join(rng.choices(WORDS, k=30)) for _ in range(300)]
    rude = [f"{t} gronkish {t[:9]}" for t in clean[:60]]
    harmless = [f"{t} gronkish cheese" for t in clean[60:69]]
    rows = [(t, 1, i % 3) for i, t in enumerate(rude)] + [(t, 0, i % 3) for i, t in enumerate(harmless + clean)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int, part int"))
    judge = toxicity.scorer(lexicon)
    assert judge("you gr0nk1sh thing") > 0.5 > judge("some gronkish cheese today")
    assert judge(None) == judge("") < 0.5
