"""Exact and near duplicates against brute force, over small rows that each test makes up."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pytest

from tillroll.llm import exact_dedup, queries, simhash
from tillroll.workspace import Workspace

ODD = [(5, "a  b", "x"), (3, "a b", "x"), (3, "a b", "x"), (9, None, None), (8, "", "y"), (None, "a\tb", "y"), (7, " a b", "x")]


@pytest.fixture
def index(spark):
    return exact_dedup.DigestIndex(spark, Workspace(spark).fresh_path("test_index"), buckets=4)


def test_exact_copies_keep_the_smallest_id(make, index):
    rows = exact_dedup.exact_duplicates(make(ODD), index).collect()
    digest = {t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for _, t, _ in ODD}
    assert sorted((r.keep_id, r.group_size, r.text_sha256) for r in rows) == sorted(
        [(3, 4, digest["a b"])] * 4 + [(8, 2, digest[""])] * 2 + [(7, 1, digest[" a b"])]
    )
    assert sorted(r.id for r in rows if r.kept) == [3, 7, 8]


def test_later_batches_only_append_new_texts(make, index):
    exact_dedup.exact_duplicates(make(ODD), index).collect()
    before = index.digests().count()
    again = exact_dedup.exact_duplicates(make([(1, "a b", "x"), (2, "new", "x")]), index).collect()
    assert {(r.id, r.keep_id, r.kept) for r in again} == {(1, 3, False), (2, 2, True)}
    assert index.digests().count() == before + 1


def test_a_batch_whose_documents_were_lost_runs_again(spark, make):
    path = Workspace(spark).fresh_path("test_index")
    exact_dedup.drop_exact_duplicates(make(ODD[:2]), exact_dedup.DigestIndex(spark, path, 4), batch="monday").collect()

    class Full(Exception):
        pass

    def deliver(session, fail: bool) -> list:
        index = exact_dedup.DigestIndex(session, path, buckets=4)
        kept = exact_dedup.drop_exact_duplicates(make(ODD), index, batch="tuesday")
        index.close()
        if fail:
            raise Full
        return sorted(r.doc_id for r in kept.collect())

    with pytest.raises(Full):
        deliver(spark, fail=True)
    # Another session takes over; only texts of other batches are old.
    assert deliver(spark.newSession(), fail=False) == [7, 8]
    index = exact_dedup.DigestIndex(spark, path, buckets=4)
    assert index.digests().count() == 3
    assert exact_dedup.drop_exact_duplicates(make(ODD), index, batch="wednesday").count() == 0


def test_copies_equal_their_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{folder}/documents.parquet'")).fetchall()
    found = queries.document_copies(spark, folder).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(expected)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_dropping_copies_keeps_all_columns(make, index):
    kept = exact_dedup.drop_exact_duplicates(make(ODD).withColumnRenamed("source", "digest"), index)
    assert kept.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]


def test_empty_tables(make, index):
    assert exact_dedup.exact_duplicates(make([]), index).count() == 0
    assert simhash.near_duplicate_groups(make([])).count() == 0


def near_texts() -> list[tuple]:
    rng = random.Random(4)
    texts = [None, "", "One two", "one TWO"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((30, 400)))]
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, text, "s") for i, text in zip(order, texts, strict=True)]


def test_near_copies_match_all_pairs(make):
    docs = near_texts()
    codes = {i: simhash.fingerprint(text.encode() if text else None) for i, text, _ in docs}
    group = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            group[a] = min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 3)
    found = {r.id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(make(docs)).collect()}
    assert found == {i: (f"{codes[i]:016x}", group[i]) for i in codes}
    assert len(set(group.values())) < len(group)
    kept = simhash.drop_near_duplicates(make(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group.values()))


def test_linked_fingerprints_are_found_at_every_distance(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(40)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(63), d)) for c in base for d in range(5)}
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in codes], "code long")).collect()
    expected = {(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3}
    assert {(min(r), max(r)) for r in links} == expected


def test_links_within_a_half_that_many_fingerprints_share(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(32) for _ in range(150)]
    low = {c ^ sum(1 << b for b in rng.sample(range(32), d)) for c in base for d in range(5)}
    # Some lie in a neighbouring half, one bit away; others share their low half instead.
    codes = {(77 ^ (rng.random() < 0.2)) << 32 | c for c in low} | {c << 31 | 5 for c in low}
    expected = {(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3}
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in codes], "code long"), large_half=50).collect()
    assert {(min(r), max(r)) for r in links} == expected
