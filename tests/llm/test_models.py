"""Trained operators: quality on held-out rows, exact parts against brute force.  All texts are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hidden_markov, language, neighbours, personal_data, toxicity


def sentences(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(" ".join(rng.choices(words, k=6)).capitalize() + "." for _ in range(n))


def test_toxic_documents_and_their_sentences_are_found(spark):
    rng = random.Random(1)
    plain = [f"{a}{b}" for a in ("mo", "ta", "li", "ren") for b in ("na", "ko", "sel", "dir", "pum")]
    rows = []
    for i in range(600):
        text = sentences(rng, plain, rng.randrange(1, 8))
        if toxic := int(i % 4 == 0):
            text += f" you {rng.choice(('zorg', 'blarg', 'grunkish'))} ta."
        rows.append((i, text, toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 400"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "", None)], table.schema)
    found = {r.id: r for r in toxicity.score_toxicity(table.where("doc_id >= 400").union(odd), model).collect()}
    assert np.mean([found[i].predicted == toxic for i, _, toxic in rows[400:]]) > 0.97
    assert found[1000].score == found[1001].score == 0
    for i, text, toxic in rows[400:]:
        if toxic and found[i].predicted:
            assert any("you" in text[s.start : s.end] for s in found[i].sentences)
    assert toxicity.score_toxicity(table, toxicity.train_toxicity(table.where("false"))).where("predicted = 1").count() == 0


def test_worst_passages_equal_trying_every_start():
    rng = random.Random(4)
    texts = [sorted(rng.sample(range(300), rng.randrange(1, 200))) for _ in range(30)]
    evidence = np.array([rng.randrange(9) for places in texts for _ in places], dtype=float)
    place = np.array([(d << 32) + n for d, places in enumerate(texts) for n in places])
    starts = np.cumsum([0, *map(len, texts)])
    first = np.searchsorted(place, place - toxicity.PASSAGE, "right")
    worst, inside = toxicity._worst_passages(evidence, first, starts[:-1])
    for d, places in enumerate(texts):
        found = dict(zip(places, evidence[starts[d] : starts[d + 1]], strict=True))
        sums = [sum(e for n, e in found.items() if end - toxicity.PASSAGE < n <= end) for end in range(300)]
        assert worst[d] == max(sums) == evidence[starts[d] : starts[d + 1]][inside[starts[d] : starts[d + 1]]].sum()


def test_length_alone_does_not_make_a_text_toxic():
    rng = random.Random(4)
    plain = ["mona", "tako", "lisel", "rendir", "takpum", "monsel"]
    labels = [int(i % 4 == 0) for i in range(400)]
    texts = [sentences(rng, plain, 5) + toxic * " you zorg." for toxic in labels]
    model = toxicity.fit_sentences(texts, labels)
    clean = sentences(rng, plain, 100_000)
    assert model.score(clean) == (0, [])
    score, found = model.score(clean + " you zorg.")
    assert score > 0.5
    assert [(clean + " you zorg.")[start:end] for start, end, _ in found] == [" you zorg."]
    # A mild word now and then says no more about a long text than about a short one.
    mild = toxicity.SentenceModel(-7.0, {"blarg": 5.0})
    once = sentences(rng, plain, 100) + " Blarg."
    assert mild.score(" ".join([once] * 1000))[0] == mild.score(once)[0] < 0.5


def test_languages_and_mixtures_are_told_apart(spark):
    rng = random.Random(2)
    words = {"xx": ["kamo", "teru", "nashi", "wakiri"], "yy": ["gruft", "strolm", "pfenk", "schlotz"]}
    rows = [(i, sentences(rng, words[name], 5), name) for i, name in enumerate(["xx", "yy"] * 50)]
    model = language.train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    both = rows[0][1] + " " + rows[1][1]
    cases = [(1, "Kamo teru nashi"), (2, "gruft strolm"), (3, both), (4, "12 !?"), (5, None), (6, "")]
    found = {r.id: r for r in language.identify_languages(spark.createDataFrame(cases, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 4, 5, 6)] == ["xx", "yy", "und", "und", "und"]
    assert set(found[3].languages) == {"xx", "yy"}
    assert set(found[1].languages) == {"xx"}


def test_patterns_and_model_spans(spark):
    # Invented personal data.
    text = "Mail jo.doe@mail.example.org or 10.0.0.255, 300.1.1.1; card 4111 1111 1111 1111 and 4111 1111 1111 1112, +1 (555) 010-9999"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [
        ("email", "jo.doe@mail.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    rng = random.Random(3)
    texts = [f"abc {rng.choice('defg') * 9} u{rng.randrange(999)}@mail.example.com then more words" for _ in range(200)]
    tagger = personal_data.fit_tagger(texts[:150])
    seen = personal_data.model_spans(texts[150:], tagger)
    hits = [set(personal_data.pattern_spans(t)) <= set(s) for t, s in zip(texts[150:], seen, strict=True)]
    assert np.mean(hits) > 0.9
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.id: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert [len(rows[i].base) for i in (1, 2, 3)] == [4, 0, 0]
    assert {tuple(s) for s in rows[1].base} <= {tuple(s) for s in rows[1].spans}


def test_spans_cross_any_number_of_windows():
    class Capitals:
        """Tags each run of capitals and at signs as an address."""

        def decode(self, x):
            inside = (x == 2) | (x == personal_data.SYMBOLS["@"])
            return inside * (1 + np.vstack((inside[:1] & False, inside[:-1])))

    for size in (5, 20, 31, 40, 70, 300):
        for before in range(0, 130, 3):
            # A made-up address.
            text = "a" * before + " " + "É" * size + "@" + "Ü" * size + " " + "b" * 100
            assert [*personal_data.model_spans([text], Capitals())[0]] == [("email", before + 1, before + 2 + 2 * size)]


def test_forward_recursion_is_exact():
    share = np.full(hidden_markov.N_CLASSES, 1 / hidden_markov.N_CLASSES)
    model = hidden_markov.HiddenMarkovModel.new(share, states=3)
    sequences = [np.array(s) for s in ([0], [5, 9, 0], [7, 7, 8, 0])]
    for sequence, found in zip(sequences, model.log_likelihoods(sequences), strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(sequence)):
            chance = model.start[path[0]] * model.emits[path[0], sequence[0]]
            for before, state, seen in zip(path, path[1:], sequence[1:], strict=False):
                chance *= model.moves[before, state] * model.emits[state, seen]
            total += chance
        assert found == pytest.approx(np.log(total))


def test_scores_count_every_token(spark):
    rng = random.Random(5)
    texts = [sentences(rng, ["aa", "bb", "cc"] if i % 2 else ["dd", "ee", "ff"], 4) for i in range(60)] + [None, "", "Unseen word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.id: r for r in hidden_markov.score_texts(docs, F.col("doc_id") % 5 != 0, rounds=4).collect()}
    words = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in words.items() if i % 5 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, tokens in words.items():
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert rows[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
    held_out = [rows[i] for i in range(0, 60, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 16)).round(3)
    vectors[700:900] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r.rank):
        by_query.setdefault(r.query_id, []).append(r.id)
    assert set(by_query) == set(range(0, 1500, 20))
    hits = 0
    for query, ids in by_query.items():
        order = sorted((i for i in range(1500) if i != query), key=lambda i: (-float(vectors[i] @ vectors[query]), i))
        hits += len(set(order[:10]) & set(ids))
    assert hits >= 0.9 * 10 * len(by_query)


def test_a_short_foreign_passage_counts_among_many_languages():
    # Made-up languages: each draws its words from a vocabulary of its own.
    rng = random.Random(2)
    words = [["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(40)] for _ in range(30)]
    model = language.fit_languages([" ".join(rng.choices(w, k=2_000)) for w in words], [f"l{i:02}" for i in range(30)])
    text = " ".join(rng.choices(words[3], k=200) + rng.choices(words[7], k=12))
    found = model.proportions(*language.trigram_counts(text, language.letter_table()))
    assert set(found) == {3, 7}
    assert found[7] == pytest.approx(12 / 212, abs=0.02)


def test_many_model_spans_never_overlap_pattern_spans(monkeypatch):
    # Made-up addresses; the stand-in model marks each twice, once overlapping the pattern's span.
    text = "a@b.cd é@b.cd " * 20_000
    spans = Counter()
    for start in range(0, len(text), 14):
        spans.update([("email", start, start + 6), ("email", start + 7, start + 13)])
    monkeypatch.setattr(personal_data, "model_spans", lambda texts, tagger: [spans])
    monkeypatch.setattr(personal_data, "is_valid", lambda kind, found: True)
    base, found = personal_data.all_spans([text], None)[0]
    assert len(base) == 20_000
    assert len(found) == 40_000
    assert all(a[2] <= b[1] for a, b in itertools.pairwise(found))
