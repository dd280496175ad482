"""Spelling variants, hard negatives and toxicity against plain readings of their rules.

All words, vectors and texts are made up for these tests.
"""

import random

import pytest

from digestline.llm import hard_negatives, spelling, toxicity


def _variants(words, ratio=5):
    n = {w: words.count(w) for w in set(words) if w and len(w) >= 6 and words.count(w) >= 5}
    less = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    swap = lambda a, b: len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    near = {w: [v for v in n if v != w and (swap(v, w) or v in less(w) or w in less(v))] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("block", [spelling.BLOCK, 7])  # long lists are cut into blocks that meet in pairs
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "SEARCHES", 11)
    rnd, words = random.Random(5), []
    for _ in range(260):  # few letters and repeated ones, so that one pair has several edits
        words += ["".join(rnd.choice("aabé") for _ in range(rnd.randint(5, 9)))] * rnd.choice([1, 5, 6, 25, 26, 130, 650])
    words += [None, "x" * 3000, *["x" * 3000] * 5, *["x" * 2999] * 40, *["zzzzzz"] * 9]
    table = spark.createDataFrame([(w, "n") for w in words], "word string, form string")
    got = {tuple(r) for r in spelling.spelling_variants(table).collect()}
    assert got == _variants(words)
    assert any(root not in (word, form) for word, form, root, *_ in got)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Naïve COLOUR'S grey-colour, short ÀÉÎÕÜÇ\nabcdef1ghijkl"), (2, None), (3, "")], "word int, text string")
    assert [r.word for r in spelling.text_words(docs).collect()] == ["colour", "colour", "ÀÉÎÕÜÇ", "abcdef", "ghijkl"]


@pytest.fixture
def many_partitions(spark):
    """Blocks that meet must do so in whatever partition they are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _negatives(rows):
    rows = {i: (label, vector) for i, label, vector, _ in rows if None not in (i, label, vector) and None not in vector}
    found = set()
    for a in (i for i in rows if i % 5 == 0):
        score = {i: sum(x * y for x, y in zip(rows[a][1], v)) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            window = [i for i in order if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(window[:3], 1)}
    return found


@pytest.mark.parametrize("scale", [1, 1 << 27])  # small scores are computed as doubles, large ones as integers
def test_hard_negatives(spark, many_partitions, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "SLICE", 7)
    rnd = random.Random(3)
    rows = [(i, f"l{rnd.choice('aab')}", [scale * rnd.randint(-3, 4) for _ in range(6)]) for i in range(-20, 230)]
    rows += [(300, None, [1] * 6), (305, "la", None), (310, "la", [1, None, 1, 1, 1, 1]), (315, "la", [0] * 6), (320, "alone", [scale] * 6), (None, "la", [1] * 6), rows[3]]
    rows = [(i, label, vector, i is not None and i % 5 == 0) for i, label, vector in rows]
    table = spark.createDataFrame([(*r, 7) for r in rows], "id long, label string, vector array<long>, is_anchor boolean, anchor int")
    got = hard_negatives.mine_hard_negatives(table).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_packed_keys_sort_as_their_parts():
    rnd = random.Random(1)
    parts = [(rnd.randint(-2, 2), rnd.choice([-(1 << 40), -1, 0, 1, 1 << 40]), rnd.random() < 0.5, rnd.randint(-9, 9)) for _ in range(200)]
    ordered = sorted(parts, key=lambda k: (k[0], -k[1], k[2], k[3]))
    assert [hard_negatives.unpack_key(k) for k in sorted(hard_negatives.pack_key(*p) for p in parts)] == ordered


def test_grammar_weighs_clauses_not_words():
    lexicon, step = toxicity.Lexicon({"idiot": 3.0}), toxicity.composed()
    weight = lambda text: toxicity.clause_weight(text, lexicon, step)[0]
    assert weight("") == weight("What a fine day. You are kind.") == weight("They kill the process") == 0
    assert weight("You are an IDIOT!") == 4.5 > weight("an idiot") == 3.0 == weight("You. An idiot.")
    assert weight("I will kill you") == 6.0
    assert weight("You are not an idiot") < weight("She said: you are an idiot") < weight("an idiot")
    assert weight("an idiot. an idiot") == 6.0


def test_toxicity_of_texts_not_learned_from(spark):
    rnd = random.Random(2)
    prose = lambda n: [rnd.choice(["alpha", "beta", "gamma", "delta", "eta", "theta"]) + rnd.choice("xyz") for _ in range(n)]
    docs, labels = [], []
    for i in range(600):
        words, toxic = prose(rnd.randint(5, 80)), i % 6 == 0
        for _ in range(len(words) // 10 + 1 if toxic else 0):
            words.insert(rnd.randint(0, len(words)), "grobble" + rnd.choice(["", "s", "ish"]))  # an insult that only the labels tell
        docs.append((i, " ".join(words), 1.0))
        labels.append((i, int(toxic) if i % 5 else None))
    docs += [(None, "no id", None), (1000, None, None), (1001, "", None), docs[7]]
    table = spark.createDataFrame(docs, "doc_id long, text string, weight double")
    scores = toxicity.score_toxicity(table, spark.createDataFrame([*labels, labels[1], (None, 1)], "doc_id long, toxic int"))
    assert scores.columns == ["doc_id", "score"] and scores.count() == len(docs)
    found = {r.doc_id: r.score for r in scores.collect()}
    assert all((found[i] >= 0.5) == (i % 6 == 0) for i in range(0, 600, 5))
    assert found[1000] == found[1001] < 0.5
    unlabelled = toxicity.score_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.where("score between 0 and 1").count() == len(docs)
    assert toxicity.score_toxicity(table.limit(0), spark.createDataFrame(labels, "doc_id long, toxic int")).count() == 0
