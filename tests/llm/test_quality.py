"""Spelling variants, filter interactions and toxicity against brute force. All texts, and the insults in them, are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickflow.llm import contamination, filter_audit, spellings, toxicity


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("group_words", [20_000, 3])
def test_spelling_variants_equal_brute_force(spark, group_words):
    rng = random.Random(4)
    words = Counter({"garden": 3, "über" * 50: 2, "über" * 49 + "übe": 1})
    for base in ("aaaaaaa", "aaaaaaaa", "babababa", "éàéàéàé", "mountains"):
        words[base] = 400
        for _ in range(60):
            at, letter = rng.randrange(len(base)), rng.choice("abé")
            words[rng.choice([base[:at] + base[at + 1 :], base[:at] + letter + base[at + 1 :], base[:at] + letter + base[at:]])] += rng.choice([1, 1, 5])
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)]
    found = spellings.spelling_variants(spark.createDataFrame(rows, "word string, n int"), group_words=group_words)

    kept = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    forms = {}
    for w in kept:
        best = min(near[w], key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 10 * kept[w]:
            forms[w] = best

    def last(w):
        return last(forms[w]) if w in forms else w

    want = {(w, forms.get(w), last(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    assert len(forms) > 20


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "A Mountain, ÜBERALL! x2garden"), (2, None), (3, "")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in spellings.letter_runs(docs, 6).collect()) == [(1, "garden"), (1, "mountain"), (1, "Überall")]
    assert spellings.spelling_variants(spellings.letter_runs(docs.limit(0))).count() == 0


def test_filter_audit_equals_simulation(spark):
    long = " ".join(f"w{k}" for k in range(250))
    texts = [None, "", "", long, long, "UP " + long, "dollar $ " + long, "same " * 300, "SAME $ " * 300, "short", "tab\tand\x0bmore", long + " x"] * 3
    docs = [(i, t, f"s{i % 2}" if i % 5 else None, "clash") for i, t in enumerate(texts)]
    labels = [(i, i % 3 == 0, i % 4 == 0) for i in range(0, len(texts), 2)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, source string, part string")
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, q, t in labels], "doc_id bigint, quality int, toxic int")
    marked, seen, parts = {i: (q, t) for i, q, t in labels}, set(), {}
    for i, text, source, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        parts.setdefault(source or "", []).append(({f for f, x in fails.items() if x}, *marked.get(i, (False, False))))
    want = []
    for part, rows in parts.items():
        total, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for k, f in enumerate(order):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total[f] += len(gone)
                redundant, only = sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows)
                steps.append((f, (part, "".join(order), k + 1, len(left), len(gone), redundant, only, sum(r[1] for r in gone), sum(r[2] for r in gone))))
        want += [(*row, total[f]) for f, row in steps]
    assert sorted(tuple(r) for r in filter_audit.audit_filters(frame, marks).collect()) == sorted(want)
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0


def test_automaton_equals_edit_distance():
    terms = ["scoundrel", "blockhead*", "fool", "äußerst"]
    lexicon, rng = toxicity.Lexicon(terms), random.Random(2)
    words = {"fools", "foo", "scoundrels", "scoundre", "lockhead", "äuserst", "ÄUSSERST"}
    for _ in range(3000):
        word = list(rng.choice(terms).rstrip("*"))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word))
            word[at : at + rng.randrange(2)] = rng.choice(["", "e", "o"])
        words.add("".join(word) + rng.choice(["", "", "s", "ery"]))
    words = sorted(w for w in words if w)
    got = {t: code for t, _, _, code, _ in toxicity.findings(pa.array(words), lexicon)}

    def distance(word, term):
        stem, word = term.rstrip("*"), word.lower()
        ends = [word[:k] for k in range(len(word) + 1)] if term.endswith("*") else [word]
        return 0 if stem in ends else 1 if len(stem) >= toxicity.FUZZY_LETTERS and any(one_edit(stem, e) for e in ends) else 2

    for number, word in enumerate(words):
        near = [k + len(terms) * (distance(word, t) == 0) for k, t in enumerate(terms) if distance(word, t) < 2]
        assert got.get(number, -1) == max(near, default=-1), word


def test_toxicity(spark):
    rng = random.Random(3)
    plain = "river stone market window garden silver letter winter bridge candle forest harbor".split()
    rows, labels = [], []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["grumbold", "grumbolds", "grumboldish"])
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxicity double")
    scorer = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    new = ["you grumbold", "you grunbold", 'She wrote "what a grumbold" in the letter', "the river garden", "", None, "river " * 50_000 + "idiot"]
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(new)], docs.schema)
    score = [r.toxicity for r in toxicity.score_toxicity(frame, scorer).orderBy("doc_id").collect()]
    assert min(score[0], score[1], score[6]) >= toxicity.TOXIC > 0.5 > score[2] > score[3] == score[4] == score[5]
    assert toxicity.score_toxicity(frame.limit(0), scorer).count() == 0
    unlabelled = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score_toxicity(frame, unlabelled).where(F.col("toxicity") > 0.7).count() == 1


def test_leaks_do_not_depend_on_neighbours(spark):
    asked = ["What is 6 times 7.", "Ann sells 40 pears at noon and then Bob also sells 40", "5 apples and 3 pears lie in which basket of the two"]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    for after in ("5 apples", "Five apples", ".5", "km of road", "", None):
        texts = [asked[0], after, asked[1], after, asked[2], after]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
        found = contamination.contaminated(docs, benchmark).select("doc_id", "item_id").collect()
        assert sorted(map(tuple, found)) == [(0, 0), (2, 1), (4, 2)], after


def test_pipeline_stages_keep_columns_and_odd_rows(spark, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    prose = " ".join(random.Random(7).choice("the river of stone and market in window to garden silver".split()) for _ in range(80))
    question = "Ann sells 40 pears at noon and then Bob also sells 40 more of them"
    texts = [prose, prose, None, "", f"{question} today", "token = 'a8f5f167f44f4964e6c998dee827110c' " + prose[::-1]]
    rows = [(i, t, "en" if t else None, 0.25, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, lang string, score double, spans string")
    asked = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    monkeypatch.setattr(pipeline, "read_table", lambda *_: asked)
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        found = out.collect()
        kept[name] = {r.doc_id for r in found}
        assert {(r.score, r.spans) for r in found} == {(0.25, "x")}, name
        assert stage(spark, docs.limit(0), "").count() == 0
    assert kept == {"languages": {0, 1, 4, 5}, "near_duplicates": {0, 2, 3, 4, 5}, "decontamination": {0, 1, 2, 3, 5}, "secrets": set(range(6))}
