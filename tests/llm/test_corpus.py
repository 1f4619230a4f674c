"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm import contamination, credentials, disclosure, languages, near_duplicates, packing, repeats, sharding, tokenfiles, top_products
from clickflow.llm.textbytes import text_buffer
from clickflow.llm.tokens import encoder

WORDS = "river stone market window garden silver letter winter bridge candle forest harbor morning paper thunder".split()
SCHEMA = "doc_id bigint, text string, lang string, score double, spans string"


def prose(seed, size=80):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, nulls, blanks, repeated characters and a long text."""
    base = prose(1)
    near = base.replace(base.split()[40], "changed", 1)
    shared = prose(2, 20)
    return [base, None, base, near, "", "  \n", "a" * 700, "a" * 300, f"{prose(3)} {shared}", f"{shared} {prose(4)}", "one two", "ONE two", prose(5, 9000), "été 日本 " * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if t else None, 1.0, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))})
    first = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                first = [min(first[a], first[b]) if f in (first[a], first[b]) else f for f in first]
    got = near_duplicates.near_duplicates(docs, 3, 80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [(i, len(s), first[i], first[i] == i) for i, s in enumerate(sets)]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_bytes_equal_brute_force(docs, empty, texts):
    seen, want = {}, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = True
        want.append((i, bytes(b for b, g in zip(data, gone) if not g)))
    assert sorted((r.doc_id, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()) == want
    assert repeats.without_repeats(empty).count() == 0


def test_packing_keeps_every_id_once_in_few_windows(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, window=64).collect()
    found, windows = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    plain = Tokenizer.from_file(path)
    assert found == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for pieces in windows.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and sum(n for _, n in pieces) <= 64
    assert len(windows) <= 1.05 * sum(map(len, found.values())) / 64 + 8
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files_give_the_ids_back(spark, docs, texts, scratch):
    ids = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64) >> np.random.default_rng(2).integers(0, 64, 5000).astype(np.uint64)
    ids[::700] = (1 << 64) - 1
    assert (tokenfiles.decode_ids(tokenfiles.encode_ids(ids)[0]) == ids).all()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenfiles.write_token_files(docs, path, f"{scratch}/ids")
    plain, start = Tokenizer.from_file(path), 0
    for r in sorted(tokenfiles.read_token_files(spark, f"{scratch}/ids").collect()):
        want = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, want)
        start += len(want)


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_special_tokens_read_as_the_library_reads_them(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    texts = ["one <|endoftext|> two", "one  \n<|endoftext|>\n two", "<|endoftext|>", " <|endoftext|><|endoftext|>x", "tail <|endof", "text|> head", "", "a\t <|startoftext|>  b."]
    data, offsets = text_buffer(pa.array(texts))
    ids, sizes = next(encoder(path).encode(data, offsets))[2:]
    plain = Tokenizer.from_file(path)
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))


def test_top_products_equal_brute_force(spark):
    vectors = np.random.default_rng(3).integers(-9, 9, (300, 8))
    vectors[200:] = vectors[0]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1])], "vec_id bigint, vector array<bigint>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products.top_inner_products(df, F.col("vec_id") % 50 == 0, 5).collect()}
    for q in range(0, 300, 50):
        order = [(i, s) for s, i in sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[q]) if i != q)][:5]
        assert [got[q, k] for k in range(1, 6)] == [(i, -s) for i, s in order]


def test_shards_are_even_stable_and_numbered(spark, empty):
    rows = sharding.assign_shards(spark.range(4000).withColumnRenamed("id", "doc_id"), "doc_id", 10).collect()
    for shard in range(10):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 500
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {10}
    assert sharding.assign_shards(empty, "doc_id").count() == 0


def test_languages_learned_from_labels(spark, empty):
    # Two invented languages of different letters.
    rows = [(i, " ".join(np.random.default_rng(i).choice(["kato", "mika", "oki"] if i % 2 else ["bleu", "drum", "sabre"], 60)), "ka" if i % 2 else "bl") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "ka"), (901, "12 !", "bl")], "doc_id bigint, text string, lang string")
    aside = languages.held_out(F.col("doc_id"))
    network = languages.fit_languages(docs.where(~aside))
    found = {r.doc_id: (r.lang_pred, r.lang) for r in languages.identify_languages(docs, network).where(aside | (F.col("doc_id") >= 900)).collect()}
    assert found.pop(900)[0] == found.pop(901)[0] == "und"
    assert sum(a == b for a, b in found.values()) >= 0.95 * len(found) > 30
    assert languages.identify_languages(empty, languages.fit_languages(empty)).count() == 0


def test_questions_found_with_other_values(spark, docs, empty):
    asked = "A train leaves the old station with 40 passengers and 12 of them get off near the bridge while 40 wait"
    other = asked.replace("40", "75").replace("12", "9")
    broken = asked.replace("40 passengers", "31 passengers")
    accented = "L'été dernier à Noël trois élèves très âgés ont mangé près du théâtre où la forêt était fermée"
    rows = spark.createDataFrame([(1, f"Intro. {asked}. End"), (2, other), (3, broken), (4, prose(9)), (5, None), (6, asked.upper()), (9, f"OUI!! {accented.upper()}")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, asked), (8, None), (9, accented)], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.contaminated(rows, items).collect()) == [(1, 7), (2, 7), (6, 7), (9, 9)]
    assert contamination.contaminated(docs, items).count() == contamination.contaminated(empty, items).count() == 0


def test_secrets_tagged_beyond_the_patterns(spark, empty):
    rng = np.random.default_rng(5)

    def key():
        return "".join(rng.choice(list("abcdefXYZW0123456789"), 32))

    rows = [(i, f"{prose(i, 30)} token = \"{key()}\" {prose(i + 1, 9)} order 20{i:03d}-item-number-A {prose(i, 5)}") for i in range(200)]
    hidden = key()
    rows += [(900, f"{prose(7, 9)} tokenvalue = \"{hidden}\" {prose(8, 9)}"), (901, None), (902, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    tagger = credentials.SecretTagger.train(credentials.sample_sequences(docs))
    clean = {r.doc_id: r.text for r in credentials.redact_secrets(docs, tagger).collect()}
    assert hidden not in clean[900] and clean[901] is None and clean[902] == prose(3)
    assert "order 20007-item-number-A" in clean[7]
    assert credentials.find_secrets(empty, tagger).count() == 0


def test_secrets_without_a_pattern_found_among_all_tokens(spark):
    # Invented credentials: a passphrase of words, a short password, a bare key, and a value with a mark no pattern takes.
    hidden = ["correct-horse-battery-staple", "hunter2", "Zx9fQ2mLp0Wd7RtYbN3k", "abcdefghijkl$9xyz"]
    cues = ["the passphrase ", "my pwd ", "a key ", "password="]
    rows = [(i, prose(i)) for i in range(300)] + [(900 + i, f"{prose(i, 300)} {cue}{value} {prose(i + 9, 300)}") for i, (cue, value) in enumerate(zip(cues, hidden))]
    rows += [(910, None), (911, ""), (912, "the password reset page"), (912, "the password reset page"), (913, " ".join(["my pwd hunter2 and"] * 99))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, spans string")
    tagger = credentials.SecretTagger.train(credentials.sample_sequences(docs))
    clean = [(r.doc_id, r.text) for r in credentials.redact_secrets(docs, tagger).orderBy("doc_id").collect()]
    shown = {r[0]: r[1] for r in clean}
    assert len(clean) == len(rows) and all(value not in shown[900 + i] for i, value in enumerate(hidden)) and "$9xyz" not in shown[903]
    assert [shown[i] for i in range(300)] == [t for _, t in rows[:300]]
    assert (shown[910], shown[911], shown[912]) == (None, "", "the password reset page")
    assert "hunter2" not in shown[913] and shown[913].count("pwd") == 99


def test_fixed_patterns_of_secrets_equal_plain_search(spark):
    # Random strings of the patterns' own characters, made for the test.
    rng = np.random.default_rng(8)
    parts = ["password", "API_KEY", "apikey", "Secret", "toKen", "tokens", ": ", "=", " = \"", "':", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "f00d", "Zz9+/_.=-", "abcdefghijkl", " ", "\n", "é", "日", "\u212a"]
    texts = ["".join(rng.choice(parts, 40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "tagged"] for r in credentials.find_secrets(docs, credentials.SecretTagger.train([])).collect()}
    letters = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
    for i, text in enumerate(texts):
        assign = re.finditer(letters + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        want = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert found[i] == [(credentials.KINDS[k], a, b) for a, k, b in sorted(want)]


def test_personal_data_and_the_terms_that_disclose_it(spark, empty):
    # An invented person whose name always stands beside one address.
    rows = [(i, f"{prose(i, 12)} Quillfeather ann@mail.example {prose(i + 50, 12)}") for i in range(4)]
    rows += [(i, prose(i, 30)) for i in range(10, 60)] + [(90, None), (91, "9" * 3000), (92, "call +1 (555) 010-9999 or 10.0.0.256, 10.0.0.25")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts, found = dict(rows), {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in disclosure.personal_spans(docs).collect()}
    assert {k: [texts[k][a:b] for _, a, b in v] for k, v in found.items() if v} == {
        **{i: ["ann@mail.example", "Quillfeather"] for i in range(4)},
        92: ["10.0.0.25", "+1 (555) 010-9999"],
    }
    shown = docs.join(disclosure.personal_spans(docs), "doc_id").select(disclosure.sanitize(F.col("text"), F.col("spans"))).where("doc_id = 92").first()[0]
    assert shown == "call [phone] or 10.0.0.256, [ip]"
    assert disclosure.personal_spans(empty).count() == 0


def test_terms_disclose_an_entity_seen_once(spark):
    # Invented people. Each name and address occurs in one document, the name also far from the address.
    first = f"Quillfeather {prose(1, 40)} ann@mail.example {prose(2, 40)} QUILLFEATHER"
    second = f"{prose(3, 9)} +1 (555) 010-9999 {prose(4, 9)} bo tanglewood"
    rows = [(0, first), (1, second), (2, f"Marrowby {prose(5)}")] + [(i, prose(i)) for i in range(10, 210)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts, found = dict(rows), {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in disclosure.personal_spans(docs).collect()}
    assert {k: [texts[k][a:b] for _, a, b in v] for k, v in found.items() if v} == {
        0: ["ann@mail.example", "Quillfeather", "QUILLFEATHER"],
        1: ["+1 (555) 010-9999", "bo", "tanglewood"],
    }


def test_short_and_partly_quoted_questions_found(spark):
    long = prose(31, 59)
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Ann 3 Bob 4 Carl 5 Dora 6 Emil 7"), (3, long), (5, None), (6, "?")], "item_id bigint, text string")
    texts = [
        f"{prose(40, 9)}. what is the capital of france {prose(41, 9)}",
        f"{prose(42, 9)} Ann 3 Bob 4 Carl 5 Dora 6 Emil 7 {prose(43, 9)}",
        f"changed {' '.join(long.split()[20:44])} changed",
        "What is the capital of Spain?",
        f"changed {' '.join(long.split()[20:28])} changed",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in contamination.contaminated(docs, items).collect()) == [(0, 1), (1, 2), (2, 3)]


def test_questions_with_names_found_in_any_case(spark):
    asked = "On Monday Ann gave Bob 12 red apples and Carl gave Dora 7 green pears before Emil met Fritz"
    other = asked.replace("12", "15")
    items = spark.createDataFrame([(1, asked)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, other.lower()), (2, other.upper()), (3, other.title()), (4, prose(4))], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in contamination.contaminated(docs, items).collect()) == [1, 2, 3]
