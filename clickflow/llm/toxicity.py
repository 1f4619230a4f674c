"""Toxicity scores from a lexicon of insults, also misspelled ones, and the context they stand in.

The lexicon is a trie of words and of stems that any ending may follow. Its
intersection with the Levenshtein automata of all terms is one deterministic
automaton, which reads all words of a batch at once, letter by letter, in numpy.
Labelled documents judge each term, spelled right and misspelled, by how often
the documents that hold it are toxic. A term in quotation marks or after a
reporting verb counts less than one that the text itself uses.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, DoubleType

from clickflow.llm.textbytes import blocks, run_ranges, text_buffer
from clickflow.sources.tables import read_table

#: Terms known without any label. A star stands for any ending.
INSULTS = """idiot* moron* stupid* loser* scum* trash clown* pathetic worthless disgusting dumb* imbecile* bastard* bitch* asshole*
retard* filthy vermin abschaum arschloch dummkopf trottel vollidiot* hurensohn connard* salaud* ordure pute putes salope* imbécile*
idiota* estúpid* imbécil* basura cabrón* mierda escoria""".split()
#: Trust in those: as if they had stood in two labelled documents, of which this share was toxic.
PRIOR_DOCUMENTS, PRIOR_SHARE = 2.0, 0.9
#: Share of a term's trust that its misspellings have before labels judge them, for long terms and for each
#: letter of shorter ones: those are often near an innocent word, as "crash" is.
MISSPELLED, MISSPELLED_LETTER = 0.85, 0.12

#: The scorer learns from about this many labelled documents ...
SAMPLE_DOCUMENTS = 12_000
#: ... and keeps at most so many terms, those that explain the labels best.
MOST_TERMS = 600
STEMS = (4, 9)
#: Terms among which those are sought.
CANDIDATES = 5_000
#: Least log-likelihood ratio between a term and the label, over all documents, and over those that
#: no better term explains.
LEAST_EVIDENCE, LEAST_NEW_EVIDENCE = 24.0, 14.0
#: Terms of fewer letters are matched exactly only.
FUZZY_LETTERS = 5
#: Less trusted terms do not count.
LEAST_TRUST = 0.5
TOXIC = 0.7

#: Words before and after a term that decide how it is meant.
CONTEXT_WORDS = 8
QUOTED, REPORTED = 0.3, 0.6
QUOTES = "\"“”„«»‘’"
REPORTING = """said says called calls wrote writes quoted quote word term meaning insult insults slur
nannte sagte schrieb wort begriff beleidigung appelé dit écrit mot terme insulte llamó dijo escribió palabra término insulto""".split()

_codes = np.arange(256)
_ASCII = ((_codes >= 97) & (_codes < 123)) | ((_codes >= 48) & (_codes < 58)) | ((_codes >= 65) & (_codes < 91))


def fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept bytes in lower case, 0 between words, and where they stood.

    An accented Latin letter is one byte, its second. Letters of other scripts keep all bytes."""
    before = np.concatenate([[0], data[:-1]])
    two = np.concatenate([[0, 0], data[:-2]])[: len(data)]
    latin = before == 0xC3
    # Signs between words: those after 0xC2, and the punctuation after 0xE2.
    sign = (data == 0xC2) | (before == 0xC2) | (data == 0xE2) | (before == 0xE2) | (two == 0xE2) | (latin & np.isin(data, (0x97, 0xB7)))
    letters = np.where((_ASCII[data] | (data >= 128)) & ~sign, data, 0)
    upper = ((letters >= 65) & (letters < 91)) | (latin & (letters >= 0x80) & (letters < 0x9F))
    letters = letters + 32 * upper.astype(np.uint8)
    at = np.flatnonzero(data != 0xC3)
    return letters[at], at


@dataclass
class Lexicon:
    """Terms as one automaton. A finding is ``term + len(terms)`` where it is spelled right, else ``term``."""

    terms: list[str]
    classes: np.ndarray = field(init=False)
    step: np.ndarray = field(init=False)
    passing: np.ndarray = field(init=False)
    ending: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        nodes: list[dict[int, int]] = [{}]
        stems, words, fuzzy, loose = [-1], [-1], {0}, []
        for number, term in enumerate(self.terms):
            letters = fold(np.frombuffer(term.rstrip("*").encode(), np.uint8))[0].tolist()
            loose.append(len(letters) >= FUZZY_LETTERS)
            node = 0
            for letter in letters:
                if letter not in nodes[node]:
                    nodes[node][letter] = len(nodes)
                    nodes.append({})
                    stems.append(-1)
                    words.append(-1)
                node = nodes[node][letter]
                if loose[number]:
                    fuzzy.add(node)
            (stems if term.endswith("*") else words)[node] = number
        used = sorted({letter for node in nodes for letter in node})
        self.classes = np.zeros(256, np.int64)  # class 0 is every letter that no term has
        self.classes[used] = np.arange(1, len(used) + 1)

        def after(state: frozenset, letter: int) -> frozenset:
            """Places in the trie, and whether no edit was made yet, after one more letter."""
            out = set()
            for node, exact in state:
                child = nodes[node].get(letter)
                if child is not None and (exact or child in fuzzy):
                    out.add((child, exact))
                if exact and node in fuzzy:
                    out.add((node, False))  # a letter too many
                    for child in fuzzy.intersection(nodes[node].values()):
                        out.add((child, False))  # another letter
                        if nodes[child].get(letter) in fuzzy:
                            out.add((nodes[child][letter], False))  # a letter too few
            return frozenset((n, exact) for n, exact in out if exact or (n, True) not in out)

        start = frozenset([(0, True)])
        numbers, todo, rows = {frozenset(): 0, start: 1}, [start], [np.zeros(len(used) + 1, np.int32)]
        for state in todo:
            near = set().union(*(nodes[n] for n, _ in state), *(nodes[c] for n, left in state if left for c in nodes[n].values()))
            row = None
            for letter in (0, *sorted(near)):
                then = after(state, letter)
                if then not in numbers:
                    numbers[then] = len(numbers)
                    todo.append(then)
                if row is None:
                    row = np.full(len(used) + 1, numbers[then], np.int32)
                row[self.classes[letter]] = numbers[then]
            rows.append(row)
        self.step = np.array(rows)
        size = len(self.terms)

        def best(state: frozenset, ends: list[int], stop: bool) -> int:
            exact = [ends[n] + size for n, e in state if e and ends[n] >= 0]
            near = [ends[n] for n, e in state if not e]
            near += [ends[c] for n, e in state if e and stop for c in nodes[n].values()]  # without its last letter
            return max(exact + [k for k in near if k >= 0 and loose[k]], default=-1)

        self.passing = np.array([best(s, stems, False) for s in numbers], np.int32)
        self.ending = np.array([max(best(s, words, True), best(s, stems, True)) for s in numbers], np.int32)

    def find(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that match a term, by number, and their best finding."""
        found = np.full(len(starts), -1, np.int32)
        words, state, depth = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        classes = self.classes[letters]
        while len(words):
            state = self.step[state, classes[starts[words] + depth]]
            alive = state > 0
            words, state, depth = words[alive], state[alive], depth + 1
            found[words] = np.maximum(found[words], self.passing[state])
            done = starts[words] + depth == ends[words]
            found[words[done]] = np.maximum(found[words[done]], self.ending[state[done]])
            words, state = words[~done], state[~done]
        hits = np.flatnonzero(found >= 0)
        return hits, found[hits]


def context_weight(before: str, after: str) -> float:
    """How much a term counts between these words: less in quotation marks, and less after a reporting verb."""
    marks = len(re.findall(f"[{QUOTES}]", before))
    if marks % 2 and re.search(f"[{QUOTES}]", after):
        return QUOTED
    return REPORTED if set(re.findall(r"\w+", before.lower())) & set(REPORTING) else 1.0


def findings(column: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, int, int, int, float]]:
    """Text number, start and end byte, finding and context weight of every term in the texts."""
    data, offsets = text_buffer(column)
    for i, j in blocks(offsets):
        own = data[offsets[i] : offsets[j]]
        letters, at = fold(own)
        bounds = np.searchsorted(at, offsets[i : j + 1] - offsets[i])
        starts, ends, firsts = run_ranges(letters > 0, bounds)
        hits, found = lexicon.find(letters, starts, ends)
        owners = np.searchsorted(firsts, hits, "right") - 1
        for word, code, owner in zip(hits.tolist(), found.tolist(), owners.tolist()):
            low, high = max(word - CONTEXT_WORDS, firsts[owner]), min(word + CONTEXT_WORDS, firsts[owner + 1] - 1)
            # Marks next to the outermost words belong to the context.
            left = at[ends[low - 1] - 1] + 1 if low > firsts[owner] else offsets[i + owner] - offsets[i]
            right = at[starts[high + 1]] if high + 1 < firsts[owner + 1] else offsets[i + owner + 1] - offsets[i]
            start, end = int(at[starts[word]]), int(at[ends[word] - 1]) + 1
            weight = context_weight(own[left:start].tobytes().decode(errors="ignore"), own[end:right].tobytes().decode(errors="ignore"))
            base = int(offsets[i] - offsets[i + owner])
            yield i + owner, start + base, end + base, code, weight


@dataclass
class ToxicityScorer:
    """A lexicon, the trust in each finding, and the share of toxic documents without any."""

    lexicon: Lexicon
    trust: np.ndarray
    rest: float

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Each text's score, and the terms that count in it."""
        held: dict[int, dict[int, float]] = {}
        size = len(self.lexicon.terms)
        for text, _, _, code, weight in findings(column, self.lexicon):
            if self.trust[code] >= LEAST_TRUST:
                own = held.setdefault(text, {})
                own[code % size] = max(own.get(code % size, 0.0), weight * self.trust[code])
        scores, terms = np.full(len(column), self.rest), [""] * len(column)
        for text, own in held.items():
            scores[text] = 1 - (1 - self.rest) * np.prod([1 - p for p in own.values()])
            terms[text] = " ".join(sorted(self.lexicon.terms[t] for t in own))
        return scores, terms


def _evidence(toxic: Column, n: Column, share: float) -> Column:
    """Log-likelihood ratio between a term's share of toxic documents and the overall one."""

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    return F.when(toxic > n * share, 2 * (part(toxic, n * share) + part(n - toxic, n * (1 - share)))).otherwise(0.0)


def _explaining_terms(held: list[tuple[int, list[str]]], total: int, toxic: int) -> list[str]:
    """The terms that explain the toxic ones among ``total`` documents, best first.

    ``held`` has each document's label and candidates. Once a term is chosen, its
    documents no longer count for others: words that copies of a toxic document
    share with it by chance lose their evidence."""
    terms = sorted({t for _, own in held for t in own}, key=lambda t: (len(t), t))
    numbers = {t: k for k, t in enumerate(terms)}
    doc = np.repeat(np.arange(len(held)), [len(own) for _, own in held])
    term = np.array([numbers[t] for _, own in held for t in own], np.int64)
    label = np.array([mark for mark, _ in held], np.int64)
    known = np.isin(np.array(terms), INSULTS)
    chosen: list[str] = []
    while len(term) and 0 < toxic < total and len(chosen) < MOST_TERMS:
        n = np.bincount(term, minlength=len(terms))
        hits = np.bincount(term, label[doc], len(terms))
        share = toxic / total
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * (np.nan_to_num(hits * np.log(hits / (n * share))) + np.nan_to_num((n - hits) * np.log((n - hits) / (n * (1 - share)))))
        ratio = np.where(hits > n * np.maximum(share, LEAST_TRUST), ratio + LEAST_NEW_EVIDENCE * (known & (n > 0)), 0)
        best = int(ratio.argmax())
        if ratio[best] < LEAST_NEW_EVIDENCE:
            break
        chosen.append(terms[best])
        gone = np.isin(doc, doc[term == best])
        docs = np.unique(doc[gone])
        total, toxic = total - len(docs), toxic - int(label[docs].sum())
        doc, term = doc[~gone], term[~gone]
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityScorer:
    """A scorer from about ``sample`` labelled documents, drawn by a hash of their id.

    Words and stems that toxic documents hold far more often than others join the
    INSULTS. Labels that are null are ignored; without labels the INSULTS are all.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.where(draw < min(1.0, sample / max(known.count(), 1)))
    # About SAMPLE_DOCUMENTS rows of two numbers, whatever the number of labels.
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")
    total = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    share = ((total["toxic"] or 0) + 1) / (total["n"] + 10)

    words = texts.select("toxic", F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("words"))
    stems = [F.transform(F.filter("words", lambda w, k=k: F.char_length(w) >= k), lambda w, k=k: F.concat(F.substring(w, 1, k), F.lit("*"))) for k in range(*STEMS)]
    terms = words.select("toxic", F.array_distinct(F.concat("words", *stems)).alias("terms"))
    counted = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    evidence = F.when(F.col("term").isin(INSULTS), 1e9).otherwise(_evidence(F.col("toxic"), F.col("n"), share))
    best = counted.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(CANDIDATES)
    candidates = [r["term"] for r in best.select("term").collect()]
    # A row for each sampled document with a candidate.
    held = terms.select("toxic", F.array_intersect("terms", F.split(F.lit(" ".join(candidates)), " ")).alias("own")).where(F.size("own") > 0).collect() if candidates else []
    chosen = _explaining_terms([(r["toxic"], r["own"]) for r in held], total["n"], total["toxic"] or 0)
    # Of several terms that fit a word, the last is the finding: those that explained most.
    order = [t for t in INSULTS if t not in chosen] + chosen[::-1]
    lexicon, size = Lexicon(order), len(order)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, set[int]] = {}
            for text, _, _, code, _ in findings(batch.column("text"), lexicon):
                held.setdefault(text, set()).add(code)
            # A misspelling shows nothing where a term is spelled right as well; -1 is a text without findings.
            rows = [(t, c) for t, own in held.items() for c in own if c >= size or max(own) < size]
            rows += [(t, -1) for t in range(batch.num_rows) if t not in held]
            marks = batch.column("toxic").take(pa.array([t for t, _ in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([c for _, c in rows], pa.int32()), marks.cast(pa.int32())], ["code", "toxic"])

    seen = texts.mapInArrow(judged, "code int, toxic int").groupBy("code").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()  # two rows a term
    seen = {r["code"]: (r["n"], r["toxic"]) for r in seen}
    trust = np.zeros(2 * size)
    for term in range(size):
        prior = PRIOR_SHARE if order[term] in INSULTS else share
        for code, prior in ((term + size, prior), (term, None)):
            n, toxic = seen.get(code, (0, 0))
            prior = min(MISSPELLED, MISSPELLED_LETTER * len(order[term].rstrip("*"))) * trust[term + size] if prior is None else prior
            trust[code] = (toxic + PRIOR_DOCUMENTS * prior) / (n + PRIOR_DOCUMENTS)
    n, toxic = seen.get(-1, (0, 0))
    return ToxicityScorer(lexicon, trust, min((toxic + 0.1) / (n + 10), LEAST_TRUST))


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_terms``, the terms found.

    A text without a term, null and empty ones included, has the share of toxic
    documents among such texts. Repeated rows are scored alike, an empty table
    gives no rows, and columns with the new names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_terms")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, terms = scorer.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(terms, pa.string())], [*batch.schema.names, "toxicity", "toxic_terms"])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField("toxicity", DoubleType()), StructField("toxic_terms", StringType())]))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every stored document, learned from the labels of the other two thirds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aside = held_out(F.col("doc_id"))
    scorer = fit_toxicity(docs.where(~aside), read_table(spark, root, "labels").where(~aside))
    score = F.col("toxicity")
    return score_toxicity(docs, scorer).select("doc_id", aside.alias("held_out"), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"), "toxic_terms")
