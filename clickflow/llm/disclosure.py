"""Personal data, and the terms around it that give it away.

Patterns find e-mail addresses, network addresses, payment cards and phone
numbers. Names, places or job titles in the same document can reveal such an
entity once it is blanked. How strongly a term does so is read from the corpus:
the pointwise mutual information of term and entity, as a share of the entity's
own information. A term at or above the threshold is generalised with the
entity, wherever it stands in the entity's documents. For an entity that occurs
once, this share is the term's own information: rare words give it away.

Everything is built-in SQL functions. Texts are read three times: for the
patterns, for the frequency of terms, and for the documents with entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import checkpoint_root
from clickflow.sources.tables import read_table

#: Patterns by kind. Possessive runs and the look-behinds keep the search linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be worth searching.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
KINDS = [*PATTERNS, "term"]
#: Stands in every text with an entity, and in few others.
LIKELY = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){12}"
BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A term, and what stands between terms. Marks belong to the letter before them.
TERM, BETWEEN = r"[\p{L}\p{M}]+", r"[^\p{L}\p{M}]+"
#: Share of an entity's information at which a term discloses it.
THRESHOLD = 0.7
#: Normal quantile of the certainty (90%) with which a term must be rare.
CERTAINTY = 1.2816


def luhn_valid(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""

    def step(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _is_personal(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    return (
        F.when(kind == "ip", match.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$"))
        .when(kind == "card", F.when(size.between(13, 19), luhn_valid(digits)).otherwise(False))
        .when(kind == "phone", size.between(9, 15))
        .otherwise(True)
    )


def find_entities(docs: DataFrame) -> DataFrame:
    """One row per entity, and one without a kind per document.

    Columns: ``doc_id``, ``kind``, ``start`` and ``end`` (characters, end
    exclusive) and ``entity`` (its text).
    """
    text = F.coalesce("text", F.lit(""))

    def matches(kind: str) -> Column:
        pattern = PATTERNS[kind]
        gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        pairs = F.transform(
            F.arrays_zip(gaps.alias("gap"), found.alias("match")),
            lambda x, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("place"),
                F.length(x["gap"]).alias("gap"),
                x["match"].alias("match"),
            ),
        )
        likely = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]")
        return F.when(likely, pairs).otherwise(F.array())

    found = [matches(kind) for kind in PATTERNS]
    none = F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).alias("place"), F.lit(0).alias("gap"), F.lit("").alias("match")))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("_text"), F.explode(F.concat(none, *found)).alias("x")).select("doc_id", "_text", "x.*")
    rows = rows.where(F.col("match").isNotNull() | (F.col("place") > 0)).dropDuplicates(["doc_id", "_text", "kind", "place"])
    in_text = Window.partitionBy("doc_id", "_text", "kind").orderBy("place")
    earlier = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    start = (F.coalesce(earlier, F.lit(0)) + F.col("gap")).cast("bigint")
    placed = rows.select("doc_id", "_text", "kind", start.alias("start"), (start + F.length("match")).alias("end"), F.col("match").alias("entity"))
    return placed.where(F.col("kind").isNull() | (F.col("entity").isNotNull() & _is_personal(F.col("kind"), F.col("entity"))))


def _at_most(count: Column) -> Column:
    """Upper bound of the number expected where ``count`` were seen (Poisson, by Wilson and Hilferty).

    A word in one of a few dozen documents may well be a common one.
    """
    n = count + 1
    return n * F.pow(1 - 1 / (9 * n) + CERTAINTY / (3 * F.sqrt(n)), F.lit(3))


def disclosing_terms(docs: DataFrame, entities: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Spans of the terms that reveal an entity of their document.

    For an entity in n(e) of N documents and a term in n(t), with both in
    n(e, t), the term discloses log(N n(e, t) / (n(e) n(t))) / log(N / n(e)) of
    the entity. n(t) is taken at its upper bound. Terms inside entities are left out.
    """
    text = F.coalesce("text", F.lit(""))
    own = ["doc_id", "_text"]
    named = entities.where("kind is not null").select(*own, "entity").distinct()
    # Entities of the same documents have the same terms, so a long list of addresses counts as one.
    sets = named.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64(*own)).alias("set"))
    holders = named.join(sets, "entity").groupBy(*own).agg(F.collect_set(F.struct("set", "n_entity")).alias("sets"))
    held = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("_text"), text.alias("text")).where(text.rlike(LIKELY)).join(holders, own).dropDuplicates(own).checkpoint()

    words = F.array_distinct(F.split(F.lower(text), BETWEEN))
    of_term = docs.select(F.explode(words).alias("term")).where("term != ''").groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.count("*").alias("n"))  # one row
    pairs = held.select(*own, "sets", F.explode(words).alias("term")).select(*own, "term", F.inline("sets"))
    scored = pairs.join(of_term, "term").join(F.broadcast(total)).where(F.col("n") > F.col("n_entity"))

    def share(both: Column) -> Column:
        return F.log(F.col("n") * both / (F.col("n_entity") * _at_most(F.col("n_term")))) / F.log(F.col("n") / F.col("n_entity"))

    # Both stand together in no more documents than either, which rules out most words before they are counted.
    likely = scored.where(share(F.least("n_entity", "n_term")) >= threshold)
    together = F.count("*").over(Window.partitionBy("set", "n_entity", "term"))
    telling = likely.withColumn("both", together).where(share(F.col("both")) >= threshold).groupBy(*own).agg(F.collect_set("term").alias("terms"))

    pieces = F.regexp_extract_all("text", F.lit(f"{TERM}|{BETWEEN}"), F.lit(0))
    judged = F.transform(pieces, lambda x: F.struct(F.length(x).alias("size"), F.array_contains("terms", F.lower(x)).alias("tells")))
    placed = held.join(telling, own).repartition(*own).select(*own, F.posexplode(judged).alias("place", "x")).select(*own, "place", "x.*")
    ends = F.sum("size").over(Window.partitionBy(*own).orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    spans = placed.withColumn("end", ends).where("tells").select(*own, F.lit("term").alias("kind"), (F.col("end") - F.col("size")).alias("start"), "end")
    both_kinds = spans.unionByName(entities.where("kind is not null").select(*spans.columns))
    covered = F.max(F.when(F.col("kind") != "term", F.col("end"))).over(Window.partitionBy(*own).orderBy("start"))
    return both_kinds.withColumn("covered", covered).where((F.col("kind") == "term") & (F.coalesce("covered", F.lit(0)) < F.col("end"))).drop("covered")


def personal_spans(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) by kind, then start.

    A null or empty text has no spans. Rows equal in id and text count once;
    rows of one id with different texts stay apart. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    checkpoint_root(docs.sparkSession)
    entities = find_entities(docs).checkpoint()
    spans = entities.select("doc_id", "_text", "kind", "start", "end").unionByName(disclosing_terms(docs, entities, threshold))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct(order.alias("order"), "start", "end", "kind"))
    in_order = F.transform(F.sort_array(F.collect_list(span)), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return spans.groupBy("doc_id", "_text").agg(in_order.alias("spans")).drop("_text")


def sanitize(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; terms become ``[term]``.

    A span that begins inside an earlier one is covered by it.
    """
    by_start = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    empty = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def blank(state: Column, x: Column) -> Column:
        kept = F.substring(text, (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        shown = F.struct(F.concat(state["done"], kept, F.lit("["), x["kind"], F.lit("]")).alias("done"), x["end"].alias("at"))
        covered = F.struct(state["done"].alias("done"), F.greatest(state["at"], x["end"]).alias("at"))
        return F.when(x["start"] >= state["at"], shown).otherwise(covered)

    return F.aggregate(by_start, empty, blank, lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    found = personal_spans(read_table(spark, root, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
