"""Personal data found by patterns and by what the corpus says about the words around them.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A word that is often in the texts
with one and the same of these values, and seldom in others, reveals it: when its pointwise mutual information
with the value reaches a share of the value's own information content, the word is found too, wherever it
stands in the corpus. The counts are taken over all different texts, so exact copies count once; near copies
count each, and are best dropped before.

All work is done by DataFrame functions. A null text is empty and has no spans. Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.plans.common import write_and_read

KINDS = ("email", "ip", "card", "phone", "term")
#: The first character class may go on only where a match can begin: not inside a run, but right after a match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this character has no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
WORD = r"\p{L}[\p{L}'-]{2,}+"
BROADCAST_ROWS = 500_000
LEAST_SUPPORT = 3
DISCLOSED_FROM = 0.8


def _located(text: Column, pattern: str, kind: int, wanted: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Spans (start, kind, end, value) of all ``wanted`` matches, from the lengths of matches and of what lies between."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(wanted(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str) -> Callable[[Column], Column]:
    """The check that a span of ``kind`` must pass."""

    def check(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            at_most_255 = F.lit(r"^0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$")
            return F.forall(F.split(span["value"], r"\."), lambda part: F.regexp_like(part, at_most_255))
        if kind == "card":
            return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
        return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return check


def count_of(spans: str, kind: str) -> Column:
    """How many of the spans in a column are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def pattern_spans(text: Column) -> Column:
    """All valid spans of the four patterned kinds, by start, then kind."""
    parts = []
    for number, kind in enumerate(KINDS[:4]):
        found = F.filter(_located(text, PATTERNS[kind], number), _is_valid(kind))
        if kind in NEEDS:
            found = F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))
        parts.append(found)
    return F.array_sort(F.concat(*parts))


def _prose(text: Column) -> Column:
    """``text`` with blanks in the place of e-mail addresses, the only values that hold letters."""

    def blank(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        blanks = F.repeat(F.lit(" "), span["end"] - span["start"])
        return F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(between, blanks)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.contains(text, F.lit("@")), F.aggregate(_located(text, PATTERNS["email"], 0), start, blank, rest)).otherwise(text)


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_prose(text), F.lit(WORD), F.lit(0)), lambda w: F.lower(w)))


def find(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key (a hash of its text), base (patterned spans) and spans (all spans)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    value = lambda span: F.concat(span["kind"].cast("string"), F.lit(":"), F.lower(span["value"]))
    based = rows.withColumn("base", pattern_spans(F.col("text")))
    terms = F.when(F.size("base") > 0, _terms(F.col("text")))
    stored = write_and_read(based.select("doc_id", "text_key", "base", F.array_distinct(F.transform("base", value)).alias("values"), terms.alias("terms")), "personal-data")
    copies = write_and_read(stored.groupBy("text_key").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-texts")
    counted = rows.join(_sent_whole(copies), "text_key", "left").select((1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(_terms(F.col("text"))).alias("term"))
    revealing = write_and_read(disclosing_terms(stored, counted).select("term").distinct(), "revealing-terms")
    words = rows.select("doc_id", "text_key", F.explode(_terms(F.col("text"))).alias("term"))
    told = words.join(_sent_whole(revealing), "term").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_set("term").alias("told"))
    told = write_and_read(told, "telling-texts")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    places = _located(_prose(F.col("text")), WORD, KINDS.index("term"), lambda w: F.array_contains("told", F.lower(w)))
    extra = rows.join(_sent_whole(told), same).groupBy("id", "key").agg(F.first(places).alias("extra"))
    spans = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "extra")))
    return stored.join(extra, same, "left").select("doc_id", "text_key", "base", spans.alias("spans"))


def _sent_whole(stored: DataFrame) -> DataFrame:
    """A stored table of short rows, broadcast if it is small; a larger one is joined by shuffling, whatever that costs."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def disclosing_terms(valued: DataFrame, words: DataFrame) -> DataFrame:
    """(value, term) pairs where the term gives away ``DISCLOSED_FROM`` of the value's information content.

    ``valued`` has every text's ``text_key`` and ``values``, and the ``terms`` of those with values; ``words``
    has a row per document and different term, with the document's ``share``: of n copies of a text each counts 1/n.
    A pair counts from ``LEAST_SUPPORT`` different texts on: in a single text every word of its own would reveal
    every value.
    """
    texts = F.count_distinct("text_key")
    found = valued.select("text_key", "terms", F.explode("values").alias("value"))
    of_value = write_and_read(found.groupBy("value").agg(texts.alias("n_value")).where(F.col("n_value") >= LEAST_SUPPORT), "repeated-values")
    pairs = found.join(of_value, "value").select("text_key", "value", "n_value", F.explode("terms").alias("term"))
    frequent = write_and_read(pairs.groupBy("value", "n_value", "term").agg(texts.alias("n_pair")).where(F.col("n_pair") >= LEAST_SUPPORT), "frequent-pairs")
    wanted = write_and_read(frequent.select("term").distinct(), "frequent-terms")
    of_term = words.join(_sent_whole(wanted), "term").groupBy("term").agg(F.round(F.sum("share")).alias("n_term"))
    counted = frequent.join(of_term, "term").join(F.broadcast(valued.agg(texts.alias("n"))))  # one row
    shared = F.log2(F.col("n") * F.col("n_pair") / (F.col("n_value") * F.col("n_term")))
    return counted.where((F.col("n") > F.col("n_value")) & (shared >= DISCLOSED_FROM * F.log2(F.col("n") / F.col("n_value")))).select("value", "term")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every patterned value replaced by its kind, as ``[email]``, and every revealing word by
    ``[term]``; overlapping spans are replaced as one. All columns stay; a null text stays null."""
    found = find(docs).where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.first("spans").alias("_spans"))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    def replace(state: Column, span: Column) -> Column:
        cut = F.array(F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"]), names[span["kind"]])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], cut)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(F.col("_spans"), start, replace, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(done)).select(*docs.columns)
