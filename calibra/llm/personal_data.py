"""Finding and removing personal data, and the terms that give it away.

Addresses and numbers are found by their form. Other words can reveal the same person:
a term that hardly occurs without a certain address tells a reader who is meant even
after the address is gone. The corpus shows how much: a term discloses the share
log(p(entity | term) / p(entity)) / -log(p(entity)) of the information in the entity. In
documents that hold the entity, terms above a threshold are generalised too.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calibra.session import cut_lineage
from calibra.sources.tables import load

#: Kinds in the order in which spans with one start are listed. The patterns match what the
#: plain forms [..]+ match, without going back over what they have read.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPANS = "array<struct<start: int, kind: int, stop: int, value: string>>"
TERM = len(PATTERNS)
NAMES = [*PATTERNS, "term"]
BROADCAST_BYTES = 8 << 20


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        small = lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
        return F.forall(F.split(value, r"\."), lambda part: small(part) & (F.try_to_number(F.right(part, F.lit(3)), F.lit("999")) <= 255))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _find(text: Column, pattern: Column | str, kind: int) -> Column:
    """All matches as spans: their places follow from the lengths of the pieces between them."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.coalesce(F.length(step["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"), step["value"].alias("value"))
        spans = F.when(step["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(steps, start, add, lambda state: state["spans"])


def base_spans(text: Column) -> Column:
    """Spans of addresses and numbers (code points, end exclusive), by start and then kind."""
    hints = {"email": "@", "ip": ".", "card": None, "phone": "+"}
    found = []
    for kind, (name, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(_find(text, pattern, kind), _checked(name))
        possible = F.contains(text, F.lit(hints[name])) if hints[name] else F.lit(True)
        present = possible & F.regexp_like(text, F.lit(pattern))
        found.append(F.when(present, spans).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*found))


def _without(text: Column, spans: Column) -> Column:
    """``text`` without what the spans hold, so that parts of an address are no terms."""
    return F.aggregate(F.array_distinct(spans["value"]), text, lambda rest, value: F.replace(rest, value, F.lit(" ")))


def _terms(text: Column) -> Column:
    """The different words of a text. Han script has no spaces: there, all runs of two and three characters."""
    runs = [F.regexp_extract_all(text, F.lit(rf"(?=(\p{{IsHan}}{{{n}}}))"), F.lit(1)) for n in (2, 3)]
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda x: x != "")
    return F.array_distinct(F.when(F.regexp_like(text, F.lit(r"\p{IsHan}")), F.concat(words, *runs)).otherwise(words))


def revealing_terms(holders: DataFrame, texts: DataFrame, threshold: float = 0.8, support: int = 3) -> DataFrame:
    """(entity, terms): words that disclose at least ``threshold`` of an entity, wherever they stand.

    ``holders`` (same, entities, words) are the different texts that hold entities, with the
    text in which terms are looked for; ``texts`` (same, text) is the whole corpus, where
    ``same`` is equal for equal texts. All counts are of different texts, so that copies of
    one document prove nothing and hide nothing. A term must stand with the entity in
    ``support`` texts.
    """
    held = holders.select("same", F.explode("entities").alias("entity"))
    entities = cut_lineage(held.groupBy("entity").agg(F.count("*").alias("times")).where(F.col("times") >= support))
    wanted = held.join(entities, "entity").groupBy("same").agg(F.collect_list("entity").alias("wanted"))
    pairs = cut_lineage(
        holders.join(wanted, "same").select("wanted", F.explode(_terms(F.col("words"))).alias("term"))
        .select(F.explode("wanted").alias("entity"), "term")
        .groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= support)
    )
    copies = cut_lineage(texts.groupBy("same").agg(F.count("*").alias("copies")))
    total = max(2, copies.count())
    # each of n copies counts 1 / n, so the sum is the number of different texts
    share = F.lit(1.0) / F.coalesce("copies", F.lit(1))
    frequency = (
        texts.join(copies.where(F.col("copies") > 1), "same", "left")
        .select(share.alias("share"), F.explode(_terms(F.col("text"))).alias("term"))
        # counted before the join: only one row for each word and task is shuffled
        .groupBy("term").agg(F.round(F.sum("share")).alias("documents")).join(pairs.select("term").distinct(), "term")
    )
    rate = F.least(F.col("times") / total, F.lit(0.5))
    given = F.least(F.col("together") / F.col("documents"), F.lit(1.0))
    return (
        pairs.join(frequency, "term").join(entities, "entity")
        .where(F.log(given / rate) / -F.log(rate) >= threshold)
        .groupBy("entity").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    )


def find_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """(document, text, spans): ``document`` holds the row, ``spans`` all that is personal in it.

    NULL counts as empty text, which has no spans. Equal rows get equal spans. Words that
    reveal an entity are marked, as kind ``term``, wherever they stand in the documents that
    hold the entity.
    """
    packed = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = packed.withColumn("spans", base_spans(F.col("text"))).withColumn("same", F.xxhash64("text"))
    holders = cut_lineage(
        found.where(F.size("spans") > 0).select(
            "same", F.array_distinct("spans.value").alias("entities"), _without(F.col("text"), F.col("spans")).alias("words")
        ).dropDuplicates(["same"])
    )
    terms = revealing_terms(holders, packed.select(F.xxhash64("text").alias("same"), "text"), threshold)
    by_text = cut_lineage(
        holders.select("same", F.explode("entities").alias("entity")).join(terms, "entity")
        .groupBy("same").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    )
    size = by_text.agg(F.sum(F.length(F.array_join("terms", " ")) + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:  # else the texts are shuffled to their terms
        by_text = F.broadcast(by_text)
    # longer terms first; only those in Han script may stand inside a run of letters
    han = lambda yes: F.array_join(F.reverse(F.array_sort(F.transform(
        F.filter("terms", lambda t: F.regexp_like(t, F.lit(r"^\p{IsHan}{2,3}$")) == yes),
        lambda t: F.struct(F.length(t).alias("n"), t.alias("term")),
    )))["term"], "|")
    pattern = F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), han(F.lit(False)), F.lit(r")(?!\p{L})"),
        F.when(han(F.lit(True)) != "", F.concat(F.lit("|"), han(F.lit(True)))).otherwise(""),
    )
    base = F.col("spans")
    outside = lambda s: ~F.exists(base, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    added = F.when(F.col("terms").isNull(), base).otherwise(
        F.array_sort(F.concat(base, F.filter(_find(F.col("text"), pattern, TERM), outside)))
    )
    return found.join(by_text, "same", "left").select("document", "text", added.alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, NAMES))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def sanitise(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one replacement. NULL texts stay NULL. A column ``length``
    that holds the number of characters is brought up to date.
    """
    names = F.array(*(F.lit(f"[{n.upper()}]") for n in NAMES))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(
            span["start"] < state["at"], F.struct(F.greatest(state["at"], span["stop"]).alias("at"), state["done"].alias("done"))
        ).otherwise(F.struct(span["stop"].alias("at"), F.concat(state["done"], gap, F.get(names, span["kind"])).alias("done")))

    rest = lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") == 0, F.col(f"document.{text}")).otherwise(F.aggregate("spans", start, replace, rest))
    found = find_personal_data(docs, text).withColumn("clean", clean)
    columns = [
        F.col("clean").alias(text) if c == text
        else F.when(F.size("spans") == 0, F.col("document")[c]).otherwise(F.length("clean")).cast(docs.schema[c].dataType).alias(c) if c == length
        else F.col("document")[c].alias(c)
        for c in docs.columns
    ]
    return found.select(*columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What personal data every document holds, and where."""
    found = find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        F.col("document.doc_id").alias("doc_id"), *(count(k).alias(f"n_{name}") for k, name in enumerate(PATTERNS)),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != TERM)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
