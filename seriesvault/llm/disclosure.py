"""Finds personal data in texts, and the terms around it that give it away.

Addresses and numbers are found by pattern and check digits. Whoever knows a text
without them can still guess them from terms that the corpus ties to them: a term
discloses an entity if their pointwise mutual information comes close to all the
information that the entity carries. As most entities occur once, this is also asked
of what they have in common: their kind, and their mail domain or first digits. Such
terms near the entity become spans too, to be generalised as the entity itself is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.session import shared_dir

SPACE = r"\x20\x09-\x0D"
#: Searches start where a run of a pattern's first characters does, or right after a match, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text needs for a pattern to be worth searching.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
TERM = "term"
#: Characters on either side of an entity in which terms are looked for, and a term's least length.
CONTEXT_CHARS, TERM_CHARS = 40, 2
#: Texts without a tie to any entity that each term counts as having on top, and the share of the entity's information that a disclosing term gives.
PRIOR_TEXTS, DISCLOSED = 1, 0.8
#: Punctuation that may stand between a term and the white space around it.
EDGE = r"[\p{P}\p{S}]{0,3}"
#: What entities of a kind share with others: a mail domain, a network, an issuer, a dialling code.
GROUPS = {"email": "@(.*)$", "ip": r"^([0-9]+\.[0-9]+)", "card": "^((?:[^0-9]*[0-9]){6})", "phone": "^((?:[^0-9]*[0-9]){4})"}
#: Running totals are taken in blocks, as growing an array copies it.
BLOCK = 1000

_SPAN = "array<struct<start:bigint,end:bigint,value:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    def short(x: Column) -> Column:
        grow = lambda a, v: F.concat(a, F.array(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0).cast("bigint")) + v))
        return F.aggregate(x, F.array().cast("array<bigint>"), grow)

    def join(blocks: Column) -> Column:
        return let(short(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda before: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(b, lambda v: v + F.coalesce(F.get(before, i - 1), F.lit(0))))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
    return let(F.transform(starts, lambda s: short(F.slice(values, s, BLOCK))), join)


def find_spans(text: Column, pattern: str) -> Column:
    """Start, end and text of each match from left to right, from the matches and what lies between them."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))

    def place(x: Column) -> Column:
        steps = F.transform(x["found"], lambda f, i: (F.length(F.get(x["between"], i)) + F.length(f)).cast("bigint"))
        return let(running_totals(steps), lambda ends: F.transform(
            x["found"], lambda f, i: F.struct((F.get(ends, i) - F.length(f)).alias("start"), F.get(ends, i).alias("end"), f.alias("value"))))

    return let(found, lambda x: F.when(F.size(x["found"]) > 0, place(x)).otherwise(F.array().cast(_SPAN)))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        numbers = F.transform(F.split(value, r"\."), lambda x: F.regexp_replace(x, "^0+(?=[0-9])", ""))
        return F.forall(numbers, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def entities(text: Column, kind: str) -> Column:
    """The valid matches of a kind; a match that fails its check is dropped as a whole."""
    spans = F.filter(find_spans(text, PATTERNS[kind]), lambda x: is_valid(kind, x["value"]))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(_SPAN))


def _levels(kind: str, value: Column) -> Column:
    """The entity itself, its group and its kind."""
    group = F.lower(F.regexp_extract(value, GROUPS[kind], 1))
    if kind in ("card", "phone"):
        group = F.regexp_replace(group, "[^0-9]", "")
    return F.array(F.concat(F.lit(f"{kind}="), value), F.concat(F.lit(f"{kind}:"), group), F.lit(kind))


def _terms(text: Column, spans: Column, kind: str) -> Column:
    """Words around each span as ``(levels, term, start, end)``, without punctuation; words that the context's edge cuts are left out."""
    reach = CONTEXT_CHARS + 4  # a word that is cut, with the punctuation before it, begins or ends beyond the context

    def around(x: Column) -> Column:
        low = F.greatest(x["start"] - reach, F.lit(0))
        sides = F.array(
            F.struct(low.alias("at"), F.substring(text, (low + 1).cast("int"), (x["start"] - low).cast("int")).alias("side")),
            F.struct(x["end"].alias("at"), F.substring(text, (x["end"] + 1).cast("int"), F.lit(reach)).alias("side")))
        words = F.flatten(F.transform(sides, lambda s: F.transform(
            find_spans(s["side"], rf"(?<=(?:^|[{SPACE}]){EDGE})[\p{{L}}\p{{M}}]++(?={EDGE}(?:[{SPACE}]|$))"),
            lambda w: F.struct(_levels(kind, x["value"]).alias("levels"), w["value"].alias("term"), (w["start"] + s["at"]).alias("start"), (w["end"] + s["at"]).alias("end")))))
        return F.filter(words, lambda w: (F.length(w["term"]) >= TERM_CHARS) & (w["start"] >= x["start"] - CONTEXT_CHARS) & (w["end"] <= x["end"] + CONTEXT_CHARS))

    return F.flatten(F.transform(spans, around))


def disclosing_terms(contexts: DataFrame, entities_held: DataFrame, texts: DataFrame) -> DataFrame:
    """``(level, term)`` where the term gives the level of an entity away, counted over distinct texts.

    ``contexts`` has a row for each level and term near it in a text (``page``),
    ``entities_held`` each level in a text, ``texts`` each text of the corpus.
    """
    pages = texts.groupBy(F.xxhash64("text").alias("page")).agg(F.count(F.lit(1))).count()
    pairs = contexts.select("level", "term", "page").distinct().groupBy("level", "term").agg(F.count(F.lit(1)).alias("both"))
    known = entities_held.select("level", "page").distinct().groupBy("level").agg(F.count(F.lit(1)).alias("with_level"))
    words = F.array_distinct(F.split("text", rf"{EDGE}(?:[{SPACE}]+{EDGE}|$)|^[\p{{P}}\p{{S}}]{{1,3}}"))
    held = texts.select(F.explode(words).alias("term")).where(F.length("term") >= TERM_CHARS)
    held = held.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    share = F.col("with_level") / F.lit(float(max(pages, 2)))
    given = (F.col("both") + PRIOR_TEXTS * share) / (F.greatest("with_term", "both") + PRIOR_TEXTS)
    return (
        pairs.join(known, "level").join(held, "term")
        .where((share < 1) & (F.log2(given / share) >= -DISCLOSED * F.log2(share)))
        .select("level", "term")
    )


def sensitive_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, page, email, ip, card, phone, term)`` per row of ``docs``: sorted spans of each kind.

    A null text is treated as empty. Positions count code points; ends are exclusive.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select("doc_id", "text", *[entities(F.col("text"), kind).alias(kind) for kind in PATTERNS])
    near = F.concat(*[_terms(F.col("text"), F.col(kind), kind) for kind in PATTERNS])

    def levels_of(kind: str) -> Column:
        return F.flatten(F.transform(kind, lambda x: _levels(kind, x["value"])))

    levels = F.concat(*map(levels_of, PATTERNS))
    some = F.size(F.concat(*PATTERNS)) > 0
    found = found.select(
        "doc_id", F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("page"), *PATTERNS,
        F.when(some, near).alias("near"), F.when(some, F.array_distinct(levels)).alias("levels"),
    ).checkpoint()
    contexts = found.select("id", "page", F.explode("near").alias("near")).select("id", "page", "near.*").withColumn("level", F.explode("levels")).drop("levels")
    terms = (
        contexts.join(disclosing_terms(contexts, found.select("page", F.explode("levels").alias("level")), rows), ["level", "term"]).groupBy("id", "page")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end", F.col("term").alias("value")))).alias(TERM))
    )
    return found.join(terms, ["id", "page"], "left").select("doc_id", "page", *PATTERNS, F.coalesce(TERM, F.array().cast(_SPAN)).alias(TERM))


def generalise(text: Column, spans: dict[str, Column]) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap go as one, labelled as the first."""
    def label(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind.upper()}]").alias("as"))

    marked = F.array_sort(F.concat(*[F.transform(x, label(kind)) for kind, x in spans.items()]))
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        joined = F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at"))
        return F.when(s["start"] < done["at"], joined).otherwise(F.struct(F.concat(done["out"], gap, s["as"]).alias("out"), s["end"].alias("at")))

    return F.aggregate(marked, start, step, lambda x: F.concat(x["out"], F.substring(text, (x["at"] + 1).cast("int"), F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data, and the terms that give it away, replaced by their kind; null texts stay null."""
    kinds = [*PATTERNS, TERM]
    spans = sensitive_spans(docs).select(F.xxhash64("doc_id").alias("id"), "page", *kinds).dropDuplicates(["id", "page"])
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("page"))
    clean = generalise(F.col("row.text"), {k: F.col(k) for k in kinds})
    return rows.join(spans, ["id", "page"]).select(*[clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = sensitive_spans(spark.read.parquet(f"{root}/documents.parquet"))

    def written(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])

    def listed(*kinds: str) -> Column:
        return F.array_join(F.concat(*[F.transform(k, written(k)) for k in kinds]), ",")

    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(*PATTERNS), 256).alias("base_sha256"), listed(*PATTERNS, TERM).alias("spans"),
    )
