"""Redaction of personal data and of the terms that give it away.

Patterns find the protected values.  A term that keeps standing near one of
them discloses it even after the value itself is gone: how strongly follows
from co-occurrence in the whole corpus, as the pointwise mutual information of
term and value, relative to the information of the value.  Terms above one
threshold are generalised, terms above a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.frames import free_name, written
from pricewise.llm.spans import matches, no_spans, placed, replaced

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("general", "removed")

# Possessive repeats and the conditions on what stands before a match change no
# result; they keep the search linear in the length of long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{N}_]{3,}+"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose weighted sum, every second digit from the end doubled, ends in 0."""
    digits = F.reverse(_digits(value))

    def weight(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), weight), F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)


def personal_data(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment card numbers and phone numbers, kind by kind."""
    return F.concat(
        matches(text, "email", EMAIL, hint=text.contains("@")),
        matches(text, "ip", IP, lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        matches(text, "card", CARD, _is_card, hint=text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")),
        matches(text, "phone", PHONE, lambda v: F.length(_digits(v)).between(8, 15), hint=text.contains("+")))


def _term_hashes(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), lambda t: F.xxhash64(F.lower(t))))


def disclosing_terms(found: DataFrame, documents: DataFrame, near_chars: int, min_documents: int,
                     generalise_from: float, remove_from: float) -> DataFrame:
    """``term``, the hash of a lower-cased term, and ``kind``, ``general`` or ``removed``, from ``row, text, spans`` rows with spans.

    Counts are numbers of documents.  A term needs ``min_documents`` documents
    in which it stands near the value.
    """
    values = found.select("row", "text", F.explode("spans").alias("span"), "spans")
    # One character more on each side shows which words the context cuts short.
    low = F.greatest(F.lit(0), F.col("span.start") - near_chars - 1)
    context = values.select(
        "row", "spans", "span", low.alias("low"),
        F.substring("text", low + 1, F.col("span.end") + near_chars + 1 - low).alias("near"))
    terms = (context.select("row", "spans", "span", "low", F.explode(matches(F.col("near"), "term", TERM)).alias("t"))
             .select("row", "spans", "span", (F.col("low") + F.col("t.start")).alias("start"),
                     (F.col("low") + F.col("t.end")).alias("end"), F.xxhash64(F.lower("t.value")).alias("term"))
             .where((F.col("start") >= F.col("span.start") - near_chars) & (F.col("end") <= F.col("span.end") + near_chars))
             .where(~F.exists("spans", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"])))
             .select("row", F.col("span.value").alias("value"), "term"))
    terms = written(terms, "sanitisation")
    together = (terms.groupBy("value", "term").agg(F.count_distinct("row").alias("both"))
                .where(F.col("both") >= min_documents))
    # Counted for all terms before the join: one row for each term and task crosses the network.
    overall = documents.select(F.explode(_term_hashes(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    with_value = terms.groupBy("value").agg(F.count_distinct("row").alias("with_value"))
    total = documents.agg(F.count("*").alias("total"))
    information = F.log(F.col("total") / F.col("with_value"))
    mutual = F.log(F.col("both") / F.col("with_term") * F.col("total") / F.col("with_value"))
    rated = (together.join(overall, "term").join(with_value, "value").join(F.broadcast(total))  # one row
             .where(information > 0).select("term", (mutual / information).alias("disclosure"))
             .where(F.col("disclosure") >= generalise_from))
    kind = F.when(F.max("disclosure") >= remove_from, "removed").otherwise("general")
    return rated.groupBy("term").agg(kind.alias("kind"))


def _marked(text: Column, kinds: Column) -> Column:
    """Spans of all terms of ``text`` whose hash is in the map ``kinds``."""
    spans = F.transform(placed(text, TERM), lambda m: F.struct(
        F.element_at(kinds, F.xxhash64(F.lower(m["value"]))).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
        F.lit(None).cast("string").alias("value")))
    return F.filter(spans, lambda span: span["kind"].isNotNull())


def marked_terms(documents: DataFrame, rated: DataFrame) -> DataFrame:
    """``row`` and ``terms``, spans of every occurrence of a ``rated`` term, for each of ``row, text`` that has one."""
    held = (documents.select("row", F.explode(_term_hashes(F.col("text"))).alias("term")).join(rated, "term").distinct()
            .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds")))
    # Written first, so that its size is known and texts need not be shuffled to meet a small table.
    return (documents.join(written(held, "sanitisation"), "row")
            .select("row", _marked(F.col("text"), F.col("kinds")).alias("terms")).dropDuplicates(["row"]))


def personal_spans(documents: DataFrame, near_chars: int = 60, min_documents: int = 3,
                   generalise_from: float = 0.7, remove_from: float = 0.9) -> DataFrame:
    """``doc_id``, ``row``, ``spans`` of personal data and ``terms`` that disclose it, for each document.

    ``row`` is the hash of id and text; equal rows count once in the corpus
    statistics.  Whether a term discloses a value is judged within
    ``near_chars`` characters of it; a term that does is marked wherever it
    stands, also in documents without the value.  A null text has no spans.
    """
    row = F.xxhash64("doc_id", "text")
    texts = documents.select("doc_id", row.alias("row"), "text")
    base = written(texts.withColumn("spans", personal_data(F.col("text")))
                   .select("doc_id", "row", F.when(F.size("spans") > 0, F.col("text")).alias("text"), "spans"), "sanitisation")
    found = base.where("text is not null").dropDuplicates(["row"])
    texts = texts.where("text is not null").select("row", "text")
    rated = written(disclosing_terms(found, texts, near_chars, min_documents, generalise_from, remove_from), "sanitisation")

    def is_apart(term: Column) -> Column:
        return ~F.exists("spans", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))

    return (base.select("doc_id", "row", "spans").join(marked_terms(texts, rated), "row", "left")
            .select("doc_id", "row", "spans", F.filter(F.coalesce("terms", no_spans()), is_apart).alias("terms")))


def sanitised(documents: DataFrame, **settings: float) -> DataFrame:
    """``documents`` with ``clean_text``: values become their kind in brackets, disclosing terms ``[term]`` or nothing.

    Takes the settings of ``personal_spans``.  If the name is taken, the new
    column gets an underscore at the end.
    """
    mark = free_name(documents, "row")
    spans = personal_spans(documents, **settings).dropDuplicates(["row"]).select(
        F.col("row").alias(mark), F.concat("spans", "terms").alias(f"{mark}spans"))
    def label(span: Column) -> Column:
        return (F.when(span["kind"] == "removed", "").when(span["kind"] == "general", "[term]")
                .otherwise(F.concat(F.lit("["), span["kind"], F.lit("]"))))

    return (documents.withColumn(mark, F.xxhash64("doc_id", "text")).join(spans, mark, "left")
            .select(*(documents[c] for c in documents.columns),
                    replaced(documents["text"], F.col(f"{mark}spans"), label).alias(free_name(documents, "clean_text"))))
