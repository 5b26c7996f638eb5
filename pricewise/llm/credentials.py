"""Secrets in texts, including credentials whose parts stand apart.

Patterns find what is a secret on its own.  Other strings only may be one: an
account identifier, a long random-looking string, an address of a service.
Such weak candidates are reported when they complement each other, that is
when an identifier or address and a random string stand close together.  An
interval join over short stretches of each text links the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.frames import written
from pricewise.llm.spans import SPAN, in_order, matches, no_spans

KINDS = ("assign", "access", "hex")
ASSIGN = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]++"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"

# Weak candidates by the part they could play.
IDENTIFIER = r"(?i)\b(?:client|account|access|user|key)[_-]?(?:id|name)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{4,}+"
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[a-z+/_-]*+[A-Z0-9])(?=[A-Z+/_-]*+[a-z0-9])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]++=*+"
ENDPOINT = r"(?<![A-Za-z])[a-z][a-z0-9+]{1,15}+://[^\s\"'<>]++"


def strong_secrets(text: Column) -> Column:
    """Spans that are secrets on their own, by start and then by kind as in ``KINDS``."""
    named = F.lower(text).rlike("passw|secret|token|api")
    found = F.concat(
        matches(text, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 6, hint=named),
        matches(text, "access", ACCESS, lambda v: F.length(v) >= 20, hint=text.contains("AKIA")),
        matches(text, "hex", HEX))
    return in_order(found, KINDS)


def linked_parts(parts: DataFrame, within: int) -> DataFrame:
    """``row`` and ``linked`` spans: weak ``part`` spans with a complementary one at most ``within`` characters away.

    ``parts`` has ``row`` and ``part``.  A text is cut into stretches of
    ``within`` characters.  Parts that stand apart are close where one ends and
    the other starts, so each is filed under the stretches of its two ends and
    meets only those of the same or the neighbouring stretch: neither a long
    text nor a long part costs more than its length.
    """
    first, last = F.floor(F.col("part.start") / within), F.floor(F.col("part.end") / within)

    def filed(*stretches: Column) -> Column:
        return F.explode(F.array_distinct(F.array(*stretches))).alias("stretch")

    secret = parts.where("part.kind = 'random'").select("row", F.col("part").alias("secret"), filed(first, last))
    other = (parts.where("part.kind != 'random'")
             .select("row", F.col("part").alias("other"), filed(first - 1, first, last, last + 1)))
    near = (F.col("other.start") <= F.col("secret.end") + within) & (F.col("secret.start") <= F.col("other.end") + within)
    apart = (F.col("other.end") <= F.col("secret.start")) | (F.col("secret.end") <= F.col("other.start"))
    pairs = secret.join(other, ["row", "stretch"]).where(near & apart)
    return (pairs.select("row", F.explode(F.array("secret", "other")).alias("part")).distinct()
            .groupBy("row").agg(F.collect_list("part").alias("linked")))


def secret_spans(documents: DataFrame, within: int = 200) -> DataFrame:
    """``doc_id``, ``spans`` of secrets and ``linked`` weak parts of credentials, for each document.

    A weak part that overlaps a secret counts as that secret's and is not
    reported again, but may complete another part.  A null text has no spans.
    """
    text = F.col("text")
    secrets = documents.select("doc_id", "text", strong_secrets(text).alias("spans"), matches(text, "random", RANDOM).alias("random"))
    # Only a text with something to complete is searched for identifiers and addresses.
    open_ = (F.size("spans") > 0) | (F.size("random") > 0)
    weak = F.concat("random", matches(text, "identifier", IDENTIFIER, hint=open_), matches(text, "endpoint", ENDPOINT, hint=open_))
    found = written(secrets.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "spans", weak.alias("weak")), "credentials")
    strong = F.transform("spans", lambda s: F.struct(
        F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    parts = (found.where("size(weak) > 0").dropDuplicates(["row"])
             .select("row", F.explode(F.concat("weak", strong)).alias("part")))

    def is_new(part: Column) -> Column:
        return ~F.exists("spans", lambda s: (s["start"] < part["end"]) & (part["start"] < s["end"]))

    linked = F.filter(F.coalesce("linked", no_spans()), is_new)
    return (found.join(linked_parts(parts, within), "row", "left")
            .select("doc_id", "spans", F.array_sort(linked).cast(f"array<{SPAN}>").alias("linked")))
