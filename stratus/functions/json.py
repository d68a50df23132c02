"""JSON helpers: parse a body once, tell an object from anything else, and redact secrets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def parse(body: Column, ddl: str) -> Column:
    """``from_json`` that keeps every well-typed field of a partly mistyped object.

    A value of the wrong JSON type becomes null; the whole text also lands in ``_corrupt_record``,
    which is how mistyped and malformed bodies are told apart from clean ones.
    """
    return F.from_json(body, ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def as_only_element(body: Column) -> Column:
    """``body`` parsed strictly, as the element of an array; null where that can't be done.

    Both ``from_json`` and the variant parser forgive text after an object, but not inside an array.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))


def is_only_object(body: Column, only: Column) -> Column:
    """True when ``body``, of which ``only`` is the parsed array, is one JSON object and nothing else."""
    return F.coalesce(body.rlike(r"^\s*\{") & only.isNotNull() & F.try_variant_get(only, "$[1]", "variant").isNull(), F.lit(False))


def is_json_object(body: Column) -> Column:
    return is_only_object(body, as_only_element(body))


def text(value: Column) -> Column:
    """A JSON value read as it is, if it is text; else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def number(value: Column) -> Column:
    """A double as read from JSON; null where it came from a text such as ``"NaN"``, which the reader takes."""
    return F.when(F.abs(value) < float("inf"), value)


def redact_url(url: Column) -> Column:
    """Remove every ``appid`` query parameter (any case) with one adjoining ``&``."""
    later = F.regexp_replace(url, r"(?i)&appid=[^&#]*", "")
    return F.regexp_replace(later, r"(?i)\?appid=[^&#]*&?", "?")


def redact_text(text: Column) -> Column:
    """Mask ``appid=<secret>`` wherever it appears in free text such as error messages."""
    return F.regexp_replace(text, r"(?i)appid=[^&\s\"']*", "appid=<redacted>")


def has_secret(url: Column) -> Column:
    return F.coalesce(url.rlike(r"(?i)[?&]appid="), F.lit(False))
