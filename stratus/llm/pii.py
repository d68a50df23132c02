"""Keyed surrogates for personal data: same kind, same look, one for each value.

A value's digits and letters are changed by a keyed one-to-one mapping over all strings of its form.
So the same value always gets the same surrogate, in every document, two values never share one, and none
keeps its own. Where a form has values that mean nothing, the mapping is applied again until it leaves
them, which keeps it one-to-one.
"""

from __future__ import annotations

import re
import secrets
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b, shake_128
from operator import add, mod, sub
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

KEY_CONF = "spark.stratus.surrogateKey"
ROUNDS = 8
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "äöüáéíóúàèêâîôû", "ñç"]
FEMALE = ["Anna", "Clara", "Elena", "Emma", "Ines", "Julia", "Laura", "Maria", "Nina", "Sofia", "Анна", "Елена", "Мария", "Ольга"]
MALE = ["Adam", "Bruno", "Daniel", "David", "Felix", "Hugo", "Jonas", "Lucas", "Oscar", "Paul", "Борис", "Иван", "Олег", "Павел"]

KEY_START = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|xox[a-z]-|[prs]k_(?:live|test)_|sk-|eyJ)"
COUNTRY = re.compile(r"\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
ENTITY = re.compile(rf"""
    (?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}})(?![0-9A-Za-z]))
  | (?P<token>(?<![0-9A-Za-z_]){KEY_START}[\w-]{{16,}}(?:\.[\w-]+)*
      | (?<=PRIVATE[ ]KEY-----)(?:[^-]{{20,}}(?=-----END)|\s*(?:[0-9A-Za-z+/=]{{40,}}\s*)+))
  | (?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))
  | (?P<ipv6>(?<![\w:.])(?:(?:[0-9A-Fa-f]{{1,4}}:){{7}}[0-9A-Fa-f]{{1,4}}
      | (?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{{1,4}}:){{1,7}}(?::[0-9A-Fa-f]{{1,4}}){{1,7}}|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{{1,4}}:){{2,7}}:)(?![\w:]))
  | (?P<card>(?<!\d)\d(?:[ -]?\d){{12,18}}(?!\d))
  | (?P<phone>(?<![\w+])(?:
        (?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]\d{{3,4}}[ .-]\d{{3,4}}(?![ .-]?\d)  # 415-555-0123
      | (?:\+|00)[1-9]\d{{7,13}}                                                         # +14155550123
      | (?:\+|00[1-9])(?:[ ./()-]{{0,3}}\d){{7,14}}                                        # +33 6 12 34 56 78
      | (?!\d\d?[./-]\d\d?[./-]\d{{4}}(?!\d))\(?0[1-9](?:[ ./()-]{{0,2}}\d){{7,10}}          # 030 901820, but no date
      | \(\d{{3}}\)[ ]?\d{{3}}[ .-]?\d{{4}}                                                # (415)555-0123
      | [6-9]\d\d(?:[ .-]\d\d){{3}}                                                      # 612 34 56 78
      | 8[ -]?\(?\d{{3}}\)?[ -]?\d{{3}}[ -]\d\d[ -]\d\d                                    # 8 (495) 123-45-67
      | (?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{2,4}}\)|\d{{2,4}})[ .-]\d{{3,4}}[ .-]\d{{3,4}})(?!\d))
  | (?P<person>(?<!\w)(?:(?P<she>Mrs\.?|Ms\.?|Miss|Frau|Mme|Madame|Señora|Sra\.|г-жа)|(?P<he>Mr\.?|Herrn?|Monsieur|Señor|Sr\.|г-н)|(?:Dr|Prof)\.)[ ](?:(?:Dr|Prof)\.[ ])*
      (?P<name>[^\W\d_]+(?:[-'’](?=[^\W\d_a-zа-я])[^\W\d_]+)*(?:[ ][^\W\d_]*[^\W\d_a-zа-я][^\W\d_]*(?:[-'’](?=[^\W\d_a-zа-я])[^\W\d_]+)*)?))
""", re.VERBOSE)
KINDS = ("email", "secret", "token", "ip", "ipv6", "card", "phone", "person")
HINT = re.compile(rf"[\d@]|(?:M[rs]|Miss|Mme|Madame|Monsieur|Frau|Herr|Señor|Sra?\.|г-|Dr\.|Prof\.)|PRIVATE KEY|{KEY_START}")


def _shifted(values: list[int], sizes: list[int], key: bytes, kind: str, back: bool = False) -> list[int]:
    """Keyed rounds over ``values``, or the same ``back``: in turn, every other value is shifted by an amount that
    depends on the rest."""
    values, form, step = list(values), array("I", sizes).tobytes(), sub if back else add
    for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
        own, rest = values[turn % 2::2], array("I", values[1 - turn % 2::2]).tobytes()
        shifts = array("I", shake_128(b"|".join([key, kind.encode(), b"%d" % turn, form, rest])).digest(4 * len(own)))
        values[turn % 2::2] = map(mod, map(step, own, shifts), sizes[turn % 2::2])
    return values


def mapped(values: list[int], sizes: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed one-to-one mapping of ``values``, each below its ``sizes``, that leaves none as they were: one step
    forward in an order that only the key tells."""
    hidden = _shifted(values, sizes, key, kind)
    for at, size in enumerate(sizes):
        hidden[at] = (hidden[at] + 1) % size
        if hidden[at]:
            break
    return _shifted(hidden, sizes, key, kind, back=True)


def _until(good: Callable[[str], bool], step: Callable[[str], str], value: str) -> str:
    """``step`` again and again until the result is ``good`` or the circle closes."""
    found = step(value)
    while not good(found) and found != value:
        found = step(found)
    return found


def _kind(letter: str) -> tuple[str, bool]:
    """Letters of a kind can stand for each other in upper case, too, or have none."""
    return category(letter), letter.upper() != letter and letter.upper().lower() == letter


@lru_cache(maxsize=None)
def _letters_like(letter: str) -> str:
    """The listed alphabet of a letter or digit in lower case, or letters of its kind next to it in Unicode, so that
    a name stays in its script; empty for other characters."""
    listed = next((a for a in ALPHABETS if letter in a), "")
    if listed or not letter.isalpha():
        return listed
    start = ord(letter) // 64 * 64
    return "".join(c for c in map(chr, range(start, start + 64)) if _kind(c) == _kind(letter) and not any(c in a for a in ALPHABETS))


def text_like(text: str, key: bytes, kind: str, letters: str = "") -> str:
    """Letters and digits changed within their alphabet, or within ``letters``; case, marks and other characters stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    alphabets = [letters * (c in letters) if letters else _letters_like(c) for c in low]
    places = [at for at, a in enumerate(alphabets) if a]
    out = list(text)
    for at, value in zip(places, mapped([alphabets[at].index(low[at]) for at in places], [len(alphabets[at]) for at in places], key, kind)):
        out[at] = alphabets[at][value].upper() if text[at] != low[at] else alphabets[at][value]
    return "".join(out)


def _luhn(digits: list[int]) -> int:
    """The check digit after ``digits``."""
    return -sum(d if k % 2 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10


def _card(text: str, key: bytes) -> str:
    """The check digit stays right, or as wrong as it was."""
    digits = [int(c) for c in text if c.isdigit()]
    body = mapped(digits[:-1], [10] * (len(digits) - 1), key, "card")
    new = iter([*body, (_luhn(body) + digits[-1] - _luhn(digits[:-1])) % 10])
    return "".join(str(next(new)) if c.isdigit() else c for c in text)


def _ip(text: str, key: bytes) -> str:
    return ".".join(map(str, mapped([int(x) for x in text.split(".")], [256] * 4, key, "ip")))


def _person(name: str, female: bool, key: bytes) -> str:
    """Given names from the list of the same gender and script change places there; others, and family
    names, become names of the same letters' kinds, with the last letter, which often shows the gender, kept."""
    given, _, family = name.rpartition(" ")
    known = [n for n in (FEMALE if female else MALE) if n.isascii() == given.isascii()]
    if given in known:
        given = known[(known.index(given) + 1 + int.from_bytes(shake_128(key + b"given").digest(8)) % (len(known) - 1)) % len(known)]
    elif given:
        given = _until(lambda n: n not in known, lambda n: text_like(n[:-1] or n, key, "given") + n[-1] * (len(n) > 1), given)
    return f"{given} {text_like(family, key, 'family')}".strip()


def surrogate(kind: str, text: str, key: bytes) -> str:
    if kind == "card":
        return _card(text, key)
    if kind == "ip":
        return _ip(text, key)
    if kind in ("secret", "ipv6"):
        return text_like(text, key, kind, "0123456789abcdef")
    if kind == "token":
        start = re.match(f"{KEY_START}?", text)[0]
        return start + text_like(text[len(start):], key, kind + start)
    if kind == "email":
        start, dot, top = text.rpartition(".")
        return text_like(start, key, kind) + dot + top
    code = COUNTRY.match(text)
    kept = code.end() if code else 0
    return text[:kept] + text_like(text[kept:], key, "phone")


def _names(persons: list[re.Match], key: bytes) -> dict[str, str]:
    """A surrogate for each word of the persons' names; full names, which tell given from family names, first."""
    names: dict[str, str] = {}
    for match in sorted(persons, key=lambda m: " " not in m["name"]):
        name = match["name"]
        female = bool(match["she"]) or not match["he"] and name.split()[0] in FEMALE
        for old, new in zip(reversed(name.split(" ")), reversed(_person(name, female, key).split(" "))):
            names.setdefault(old, new)
    return names


def replaced(text: str, key: bytes, known: dict[tuple[str, str], str]) -> tuple[str, int]:
    """``text`` with surrogates, and how many; ``known`` keeps those already worked out.

    A person is found by a title before the name. All other mentions of that name in the text, in full or
    in part, get the same surrogate.
    """
    if not HINT.search(text):
        return text, 0
    found = list(ENTITY.finditer(text))
    names = _names([m for m in found if m["person"]], key)
    words = "|".join(re.escape(w) for w in sorted(names, key=len, reverse=True) if len(w) > 1 and w[0].isupper())
    mention = re.compile(rf"(?<!\w)(?:{words})(?:[ ](?:{words}))*(?!\w)") if words else None

    def renamed(match: re.Match | str) -> str:
        return " ".join(names[w] for w in (match if isinstance(match, str) else match[0]).split(" "))

    parts, at, n = [], 0, len(found)
    for match in [*found, None]:
        between = text[at:match.start() if match else len(text)]
        if mention:
            between, more = mention.subn(renamed, between)
            n += more
        parts.append(between)
        if match:
            whole, at = match[0], match.end()
            kind = next(k for k in KINDS if match[k])
            if kind == "person":
                parts.append(whole[:match.start("name") - match.start()] + renamed(match["name"]))
                continue
            if (kind, whole) not in known:
                known[kind, whole] = surrogate(kind, whole, key)
            parts.append(known[kind, whole])
    return "".join(parts), n


def with_surrogates(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and a last column ``n_entities``, in place of any of that name. Null
    texts stay null with 0 entities, repeated rows get the same surrogates, and texts of any length are
    searched as a whole. Whoever has ``key`` can repeat the mapping on other tables, so it is kept as a secret."""
    docs = docs.drop("n_entities")
    at, names = docs.columns.index(text_col), [*docs.columns, "n_entities"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[tuple[str, str], str] = {}
            done = [(None, 0) if t is None else replaced(t, key, known) for t in batch.column(at).to_pylist()]
            columns = [pa.array([d[0] for d in done], c.type) if k == at else c for k, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([d[1] for d in done], pa.int32())], names)

    return docs.mapInArrow(run, docs.withColumn("n_entities", F.lit(0)).schema)


def run_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data, keyed by the session's ``spark.stratus.surrogateKey``
    or, where that is unset, by a key of this run alone."""
    key = spark.conf.get(KEY_CONF, None)
    return with_surrogates(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                           blake2b(key.encode()).digest() if key else secrets.token_bytes(32))
