"""Main text of web pages by a tree-structured model of their elements.

Every element is main text or not. What it looks like speaks for one or the other, and so does its
parent, with strengths learnt from labelled pages. Messages passed from the leaves to the root and
back give each element's probability under both. Links and other parts of a line or list go with what
holds them, unless their own names speak against it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.labelled_pages import labelled_pages
from stratus.sources.tables import read_table

TRAINING_PAGES = 600
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<raw>script|style|template|noscript|textarea|select|svg|title|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)> | <[!?/a-z][^>]*(?:>|\Z) | (?P<text>[^<]+|<)""", re.X | re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LABEL = re.compile(r'data-main="([01])"')
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PARTS = INLINE | {"li", "dt", "dd"}  # of a line or a list: judged with the whole
CLOSED_BY_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Page:
    """Elements in page order, each with its parent's place, and texts with their element and block."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: [""])
    names: list[str] = field(default_factory=lambda: [""])
    labels: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Elements of a page; forgotten and stray end tags are mended the way browsers do."""
    page, stack, block = Page(), [0], 0
    for found in MARKUP.finditer(html):
        if text := found["text"]:
            page.texts.append((stack[-1], block, unescape(text)))
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        block += tag not in INLINE
        if found["end"]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if page.tags[stack[k]] == tag), 0)
            if at:
                del stack[at:]
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:  # a block ends an open paragraph, a list item the one before it, and so on
            ends = CLOSED_BY_LIKE.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, 0, -1):
                if page.tags[stack[k]] in ends:
                    del stack[k:]
                elif page.tags[stack[k]] not in INLINE:
                    break
        attributes = found["attributes"]
        label = LABEL.search(attributes)
        page.parents.append(stack[-1])
        page.tags.append(tag)
        page.names.append(" ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower() if attributes else "")
        page.labels.append(int(label[1]) if label else page.labels[stack[-1]])
        stack.append(len(page.tags) - 1)
    return page


def looks(page: Page) -> list[list[str]]:
    """What can be seen of each element: tag, words of its names, length of its text, share of links.

    A part of a line or list, such as a link, shows only its names: its text and links are in what the
    whole shows, and would count again with every link of a sentence.
    """
    own, whole, linked = ([0] * len(page.tags) for _ in range(3))
    for at, _, text in page.texts:
        own[at] += len(text.strip())
        whole[at] += len(text.strip())
    for at in range(len(page.tags) - 1, -1, -1):
        if page.tags[at] == "a":
            linked[at] = whole[at]
        if at:
            own[page.parents[at]] += own[at] * (page.tags[at] in PARTS)
            whole[page.parents[at]] += whole[at]
            linked[page.parents[at]] += linked[at]
    seen = [[f"name {w}" for w in set(re.findall(r"[^\W\d_]+", names))] for names in page.names]
    for at, tag in enumerate(page.tags):
        if tag not in PARTS:
            seen[at] += [f"tag {tag}", f"length {min(own[at], 1023).bit_length() // 2}", f"links {4 * linked[at] // max(1, whole[at])}"]
    return seen


@dataclass
class Model:
    """Log odds of main text for each look, and log chances of a child's state under its parent's, for
    other elements and for parts of a line or list."""

    odds: dict[str, float]
    child: tuple[tuple[tuple[float, float], tuple[float, float]], ...]

    def chances(self, page: Page) -> list[float]:
        """Probability of main text for each element, given the whole page."""
        own, part = [sum(self.odds.get(x, 0.0) for x in seen) for seen in looks(page)], [tag in PARTS for tag in page.tags]
        up = [[0.0, 0.0 if p else x] for x, p in zip(own, part)]  # the names of a part speak for that part alone
        sent, under = [(0.0, 0.0)] * len(up), [self.child[p] for p in part]
        for at in range(len(up) - 1, 0, -1):  # from the leaves to the root; children follow their parents
            sent[at] = tuple(_sum(c[0] + up[at][0], c[1] + up[at][1]) for c in under[at])
            for state in (0, 1):
                up[page.parents[at]][state] += sent[at][state]
        up[0][1] = -1e9  # the page as a whole isn't main text
        for at in range(1, len(up)):  # and back, without what the child itself has said
            a, b = (up[page.parents[at]][state] - sent[at][state] for state in (0, 1))
            for state in (0, 1):
                up[at][state] += _sum(a + under[at][0][state], b + under[at][1][state])
            up[at][1] += own[at] * part[at]
        return [1 / (1 + exp(min(700.0, no - yes))) for no, yes in up]


def _sum(a: float, b: float) -> float:
    """Log of the sum of two chances given as logs."""
    return max(a, b) + log(1 + exp(-abs(a - b)))


def train(pages: list[str]) -> Model:
    """Count looks and parent-child states over pages labelled with ``data-main``."""
    seen, states, children = (Counter(), Counter()), Counter(), Counter()
    for page in map(parse, pages):
        for at, found in enumerate(looks(page)):
            label = page.labels[at]
            states[label] += page.tags[at] not in PARTS  # parts have no tag, length or links to count
            seen[label].update(found)
            if at:
                children[page.tags[at] in PARTS, page.labels[page.parents[at]], label] += 1
    odds = {x: log((seen[1][x] + 0.5) / (states[1] + 1)) - log((seen[0][x] + 0.5) / (states[0] + 1)) for x in seen[0] | seen[1]}
    child = tuple(tuple(tuple(log((children[k, a, b] + 0.5) / (children[k, a, 0] + children[k, a, 1] + 1)) for b in (0, 1)) for a in (0, 1)) for k in (False, True))
    return Model(odds, child)


def main_text(html: str, model: Model) -> str:
    """Blocks of main text, a line each, with single blanks for white space."""
    page = parse(html)
    chances, blocks = model.chances(page), {}
    for at, block, text in page.texts:
        if chances[at] > 0.5:
            blocks.setdefault(block, []).append(text)
    return "\n".join(line for parts in blocks.values() if (line := " ".join("".join(parts).split())))


def extract_main_text(pages: DataFrame, model: Model, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text as ``text`` in place of ``html_col``; empty where there is none, as for
    null and empty pages."""
    at = pages.columns.index(html_col)
    schema = pages.withColumnRenamed(html_col, "text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h or "", model) for h in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([texts if k == at else c for k, c in enumerate(batch.columns)], schema.names)

    return pages.mapInArrow(run, schema)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, by a model trained on labelled pages."""
    found = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), train(labelled_pages(TRAINING_PAGES)))
    return found.withColumn("n_chars", F.length("text").cast("long"))
