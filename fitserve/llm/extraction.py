"""Main text of web pages: flat text blocks, judged by a decision tree.

A page is cut into blocks of text at its block-level tags. Each block has a word count and a link
density, and so do the blocks before and after it; with what the surrounding markup says about
itself, these decide whether the block belongs to the article. The tree is trained on the small
table of labelled blocks in `labelled_pages`.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.llm.labelled_pages import PAGES
from fitserve.llm.trees import leaves

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"  # closes itself, so what follows isn't in it
    r"|<(script|style|title|textarea|noscript|template|select|button|svg|iframe|object)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

# Elements inside a line of text, elements without content, and elements that surround an article.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_AROUND = set("nav footer aside form header dialog menu".split())
# Names that class, id and role give to what is not the article.
_NAMES = set(
    "ad ads adsense advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promotion related reply replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Of these, the names of parts that follow or cover an article and can be longer than it.
_SURE_NAMES = set("comment comments consent cookie cookies copyright discussion disqus gdpr related replies reply respond".split())
# Words that go with such names in layouts. Any other word makes a name doubtful, as in share-price or related-work.
_PARTS = set(
    "area bar block body bottom box btn button buttons card center col column container content feed group head heading icon icons inner "
    "item items left leaderboard link links list main media message module news outer page panel post posts right row section site slot small "
    "stories text title top unit wrap wrapper".split()
)
# Beside one of these, a name only says what else the page has: has-sidebar, comments-open.
_STATES = set("closed disabled enabled free has hide no non not open show with without".split())
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_RIGHTS = re.compile(r"©|\(c\) *\d{4}|\bcopyright\b|\ball rights reserved\b", re.I)

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "around", "article", "heading", "doubtful", "rights"]


def _says_around(tag: str, attributes: str) -> int:
    """Whether an element calls itself something other than the article, or is hidden: 3 if that is
    sure, 2 if it can also be the name of a frame around the article, and 1 if the name is doubtful."""
    if tag in ("body", "html", "article", "main"):
        return 0
    found = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return 3
        if name == "style":
            if "display:none" in value.replace(" ", ""):
                return 3
        elif name != "id" or tag not in _HEADINGS:
            for part in value.split():
                words = re.findall("[a-z]+", part)
                # An id of many words is a title that links can lead to.
                if _NAMES.isdisjoint(words) or not _STATES.isdisjoint(words) or name == "id" and len(words) > 3:
                    continue
                others = [w for w in words if w not in _NAMES and w not in _PARTS and len(w) > 3]  # short ones are prefixes
                found = max(found, 1 if others else 2 if _SURE_NAMES.isdisjoint(words) else 3)
    return found


def text_blocks(html: str) -> list[tuple[str, int, float, bool, bool, bool, bool, bool]]:
    """The text blocks of a page in order: text, words, share of words in links, and whether markup
    says that it lies around the article, that it lies inside it, that it is a heading, and that its
    place has a doubtful name; and whether it states rights.

    Layout elements are often named after what stands beside the article. So a name doesn't count if
    its element holds the longest article element, or, where that is shorter than the text outside
    of article elements, several blocks with over half of the words. Nothing around a main element
    counts inside it.
    """
    blocks: list[tuple[str, int, float, bool, bool, bool, bool, bool]] = []
    # Open elements: tag, surely around, number of the innermost named element, number of the article, doubtful.
    stack: list[tuple[str, bool, int, int, bool]] = []
    places: list[tuple[bool, int, int]] = []  # the same for each block
    parents = [0]  # the named element around each named element
    outside = [0]  # the named element around each article
    text: list[str] = []
    linked: list[str] = []
    link = False

    def close() -> None:
        words = unescape("".join(text)).split()
        if words:
            places.append(stack[-1][1:4] if stack else (False, 0, 0))
            heading = any(x[0] in _HEADINGS for x in stack[-2:])
            found, share = " ".join(words), len(unescape(" ".join(linked)).split()) / len(words)
            doubtful, rights = bool(stack) and stack[-1][4], len(words) < 60 and bool(_RIGHTS.search(found))
            blocks.append((found, len(words), share, places[-1][0], places[-1][2] > 0, heading, doubtful, rights))
        text.clear()
        linked.clear()

    at = 0
    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            text.append(html[at : mark.start()])
            if link:
                linked.append(text[-1])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag == "a":
                link = not mark[2]
            continue
        if tag == "br" or tag == "img":
            text.append(" ")
            continue
        close()
        if tag in _VOID:
            continue
        if mark[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        else:
            while stack and stack[-1][0] in _CLOSED_BY_NEXT.get(tag, ()):
                stack.pop()
            around, name, article, doubtful = stack[-1][1:] if stack else (False, 0, 0, False)
            if tag == "main":
                around, name, doubtful = False, 0, False
            if tag in ("article", "main") and not article:
                article = len(outside)
                outside.append(name)
            says = _says_around(tag, mark[4]) if mark[4] else 0
            if says == 2 or tag == "form":
                parents.append(name)
                name = len(parents) - 1
            around = around or says == 3 or tag in _AROUND and tag != "form" and not (tag == "header" and article)
            stack.append((tag, around, name, article, doubtful or says == 1))
    text.append(html[at:])
    close()
    return _mark_named(blocks, places, parents, outside)


def _mark_named(blocks: list[tuple], places: list[tuple[bool, int, int]], parents: list[int], outside: list[int]) -> list[tuple]:
    """Mark the blocks in named elements as around the article, unless the element is a frame that holds it."""
    held, parts, lengths = [0] * len(parents), [0] * len(parents), [0] * len(outside)
    for block, (around, name, article) in zip(blocks, places):
        if not around:
            held[name] += block[1]
            parts[name] += 1
            lengths[article] += block[1]
    longest = max(range(len(outside)), key=lengths.__getitem__)
    if longest:
        frames, name = {0}, outside[longest]
        while name:
            frames.add(name)
            name = parents[name]
    else:
        for name in range(len(parents) - 1, 0, -1):
            held[parents[name]] += held[name]
            parts[parents[name]] += parts[name]
        frames = {0, *(name for name, words in enumerate(held) if 2 * words > held[0] and parts[name] > 1)}
    return [(*block[:3], around or name not in frames, *block[4:]) for block, (around, name, _) in zip(blocks, places)]


def block_features(blocks: list[tuple]) -> list[tuple[float, ...]]:
    """The FEATURES of each block; beyond the ends of a page lie blocks without words."""
    sides = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    return [(*sides[i + 1], *sides[i], *sides[i + 2], *b[3:]) for i, b in enumerate(blocks)]


def train_tree(spark: SparkSession, pages: list[str] = PAGES) -> tuple:
    """A decision tree for blocks, as nested (feature, threshold, at most, above) with a bool in each leaf.

    In the labelled pages, the first word of each block begins with `+` if it is main text and `-` if not.
    """
    rows = []
    for page in pages:
        blocks = text_blocks(page)
        rows += [(*map(float, f), float(b[0][0] == "+")) for b, f in zip(blocks, block_features(blocks))]
    table = spark.createDataFrame(rows, [*FEATURES, "label"]).coalesce(1)
    table = table.select(array_to_vector(F.array(*FEATURES)).alias("features"), "label")
    found = leaves(DecisionTreeClassifier(maxDepth=5, seed=1).fit(table))

    def nest(rest: list, depth: int):
        if len(rest[0].path) == depth:
            return rest[0].value > 0.5
        feature, threshold, _ = rest[0].path[depth]
        sides = [[x for x in rest if x.path[depth][2] == above] for above in (False, True)]
        return feature, threshold, nest(sides[0], depth + 1), nest(sides[1], depth + 1)

    return nest(found, 0)


def main_text(html: str, tree: tuple | bool) -> str:
    """The blocks that `tree` takes for main text, joined by single spaces."""
    blocks, kept = text_blocks(html), []
    for block, features in zip(blocks, block_features(blocks)):
        node = tree
        while not isinstance(node, bool):
            feature, threshold, below, above = node
            node = above if features[feature] > threshold else below
        if node:
            kept.append(block[0])
    return " ".join(kept)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace `column` by `text`, the main text of each page; a null page counts as empty and gives the empty text.

    Character references are decoded, white space within a block becomes one space, and nothing of
    a block is dropped. Other columns stay, but for one already called text.
    """
    tree = train_tree(pages.sparkSession)
    rest = [c for c in pages.columns if c not in (column, "text")]

    def run(batches):
        for batch in batches:
            texts = [main_text(x or "", tree) for x in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())], [*rest, "text"])

    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in rest)
    return pages.select(*rest, column).mapInArrow(run, f"{schema}, text string" if rest else "text string")
