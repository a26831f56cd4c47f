"""Main text of web pages, from flat text blocks.

A page is cut into its text blocks.  Each is described by its number of words and
share of linked words, those of the blocks next to it, and what part of the page
its markup says it is in; a decision tree says whether it belongs to the main text.
The tree is trained on the small labelled table in `page_samples`.
"""

from __future__ import annotations

import html as markup
import re

import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.page_samples import PAGES
from tidelog.session import ship_package

BLOCK = "text string, words int, linked double, heading int, article int, apart int"
FEATURES = ["words", "linked", "words_before", "linked_before", "words_after", "linked_after", "heading", "article", "apart"]

# Elements whose content is never text of the page.
UNSEEN = "script|style|template|noscript|textarea|title|select|button|svg|iframe|object|audio|video"
# Elements within a line; all others end a text block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that others of their kind end, so that a missing end tag doesn't matter.
LEAVES = set("p li dt dd td th tr option h1 h2 h3 h4 h5 h6".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Parts of a page beside its main text, by element and by words in class, id or role.
APART = set("nav header footer aside form menu dialog".split())
APART_NAMES = (
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topmenu widget").split()

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_APART = re.compile(rf"(?<![a-z])(?:{'|'.join(APART_NAMES)})(?![a-z])", re.I)


def _words(text: str) -> int:
    """Number of words; scripts that don't part them count one for ten characters."""
    return max(len(text.split()), len(text) // 10)


def text_blocks(page: str) -> list[tuple]:
    """The text blocks of a page in order, as rows of `BLOCK`."""
    blocks, pieces, linked = [], [], []
    around: list[tuple[str, int, int]] = [("", 0, 0)]  # open elements: name, within an article, apart from it
    leaf, leaf_apart, link, at = "", 0, False, 0

    def end_block() -> None:
        text = " ".join(markup.unescape("".join(pieces)).split())
        if text:
            words, (_, article, apart) = _words(text), around[-1]
            share = min(sum(_words(markup.unescape(t).strip()) for t in linked) / words, 1.0)
            blocks.append((text, words, share, int(leaf in HEADINGS), article, int(apart or leaf_apart)))
        pieces.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            if link:
                linked.append(pieces[-1])
        at = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4]
        if name == "a":
            link = not closing
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE:
            continue
        end_block()
        named = _NAMES.findall(attributes) if not closing and attributes else ()
        apart = int(any(map(_APART.search, named)))
        if name in LEAVES:
            leaf, leaf_apart = ("", 0) if closing else (name, apart)
        elif closing:
            leaf, leaf_apart = "", 0
            depth = next((i for i in range(len(around) - 1, 0, -1) if around[i][0] == name), len(around))
            del around[depth:]
        elif name not in EMPTY:
            leaf, leaf_apart = "", 0
            _, article, outer = around[-1]
            if name in ("article", "main"):
                article = 1
            # The header of an article holds its title.
            own = apart or (name in APART and not (name == "header" and article))
            around.append((name, article, int(outer or own)))
    pieces.append(page[at:])
    end_block()
    return blocks


def _described(blocks: Column) -> Column:
    """Text and features of each block of an array, with those of its neighbours."""
    def describe(block: Column, i: Column) -> Column:
        before, after = F.when(i > 0, F.get(blocks, i - 1)), F.get(blocks, i + 1)
        return F.struct(
            block["text"].alias("text"), *[block[f].cast("double").alias(f) for f in ("words", "linked", "heading", "article", "apart")],
            *[F.coalesce(other[f].cast("double"), F.lit(0.0)).alias(f"{f}_{side}")
              for side, other in (("before", before), ("after", after)) for f in ("words", "linked")])

    return F.transform(blocks, describe)


def _rule(node: JavaObject, block: Column) -> Column:
    """A trained tree as a condition on a described block."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction() == 1.0)
    split = node.split()
    left = block[FEATURES[split.featureIndex()]] <= split.threshold()
    return F.when(left, _rule(node.leftChild(), block)).otherwise(_rule(node.rightChild(), block))


def _blocks_of(html: Column) -> Column:
    @F.pandas_udf(f"array<struct<{BLOCK.replace(' ', ':').replace(',:', ',')}>>")
    def blocks(pages: pd.Series) -> pd.Series:
        columns = [c.split()[0] for c in BLOCK.split(", ")]
        return pages.map(lambda page: [dict(zip(columns, b, strict=True)) for b in text_blocks(page)])

    return blocks(F.coalesce(html.cast("string"), F.lit("")))


def train(spark: SparkSession, pages: list[str] = PAGES, depth: int = 5) -> JavaObject:
    """Root of a decision tree trained on labelled pages (see `page_samples`)."""
    ship_package(spark)
    marked = spark.createDataFrame([(page,) for page in pages], "html string").select(_blocks_of(F.col("html")).alias("blocks"))
    rows = marked.select(F.inline(_described(F.col("blocks")))).withColumn("label", F.col("text").startswith("+").cast("double"))
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    return DecisionTreeClassifier(maxDepth=depth, maxBins=256, seed=1).fit(table.coalesce(1))._call_java("rootNode")


def main_text(pages: DataFrame, html: str = "html", tree: JavaObject | None = None) -> DataFrame:
    """Add `text`, the main text of each whole page, and `n_chars`, its number of characters.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends.  A null or empty page, and one without
    main text, has an empty text.  Columns already named `text` or `n_chars` are
    replaced; repeated rows are treated alike.
    """
    tree = tree or train(pages.sparkSession)
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("text", "n_chars")]
    # The generator keeps Spark from reading the pages anew for each use of their blocks.
    cut = pages.select(*kept, F.explode(F.array(_blocks_of(F.col(f"`{html}`")))).alias("__blocks"))
    chosen = F.filter(_described(F.col("__blocks")), lambda block: _rule(tree, block))
    text = F.array_join(F.transform(chosen, lambda block: block["text"]), "\n")
    return cut.withColumn("text", text).drop("__blocks").withColumn("n_chars", F.length("text").cast("long"))
