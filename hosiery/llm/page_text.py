"""Main text of web pages.

Pages of one host are filled from a template. Its text is what recurs: tokens (a
block of text with its tag) that occur in the same pages equally often form an
equivalence class, and a class that at least half of a host's articles have, always in
one order, belongs to the template. The slots that remain hold the page's own text. Of those,
elements that are no article by their tag, class, id or role are left out, and
where a page marks its article, so is everything outside it.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.store import saved, table
from hosiery.llm.url_trust import url_parts

#: A host with fewer different articles has no template to deduce.
TEMPLATE_ARTICLES = 8

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)|display\s*:\s*none""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
_OTHER = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd div section article main blockquote pre table tr thead tbody tfoot caption "
              "figure figcaption hr address details summary body html fieldset center".split()) | _OTHER
_SPACES = {"br", "td", "th", "wbr"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "col", "area", "base", "embed", "source", "track"}
_NOT_ARTICLE = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar menu nav navbar "
                   "navigation breadcrumb breadcrumbs footer header masthead notice notices cookie cookies consent popup modal newsletter "
                   "subscribe signup login comment comments discussion disqus reply replies respond share sharing social related "
                   "recommended complementary contentinfo search pagination skip".split())


def _left_out(name: str, attributes: str, in_article: bool) -> bool:
    if name in _OTHER and not (name == "header" and in_article):
        return True
    if not attributes or name in ("html", "body"):
        return False
    words = {w for groups in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(groups).lower())}
    return bool(words & _NOT_ARTICLE) or bool(_HIDDEN.search(attributes))


def blocks(page: str) -> list[tuple[str, str]]:
    """Tag and text of the page's blocks that may belong to its article, in order."""
    return marked_blocks(page)[0]


def marked_blocks(page: str) -> tuple[list[tuple[str, str]], bool]:
    """The blocks that may belong to the article, and whether the page marks its article.

    An element that is left out ends with its own end tag, an unclosed paragraph or
    list item also with the next block, and at the latest where an article begins.
    """
    found: list[tuple[str, str, bool]] = []
    pieces: list[str] = []
    tag, at, article, skipped, depth = "", 0, 0, "", 0
    while True:
        match = _TAG.search(page, at)
        if not skipped:
            pieces.append(page[at : match.start() if match else len(page)])
        name = match[2].lower() if match and match[2] else ""
        if not match or name in _BLOCKS:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                found.append((tag, text, article > 0))
            pieces, tag = [], name
        if not match:
            break
        at, opens = match.end(), not match[1]
        if name in _SPACES:
            pieces.append(" ")
        if name in _RAW and opens and not match[3].endswith("/"):
            over = re.compile(f"</{name}\\s*>", re.I).search(page, at)
            at = over.end() if over else len(page)
            continue
        if skipped:
            if name == skipped:
                depth += 1 if opens else -1
            if depth == 0 or skipped in ("p", "li") and name in _BLOCKS or (opens and name in ("article", "main") and not article
                                                                              and not _left_out(name, match[3], False)):
                skipped = ""
            if skipped or not opens or depth == 0:
                continue
        if opens and name not in _VOID and name and _left_out(name, match[3], article > 0):
            skipped, depth = name, 1
        elif name in ("article", "main"):
            article = max(0, article + (1 if opens else -1))
    marked = any(inside for _, _, inside in found)
    return [(name, text) for name, text, inside in found if inside or not marked], marked


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every short block of every page, with a name of the whole article."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            own, marked = marked_blocks(page or "")
            article = "\n".join(text for _, text in own)
            rows += [(host, article, f"{name} {text}", place, marked) for place, (name, text) in enumerate(own)]
        hosts, articles, tokens, places, marks = zip(*rows) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array([_name(a) for a in articles], pa.int64()),
                                          pa.array([_name(t) for t in tokens], pa.int64()), pa.array(places, pa.int32()),
                                          pa.array(marks, pa.bool_())], ["host", "article", "token", "place", "marked"])


def _name(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
            template = set(template or ())
            texts.append("\n\n".join(text for name, text in blocks(page or "") if not template or _name(f"{name} {text}") not in template))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host`` and the tokens of its template. Pages with one article count once,
    so a text that many pages copy is no template.

    A class belongs to the template if its tokens stand in one order in all articles that hold
    them. A token alone in its class says nothing about a template where pages mark their
    articles: it may as well be a heading that many articles have."""
    tokens = (pages.select("host", "html").mapInArrow(_tokens, "host string, article long, token long, place int, marked boolean")
              .groupBy("host", "article", "token").agg(F.count("*").alias("times"), F.min("place").alias("place"), F.max("marked").alias("marked")))
    tokens = saved(tokens)
    articles = tokens.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    # Equal sums of one hash per article and number of times: equal occurrence vectors.
    vectors = tokens.groupBy("host", "token").agg(
        F.count("*").alias("held"), F.sum(F.xxhash64("article", "times").cast("decimal(20,0)")).alias("vector"))
    # What too few articles hold for any template goes before all of a host meets.
    often = saved(vectors.where(F.col("held") * 2 >= TEMPLATE_ARTICLES).join(saved(articles), "host")
                  .where((F.col("articles") >= TEMPLATE_ARTICLES) & (F.col("held") * 2 >= F.col("articles"))).select("host", "token", "vector"))
    # Tokens that half the articles hold are at most twice as many as an article has.
    orders = (tokens.join(often, ["host", "token"]).groupBy("host", "vector", "article")
              .agg(F.sort_array(F.collect_list(F.struct("place", "token"))).alias("own"), F.max("marked").alias("marked"))
              .select("host", "vector", "marked", F.col("own.token").alias("class")))
    classes = orders.groupBy("host", "vector").agg(F.min("class").alias("class"), F.max("class").alias("other"), F.max("marked").alias("marked"))
    valid = classes.where((F.col("class") == F.col("other")) & ((F.size("class") > 1) | ~F.col("marked")))
    return valid.groupBy("host").agg(F.flatten(F.collect_list("class")).alias("template"))


def main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The article of every page of ``pages``, which has ``url`` and ``html``.

    Returns one row per input row: the id, ``url`` and ``text``, whose blocks stand in
    page order with an empty line between them. Character references are decoded, and
    white space inside a block is one space. Null, empty and textless html gives an
    empty text. Pages without a host share one template. Other columns are not read.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    pages = pages.withColumn("host", url_parts(F.col("url"))[0])
    # Read back from a table, the templates bring no partitioning by host with them, so
    # the join can split a host that has very many pages.
    filled = pages.join(saved(host_templates(pages)), "host", "left").select("id", "url", "html", "template")
    id_type = pages.schema["id"].dataType.simpleString()
    return filled.mapInArrow(_fill, f"id {id_type}, url string, text string").withColumnRenamed("id", id_column)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
