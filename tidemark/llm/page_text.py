"""Main text of web pages, with templates learned per host.

Every page becomes a small tree of its containers.  Pages of one host are
aligned with a page of its most common layout by simple tree matching: containers that
say the same on nearly all pages belong to the template, those that vary are
slots for content.  Slots that only navigate, advertise or comment are known
by their tags and names.  The article itself is never taken for template, even
where a host repeats it; nor is anything inside an ``article`` element.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir
from tidemark.sources.inputs import read_input

# A container is template if it says the same on this share of at least so many different pages.
CONSTANT_SHARE, FEWEST_PAGES = 0.9, 2
DEEPEST = 100

# HTML elements whose content is not running text.
RAW = "script|style|noscript|template|svg|iframe|textarea|select|title|head"
SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
CONTAINERS = SIDE_TAGS | {"html", "body", "main", "article", "section", "div", "table", "ul", "ol"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dl", "dt", "dd", "tr", "td", "th", "thead",
                       "tbody", "tfoot", "caption", "pre", "blockquote", "figure", "figcaption", "address",
                       "fieldset", "details", "summary", "hr"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed", "track"}
# First words of class names, ids and roles that mark side matter.
SIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
              "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "header",
              "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
              "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}

_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
                     r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)"
                     r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Page:
    """Containers of a page in order (label, parent, side matter or not) and its text blocks."""

    def __init__(self, source: str | None) -> None:
        self.nodes: list[tuple[str, int, bool]] = [("", -1, False)]
        self.blocks: list[tuple[int, str]] = []
        text, at = source or "", 0
        open_tags: list[tuple[str, int]] = [("", 0)]
        words: list[str] = []
        for m in _MARKUP.finditer(text):
            words.append(text[at:m.start()])
            at = m.end()
            tag = (m["tag"] or "").lower()
            if tag not in BLOCKS:
                words.append(" " * (tag == "br"))
                continue
            self._flush(words, open_tags[-1][1])
            if m["close"]:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                del open_tags[depth or len(open_tags):]
            elif tag in CONTAINERS:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(m["rest"])).lower()
                side = tag in SIDE_TAGS or tag not in ("html", "body", "main", "article") and any(
                    re.split("[-_]", n)[0] in SIDE_NAMES for n in names.split())
                self.nodes.append((f"{tag} {names}".strip(), open_tags[-1][1], side))
                open_tags.append((tag, len(self.nodes) - 1))
        if at < len(text):
            words.append(text[at:])
        self._flush(words, open_tags[-1][1])

    def _flush(self, words: list[str], node: int) -> None:
        if words:
            # White space in the decoded text separates words, wherever it came from.
            block = " ".join(html.unescape("".join(words)).split())
            if block:
                self.blocks.append((node, block))
            words.clear()

    def text(self, template: set[int] = frozenset()) -> str:
        """Blocks outside side matter and template, one per line."""
        dropped: list[bool] = []
        for i, (_, parent, side) in enumerate(self.nodes):
            dropped.append(side or i in template or parent >= 0 and dropped[parent])
        return "\n".join(block for node, block in self.blocks if not dropped[node])

    def outline(self) -> list[list]:
        """Per container: label, parent, checksum and length of all text inside, side matter left out.

        Containers below ``DEEPEST`` others hang from nothing and so match nothing.
        """
        depth: list[int] = []
        for _, parent, _ in self.nodes:
            depth.append(depth[parent] + 1 if parent >= 0 else 0)
        out = [[label, parent if d <= DEEPEST else -2, 0, 0, side]
               for (label, parent, side), d in zip(self.nodes, depth)]
        for node, block in self.blocks:
            while node >= 0 and not out[node][4]:
                out[node][2] = zlib.crc32(block.encode("utf-8", "surrogatepass"), out[node][2])
                out[node][3] += len(block)
                node = self.nodes[node][1]
        return [row[:4] for row in out]


def match_trees(one: list[list], two: list[list]) -> list[tuple[int, int]]:
    """Simple tree matching: the largest set of pairs of equally labelled nodes that
    keeps the order of siblings and pairs children only under paired parents."""
    below_one, below_two = defaultdict(list), defaultdict(list)
    for tree, below in ((one, below_one), (two, below_two)):
        for i, node in enumerate(tree):
            below[node[1]].append(i)

    def best(a: int, b: int) -> list[tuple[int, int]]:
        if one[a][0] != two[b][0]:
            return []
        row: list[list] = [[] for _ in range(len(below_two[b]) + 1)]
        for i in below_one[a]:
            new = [[]]
            for k, j in enumerate(below_two[b]):
                pair = best(i, j)
                new.append(max(row[k + 1], new[k], row[k] + pair if pair else [], key=len))
            row = new
        return [(a, b)] + row[-1]
    return best(0, 0)


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [Page(h).outline() for h in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "page_id": batch["page_id"].astype("Int64").array,
                            "outline": [json.dumps(o) for o in found], "containers": [len(o) - 1 for o in found],
                            "layout": [zlib.crc32(json.dumps([n[:2] for n in o]).encode()) for o in found]})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per container of a host's model page: pages that have it, and that say the same there."""
    for batch in batches:
        seen: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, outline, model in zip(batch["host"], batch["outline"], batch["model"]):
            page, tree = json.loads(outline), json.loads(model)
            inside: list[bool] = []
            for _, parent, *_ in tree:
                inside.append(parent >= 0 and (inside[parent] or tree[parent][0].split(" ")[0] == "article"))
            for i, j in match_trees(page, tree):
                if inside[j]:
                    continue
                count = seen[host, j]
                count[0] += 1
                count[1] += page[i][2:] == tree[j][2:]
                count[2] += page[i][3]
        yield pd.DataFrame([(*k, *v) for k, v in seen.items()], columns=["host", "node", "pages", "same", "chars"])


def learn_templates(pages: DataFrame) -> DataFrame:
    """Template containers per host: ``host``, ``model`` (outline of the page all
    others were aligned with) and ``template`` (positions in it).

    Hosts without such containers have no row.  The container with most text
    and all around it are content, whatever they say.  The model has the layout
    that most pages share; pages without containers are none.
    """
    outlines = pages.select("host", "page_id", "html").mapInPandas(
        _outlines, "host string, page_id long, outline string, containers int, layout long").checkpoint()
    models = (outlines.where("containers > 0").groupBy("host", "layout").agg(
        F.count("*").alias("pages"), F.min_by("outline", F.struct("page_id", "outline")).alias("model"))
        .groupBy("host").agg(F.max_by("model", F.struct("pages", F.length("model"), "layout")).alias("model")))
    # Copies of a page tell nothing about what its host repeats.
    counts = (outlines.select("host", "outline").distinct().join(models, "host")
              .mapInPandas(_compare, "host string, node int, pages long, same long, chars long")
              .groupBy("host", "node").agg(*[F.sum(c).alias(c) for c in ("pages", "same", "chars")]))
    constant = ((F.col("node") > 0) & (F.col("chars") > 0) & (F.col("pages") >= FEWEST_PAGES)
                & (F.col("same") >= CONSTANT_SHARE * F.col("pages")))
    # Containers around the largest constant one hold at least as much text as it does.
    return (counts.groupBy("host").agg(
        F.max(F.when(~constant & (F.col("node") > 0), F.col("chars"))).alias("most"),
        F.collect_list(F.when(constant, F.struct("node", "chars"))).alias("found"))
        .withColumn("template", F.transform(F.filter("found", lambda n: 2 * n["chars"] < F.col("most")),
                                            lambda n: n["node"]))
        .where(F.size("template") > 0).join(models, "host").select("host", "model", "template"))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for source, model, template in zip(batch["html"], batch["model"], batch["template"]):
            page, dropped = Page(source), set()
            if template is not None:
                fixed = set(template)
                dropped = {i for i, j in match_trees(page.outline(), json.loads(model)) if j in fixed}
            texts.append(page.text(dropped))
        yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64").array, "url": batch["url"], "text": texts})


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns one row per row: ``page_id``, ``url``, ``text`` (blocks in page
    order, one per line, empty if there are none) and ``n_chars``.  A null page
    is empty; pages without a host in their address share one template.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", host.alias("host"))
    # Written first, so that Spark knows its size when it picks the join.
    folder = new_work_dir(spark, "page-templates")
    learn_templates(pages).write.parquet(folder)
    return (pages.join(spark.read.parquet(folder), "host", "left")
            .select("page_id", "url", "html", "model", "template")
            .mapInPandas(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read_input(spark, sf_dir, "pages"))
