"""Main text of web pages: flat text blocks judged by a decision tree.

A page is cut into blocks of text at block-level tags. Blocks inside page furniture (menus, footers,
notices, comments and the like, known by their elements and names) are left out whatever their
length. A small decision tree judges the others by their word count and link density, those of the
blocks around them, and whether they stand in an article. It is trained on the labelled table below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityline.llm.common import read_table

TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
#: Attributes up to the tag's end; a ``>`` in quotes doesn't end it.
ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
#: Elements whose content is not markup, and those among them whose content is code.
RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "iframe", "textarea", "title", "xmp")}
CODE = {"script", "style"}
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i img ins kbd mark q s samp small strike strong "
             "sub sup time tt u var wbr".split())
#: Inline, but its name may say that it holds furniture.
NAMED_INLINE = {"span", "label"}
VOID = set("area base br col embed hr input link meta param source track".split())
CLOSED_BY_THE_NEXT = set("p li tr td th dt dd option".split())
HEADINGS = {f"h{i}" for i in range(1, 7)}
#: Elements that hold page furniture.
FURNITURE_TAGS = set("nav footer aside menu dialog noscript template svg select button object canvas audio video".split())
#: Words that name page furniture in a class, id or role.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion disclaimer disqus feedback footer gdpr header login masthead menu menubar "
    "modal nav navbar navigation newsletter notice notices notification notifications pager pagination popup privacy promo promotion promoted "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags "
    "teaser toolbar widget widgets".split())
#: Words that name an article.
ARTICLE_WORDS = set("article content entry main post story".split())
#: Words that may stand beside either in a name and don't change what it says.
PLAIN_WORDS = set(
    "area bar blog body bottom box button buttons container fixed form global group holder icons inner item items layout left link links list "
    "module outer page panel primary right row secondary section single site slot sticky text thread top unit user web wrap wrapper".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)


def named(name: str) -> str:
    """What a class, id or role says: "furniture", "article", "header" or nothing.

    All words of the name have to fit, so that ``site-footer`` is furniture, but ``with-footer`` isn't.
    """
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
    if not words <= FURNITURE_WORDS | ARTICLE_WORDS | PLAIN_WORDS:
        return ""
    if words & FURNITURE_WORDS:
        return "header" if words & FURNITURE_WORDS <= {"header", "byline"} else "furniture"
    # A text or a form is not yet an article.
    return "article" if words & ARTICLE_WORDS else ""


def role(tag: str, attributes: str, in_article: bool) -> int:
    """What an element says about its text: 1 article, -1 furniture, 0 nothing."""
    if tag in ("html", "body"):
        return 0
    said = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
    if "hidden" in said or said.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none", said.get("style", ""), re.I):
        return -1
    names = [*said.get("class", "").split(), said.get("role", "")]
    if tag not in HEADINGS and tag not in CLOSED_BY_THE_NEXT:
        # The ids of headings and paragraphs are link targets, named after what the text is about.
        names.append(said.get("id", ""))
    found = {named(name) for name in names}
    if tag in FURNITURE_TAGS or "furniture" in found or not in_article and (tag == "header" or "header" in found):
        return -1
    return int(tag in ("article", "main") or "article" in found)


_known_role = lru_cache(maxsize=4096)(role)


def pieces(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, tag, rest) of each piece of a page: "text" with its text, "open" with its attributes, or "close"."""
    at, last_end, quotes, endless = 0, page.rfind(">"), True, set()
    while at < len(page):
        begin = page.find("<", at)
        if begin < 0 or begin > last_end:
            # No tag ends after this, so the rest is text.
            yield "text", "", page[at:]
            return
        if begin > at:
            yield "text", "", page[at:begin]
        tag = TAG.match(page, begin)
        if not tag:
            if page.startswith("<!--", begin):
                end = page.find("-->", begin + 2)
                at = end + 3 if end >= 0 else len(page)
            elif page[begin + 1] in "!?/":
                at = page.index(">", begin) + 1
            else:
                yield "text", "", "<"
                at = begin + 1
            continue
        attributes = ATTRIBUTES.match(page, tag.end()) if quotes else None
        # After a quote that never ends, quotes mean nothing.
        quotes = attributes is not None
        end = attributes.end() if attributes else page.find(">", tag.end()) + 1
        name, at = tag[2].lower(), end
        yield "close" if tag[1] else "open", name, page[tag.end():end - 1]
        if name in RAW and not tag[1] and name not in endless:
            close = RAW[name].search(page, end)
            if close:
                at = close.end()
            elif name in CODE:
                return
            else:
                endless.add(name)


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The texts of a page's blocks outside its furniture, and their features."""
    texts: list[str] = []
    rows: list[tuple[int, int, int, int, int]] = []
    inside: list[tuple[str, int, int]] = [("", 0, 0)]
    opened: Counter[str] = Counter()
    now: list[str] = []
    linked, in_link, heading, forms = 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        if now and inside[-1][1] >= 0:
            text = " ".join(html.unescape("".join(now)).split())
            if text:
                words = text.count(" ") + 1
                texts.append(text)
                rows.append((words, min(words, linked), heading, *inside[-1][1:]))
        now.clear()
        linked = 0

    for kind, tag, rest in pieces(page):
        if kind == "text":
            now.append(rest)
            linked += len(rest.split()) if in_link else 0
            continue
        if tag == "a":
            in_link = kind == "open"
        if tag in INLINE:
            continue
        inline = tag in NAMED_INLINE
        if not inline:
            close()
            in_link, heading = False, int(kind == "open" and tag in HEADINGS)
        if tag in VOID or tag in RAW:
            continue
        if kind == "close":
            while opened[tag]:
                top = inside[-1]
                if inline and top[1] < 0:
                    close()
                inside.pop()
                opened[top[0]] -= 1
                if top[0] == tag:
                    break
            continue
        if tag in CLOSED_BY_THE_NEXT and inside[-1][0] == tag:
            inside.pop()
            opened[tag] -= 1
        _, above, form = inside[-1]
        own = -1 if above < 0 else (_known_role if len(rest) < 200 else role)(tag, rest, above == 1)
        if tag == "form" and own >= 0:
            # In an article, a form is furniture. Elsewhere it may be wrapped around the whole page.
            forms += 1
            own, form = (-1, form) if above == 1 else (own, forms)
        elif tag in ("article", "main"):
            form = 0
        if inline and own < 0 <= above:
            close()
        if tag == "svg" and rest.endswith("/"):
            continue
        inside.append((tag, own or above, form))
        opened[tag] += 1
    close()
    found = np.array(rows, float).reshape(-1, 5)
    form = found[:, 4]
    article_like = (found[:, 2] > 0) | (found[:, 0] - found[:, 1] >= 8)
    around_all = [f for f in np.unique(form[form > 0]) if not article_like[form != f].any()]
    kept = (form == 0) | np.isin(form, around_all)
    return [t for t, k in zip(texts, kept, strict=True) if k], features(found[kept, :4])


def features(found: np.ndarray) -> np.ndarray:
    """What the tree sees of each block, given (words, linked words, heading, in an article) of all.

    Its words, link density, heading and article; words and link density of the block before and the
    one after; and the most words without a link among the four blocks on either side.
    """
    words, linked = found[:, 0], found[:, 1]
    density = linked / np.maximum(words, 1)
    padded = np.zeros((len(found) + 8, 3))
    padded[4:-4] = np.column_stack([words, density, words - linked])
    at = np.arange(len(found)) + 4
    most = [np.max([padded[at + side * k, 2] for k in range(1, 5)], axis=0) for side in (-1, 1)]
    return np.column_stack([words, density, found[:, 2:4], padded[at - 1, :2], padded[at + 1, :2], *most])


class DecisionTree:
    """A binary tree grown by Gini impurity, as (feature, value, low side, high side) or a share of ones."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 5, least: int = 2):
        self.root = self._grow(rows, labels.astype(float), depth, least)

    def _grow(self, rows: np.ndarray, labels: np.ndarray, depth: int, least: int):
        share = labels.mean()
        best = (share * (1 - share) * len(labels) - 1e-9, 0, 0.0)
        if depth and 0 < share < 1:
            for f in range(rows.shape[1]):
                for value in (np.unique(rows[:, f])[1:] + np.unique(rows[:, f])[:-1]) / 2:
                    high = rows[:, f] > value
                    if min(high.sum(), (~high).sum()) >= least:
                        cost = sum(x.mean() * (1 - x.mean()) * len(x) for x in (labels[high], labels[~high]))
                        best = min(best, (cost, f, value), key=lambda x: x[0])
        if not best[2]:
            return share
        high = rows[:, best[1]] > best[2]
        return best[1], best[2], self._grow(rows[~high], labels[~high], depth - 1, least), self._grow(rows[high], labels[high], depth - 1, least)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows), bool)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if not isinstance(node, tuple):
                out[own] = node > 0.5
                continue
            high = rows[own, node[0]] > node[1]
            todo += [(node[2], own[~high]), (node[3], own[high])]
        return out


#: Shapes of pages for training, block by block: + for article text and - for the rest, the block's
#: words, how many of them are links, and h for a heading. The first word says where the blocks stand.
LABELLED_PAGES = """
article: +6h +42 +3 +18 +27/2 +1 +60
article: +8h +2 +12 +9/9 +33
article: +5h +3/3 +20 +2 +45/12
article: +4h +25 +3h +2 +2 +3 +1 +2 +4 +31 -2/2 -3/3 -2/2 -4/4
article: -2/2 -3/3 -1/1 -2/2 +7h +40 +22 +5/1
article: +30 +6/6
article: +5h +20 +8/8 +12
article: +4h +44 +7/7 +3
article: +1 +2
article: +3h +4
article: +2 +1 +3 +2 +1
article: +9h +70 +4/4 +52 -3h -5/5 -6/6 -7/7
page: -1/1 -2/2 -1/1 +5h +20 +20 -3/3 -2/2
page: +6h +14 +16 +9 +25
page: +3h +20 +20
page: +7h +11 +8
page: -2/2 -2/2 +4h +55 +3 +38 +12/3 +70 -2 -1/1
page: +40 +2 +35 +3 +4 +2 +5 +3 +50 -2/2
page: -1/1 +120 -1/1
page: +31
page: +12 +19
page: -3/3 -1 -2 -1/1 -2
page: -3h -6/6 -7/7 -5/5 -4/4 -2h -9/9 -8/8
page: -4/4 -15/15 -16/14 -30/28 -24/20 -4/4
page: -3 -2 -4 -1 -2
page: -2 -1/1 +6h +48 +21/2 +4h +33 -2h -4/4 -6/6 -3
page: +5h +1 +28 +17/1 +2 +44 -3 -2/2 -2/2
"""


def labelled_table() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of all training pages."""
    rows, labels = [], []
    for line in LABELLED_PAGES.split("\n"):
        place, _, found = line.partition(": ")
        own = re.findall(r"([+-])(\d+)(?:/(\d+))?(h?)", found)
        if own:
            rows.append(features(np.array([(int(n), int(linked or 0), h == "h", place == "article") for _, n, linked, h in own], float)))
            labels += [sign == "+" for sign, *_ in own]
    return np.concatenate(rows), np.array(labels)


@cache
def trained_tree() -> DecisionTree:
    return DecisionTree(*labelled_table(), depth=8, least=1)


def main_text(page: str) -> str:
    """The article's blocks in page order, joined by a space; empty if there are none."""
    texts, features = blocks(page)
    return " ".join(t for t, kept in zip(texts, trained_tree().predict(features), strict=True) if kept) if texts else ""


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of every row.

    Null or empty html, and pages without an article, give an empty text. Repeated rows come as often
    as they are there, and an empty table gives an empty result.
    """
    @F.pandas_udf("string")
    def column(found: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in found:
            yield batch.map(main_text)

    extracted = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                             column(F.coalesce(F.col(markup), F.lit(""))).alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
