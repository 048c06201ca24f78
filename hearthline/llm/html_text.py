"""The main text of web pages by two passes over their blocks.

The first pass decides each block on its markup's region, its links, length and share of stop
words. The second gives undecided blocks the label of the nearest decided ones in their region.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hearthline.llm.tables import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about after all also an and are as at be been but by can for from had has have he her his how i if in into is it "
    "its more no not of on one or our out she so some that the their them there they this to up was we were what when "
    "which who will with would you your "
    "aber als am an auch auf aus bei bin bis da das dass dem den der des die durch ein eine einem einen einer er es für "
    "haben hat ich ihr im in ist ja kann mit nach nicht noch nur oder sein sich sie sind so über um und uns unter von vor "
    "war was wenn wie wir wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou où par pas "
    "pour qu que qui sa se ses son sont sur un une vous "
    "al como con de del donde el ella en entre era es esta este ha hay la las le lo los más me mi muy no nos o para pero "
    "por que se ser si sin sobre son su sus también un una y ya".split())
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select summary table "
    "tbody td textarea tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style head noscript template svg math iframe object canvas audio video select textarea button "
                   "fieldset dialog title".split())
#: Elements and names in class, id or role that mark what surrounds an article.
AROUND = frozenset("nav footer aside menu search".split())
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|hidden|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|"
    r"replies|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
    r"|(?:^|\s)(?:(?:global|main|site|top)[_-]?)?(?:header|masthead)(?:$|\s)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose end tag may be missing, with those that end where they begin.
ENDS = {"li": ("li",), "p": ("p",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
        "thead": ("thead", "tbody", "tfoot"), "tbody": ("thead", "tbody", "tfoot"), "tfoot": ("thead", "tbody", "tfoot"),
        "option": ("option",)}
#: A comment, an element of raw text up to its end tag, a tag, or a declaration; an unfinished one goes to the page's end.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe|template)\b[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)
    |<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block tags; region: "main", "around" or "" for neither.

    name is the class, id or role that hints at what surrounds an article ("form" in a form), "" without one.
    """

    region: str
    name: str = ""
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order. Unclosed elements end with the next of their kind or the one around them."""
    blocks = [Block("")]
    # Element, region, whether its text counts for nothing, name.
    opened: list[tuple[str, str, bool, str]] = [("", "", False, "")]
    places: defaultdict[str, list[int]] = defaultdict(list)  # of each element in opened; "" for blocks that need an end tag
    links = end = 0

    def close(place: int) -> None:
        nonlocal links
        while len(opened) > place:
            tag = opened.pop()[0]
            places[tag].pop()
            if tag in BLOCKS and tag not in ENDS:
                places[""].pop()
            links -= tag == "a"

    def last(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def text(data: str) -> None:
        if data and not opened[-1][2]:
            data = unescape(data) if "&" in data else data
            blocks[-1].parts.append(data)
            if links:
                blocks[-1].linked += len(data.strip())

    for found in _TAG.finditer(html):
        text(html[end : found.start()])
        end = found.end()
        closing, tag, attributes = found["closing"], (found["tag"] or "").lower(), found["attributes"]
        if not tag:
            continue
        if closing:
            if places[tag]:
                close(places[tag][-1])
        elif tag not in VOID:
            if tag in ENDS:
                place = last(ENDS[tag])
                # A paragraph goes on around list items and cells, too.
                if place > last(("",) if tag != "p" else ("", *(t for t in ENDS if t != "p"))):
                    close(place)
            _, region, silent, name = opened[-1]
            if region != "around" and tag not in ("html", "body"):
                # Within an article, ids of sections and headings say what they are about.
                topic = region == "main" and (tag == "section" or tag in HEADINGS)
                names = " ".join(a or b or c for kind, a, b, c in _NAMES.findall(attributes)
                                 if not (topic and kind.lower() == "id")) if attributes else ""
                if tag in AROUND or tag == "header" and region != "main":
                    region = "around"
                elif tag in ("article", "main") or names in ("article", "main"):
                    region, name = "main", ""
                if tag == "form":
                    name = tag
                if names and AROUND_NAMES.search(names):
                    name = next(n for n in names.split() if AROUND_NAMES.search(n)).lower()
            places[tag].append(len(opened))
            if tag in BLOCKS and tag not in ENDS:
                places[""].append(len(opened))
            opened.append((tag, region, silent or tag in SILENT, name))
            links += tag == "a"
        if tag in BLOCKS:
            if blocks[-1].parts:
                blocks.append(Block(""))
            _, blocks[-1].region, _, blocks[-1].name = opened[-1]
            blocks[-1].heading = not closing and tag in HEADINGS
    text(html[end:])
    return blocks


def _decide(block: Block, text: str, short: int, long: int, stop_share: float, link_share: float) -> bool | None:
    """True for text of the article, False for what surrounds it, None if the block alone doesn't tell."""
    if block.region == "around":
        return False
    if block.linked > link_share * len(text) and not block.heading:
        return None if block.region == "main" else False
    if len(text) < short or block.heading:
        return None
    found = _WORD.findall(text.lower())
    if sum(map(STOP_WORDS.__contains__, found)) >= stop_share * max(1, len(found)):
        return True
    return False if block.region != "main" and len(text) >= long else None


def main_text(html: str | None, short: int = 70, long: int = 200, stop_share: float = 0.3, link_share: float = 0.5) -> str:
    """The article of a page, one line for each block; "" for a null or empty page.

    A block under `short` characters, or one of middling length with few stop words, is undecided at first.
    It takes the label of the nearest decided block within its region; if two are as near and differ, or
    there is none, it belongs to the article only inside <article> or <main>.

    If no block has enough stop words, as in other languages, length and links alone decide; if no block is
    long enough either, all that is not decided belongs to the article.

    Names like "sidebar" mark what surrounds the article, but layouts use them too ("content-sidebar-wrap"), and some pages lie in a form. So
    the name with the most running text counts for nothing if that is more than all possible text without names.
    """
    found = [(b, t) for b in read_blocks(html or "") if (t := " ".join("".join(b.parts).split()))]
    labels = [_decide(b, t, short, long, stop_share, link_share) for b, t in found]
    if True not in labels:
        marked = any(b.region == "main" and not b.name for b, _ in found)
        labels = [False if marked and b.name else _decide(b, t, short, long, 0, link_share) for b, t in found]
    if True not in labels:
        labels = [label is None for label in labels]
    running = Counter({"": 0})
    for (block, text), label in zip(found, labels):
        running[block.name] += len(text) if label or label is None and not block.name else 0
    layout = max(running, key=running.__getitem__)  # the first of equals is ""
    for k, (block, _) in enumerate(found):
        if block.name not in ("", layout):
            block.region, labels[k] = "around", False

    def nearest(order: range) -> dict[int, tuple[int, bool] | None]:
        seen, region, last = {}, None, None
        for k in order:
            if found[k][0].region != region:
                region, last = found[k][0].region, None
            last = last if labels[k] is None else (k, labels[k])
            seen[k] = last
        return seen

    before, after = nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))
    kept = []
    for k, (block, text) in enumerate(found):
        near = {abs(k - at): set() for at, _ in filter(None, (before[k], after[k]))}
        for at, label in filter(None, (before[k], after[k])):
            near[abs(k - at)].add(label)
        closest = near[min(near)] if near else set()
        if closest == {True} or len(closest) != 1 and block.region == "main":
            kept.append(text)
    return "\n".join(kept)


def with_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the page's main text with its length in characters; null pages have an empty text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h) for h in batch.pop("html")]
            yield batch.assign(text=text, n_chars=[len(t) for t in text])

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return with_main_text(read_table(spark, data_dir, "pages"))
