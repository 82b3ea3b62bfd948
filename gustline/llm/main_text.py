"""Main text of web pages by the distribution of text over blocks.

Method. Markup is stripped, and what is certainly no article text goes with it:
scripts, forms, menus, notices, adverts and comments, told by element, role and
class names. Each block of text that is left is a line. As in a page's source,
lines lie further apart the more containers close and open between them. Sums of
text lengths over sliding windows of lines surge where a stretch of text begins
and dive to nothing where it ends. The stretch with the most text is the article;
other stretches stay if they lie in the same ``article`` or ``main`` element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Lines in a sliding window. So many empty lines part two stretches.
WINDOW = 3
#: Elements open at a time; deeper ones count as following each other.
MOST_OPEN = 256

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+)>""")
_MARK = re.compile(r"<(?=[a-zA-Z/!?])")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PARTS = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[0-9])")

# Elements without content, with content that is not markup, and with text that no reader sees as text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template xmp noembed noframes".split())
UNSEEN = set("head svg math canvas object audio video map select datalist button label legend".split())
# Elements of a page beside its article.
BESIDE = set("nav footer aside form dialog menu header".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
summary table caption tbody td tfoot th thead tr ul""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Containers whose borders part stretches of text, with the empty lines that a border stands for.
BORDERS = {"article": WINDOW, "main": WINDOW, "div": 1, "section": 1, "table": 1, "td": 1, "body": WINDOW}
# An element ends where one of these begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
               "tr": {"tr", "td", "th"}, "option": {"option"}}
ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
# Words in class names and ids that mark what is not the article.
CUES = set("""ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments
consent cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
notices notification overlay pager pagination paywall popup promo promotion promoted recommended recommendations related
reply replies respond share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar
widget widgets""".split())
#: First words of class names that only describe a page's layout, as in ``has-sidebar``.
LAYOUT = {"has", "with", "no", "without", "is", "not"}
COMMENTS = {"comment", "comments", "disqus", "reply", "replies", "respond", "related", "recommended", "teaser"}


def _cues(attributes: dict[str, str]) -> set[str]:
    """Cue words that name an element: the first or last word of a class name or id."""
    found = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [w for w in _NAME_PARTS.split(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w]
        if words and words[0] not in LAYOUT:
            found |= {words[0], words[-1]} & CUES
    return found


class _Page:
    """Lines of a page, gathered tag by tag."""

    def __init__(self):
        self.lines: list[tuple[str, int, bool, bool]] = []  # text, article, in a form, mostly links
        self.gaps: list[int] = []  # empty lines before each line
        self.open: list[tuple[str, str]] = []  # element, why its text is left out
        self.text: list[str] = []
        self.linked = self.gap = self.article = self.articles = 0

    def left_out(self) -> str:
        return self.open[-1][1] if self.open else ""

    def add(self, text: str):
        if self.left_out() in ("", "form"):
            self.text.append(text)
            if any(name == "a" for name, _ in self.open[-4:]):
                self.linked += len(text.strip())

    def end_line(self):
        if self.text:
            line = " ".join(unescape("".join(self.text)).split())
            if line:
                self.lines.append((line, self.article, self.left_out() == "form", 5 * self.linked > 4 * len(line)))
                self.gaps.append(self.gap)
                self.gap = 0
            self.text, self.linked = [], 0

    def border(self, name: str):
        if name in BLOCKS:
            self.end_line()
            if self.left_out() in ("", "form"):
                self.gap += BORDERS.get(name, 0)

    def begin(self, name: str, attributes: str):
        if name == "br":
            self.add(" ")
        if name in VOID and name != "hr":
            return
        self.border(name)
        if name in ENDS_BEFORE:
            for i in range(len(self.open) - 1, max(-1, len(self.open) - 8), -1):
                if self.open[i][0] in ENDS_BEFORE[name]:
                    del self.open[i:]
                    break
                if self.open[i][0] in ("ul", "ol", "dl", "table", "select"):
                    break
        why = self.left_out()
        if name in ("article", "main"):
            if why != "beside":  # an advert or menu that was never closed ends here; comments may be articles
                why = ""
                self.articles += not self.article
                self.article = self.article or self.articles
        if name == "hr":
            return
        if name in UNSEEN:
            why = "beside"
        elif why in ("", "form") and name not in ("html", "body"):
            given = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
            cues = _cues(given) if "class" in given or "id" in given else set()
            if name in ("article", "main"):
                cues &= COMMENTS
            if name in HEADINGS or name in ("a", "b", "i", "em", "strong", "span") and self.article:
                cues &= {"ad", "ads", "advert", "share", "sponsored"}
            if (cues & COMMENTS or name == "aside" or "hidden" in given or given.get("aria-hidden") == "true"
                    or "display:none" in given.get("style", "").replace(" ", "").lower()):
                why = "beside"
            elif name == "form":
                why = why or "form"
            elif self.article and (name == "header" or cues and cues <= {"header"}):
                pass  # the heading of the article
            elif name in BESIDE or cues or given.get("role", "").lower() in ROLES:
                why = "part"
        del self.open[MOST_OPEN:]
        self.open.append((name, why))

    def end(self, name: str):
        if name in VOID:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == name:
                self.border(name)
                del self.open[i:]
                if name in ("article", "main") and not any(n in ("article", "main") for n, _ in self.open):
                    self.article = 0
                return
            if self.open[i][0] in ("article", "main", "body", "td") and name not in ("article", "main", "body", "html",
                                                                                    "table"):
                break  # a stray end tag does not close what lies around it
        if name == "p":
            self.border(name)


def _lines(html: str) -> _Page:
    page, at, size = _Page(), 0, len(html)
    lower, unclosed = None, set()
    while at < size:
        mark = _MARK.search(html, at)
        if not mark:
            page.add(html[at:])
            break
        start = mark.start()
        if start > at:
            page.add(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = size if end < 0 else end + 3
            continue
        tag = _TAG.match(html, start)
        if not tag:
            end = html.find(">", start)
            if end < 0:
                break
            at = end + 1
            continue
        at = tag.end()
        closing, name, attributes = tag.groups()
        name = name.lower()
        if closing:
            page.end(name)
        elif name in RAW:
            lower = html.lower() if lower is None else lower
            if len(lower) != size:  # a few letters change their length in lower case
                lower = re.sub("[A-Z]+", lambda m: m[0].lower(), html)
            end = -1 if name in unclosed else lower.find(f"</{name}", at)
            if end < 0:
                if name in ("script", "style"):  # the rest is no text
                    break
                unclosed.add(name)
                continue
            end = lower.find(">", end)
            at = size if end < 0 else end + 1
        else:
            page.begin(name, attributes)
    page.end_line()
    return page


def extract(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by line breaks."""
    page = _lines(html or "")
    lines, gaps = page.lines, np.array(page.gaps, np.int64)
    if not all(form for _, _, form, _ in lines):  # some sites wrap the whole page in a form
        kept = [i for i, line in enumerate(lines) if not line[2]]
    else:
        kept = [*range(len(lines))]
    kept = [i for i in kept if lines[i][1] or not lines[i][3]]  # outside articles, lines of links are menus
    if not kept:
        return ""
    # place the lines with the empty lines between them, and sum the lengths over sliding windows
    place = np.cumsum(np.minimum(gaps, WINDOW) + 1)[kept]
    place = np.cumsum(np.minimum(np.diff(place, prepend=place[0]), WINDOW + 1))
    lengths = np.zeros(place[-1] + 2 * WINDOW + 1, np.int64)
    lengths[place + WINDOW] = [len(lines[i][0]) for i in kept]
    total = np.cumsum(lengths)
    sums = total[WINDOW:] - total[:-WINDOW]  # of the window that ends at each place
    surge = np.flatnonzero((sums[1:] > 0) & (sums[:-1] == 0)) + 1
    stretch = np.searchsorted(surge, place, "right")
    mass = np.bincount(stretch, [len(lines[i][0]) for i in kept])
    article = np.array([lines[i][1] for i in kept])
    best = stretch == mass.argmax()
    home = article[best][0]
    if article.any() and not home:  # an article outweighs text around it unless it is a mere teaser
        weights = np.bincount(article, [len(lines[i][0]) for i in kept])
        weights[0] = 0
        if 4 * weights.max() >= mass.max():
            home = weights.argmax()
    chosen = article == home if home else best
    return "\n".join(lines[i][0] for i, is_text in zip(kept, chosen) if is_text)


def main_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the article of each in a column ``to`` in place of the column ``html``, and its length ``n_chars``.

    Null and empty pages, and pages without an article, have an empty text.
    Character references are decoded; white space inside a block is one space. Columns
    named ``to`` or ``n_chars`` are replaced; others stay as they are.
    """
    others = [f for f in pages.schema.fields if f.name not in (html, to, "n_chars")]
    schema = StructType([*others, StructField(to, StringType()), StructField("n_chars", LongType())])
    source = pages.select(*[pages[f"`{f.name}`"] for f in others], pages[f"`{html}`"].alias("__html"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [extract(h) for h in batch.pop("__html")]
            yield batch.assign(**{to: found, "n_chars": [len(t) for t in found]})

    return source.mapInPandas(texts, schema)
