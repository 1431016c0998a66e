"""Main text of web pages by two passes of rules over their text blocks.

The first pass classifies each block by its length, its share of stop words and its share of
linked text. Short blocks stay undecided; in the second pass they take over the label of the
nearest decided blocks. Elements that never hold the article (menus, headers and footers of the
page, sidebars, notices, adverts, forms, scripts, reader comments) are left out by what they are
or how they are named, unless the article turns out to lie inside them. Where most long blocks hold
few stop words the page is in a language without a list here, and length and links decide alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import map_arrow

#: Frequent function words of the supported languages (English, German, French, Spanish, Dutch).
STOP_WORDS = frozenset(
    """the of and to in is it that was for on are as with be by at this from or an not have has
    der die das und ist nicht ein eine zu mit den dem von auf für im sich auch als es an
    le la les de des et est un une que qui dans pour pas sur du en au avec ce il
    el los las y que un una por con para del se su al lo es no
    het een van en dat op te zijn met voor niet aan er om ook""".split()
)
#: Elements whose content is never article text.
SKIPPED = frozenset("nav footer aside button select textarea script style noscript template iframe svg canvas object head title dialog menu audio video".split())
#: Elements whose content is raw text up to their end tag.
RAW = {t: re.compile(rf"</{t}\s*+>", re.I) for t in "script style noscript template iframe svg textarea title".split()}
#: Elements inside a block; all others start a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Names in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|side-?bar|footer|masthead|cookies?|consent|gdpr|notices?|popup|modal|"
    r"newsletter|subscri\w+|social|share|sharing|related|recommend\w*|comments?|disqus|replies|widget|contentinfo|complementary|search)(?:$|[\s_-])",
    re.I,
)
#: A start or end tag without stray quotes or angle brackets, and the beginning of any other.
PLAIN_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>"']*+)([^<>"']*+(?:"[^"<>]*+"[^<>"']*+|'[^'<>]*+'[^<>"']*+)*+)>""")
TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
TAG_STOP = re.compile("[>\"']")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?|"[^"]*"|'[^']*'""")
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
MIN_WORDS, STOP_SHARE, LINK_SHARE = 12, 0.12, 0.4
#: Letters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); two count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def is_long(text: str) -> bool:
    return len(text.split()) >= MIN_WORDS or not text.isascii() and len(UNSPACED.findall(text)) >= 2 * MIN_WORDS


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """``(start, end, name, is end tag, attributes)`` of everything that isn't text; no name for comments and raw elements.

    Every part of the page is looked at a fixed number of times, however broken its tags are.
    """
    at, last, quotes = 0, page.rfind(">"), True
    final = {c: page.rfind(c) for c in "\"'"}

    def tag_end(at: int) -> int:
        while stop := TAG_STOP.search(page, at):
            if stop[0] == ">":
                return stop.end()
            # A quote that is never closed is an ordinary character.
            at = stop.end() if stop.start() >= final[stop[0]] else page.find(stop[0], stop.end()) + 1
        return 0

    while 0 <= (start := page.find("<", at)) < last:
        tag = PLAIN_TAG.match(page, start)
        if tag:
            end, attributes = tag.end(), tag[3]
        elif page.startswith("<!--", start):
            at = page.find("-->", start + 4) + 3
            at = at if at > 2 else len(page)
            yield start, at, "", False, ""
            continue
        elif tag := TAG_NAME.match(page, start):
            end = quotes and tag_end(tag.end())
            if not end:  # some quote spans all the rest: from here on tags end at the next bracket
                quotes, end = False, page.find(">", start) + 1
            attributes = page[tag.end() : end - 1]
        elif page[start + 1] in "!?/":
            at = page.find(">", start) + 1
            yield start, at, "", False, ""
            continue
        else:
            at = start + 1
            continue
        name = tag[2].lower()
        if name in RAW and not tag[1]:
            close = RAW[name].search(page, end)
            name, end = "", close.end() if close else len(page)
        yield start, end, name, bool(tag[1]), attributes
        at = end
    if (start := page.find("<!--", at)) >= 0:
        yield start, len(page), "", False, ""


def names_and_hidden(attributes: str) -> tuple[str, bool]:
    """The values of class, id and role, and whether the element is hidden."""
    names, hidden = [], False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            names.append(value)
        hidden |= name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and bool(NO_DISPLAY.search(value))
    return " ".join(names), hidden


def article_holders(found: list[tuple[str, int, bool, int]], marks: list[tuple[int, bool]], parents: list[int]) -> set[int]:
    """The elements that look like furniture and yet hold the article; 0 is the page itself.

    ``marks`` are the places of headings and article elements. One with long text beside it marks
    the article; a mere ``article`` element (False) may be a teaser if the page has another mark and text outside.
    """
    holders = {0}
    if any(place for place, _ in marks):
        texts = {place for text, linked, _, place in found if linked <= LINK_SHARE * len(text) and is_long(text)}
        outside = 0 in texts and any(not place for place, _ in marks)
        for place, sure in marks:
            if place in texts and (sure or not outside):
                while place not in holders:
                    holders.add(place)
                    place = parents[place]
    return holders


def blocks(page: str) -> list[tuple[str, int, bool]]:
    """``(text, linked characters, inside an article element)`` per text block outside page furniture."""
    out: list[tuple[str, int, bool, int]] = []
    parts: list[str] = []
    open_: list[tuple[str, bool, int]] = []  # elements that matter: their tag, whether they are skipped, and the place outside
    opened: Counter[str] = Counter()
    parents, place = [0], 0  # elements that look like furniture, each with the one around it
    marks: list[tuple[int, bool]] = []
    skipped = article = links = linked = at = 0

    def close() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append((text, linked, article > 0, place))
            parts, linked = [], 0

    for start, end, tag, ends, attributes in tags(page):
        if start > at and not skipped:
            parts.append(page[at:start])
            linked += links and start - at
        at = end
        if not tag:
            continue
        if tag == "a":
            links = 0 if ends else 1
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
            links = 0
        if tag in VOID or attributes.endswith("/") and tag not in ("p", "div"):
            continue
        if ends:
            if opened[tag]:  # also ends what was left open inside it
                k = len(open_) - 1
                while open_[k][0] != tag:
                    k -= 1
                if place != open_[k][2]:
                    close()
                    place = open_[k][2]
                for t, skip, _ in open_[k:]:
                    opened[t] -= 1
                    skipped -= skip
                    article -= t in ("article", "main")
                del open_[k:]
            continue
        if tag == "h1" and not skipped:
            marks.append((place, True))
        if tag in ("html", "body", "p") or tag in INLINE and not attributes:
            continue
        named, hidden = names_and_hidden(attributes) if attributes.strip() else ("", False)
        furniture = tag == "form" or bool(named and FURNITURE.search(named))
        skip = tag in SKIPPED or tag == "header" and not article or hidden
        if tag in ("article", "main"):
            if not skipped and not furniture:
                marks.append((place, tag == "main"))
            skip = furniture = False
        if (skip or furniture) and tag in INLINE:
            close()
        open_.append((tag, skip, place))
        opened[tag] += 1
        skipped += skip
        if furniture and not skipped:
            parents.append(place)
            place = len(parents) - 1
        article += tag in ("article", "main")
    if at < len(page) and not skipped:
        parts.append(page[at:])
    close()
    holders = article_holders(out, marks, parents)
    return [(text, linked, inside) for text, linked, inside, where in out if where in holders]


def label(text: str, linked: int, inside: bool) -> bool | None:
    """First pass: article text, page furniture, or None for a short block and a linked sentence in an article."""
    words = text.lower().split()
    worded = len(words) >= MIN_WORDS and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words)
    if linked > LINK_SHARE * len(text):
        return None if inside and worded else False
    return worded or None


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line feeds."""
    found = blocks(page or "")
    if any(inside for _, _, inside in found):
        found = [b for b in found if b[2]]
    labels = [label(*block) for block in found]
    long = [i for i, (text, linked, _) in enumerate(found) if labels[i] or labels[i] is None and linked <= LINK_SHARE * len(text) and is_long(text)]
    if 2 * sum(labels[i] is True for i in long) < len(long):  # a language without stop words here
        for i in long:
            labels[i] = True
    decided = [i for i, x in enumerate(labels) if x is not None]
    keep, k = [], 0
    for i, (text, _, inside) in enumerate(found):
        if labels[i] is None:
            while k < len(decided) and decided[k] < i:
                k += 1
            near = decided[max(0, k - 1) : k + 1]
            least = min((abs(j - i) for j in near), default=0)
            good = any(labels[j] for j in near if abs(j - i) == least) if near else inside or is_long(text)
        else:
            good = labels[i]
        if good:
            keep.append(text)
    return "\n".join(keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` per row of ``pages``.

    Null or empty html, and pages without an article, give an empty text of 0 characters. The time
    for a page grows with its length, broken or not. Rows are independent: repeated ids and null ids or urls are passed on as they are, an empty table
    gives no rows, other columns are ignored.
    """

    def rows(batch):
        texts = [main_text(p) for p in batch.column(2).to_pylist()]
        return {"page_id": batch.column(0), "url": batch.column(1), "text": texts, "n_chars": [len(t) for t in texts]}

    return map_arrow(pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string")), rows, "page_id long, url string, text string, n_chars long")
