"""Main text of web pages by composite text density.

Each element of a page gets a density: its characters for each tag, lowered the more of them are link
text. The element whose children have the highest sum of densities holds the article. The lowest
density on the way from it up to the body is the threshold for what stands beside that way:
denser pieces belong to the article as well. Parts that pages mark as menus, notices, adverts, forms or
reader comments are left out before, unless such a mark stands at the element that holds the page's text
or at a part of the article that reads like text.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from ratewise.llm.text_batches import add_text_fields

# Elements that form blocks of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
# Elements whose content is not text of the page.
SKIPPED = frozenset(
    "audio button canvas datalist iframe math noscript object script select style svg template textarea "
    "title video".split())
# Elements that never hold article text.
LEFT_OUT = frozenset("aside dialog footer header menu nav".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag closes an open element of these names first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in class, id or role that mark such parts.
MARKED = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|"
    r"related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[^a-z]|$)")
COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|commentlist|disqus|replies|respond)(?:[^a-z]|$)")
ADVERTS = re.compile(r"(?:^|\s)(?:ads?|advert\w*|promo\w*|sponsor\w*)(?:\s|$)")
# What the mark of an element says: it may be left out, it is an advert, it holds reader comments, it is
# always left out.
BESIDE, ADVERT, READERS, NEVER = 1, 2, 3, 4
# Elements of running text. In an article, other marked elements with less text than this are left out.
RUNNING = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre table td th tr".split())
SPARSE = 100
_SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")


class PageReader(HTMLParser):
    """Collects a page's elements in page order, and its text with the element and block it is in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.marks = ["body"], [-1], [0]
        self.tags, self.link_tags = [1], [0]
        self.chars, self.link_chars = [0], [0]
        self.text: list[tuple[int, int, str]] = []
        self.open = [0]
        self.block = self.links = 0
        self.skipped: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.append(tag)
            return
        if tag in ("html", "head", "body"):
            return
        if tag in SKIPPED:
            self.skipped.append(tag)
            self.block += 1
            return
        mark = self.mark(tag, attrs)
        here = self.open[-1]
        if tag not in BLOCKS:
            # Inside a marked element that is part of a line, those of its name tell where it ends.
            if mark or self.names[here] == tag:
                self.block += bool(mark)
                here = self.add(tag, mark)
            self.tags[here] += 1
            if tag == "a":
                self.links += 1
                self.link_tags[here] += 1
            elif tag == "br":
                self.text.append((here, self.block, " "))
            return
        self.links = 0
        closed = CLOSES.get(tag, set()) | {"p"}
        depth = len(self.open) - 1
        while depth and self.names[self.open[depth]] not in BLOCKS:
            depth -= 1
        if depth and self.names[self.open[depth]] in closed:
            del self.open[depth:]
        self.block += 1
        self.tags[self.add(tag, mark)] += 1

    @staticmethod
    def mark(tag: str, attrs: list) -> int:
        if tag in LEFT_OUT:
            return NEVER
        if tag in VOID or tag in ("article", "main"):
            return 0
        words = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        if not MARKED.search(words):
            return BESIDE if tag == "form" else 0
        if COMMENTS.search(words):
            return READERS
        return ADVERT if ADVERTS.search(words) else BESIDE

    def add(self, tag: str, mark: int) -> int:
        self.parents.append(self.open[-1])
        self.names.append(tag)
        self.marks.append(mark)
        for values in (self.tags, self.link_tags, self.chars, self.link_chars):
            values.append(0)
        if tag not in VOID:
            self.open.append(len(self.names) - 1)
        return len(self.names) - 1

    def handle_endtag(self, tag):
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.pop()
                self.block += 1
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in BLOCKS:
            if self.names[self.open[-1]] == tag:
                self.block += bool(self.marks[self.open.pop()])
        elif tag not in ("html", "body"):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.names[self.open[depth]] == tag:
                    del self.open[depth:]
                    self.block += 1
                    self.links = 0
                    break

    def handle_data(self, data):
        if self.skipped:
            return
        here = self.open[-1]
        self.text.append((here, self.block, data))
        size = len(data.strip())
        self.chars[here] += size
        if self.links:
            self.link_chars[here] += size


def left_out(page: PageReader) -> list[bool]:
    """Which elements are left out for their mark or that of an element around them.

    On pages whose article or main element has no mark around it, every mark outside it counts. Inside,
    names such as "related-work" or "share-price" are often given to text, so a mark other than for
    adverts and comments counts only at elements that are mostly links, or short and no running text.
    On other pages, a mark does not count at an element with more text outside links than all that
    stands outside marks. Reader comments can be longer than the article, so theirs must also hold the
    main heading.
    """
    n, parents, marks = len(page.names), page.parents, page.marks
    own = [c - k for c, k in zip(page.chars, page.link_chars)]
    # The innermost marked element around each one, 0 for none.
    inner = [0] * n
    never = [False] * n
    for i in range(1, n):
        inner[i] = i if marks[i] else inner[parents[i]]
        never[i] = marks[i] == NEVER or never[parents[i]]
    region, plain = [0] * n, [0 if out else size for out, size in zip(never, own)]
    heading = [name in ("h1", "main") and not out for name, out in zip(page.names, never)]
    for i in range(n):
        region[inner[i]] += plain[i]
    for i in range(n - 1, 0, -1):
        plain[parents[i]] += plain[i]
        heading[parents[i]] = heading[parents[i]] or heading[i]
    links = page.link_chars[:]
    for i in range(n - 1, 0, -1):
        links[parents[i]] += links[i]
    article = [False] * n
    for i in range(1, n):
        article[i] = article[parents[i]] or (page.names[i] in ("article", "main") and not inner[i])
    counts = [bool(m) and not (m == BESIDE and inside and links[i] <= plain[i]
                               and (page.names[i] in RUNNING or plain[i] >= SPARSE))
              for i, (m, inside) in enumerate(zip(marks, article))]
    if not any(page.names[i] in ("article", "main") and not inner[i] and plain[i] for i in range(n)):
        outside = region[0]
        for i in sorted((i for i in range(n) if marks[i] and not never[i]), key=lambda i: (-plain[i], i)):
            if plain[i] <= outside:
                break
            around = inner[parents[i]]
            if not counts[around] and (marks[i] != READERS or heading[i]):
                counts[i] = False
                outside += region[i]
    for i in range(1, n):
        counts[i] = counts[i] or counts[parents[i]]
    return counts


def article_elements(page: PageReader) -> list[bool]:
    """Which elements belong to the article."""
    n, parents = len(page.names), page.parents
    out = left_out(page)
    chars, links, tags, link_tags = ([0 if o else v for o, v in zip(out, values)] for values in (
        page.chars, page.link_chars, page.tags, page.link_tags))
    for i in range(n - 1, 0, -1):
        for values in (chars, links, tags, link_tags):
            values[parents[i]] += values[i]
    share = links[0] / max(chars[0], 1)

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        plain = max(chars[i] - links[i], 1)
        base = math.log(chars[i] / plain * links[i] + share * chars[i] + math.e)
        ratio = chars[i] / max(links[i], 1) * tags[i] / max(link_tags[i], 1)
        return chars[i] / tags[i] * math.log(max(ratio, 1.0)) / math.log(max(base, math.e))

    densities = [density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        sums[parents[i]] += densities[i]
    best = max(range(n), key=sums.__getitem__)
    way = [best]
    while parents[way[-1]] >= 0:
        way.append(parents[way[-1]])
    threshold, on_way = min(densities[i] for i in way), set(way)
    # What the page itself calls an article is taken whole if it is denser than the page.
    top = next((i for i in way if page.names[i] == "article" and densities[i] > densities[0]), best)
    whole = [False] * n
    for i, up in enumerate(parents):
        beside = i not in on_way and up in on_way and densities[i] >= threshold
        whole[i] = i == top or beside or (up >= 0 and whole[up])
    # Text right in the elements on the way stands between pieces of the article.
    return [not out[i] and (w or (top == best and i in on_way)) for i, w in enumerate(whole)]


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line, white space inside a block as one space."""
    page = PageReader()
    page.feed(html)
    page.close()
    inside = article_elements(page)
    blocks: dict[int, list[str]] = {}
    for element, block, data in page.text:
        if inside[element]:
            blocks.setdefault(block, []).append(data)
    lines = (_SPACE.sub(" ", "".join(parts)).strip(" ") for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole HTML; empty for null, empty or textless pages."""
    return add_text_fields(pages, html, "text string", lambda: lambda texts: {
        "text": [main_text(t.decode("utf-8", "replace")) for t in texts]}, keep)
