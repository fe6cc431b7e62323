"""Tolerant extraction of company-profile fields from stored HTML pages.

A page is parsed once with the standard library's ``html.parser`` (no external
dependency on executors).  Script and style content is never treated as markup.
For each field the value is the first text node that is a direct child of the
first element matching the field's selector; text inside child elements does
not count, but text after a child element does.  Company links are every
``a.company-link`` with an ``href``, resolved against the page URL.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

# Elements that never have children.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text, never markup.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))
# An open element of the first kind is closed by a new start tag of the second.
_AUTO_CLOSE = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}
_P_CLOSERS = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
    "main nav ol p pre section table ul".split()
)
_URL_STRIP = " \t\n\r\f"


@dataclass(frozen=True)
class Selector:
    """A simple selector: optional tag, optional class, optional attribute presence."""

    tag: str | None = None
    cls: str | None = None
    attr: str | None = None

    @staticmethod
    def parse(text: str) -> "Selector":
        text = text.strip()
        attr = None
        if "[" in text:
            text, rest = text.split("[", 1)
            attr = rest.rstrip("]").strip()
        tag, _, cls = text.partition(".")
        return Selector(tag or None, cls or None, attr)

    def matches(self, tag: str, classes: list[str], attrs: dict[str, str | None]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.cls is not None and self.cls not in classes:
            return False
        if self.attr is not None and self.attr not in attrs:
            return False
        return True


@dataclass(frozen=True)
class ProfileSelectors:
    """Where the profile fields live on a page."""

    company_name: str = "h1.company-name"
    corporate_number_attr: str = "data-corporate-number"
    address: str = ".address"
    employee_count: str = ".employee-count"
    business_description: str = ".business-description"
    company_link: str = "a.company-link"


TEXT_FIELDS = ("company_name", "address", "employee_count", "business_description")


@dataclass
class _Element:
    tag: str
    targets: list[str] = field(default_factory=list)


class _ProfileParser(HTMLParser):
    def __init__(self, base_url: str | None, selectors: ProfileSelectors):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url or ""
        self.sel = {f: Selector.parse(getattr(selectors, f)) for f in TEXT_FIELDS}
        self.link_sel = Selector.parse(selectors.company_link)
        self.number_attr = selectors.corporate_number_attr
        self.stack: list[_Element] = []
        self.matched: set[str] = set()
        self.text: dict[str, str | None] = {f: None for f in TEXT_FIELDS}
        self.corporate_number: str | None = None
        self.links: list[str] = []
        self.raw_depth = 0
        self.open_text: list[str] = []

    def _close_implied(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            open_tag = self.stack[i].tag
            if open_tag in _AUTO_CLOSE and tag in _AUTO_CLOSE[open_tag]:
                del self.stack[i:]
                return
            if open_tag in ("ul", "ol", "dl", "table", "div", "body"):
                break
        if tag in _P_CLOSERS:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i].tag == "p":
                    del self.stack[i:]
                    return
                if self.stack[i].tag in ("div", "body", "li", "td", "th", "dd"):
                    return

    def handle_starttag(self, tag, attrs):
        if self.raw_depth:
            return
        self.open_text = []
        attr_map = {k: ("" if v is None else v) for k, v in attrs}
        classes = attr_map.get("class", "").split()
        self._close_implied(tag)
        if self.corporate_number is None and self.number_attr in attr_map:
            self.corporate_number = attr_map[self.number_attr]
        if self.link_sel.matches(tag, classes, attr_map) and "href" in attr_map:
            href = attr_map["href"].strip(_URL_STRIP)
            try:
                href = urljoin(self.base_url, href)
            except ValueError:  # not a URL (say, an unclosed bracket in the host): keep it as written
                pass
            self.links.append(href)
        el = _Element(tag)
        for f, s in self.sel.items():
            if f not in self.matched and s.matches(tag, classes, attr_map):
                self.matched.add(f)
                el.targets.append(f)
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(el)
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth = 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1].tag == tag:
            self.stack.pop()
            if tag in RAW_TEXT_ELEMENTS:
                self.raw_depth = 0

    def handle_endtag(self, tag):
        if self.raw_depth and tag not in RAW_TEXT_ELEMENTS:
            return
        self.open_text = []
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                break
        if tag in RAW_TEXT_ELEMENTS:
            self.raw_depth = 0

    def handle_data(self, data):
        if self.raw_depth or not self.stack or not data:
            return
        for f in self.stack[-1].targets:
            if self.text[f] is None:
                self.text[f] = data
                self.open_text.append(f)
            elif f in self.open_text:  # a bare "<" splits one text node into several calls
                self.text[f] += data

    def handle_comment(self, data):
        self.open_text = []

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers read "<![" outside of SVG and MathML


def parse_profile(html: str | None, url: str | None, selectors: ProfileSelectors = ProfileSelectors()) -> dict:
    """Raw field texts, the corporate number attribute and resolved link URLs of one page."""
    p = _ProfileParser(url, selectors)
    if html:
        p.feed(html)
        p.close()
    out = {f"{f}_text": p.text[f] for f in TEXT_FIELDS}
    out["corporate_number"] = p.corporate_number
    out["links"] = p.links
    return out
