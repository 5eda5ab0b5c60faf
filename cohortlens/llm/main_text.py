"""Main text of web pages.

A page is cut into leaf blocks, runs of text without a block element between
them.  A conditional random field labels the blocks of a page in order, from
the elements around each block and from its text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F

from cohortlens.llm.chains import ConditionalRandomField

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is never text of the page.
SILENT = {"head", "script", "style", "noscript", "template", "button", "select", "textarea", "svg", "iframe",
          "object", "title"}
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that end when another of the same group starts beside them.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Block:
    def __init__(self, path: list[tuple[str, str]]):
        self.path, self.parts, self.linked, self.main = path, [], 0, False

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Blocks(HTMLParser):
    """Collects the leaf blocks of a page, however broken its markup is."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[Block] = []
        self.current: Block | None = None

    def _end_head(self):
        for at, (tag, _) in enumerate(self.open):
            if tag == "head":
                del self.open[at:]
                break

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self.current = None
            ends = SIBLINGS.get(tag, {"p"})
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in ends:
                    del self.open[at:]
                    break
                if self.open[at][0] not in INLINE:
                    break
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "data-label"))
            self.open.append((tag, names.lower()))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.current = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if any(tag in SILENT for tag, _ in self.open):
            return
        if self.current is None:
            if not data.strip():
                return
            self.current = Block(list(self.open))
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if any(tag == "a" for tag, _ in self.open):
            self.current.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    return [block for block in parser.blocks if block.text]


def _features(block: Block) -> list[str]:
    text = block.text
    around = {f"in {tag}" for tag, _ in block.path}
    around |= {f"named {word}" for _, names in block.path for word in re.split(r"[^a-z]+", names)
               if word and word != "main_text"}
    size = min(len(text).bit_length() // 2, 5)
    field = any(tag in ("form", "label", "fieldset", "legend") for tag, _ in block.path[-1:])
    return ["any", *around, f"field {field}", f"size {size}", f"links {3 * block.linked // max(len(text), 1)}",
            f"sentence {text[-1] in '.!?…'}", f"sign {any(c in text[:40] for c in '©®|»')}"]


def _page(main: str, before: str = "", after: str = "") -> str:
    return f"<html><head><title>t</title></head><body>{before}{main}{after}</body></html>"


def _examples() -> list[str]:
    """Made-up pages in common layouts; ``data-label="main_text"`` marks the article."""
    long = "The river rose in the night and the people of the village moved to the hill above it. " * 3
    short, mark = "It rained.", 'data-label="main_text"'
    body = f"<h1 {mark}>The flood</h1><p {mark}>{long}</p><p {mark}>{short}</p><h2 {mark}>Later</h2><p {mark}>{long}</p>"
    lists = f"<h1 {mark}>Tools | Rope</h1><ul><li {mark}>rope</li><li {mark}>a lamp</li></ul><p {mark}>One.</p><table><tr><td {mark}>12</td></tr></table><blockquote {mark}>{long}</blockquote>"
    links = '<ul><li><a href="/">Home</a></li><li><a href="/n">News.</a></li></ul>'
    furniture = [
        (f"<nav>{links}</nav>", "<footer>&copy; 2020 Example. All rights reserved.</footer>"),
        (f"<header><h1>Daily Paper</h1>{links}</header>", f"<footer><p>{long}</p>{links}</footer>"),
        (f'<div class="menu">{links}</div><div class="ad">{long}</div>', '<div class="footer">Contact | Terms</div>'),
        (f'<div class="cookie notice">{long}</div><nav>{links}</nav><div class="ad">{short}</div>',
         f'<div class="comments"><p>{long}</p><p>{short}</p></div><footer>{short}</footer>'),
        (f'<div id="header"><p>Daily Paper</p></div><div class="advert banner">{long}</div>',
         f'<aside class="sidebar"><h2>Most read</h2>{links}<p>{long}</p></aside><section id="comments"><p>{long}</p></section>'),
        (f'<div role="navigation">{links}</div><div class="promo sponsored">{long}</div>',
         f'<div class="related">{links}</div><div class="share social">Share</div><footer><p>{long}</p></footer>')]
    brief = [f"<h1 {mark}>Rain. It fell all day.</h1><p {mark}>Rain. It fell all day on the hill.</p>",
             f"<p {mark}>{long}</p>", f"<p {mark}>{short}</p>", f"<h1 {mark}>Rain</h1><p {mark}>{short}</p>"]
    pages = []
    for text in (body, lists, *brief):
        for before, after in furniture:
            pages += [_page(f"<article>{text}</article>", before, after), _page(f"<main>{text}</main>", before, after),
                      _page(f'<div class="content article">{text}</div>', before, after),
                      _page(f"<article>{text}<aside>{long}</aside><div class='comments'><p>{long}</p></div>"
                            f"<div class='ad'>{short}</div></article>", before, after)]
        pages.append(_page(f"<div>{text}</div>", furniture[0][0], furniture[0][1]))
        for before, after in furniture[:3]:  # a form around the whole page, and forms to fill in
            pages += [_page(f"<form>{before}<article>{text}</article>{after}</form>"),
                      _page(f"<form>{before}<div class='content'>{text}</div>{after}</form>"),
                      _page(f"<article>{text}<form>Name <input><label>Your comment</label><p>Sign up for news.</p></form></article>",
                            before, f"<form><label>Search</label>{short}</form>{after}")]
    return pages


def train(pages: list[str] | None = None) -> ConditionalRandomField:
    """Fit the field to labelled pages, by default the built-in ones."""
    sequences, labels = [], []
    for html in pages or _examples():
        blocks = leaf_blocks(html)
        labels.append(["main" if any("main_text" in names for _, names in b.path) else "other" for b in blocks])
        for b in blocks:
            b.path = [(tag, names.replace("main_text", "")) for tag, names in b.path]
        sequences.append([_features(b) for b in blocks])
    return ConditionalRandomField(["other", "main"]).fit(sequences, labels)


def extract(pages: list[str], model: ConditionalRandomField) -> list[str]:
    """Main text of each page, its blocks joined by an empty line."""
    found = [leaf_blocks(html) for html in pages]
    labels = iter(model.decode([[_features(b) for b in blocks] for blocks in found]))
    return ["\n\n".join(b.text for b in blocks if next(labels) == "main") for blocks in found]


def main_text_column(html, model: ConditionalRandomField, session):
    """Main text of an html column; empty for null, empty and text-free pages."""
    shared = session.sparkContext.broadcast(model)

    def read(column: pa.Array) -> pa.Array:
        pages, out = [h or "" for h in column.to_pylist()], []
        for at in range(0, len(pages), 200):
            out += extract(pages[at:at + 200], shared.value)
        return pa.array(out, pa.string())

    return F.arrow_udf(read, "string").asNondeterministic()(html)
