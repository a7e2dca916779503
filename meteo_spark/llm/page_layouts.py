"""Generate training pages for the block labeller without manual annotation.

Pages with explicit article markup are labelled from that markup. A model trained only on those would overfit
to the markup, so their paragraphs are also placed in random synthetic layouts with known labels, which use
semantic tags, descriptive class names, or neither. Main text and boilerplate are sampled from the same
paragraphs, so the model must distinguish them by page structure.
"""

import html
from collections.abc import Sequence
from random import Random

from meteo_spark.llm.html_blocks import (
    CUE_BITS,
    CUE_WORDS,
    TAG_BITS,
    Block,
    parse_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

# Prefixes each main-text block of a generated page, and is stripped after parsing.
_MAIN_TEXT_MARKER = "\ue000"

_BOILERPLATE_BITS = sum(
    bit for cue, bit in CUE_BITS.items() if cue not in ("article", "main")
)
_SEMANTIC_TAGS = {cue: cue for cue in ("article", "main", "header", "footer")} | {
    "menu": "nav",
    "sidebar": "aside",
}

# Each style is (probability of semantic tags, probability of descriptive class names).
_STYLES = [
    (1, 1),
    (1, 1),
    (1, 0.5),
    (1, 0),
    (0.5, 0.8),
    (0, 1),
    (0, 1),
    (0, 0.6),
    (0, 0.3),
    (0, 0),
]

# Common boilerplate phrases by cue.
_PHRASES = {
    "notice": (
        "We use cookies to improve your experience. By using this site you accept our privacy policy.",
    ),
    "footer": (
        "© Copyright. All rights reserved.",
        "Terms of use | Privacy policy | Contact us",
    ),
    "advert": ("Advertisement", "Sponsored: buy now and save!"),
    "form": (
        "Subscribe to our newsletter",
        "Sign up with your email address",
        "Search",
    ),
    "comments": ("Comments", "Leave a reply", "12 comments"),
    "sidebar": ("Related articles", "Most popular", "Read more"),
    "byline": ("Share this article", "Posted by admin on 3 May"),
}


def label_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label main text from the article markup; return None unless it makes up over half of the page's text."""

    def is_main_text(block: Block) -> bool:
        excluded_bits = _BOILERPLATE_BITS & ~(
            CUE_BITS["header"] if block.element.tag == "h1" else 0
        )
        return bool(block.path & TAG_BITS["article"] and not block.path & excluded_bits)

    labels = [is_main_text(block) for block in blocks]
    main_text_margin = sum(
        len(block.text) * (1 if is_main else -1)
        for block, is_main in zip(blocks, labels)
    )
    return (blocks, labels) if main_text_margin > 0 else None


class _PageGenerator:
    """Generates a synthetic HTML page in a randomly chosen markup style."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng
        self._semantic, self._named = rng.choice(_STYLES)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options):
        return self._random.choice(options)

    def _several(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _text(self, max_words: int = 400, cue: str | None = None) -> str:
        if cue in _PHRASES and self._chance(0.4):
            return self._pick(*_PHRASES[cue])
        return html.escape(
            " ".join(
                self._random.choice(self._paragraphs).split()[
                    : len(self._several(max_words))
                ]
            )
        )

    def _link(self, max_words: int) -> str:
        return f"<a href='/'>{self._text(max_words)}</a>"

    def _box(self, cue: str, inner_html: str) -> str:
        tag = _SEMANTIC_TAGS.get(cue) if self._chance(self._semantic) else None
        use_cue_class = self._chance(0.2 if tag else self._named)
        class_name = self._pick(*CUE_WORDS[cue].split()) if use_cue_class else "box"
        if use_cue_class and CUE_BITS[cue] & _BOILERPLATE_BITS and self._chance(0.15):
            class_name += self._pick("-content", " post", "-main")
        tag = tag or (
            "form"
            if cue == "form"
            else self._pick(*["div"] * 8, *["section"] * 3, "center")
        )
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _line(self, inner_html: str) -> str:
        return self._pick("<p>{}</p>", "<div>{}</div>").format(inner_html)

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in self._several(8)]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._pick(
            list_html, list_html, " | ".join(links), "".join(map(self._line, links))
        )

    def _note(self, cue: str) -> str:
        text = self._text(self._pick(8, 30, 60), cue) + self._pick(
            "", "", f" {self._link(3)}"
        )
        return self._box(
            cue,
            self._pick(
                text,
                text,
                self._line(text),
                self._line(text) + self._line(self._text(8)),
            ),
        )

    def _heading(self, cue: str) -> str:
        return self._pick(
            "", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "<h5>{}</h5>"
        ).format(self._text(3, cue))

    def _sidebar(self) -> str:
        wrapper = self._pick(
            "<div>{}</div>", "<article>{}</article>" if self._semantic else "{}"
        )
        teasers = "".join(
            wrapper.format(f"<h3>{self._link(8)}</h3><p>{self._text(40)}</p>")
            for _ in self._several(3)
        )
        inner_html = self._pick(
            self._links(9), teasers, self._line(self._text(80)) + self._links(4)
        )
        contents = (
            self._pick(self._line(self._text(80)), self._links(4))
            for _ in self._several(3)
        )
        cards = "".join(
            f"<div>{self._heading('sidebar')}{content}</div>" for content in contents
        )
        sidebar_html = self._pick(*[self._heading("sidebar") + inner_html] * 3, cards)
        omit_cue = teasers in sidebar_html and self._chance(0.3)
        return (
            f"<section>{sidebar_html}</section>"
            if omit_cue
            else self._box("sidebar", sidebar_html)
        )

    def _comments(self) -> str:
        tag = self._pick("div", "div", "li", "article" if self._semantic else "div")
        author = self._pick(
            "<div>{}</div>", "<b>{}</b>", "<p><a href='/'>{}</a></p>", "<h4>{}</h4>", ""
        )
        body = self._pick(
            "<p>{}</p>",
            "<p>{}</p>",
            " {}",
            "{}" if self._semantic else self._box("main", "<p>{}</p>"),
        )
        reply = self._pick("", "", "<a href='/'>Reply</a>")
        posts = (
            author.format(self._text(3))
            + "".join(body.format(self._text(150)) for _ in self._several(2))
            + reply
            for _ in self._several(self._pick(4, 7, 14))
        )
        items = "".join(f"<{tag}>{post}</{tag}>" for post in posts)
        return self._box(
            "comments",
            self._heading("comments") + (f"<ol>{items}</ol>" if tag == "li" else items),
        )

    def _body_part(self, template: str) -> str:
        def main_text(max_words: int = 400) -> str:
            return _MAIN_TEXT_MARKER + self._text(max_words)

        if self._chance(0.78):
            return template.format(
                main_text()
                + (f" {self._link(4)} {self._text(20)}" if self._chance(0.15) else "")
            )
        if self._named > 0.7 and self._chance(0.3):
            return self._pick(
                self._note("advert"),
                self._note("form"),
                self._note("byline"),
                self._sidebar(),
            )
        items = "".join(f"<li>{main_text(20)}</li>" for _ in self._several(4))
        rows = "".join(
            f"<tr><{self._pick('td', 'th')}>{main_text(4)}<td>{main_text(8)}</tr>"
            for _ in self._several(3)
        )
        tag = self._pick("h2", "h2", "h3", "h4", "pre", "blockquote")
        return self._pick(
            f"<{tag}>{main_text(8 if tag[0] == 'h' else 60)}</{tag}>",
            f"<h2>{main_text(8)}</h2>",
            self._pick("<ul>{}</ul>", "<ol>{}</ol>").format(items),
            self._pick(
                f"<table>{rows}</table>",
                f"<dl><dt>{main_text(3)}<dd>{main_text(20)}</dl>",
            ),
            f"<blockquote><p>{main_text(60)}</p></blockquote>",
            f"<figure><img><figcaption>{main_text(15)}</figcaption></figure>",
            f"<section><h2>{main_text(8)}</h2><p>{main_text()}</p><p>{main_text()}</p></section>",
        )

    def _story(self) -> str:
        nested_template = self._pick(
            "<div><p>{}</p></div>", "<div><div><p>{}</p></div></div>"
        )
        template = self._pick(
            *["<p>{}</p>"] * 6, "<div>{}</div>", "{}<br><br>", nested_template
        )
        body, continuation = (
            "".join(self._body_part(template) for _ in self._several(limit))
            for limit in (self._pick(2, 8, 16), 3)
        )
        title = self._pick(*["<h1>{}</h1>"] * 6, "<h2>{}</h2>", "").format(
            _MAIN_TEXT_MARKER + self._text(12)
        )
        if self._semantic == 1 and "<h1>" in title and self._chance(0.2):
            title = f"<header>{title}{self._pick('', self._note('byline'))}</header>"
        elif self._chance(0.2):
            title = f"<div>{title}</div>"
        if self._chance(0.3):
            wrapper = f"<div class='{'entry-content' if self._chance(0.6 * self._named) else 'box'}'>{{}}</div>"
            body = wrapper.format(body)
            if self._named > 0.7 and self._chance(0.4):
                body += self._note("advert") + wrapper.format(continuation)
        if self._named == 1 and self._chance(0.25):
            body += self._pick(
                self._note("footer"),
                self._box("byline", self._links(2)),
                self._comments(),
            )
        return f"<hr>{title}{body}"

    def _some(self, *parts: tuple[float, str]) -> str:
        sampled = [part for probability, part in parts if self._chance(probability)]
        if self._chance(0.3):
            self._random.shuffle(sampled)
        return "".join(sampled)

    def page(self) -> str:
        menu = self._box("menu", self._links(2))
        title = self._pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(
            self._pick(self._text(3), self._link(3))
        )
        header = self._box(
            "header", title + self._some((0.4, self._line(self._text(10))), (0.5, menu))
        )
        top = self._some(
            (0.3, self._note("notice")),
            (0.6, header),
            (0.6, menu),
            (0.4, self._note("advert")),
        )
        tail = self._some(
            (0.2, self._note("advert")),
            (0.2, self._sidebar()),
            (0.45, self._comments()),
        )
        article = self._story()
        tail = tail + self._some((0.2, self._note("form")))
        column = (
            article
            if self._chance(0.1)
            else self._box(self._pick("article", "article", "main"), article)
        ) + tail
        column = self._pick(
            column, column, f"<div>{column}</div>", self._box("main", column)
        )
        left = self._some((0.2, self._sidebar()), (0.1, self._links(3)))
        right = self._some(
            (0.4, self._sidebar()), (0.1, self._note("sidebar")), (0.1, self._links(6))
        )
        row_class = self._pick("row", "has-sidebar") if self._named == 1 else "row"
        middle = self._pick(
            *[left + column + right] * 4,
            f"<div class='{row_class}'>{left}{column}{right}</div>",
            self._box("main", left + column + right),
            f"<table><tr><td>{left or self._links(3)}<td>{self._pick(column, article)}<td>{right}</table>",
        )
        legal = self._line(self._text(40, "footer"))
        footer = self._pick(
            self._note("footer"),
            self._box("footer", self._links(2) + self._pick(legal, legal, "")),
        )
        bottom = self._some((0.85, footer), (0.2, self._note("notice")))
        rows = (
            self._pick(top, title),
            f"{self._links(2)}<td>{article}",
            self._pick(bottom, self._text(12, "footer")),
        )
        table_layout = (
            "<table>" + "".join(f"<tr><td>{cells}" for cells in rows) + "</table>"
        )
        wrapper = self._pick(
            *["<html><body>{}</body></html>", "<html><body><div>{}", "{}"] * 6,
            "<form>{}</form>",
        )
        return wrapper.format(
            table_layout if self._chance(0.05) else top + middle + bottom
        )


def generate_page(paragraphs: Sequence[str], rng: Random) -> LabelledPage:
    """Generate a labelled page in a random layout from ``paragraphs``; a small fraction have no boilerplate."""
    if rng.random() < 0.04:
        template = rng.choice(["<p>{}</p>", "<p>{}</p>", "{}<br><br>", "<div>{}</div>"])
        texts = rng.choices(paragraphs, k=rng.choice([1, 1, 2, 6]))
        page = rng.choice(["", "<html><body>"]) + "".join(
            template.format(_MAIN_TEXT_MARKER + html.escape(text)) for text in texts
        )
    else:
        page = _PageGenerator(paragraphs, rng).page()
    blocks = parse_blocks(page)
    labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
    for block in blocks:
        block.text = block.text.removeprefix(_MAIN_TEXT_MARKER)
    return blocks, labels
