"""Synthetic training pages with known main-text labels, generated from a corpus's words.

Few real pages identify their main text in the markup, and those that do are the easy cases. Synthetic pages
vary the order of common sections and how semantic the markup is, down to unnamed divs and table layouts,
which forces the labeller to learn from context rather than from a single tag.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from caseflow.llm.html_blocks import Block, read_blocks

# Sentinel that identifies generated main-text blocks. It is stripped before the blocks are used.
_MAIN_TEXT_MARKER = "\ue000"

# Sampling weights for the passage types in an article.
_PASSAGE_WEIGHTS = {
    "paragraph": 24,
    "heading": 3,
    "list": 2,
    "table": 1,
    "blockquote": 1,
    "pre": 1,
    "figure": 1,
}

# Common boilerplate phrases.
_NOTICES = (
    "We use cookies to improve your experience.",
    "By using this site you accept our privacy policy.",
)
_ADVERTS = ("Advertisement", "Sponsored:", "Buy now!", "")
_COMMENT_HEADINGS = ("Comments", "Reader comments", "Leave a reply", "Discussion")
_COPYRIGHT_NOTICES = ("&copy; 2020", "Copyright", "All rights reserved.")


class _PageGenerator:
    """Generates HTML in one randomly chosen markup style. Each public method returns a random fragment of its type."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._style = rng.choice(["tags", "tags", "names", "names", "plain", "table"])

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._chance.random())
        return " ".join(self._chance.choices(self._words, k=count))

    def _sentence(self, min_words: int, max_words: int) -> str:
        link = self._maybe(0.15, f" <a>{self._text(1, 3)}</a> {self._text(2, 12)}")
        return self._text(min_words, max_words) + link + self._maybe(0.85, ".")

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._chance.random() < probability else ""

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._chance.randint(min_count, max_count))

    def _box(
        self, tag: str, css_class: str, inner_html: str, is_named: bool = False
    ) -> str:
        if self._style == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        is_named = (
            is_named
            or self._style in ("tags", "names")
            and self._chance.random() < 0.85
        )
        return f'<div class="{css_class if is_named else ""}">{inner_html}</div>'

    def _paragraph(self, text: str) -> str:
        return self._chance.choice([text, f"<p>{text}</p>"])

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._text(1, max_words)}</a>" for _ in self._some(2, 6)]
        return self._chance.choice(
            [" | ".join(links), *[f"<ul><li>{'<li>'.join(links)}</ul>"] * 2]
        )

    def _heading(self, text: str) -> str:
        return "<h{0}>{1}</h{0}>".format(self._chance.randint(2, 4), text)

    def menu(self) -> str:
        return self._box("nav", "menu", self._links(2))

    def header(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self._chance.choice(["h1", "h2", "div", "a"]), self._text(1, 3)
        )
        slogan = self._maybe(0.4, f"<p>{self._text(3, 9)}</p>")
        return self._box(
            "header", "header", site_name + slogan + self._maybe(0.5, self.menu())
        )

    def notice(self) -> str:
        text = (
            f"{self._maybe(0.6, self._chance.choice(_NOTICES))} {self._sentence(3, 30)}"
        )
        return self._box("div", "cookie", self._paragraph(text))

    def advert(self, is_named: bool = False) -> str:
        text = f"{self._chance.choice(_ADVERTS)} {self._sentence(3, 25)}"
        return self._box(
            "div",
            "ad",
            self._paragraph(self._chance.choice([text, f"<a>{text}</a>"])),
            is_named,
        )

    def inset(self) -> str:
        return '<{0} class="promo">{1}</{0}>'.format(
            self._chance.choice(["p", "div"]), self._sentence(2, 60)
        )

    def sidebar(self) -> str:
        about = "".join(f"<p>{self._sentence(8, 60)}</p>" for _ in self._some(-1, 2))
        return self._box(
            "aside", "sidebar", self._heading(self._text(1, 3)) + about + self._links(8)
        )

    def form(self) -> str:
        return f"<form>{self._maybe(0.6, f'<p>{self._sentence(4, 25)}</p>')}<label>{self._text(1, 4)}</label></form>"

    def comments(self) -> str:
        tag = self._chance.choice(
            ["div", "div", "li", "article" if self._style == "tags" else "div"]
        )
        author = self._chance.choice(
            [
                "<div>{}</div>",
                "<a>{}</a>",
                "<h4>{}</h4>",
                "<b>{} says:</b>",
                "<!-- {} -->",
            ]
        )
        posts = [
            f"<{tag}>{author.format(self._text(1, 2))}<p>{self._sentence(4, 90)}</p></{tag}>"
            for _ in self._some(1, 5)
        ]
        heading = self._maybe(
            0.8, self._heading(self._chance.choice(_COMMENT_HEADINGS))
        )
        return self._box("div", "comments", heading + "".join(posts))

    def footer(self) -> str:
        copyright_text = f"{self._maybe(0.8, self._chance.choice(_COPYRIGHT_NOTICES))} {self._sentence(2, 30)}"
        return self._box(
            "footer",
            "footer",
            self._maybe(0.5, self._links(2)) + self._paragraph(copyright_text),
        )

    def _passage(self, template: str) -> str:
        (kind,) = self._chance.choices(
            list(_PASSAGE_WEIGHTS), _PASSAGE_WEIGHTS.values()
        )
        if kind == "heading":
            return self._heading(
                _MAIN_TEXT_MARKER + self._text(1, 8)
            ) + template.format(_MAIN_TEXT_MARKER + self._sentence(8, 120))
        if kind == "list":
            return f"<ul>{''.join(f'<li>{_MAIN_TEXT_MARKER}{self._sentence(1, 20)}' for _ in self._some(2, 5))}</ul>"
        if kind == "table":
            return f"<table><tr>{''.join(f'<td>{_MAIN_TEXT_MARKER}{self._text(1, 5)}' for _ in self._some(2, 8))}</table>"
        text = _MAIN_TEXT_MARKER + self._sentence(
            *self._chance.choice([(1, 30), (12, 150), (12, 150)])
        )
        return (
            template.format(text)
            if kind == "paragraph"
            else f"<{kind}>{self._paragraph(text)}</{kind}>"
        )

    def article(self) -> str:
        paragraph_template = self._chance.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"]
        )
        parts = [
            self._passage(paragraph_template)
            for _ in self._some(1, self._chance.choice([3, 8, 14]))
        ]
        if self._chance.random() < 0.2:
            parts = [
                f"<section>{''.join(parts[start : start + 2])}</section>"
                for start in range(0, len(parts), 2)
            ]
        for boilerplate in (
            self.advert(is_named=True),
            self.inset(),
            self._box("aside", "related", self._links(8)),
        ):
            parts.insert(
                self._chance.randint(0, len(parts)), self._maybe(0.35, boilerplate)
            )
        body = self._chance.choice(
            ["{}", "{}", self._box("div", "content", "{}")]
        ).format("".join(parts))
        level = self._chance.choice([1] * 5 + [2])
        title = self._maybe(
            0.85, f"<h{level}>{_MAIN_TEXT_MARKER}{self._text(2, 12)}</h{level}>"
        )
        title = (
            self._box("header", "entry-header", title)
            if self._chance.random() < 0.25
            else title
        )
        closing = (
            self._maybe(0.1, self.footer())
            + self._maybe(0.1, self.comments())
            + self._maybe(0.1, self.form())
        )
        return self._box(
            self._chance.choice(["article", "article", "main"]),
            "post",
            title + body + closing,
        )

    def markup(self) -> str:
        def sample_and_shuffle(*parts: tuple[float, str]) -> str:
            return "".join(
                self._chance.sample([self._maybe(*part) for part in parts], len(parts))
            )

        content = self._maybe(0.15, self.advert()) + self._maybe(0.96, self.article())
        content += sample_and_shuffle(
            (0.4, self.comments()),
            (0.15, self.form()),
            (0.15, self.advert()),
            (0.15, self.sidebar()),
        )
        columns = [
            (
                self._box("main", "content", content)
                if self._chance.random() < 0.4
                else content
            )
        ]
        columns.insert(self._chance.randint(0, 1), self._maybe(0.5, self.sidebar()))
        row = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._style == "table"
            else "".join(columns)
        )
        page_top = sample_and_shuffle(
            (0.6, self.header()),
            (0.6, self.menu()),
            (0.25, self.notice()),
            (0.25, self.advert()),
        )
        return f"<body>{page_top}{row}{self._maybe(0.85, self.footer())}{self._maybe(0.15, self.notice())}</body>"


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Return the blocks of a random page and a main-text label for each. ``words`` must not contain markup."""
    blocks = read_blocks(_PageGenerator(words, rng).markup())
    return [
        block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
        for block in blocks
    ], [_MAIN_TEXT_MARKER in block.text for block in blocks]
