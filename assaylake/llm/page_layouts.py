"""Render known articles in random page layouts, so that an extractor generalizes beyond their original layouts.

A layout marks its sections with semantic tags, with class names, or not at all. Boilerplate text is sampled from the
article pool, so the extractor must rely on structure to separate it from the main content.
"""

from collections.abc import Sequence
from html import escape
from itertools import cycle, islice
from random import Random

from assaylake.llm.html_blocks import ROLE_WORDS

MAX_PARAGRAPHS = 14

_SEMANTIC_TAGS = {"menu": "nav", "sidebar": "aside"} | {
    role: role for role in ("header", "footer", "form", "article")
}
_STYLES = [
    ["tag"],
    ["name"],
    ["none"],
    ["none"],
    ["tag", "name"],
    ["tag", "name", "none"],
]
_PAGE_TEMPLATES = [
    "{top}{side}{article}{below}{bottom}",
    "{top}{article}{below}{side}{bottom}",
    "{top}<div>{article}{below}{side}</div>{bottom}",
    "<div>{top}<div><div>{article}</div>{side}</div>{below}{bottom}</div>",
    "{top}<main>{article}{below}</main>{side}{bottom}",
    "<main>{top}{article}{below}{side}</main>{bottom}",
    "{top}<div id='content'>{side}{article}{below}</div>{bottom}",
    "<table><tr><td>{top}<tr><td>{side}<td>{article}<tr><td>{below}<tr><td>Contact the editors{bottom}</table>",
]
_TITLE_TEMPLATES = (
    ["<h1>{}</h1>"] * 8 + ["<h2>{}</h2>"] * 2 + ["<p>{}</p>", "<div><h1>{}</h1></div>"]
)
_TITLE_TEMPLATES += [
    "<header><h1>{}</h1></header>",
    "<div class='post-header'><h2>{}</h2></div>",
]
_PARAGRAPH_TEMPLATES = ["<p>{}</p>"] * 6 + [
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br>",
]
_RARE_BLOCK_TEMPLATES = [
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<pre>{}</pre>",
]
_RARE_BLOCK_TEMPLATES += [
    "<blockquote>{}</blockquote>",
    "<blockquote><p>{}</p></blockquote>",
    "<section><p>{}</p></section>",
]
_RARE_BLOCK_TEMPLATES += [
    "<table><tr><td>{}</td></tr></table>",
    "<table><tr><th>{}</th></tr></table>",
]
_FILLER = [
    "Lorem ipsum dolor sit amet",
    "Consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore magna aliqua.",
    "Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo consequat.",
    "Duis aute irure dolor in reprehenderit in voluptate velit esse cillum dolore eu fugiat nulla pariatur.",
]


def generate_synthetic_pages(
    articles: Sequence[Sequence[str]], count: int, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs from the lines of ``articles``, or placeholder text if it has none."""
    rng, articles = Random(seed), [lines for lines in articles if lines] or [_FILLER]
    line_pool = [line for lines in articles for line in lines]
    return [
        _LayoutGenerator(rng, line_pool).page(lines)
        for lines in islice(cycle(articles), count)
    ]


class _LayoutGenerator:
    def __init__(self, rng: Random, line_pool: Sequence[str]) -> None:
        self._random, self._spare = rng, line_pool
        self._styles = rng.choice(_STYLES)
        self._frame = rng.choice(_PAGE_TEMPLATES)
        self._in_cells = self._frame.startswith("<table>")

    def page(self, lines: Sequence[str]) -> tuple[str, str]:
        """Render an article as a page and return the HTML and the expected extracted text."""
        # Truncate many of the articles, so that the comments are often longer than the main content.
        max_words = self._random.choice([None, None, 12, 30])
        lines = [
            " ".join(line.split()[:max_words])
            for line in lines[: self._random.randint(2, MAX_PARAGRAPHS)]
        ]
        body = self._frame.format(
            top=self._some(self._header, self._menu, self._notice, self._advert),
            side=self._some(self._sidebar),
            article=self._article(lines),
            below=self._some(self._comments, self._teasers, self._form, self._advert),
            bottom=self._some(self._footer, self._footer, self._notice),
        )
        return f"<html><body>{body}</body></html>", "\n".join(lines)

    def _article(self, lines: Sequence[str]) -> str:
        template = self._random.choice(_PARAGRAPH_TEMPLATES)
        tag = self._random.choice(["", "", "", "div", "div", "section"])
        open_tag, close_tag = (f"<{tag}>", f"</{tag}>") if tag else ("", "")
        parts = [
            self._random.choice(_TITLE_TEMPLATES).format(escape(lines[0])),
            open_tag,
        ]
        for line in lines[1:]:
            words = escape(line).split(" ")
            if len(words) > 1 and self._random.random() < 0.25:
                n_link_words = self._random.randint(1, min(len(words) - 1, 6))
                words[-n_link_words:] = [
                    f"<a href='/'>{' '.join(words[-n_link_words:])}</a>"
                ]
            parts.append(
                self._random.choice([template] * 20 + _RARE_BLOCK_TEMPLATES).format(
                    " ".join(words)
                )
            )
            if self._random.random() < 0.15:
                boilerplate = self._random.choice(
                    [self._advert, self._advert, self._sidebar, self._form]
                )(inline=True)
                parts += self._random.choice(
                    [
                        [boilerplate],
                        [close_tag, boilerplate, open_tag],
                        [close_tag, open_tag],
                    ]
                )
        trailing_block = self._random.choice(
            [self._menu, self._comments, self._footer, self._notice]
        )(inline=True)
        inner_html = "".join(
            [*parts, close_tag, trailing_block * (self._random.random() < 0.25)]
        )
        return (
            self._part("article", inner_html)
            if self._random.random() < 0.93
            else inner_html
        )

    def _part(self, role: str, inner_html: str, inline: bool = False) -> str:
        """Wrap a section in markup. Inline boilerplate is always marked so it can be told from the article text."""
        style = self._random.choice(self._styles)
        if style == "tag" and role in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        if (
            style == "none"
            and self._in_cells
            and not inline
            and role in ("menu", "sidebar", "footer")
        ):
            return inner_html + "<br>"
        tag = self._random.choice(["div", "div", "div", "section"])
        class_name = (
            ""
            if style == "none" and not inline
            else self._random.choice(ROLE_WORDS[role].split())
        )
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._random.random() < 0.5)

    def _words(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choice(self._spare).split()[
                    : self._random.randint(min_words, max_words)
                ]
            )
        )

    def _paragraph(self, text: str) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(text)

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href='/'>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        return self._random.choice(
            [
                " | ".join(links),
                "<br>".join(links),
                f"<ul><li>{'<li>'.join(links)}</ul>",
            ]
        )

    def _menu(self, inline: bool = False) -> str:
        return self._part("menu", self._links(2), inline)

    def _header(self) -> str:
        brand_template = self._random.choice(
            ["<div>{}</div>", "<p>{}</p>", "<h1><a href='/'>{}</a></h1>"]
        )
        return self._part(
            "header", brand_template.format(self._words(1, 6)) + self._some(self._menu)
        )

    def _notice(self, inline: bool = False) -> str:
        prefix = self._random.choice(
            ["", "We use cookies. ", "See our privacy policy. "]
        )
        return self._part(
            "notice", self._paragraph(prefix + self._words(6, 30)), inline
        )

    def _advert(self, inline: bool = False) -> str:
        template = self._random.choice(
            ["{}", "{}", "<a href='/'>{}</a>", "Sponsored: {}", "Advertisement {}"]
        )
        return self._part(
            "advert",
            self._paragraph(template.format(self._words(3, 25))),
            inline and template == "{}",
        )

    def _sidebar(self, inline: bool = False) -> str:
        description = f"<p>{self._words(8, 50)}</p>" * (self._random.random() < 0.5)
        return self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{description}{self._links(9)}",
            inline,
        )

    def _form(self, inline: bool = False) -> str:
        return self._part(
            "form",
            f"<p>Subscribe {self._words(2, 12)}</p><label>{self._words(1, 2)}</label>",
            inline,
        )

    def _comments(self, inline: bool = False) -> str:
        author_template = self._random.choice(
            ["", "", "<div>{} says:</div>", "<b>{}</b> wrote:", "<a href='/'>{}</a>"]
        )
        wrapper = self._random.choice(
            ["<div>{}</div>", "<li>{}</li>", "<article>{}</article>", "{}", "{}"]
        )
        count = self._random.randint(1, 5)
        comments = [
            author_template.format(self._words(1, 2)) + f"<p>{self._words(4, 70)}</p>"
            for _ in range(count)
        ]
        heading = self._random.choice(
            [
                "",
                "<h2>Comments</h2>",
                "<h3>Comments</h3>",
                f"<h3>{self._words(1, 2)}</h3>",
            ]
        )
        return self._part(
            "comments",
            heading + "".join(map(wrapper.format, comments)),
            inline or "article" in wrapper,
        )

    def _teasers(self) -> str:
        """Render previews of other articles, which may use the same markup as the main article."""
        card_template = self._random.choice(
            ["<article>{}</article>", "<div>{}</div>", "<div class='post'>{}</div>"]
        )
        previews = (
            f"<h3><a href='/'>{self._words(3, 9)}</a></h3><p>{self._words(8, 30)}</p>"
            for _ in range(3)
        )
        return self._part("sidebar", "".join(map(card_template.format, previews)))

    def _footer(self, inline: bool = False) -> str:
        line = self._paragraph(
            self._random.choice(["", "© ", "Copyright "]) + self._words(3, 25)
        )
        return self._part(
            "footer", line + self._links(2) * (self._random.random() < 0.5), inline
        )
