"""Generate synthetic labelled pages in common web layouts to train the main text extractor.

Crawled pages with semantic article markup can be labelled automatically, but they do not cover
pages without such markup or every kind of boilerplate. These examples fill the gap by combining
the templates below with placeholder text.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Possible opening tags for each page section. Any section may also use a plain div.
_WRAPPERS = {
    "article": [
        *["article"] * 3,
        "main",
        "div class=content",
        "div id=post",
        "section",
        "td",
    ],
    "header": ["header", "div id=header", "div class=masthead"],
    "menu": ["nav", "div class=menu", "div role=navigation", "p class=breadcrumbs"],
    "notice": ["div class=cookie-notice", "p class=notice", "div role=dialog"],
    "advert": ["div class=ad", "p class=sponsored", "aside class=promo"],
    "sidebar": [
        "aside",
        "div class=sidebar",
        "section class=related",
        "div class=share",
    ],
    "teasers": ["section", "div class=related-posts"],
    "form": ["form", "div class=newsletter"],
    "comments": ["section id=comments", "div class=comments", "div class=replies"],
    "footer": ["footer", "div class=footer", "div id=copyright"],
}
_PAGE_WRAPPERS = [
    *["body"] * 4,
    "div",
    "div id=content",
    "main",
    "div class=has-sidebar",
    "form",
]
_FILLER = (
    "lorem ipsum dolor sit amet elit sed do tempor ut labore et magna aliqua".split()
)


def generate_example_pages(
    spark: SparkSession, count: int = 750, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled pages (``html``, ``text``), deterministic for a given seed."""
    generator = _PageGenerator(seed)
    html, text = zip(*(generator.page() for _ in range(count)))
    return spark.createDataFrame(pa.table({"html": html, "text": text}))


class _PageGenerator(Random):
    def page(self) -> tuple[str, str]:
        semantic_prob = self.choice([0, 0.6, 1, 1])
        title = self.words(2, 9)
        markup, lines = zip(*self.article(title)) if self.random() < 0.96 else ((), ())
        article = "".join(markup)
        main_column = [
            *self.some_clutter(["menu", "advert"], semantic_prob, chance=0.2),
            (
                article
                if self.random() < 0.12
                else self.wrapped("article", article, semantic_prob)
            ),
            *self.some_clutter(
                ["advert", "comments", "teasers"], semantic_prob, chance=0.45
            ),
        ]
        columns = [
            self.grouped(main_column),
            *self.some_clutter(["sidebar"], semantic_prob),
        ]
        body = [
            *self.some_clutter(["header", "menu", "notice", "advert"], semantic_prob),
            self.grouped(self.sample(columns, len(columns))),
            *self.some_clutter(["form", "footer"], semantic_prob),
        ]
        if self.random() < 0.08:
            body = [
                "<table>",
                *(f"<tr><td>{_unwrap_div(section)}" for section in body),
                "</table>",
            ]
        head = f"<title>{self.choice([title, f'{title} | Site', 'Site'])}</title>"
        page = _render_element(self.choice(_PAGE_WRAPPERS), "".join(body))
        return head + page, "\n".join(filter(None, lines))

    def article(self, title: str) -> Iterator[tuple[str, str]]:
        """Yield the article's HTML fragments, each paired with its expected main text."""
        if self.random() < 0.85:
            heading = self.choice(
                [*["<h1>{}</h1>"] * 3, "<h2>{}</h2>", "<header><h1>{}</header>"]
            )
            yield heading.format(title), title
        wrapper = self.choice(
            [None, None, None, "div", "section", "div class=entry-content"]
        )
        if wrapper:
            yield f"<{wrapper}>", ""
        paragraph_tag = self.choice(["p", "p", "p", "div"])
        kinds = [paragraph_tag] * 9 + [
            "h2",
            "h3",
            "pre",
            "blockquote",
            "group",
            "group",
            "clutter",
        ]
        for kind in [
            paragraph_tag,
            *self.choices(kinds, k=self.choice([0, 1, 3, 6, 12])),
        ]:
            if kind == "clutter":
                section = self.choice(["advert", "sidebar", "form", "notice", "menu"])
                link = f"<div class=x><a href=/>{self.words(3, 12)}</a></div>"
                boilerplate = (
                    self.wrapped(section, self.clutter(section))
                    if self.random() < 0.8
                    else link
                )
                if wrapper and self.random() < 0.5:
                    boilerplate = f"</{wrapper.split()[0]}>{boilerplate}<{wrapper}>"
                yield boilerplate, ""
            elif kind == "group":
                yield self.group()
            else:
                text = self.words(1, 7) if kind in ("h2", "h3") else self.prose()
                first_word, space, rest = text.partition(" ")
                linked_text = f"<a href=/>{first_word}</a>{space}{rest}"
                yield _render_element(
                    kind, linked_text if self.random() < 0.2 else text
                ), text
        if wrapper:
            yield f"</{wrapper.split()[0]}>", ""
        if self.random() < 0.25:
            yield "".join(self.some_clutter(["footer", "comments"], named=1)), ""

    def group(self) -> tuple[str, str]:
        container_tag, item_template = self.choice(
            [
                ("ul", "<li>{}"),
                ("ol", "<li>{}"),
                ("dl", "<dd>{}"),
                ("table", "<tr><td>{}"),
                ("figure", "<figcaption>{}</figcaption>"),
                ("blockquote", "<p>{}"),
                ("section", "<p>{}"),
            ]
        )
        texts = [
            self.choice([self.words(1, 6), self.prose()])
            for _ in range(self.randint(1, 4))
        ]
        return _render_element(
            container_tag, "".join(map(item_template.format, texts))
        ), "\n".join(texts)

    def grouped(self, fragments: list[str]) -> str:
        wrapper = self.choice([None, None, "div", "div class=row", "main"])
        return (
            _render_element(wrapper, "".join(fragments))
            if wrapper
            else "".join(fragments)
        )

    def some_clutter(
        self, sections: list[str], named: float, chance: float = 0.6
    ) -> list[str]:
        selected = [section for section in sections if self.random() < chance]
        return [
            self.wrapped(section, self.clutter(section), named) for section in selected
        ]

    def clutter(self, section: str) -> str:
        links = [f"<a href=/>{self.words(1, 5)}</a>" for _ in range(self.randint(2, 6))]
        menu = self.choice([" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])
        heading = _render_element(self.choice(["h2", "h3", "h4"]), self.words(1, 3))
        prose = self.choice(["{}", "<p>{}</p>"]).format(self.prose())
        comment_tag = self.choice(
            ["div", "div class=comment", "article", "li", "div class=text"]
        )
        author = self.choice(["", "<b>Reader</b> ", "<div><a href=/>Reader</a></div>"])
        comments = [
            _render_element(comment_tag, f"{author}<p>{self.prose()}</p>")
            for _ in links[1:]
        ]
        layouts = {
            "header": [menu, f"<h1>{links[0]}</h1>{prose}", self.words(1, 4) + menu],
            "menu": [menu],
            "notice": [f"{prose}<button>OK</button>", f"{prose} {links[0]}", prose],
            "advert": [prose, links[0]],
            "sidebar": [heading + menu, heading + prose + menu, menu, heading + prose],
            "teasers": [
                "".join(f"<article><h3>{link}</h3>{prose}</article>" for link in links)
            ],
            "form": [
                f"{prose}<label>{self.words(1, 3)}</label><input><button>Send</button>"
            ],
            "comments": [heading + "".join(comments), "".join(comments)],
            "footer": [
                f"&copy; {self.prose()}",
                f"{menu}<p>&copy; {self.words(2, 6)}",
                prose,
            ],
        }
        return self.choice(layouts[section])

    def wrapped(self, section: str, content: str, named: float = 1) -> str:
        """Wrap content in a section-specific tag with probability ``named``, otherwise a div."""
        valid_tags = [
            tag for tag in _WRAPPERS[section] if tag[:2] != "p " or "<" not in content
        ]
        return _render_element(
            self.choice(valid_tags) if self.random() < named else "div", content
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.choices(_FILLER, k=self.randint(min_words, max_words))
        ).capitalize()

    def prose(self) -> str:
        return self.words(1, self.choice([8, 30, 60, 150])) + self.choice(
            [".", ".", ".", ""]
        )


def _render_element(opening: str, content: str) -> str:
    return f"<{opening}>{content}</{opening.split()[0]}>"


def _unwrap_div(markup: str) -> str:
    """Unwrap a plain div so a table cell can replace it. Return other markup unchanged."""
    is_plain_div = markup.startswith("<div>") and markup.count("<div") == 1
    return markup.replace("<div>", "").replace("</div>", "") if is_plain_div else markup
