"""A small labelled dataset of web pages, for users without labelled pages of their own.

The pages are synthetic. They combine common page sections in several markup styles, ranging from fully semantic
markup to none at all. The classifier never uses the words themselves, so every article word is ``main`` and
every other word is ``other``.
"""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The opening tag for each page section, by markup style. Unlisted sections use a plain ``div``.
_BY_ELEMENT = {
    "header": "header",
    "menu": "nav",
    "area": "main",
    "article": "article",
    "sidebar": "aside",
    "footer": "footer",
}
_BY_CLASS = {
    **{
        section: f'div class="{section}"'
        for section in [*_BY_ELEMENT, "notice", "advert", "related", "comments"]
    },
    "area": 'div id="content"',
}
STYLES = {
    "elements and classes": _BY_CLASS | _BY_ELEMENT,
    "elements": _BY_ELEMENT,
    "classes": _BY_CLASS,
    "main area": _BY_CLASS | {"area": "div", "article": "main"},
    "furniture": _BY_CLASS | {"area": "div", "article": "div"},
    "nested": {},
    "table": {"area": "table", "article": "td", "sidebar": "td"},
    "flat": {"area": "span", "article": "span"},
}


class _PageGenerator:
    """Randomly generates the sections of one page."""

    def __init__(self, style: str, rng: Random):
        self._style, self._random = STYLES[style], rng
        self._is_flat = style == "flat"

    def _words(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join([word] * self._random.randint(min_words, max_words))

    def _link(self, max_words: int, word: str = "other") -> str:
        return f'<a href="/">{self._words(1, max_words, word)}</a>'

    def _links(self, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(max_words)}</li>' for _ in range(self._random.randint(2, 5)))}</ul>"

    def _part(self, section: str, inner_html: str, probability: float = 1) -> str:
        tag = self._style.get(section, "div")
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if self._random.random() < probability
            else ""
        )

    def _passage(self) -> str:
        def main_text(min_words: int, max_words: int) -> str:
            return self._words(min_words, max_words, "main")

        variants = [
            f"<p>{main_text(20, 120)}</p>",
            f"<p>{main_text(8, 50)} {self._link(5, 'main')} {main_text(8, 40)}</p>",
            f"<p>{main_text(1, 15)}</p><p>{main_text(20, 70)}</p>",
            f"<h2>{main_text(1, 8)}</h2><p>{main_text(20, 90)}</p>",
            f"<ul><li>{main_text(2, 14)}</li><li>{main_text(2, 14)}</li></ul><p>{main_text(20, 60)}</p>",
        ]
        if "advert" in self._style:
            variants.append(self._part("advert", self._words(3, 40)))
        if not self._is_flat:
            variants += [
                f"<p>{main_text(1, 6)}</p>",
                f"<p>{main_text(2, 5)} {self._link(4, 'main')}</p>",
            ]
        return self._random.choice(variants)

    def _article(self) -> str:
        has_article_markup = "article" in self._style.get("article", "")
        lead = (
            self._words(1, 30, "main")
            if has_article_markup
            else self._words(30, 110, "main")
        )
        passages = "".join(
            self._passage()
            for _ in range(self._random.randint(0 if has_article_markup else 3, 7))
        )
        related = self._part("related", self._links(9), 0.3)
        return self._part(
            "article",
            f"<h1>{self._words(1, 12, 'main')}</h1><p>{lead}</p>{passages}{related}",
        )

    def _comments(self) -> str:
        """Generate a comment section. Without enclosing markup, only short comments are separable from the article."""
        max_words = 14 if self._is_flat else 50
        comments = (
            f"<div><div>{self._link(2)} {self._words(0, 3)}</div><p>{self._words(3, max_words)}</p></div>"
            for _ in range(self._random.randint(1, 3))
        )
        return self._part(
            "comments", f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}", 0.5
        )

    def html(self) -> str:
        max_words = 16 if self._is_flat else 40
        sidebar = f"<h3>{self._words(1, 3)}</h3>{self._links(8)}<p>{self._words(0, max_words)}</p>"
        form = f"<form><p>{self._words(0, 25)}</p><input><button>{self._words(1, 2)}</button></form>"
        sections = [
            self._part("notice", f"{self._words(5, max_words)} {self._link(2)}", 0.4),
            self._part(
                "header",
                f"<div>{self._link(3)}</div><div>{self._words(0, 8)}</div>",
                0.6,
            ),
            self._part("menu", self._links(2), 0.85),
            self._part("advert", self._words(1, max_words), 0.4),
            self._part(
                "area",
                self._article()
                + self._comments()
                + self._part("sidebar", sidebar, 0.5),
            ),
            self._part("form", form, 0.3),
            self._part(
                "footer",
                f"{self._words(2, max_words)} {self._random.choice(['', self._link(3)])}",
                0.85,
            ),
        ]
        return f"<html><body>{''.join(sections)}</body></html>"


def generate_sample_pages(per_style: int = 40, seed: int = 0) -> list[dict[str, str]]:
    """Generate pages in each ``style``, with their ``html`` and expected main ``text``."""
    rng = Random(seed)
    pages = [
        (style, _PageGenerator(style, rng).html())
        for style in STYLES
        for _ in range(per_style)
    ]
    for _ in range(per_style):
        paragraphs = (
            f"<p>{'main ' * rng.randint(1, 25)}</p>" for _ in range(rng.randint(1, 4))
        )
        pages.append(("fragment", "".join(paragraphs)))
    return [
        {
            "style": style,
            "html": html,
            "text": " ".join(re.findall("main", re.sub("<.*?>", " ", html))),
        }
        for style, html in pages
    ]


def create_labelled_pages(
    spark: SparkSession, per_style: int = 40, seed: int = 0
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(generate_sample_pages(per_style, seed))
    )
