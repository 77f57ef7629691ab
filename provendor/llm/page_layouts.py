"""Generate synthetic labelled training pages from an unlabelled crawl.

Text from the crawl is rendered into random site layouts, so the main text of each page is known by construction.
Articles, comments, adverts and sidebars all sample the same text. A model trained on these pages therefore has to
learn from structure, which generalises across sites and languages. Hand-labelled pages can be added to them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from provendor.llm.batches import Batches
from provendor.llm.html_blocks import AMBIGUOUS_KEYWORDS, REGION_KEYWORDS, parse_blocks
from provendor.llm.sampling import bounded_sample
from provendor.sources.scratch import stage

# The HTML5 elements that mark each region type.
_SEMANTIC_TAGS = {
    "article": ("article", "article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "sidebar": ("aside",),
    "footer": ("footer",),
}
_BOILERPLATE_PREFIXES = (
    "Copyright",
    "All rights reserved.",
    "©",
    "Cookies",
    "Privacy",
    "Subscribe",
)
_PLACEHOLDER_TEXT = "lorem ipsum dolor sit amet, consectetur adipiscing elit."


def generate_labelled_pages(pages: DataFrame, num_pages: int = 1000) -> DataFrame:
    """Generate about ``num_pages`` rows of ``html`` and ``main_text``, using words from at most that many ``pages``."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    source_pages = stage(bounded_sample(pages.select("html"), num_pages))
    render = partial(_render_pages, layouts=num_pages // max(source_pages.count(), 1))
    seeded_pages = source_pages.repartition(min(parallelism, num_pages)).withColumn(
        "seed", xxhash64("html")
    )
    return stage(seeded_pages.mapInArrow(render, "html string, main_text string"))


def _render_pages(batches: Batches, layouts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.to_pylist():
            words = (
                " ".join(block.text for block in parse_blocks(source["html"])).split()
                or _PLACEHOLDER_TEXT.split()
            )
            rng = Random(source["seed"])
            yield pa.RecordBatch.from_pylist(
                [SyntheticLayout(words, rng).page() for _ in range(layouts)]
            )


class SyntheticLayout:
    """One synthetic page, with regions marked by semantic tags, by descriptive class names, or not at all."""

    def __init__(self, words: list[str], rng: Random):
        self._words = words
        self._random = rng
        self._main_lines = []
        self._semantic, self._named = rng.choice(
            [(1, 1), (1, 0.5), (0.5, 0.8), (0, 1), (0, 1), (0, 0), (0, 0)]
        )
        self._paragraph_tag = rng.choice(["p"] * 8 + ["div", "div", None])

    def page(self) -> dict[str, str]:
        """Render the page and return its ``html`` and ``main_text``."""
        headline = self._text(2, 12)
        site = self._text(1, 3)
        if self._chance(0.04):
            minimal_html = f"<title>{escape(headline)}</title>{self._main('h1', headline)}{self._section()}"
            return {"html": minimal_html, "main_text": "\n".join(self._main_lines)}
        before_article = self._some((0.3, self._menu), (0.4, self._advert))
        article = self._article(headline)
        after_article = self._some(
            (0.3, self._advert),
            (0.3, self._sidebar),
            (0.5, self._comments),
            (0.2, self._form),
        )
        columns = [
            before_article + article + after_article,
            self._some((0.5, self._sidebar)),
            self._some((0.1, self._menu)),
        ]
        self._random.shuffle(columns)
        if self._chance(0.1):
            render_note = partial(self._prose, 2, 40)
            rows = [
                [self._some((0.4, render_note))],
                [*columns, self._some((0.4, render_note))],
                [self._some((0.4, render_note))],
            ]
            middle = (
                "<table>"
                + "".join(
                    f"<tr><td>{'</td><td>'.join(cells)}</td></tr>" for cells in rows
                )
                + "</table>"
            )
        else:
            middle = self._wrapped("".join(map(self._wrapped, columns)))
        top = self._some(
            (0.25, self._notice), (0.6, partial(self._header, site)), (0.7, self._menu)
        )
        bottom = self._some(
            (0.9, partial(self._footer, site)), (0.2, self._notice), (0.1, self._form)
        )
        bottom += self._some((0.15, partial(self._prose, 2, 40)))
        title = escape(
            self._random.choice(
                [
                    headline,
                    headline,
                    f"{headline} | {site}",
                    f"{site}: {headline}",
                    site,
                ]
            )
        )
        html = f"<html><head><title>{title}</title></head><body>{self._wrapped(top + middle + bottom)}</body></html>"
        return {"html": html, "main_text": "\n".join(self._main_lines)}

    def _article(self, headline: str) -> str:
        heading = (
            self._main(self._random.choice(["h1"] * 7 + ["h2"]), headline)
            if self._chance(0.9)
            else ""
        )
        if self._named and self._chance(0.2):
            heading += f'<div class="{self._random.choice(["byline", "post-meta"])}">{self._prose(2, 6)}</div>'
        if self._chance(0.15 * self._semantic):
            heading = f"<header>{heading}</header>"
        sections = [
            self._section() for _ in range(self._random.choice([1, 1, 1, 2, 3]))
        ]
        tag = self._random.choice(
            [None, None, None, "section" if self._semantic else "div"]
        )
        body = "".join(
            f"<{tag}{self._misleading_name(0.4)}>{part}</{tag}>" if tag else part
            for part in sections
        )
        if self._chance(0.25):
            body = f"<div{self._name('article')}>{body}</div>"
        if self._chance(0.2):
            class_attr = self._random.choice(["", "", ' class="part"'])
            parts = (
                f"<div{class_attr}>{part}</div>"
                for part in (heading + body, self._section(fewest=2, headed=0.3))
            )
            split_article = self._inserts((0.7, self._advert)).join(parts)
            return (
                split_article
                if not class_attr and not self._named and self._chance(0.5)
                else self._region("article", split_article)
            )
        ending = self._some((0.15, self._menu)) + self._inserts(
            (0.15, self._comments), (0.1, self._footer)
        )
        if self._chance(0.1):
            return heading + self._region("article", body + ending)
        return self._region("article", heading + body + ending)

    def _section(self, fewest: int = 1, headed: float = 0.7) -> str:
        heading_tag = self._random.choice(["h2", "h2", "h3", "h4"])
        parts = (
            [self._main(heading_tag, self._text(1, 8))]
            if self._main_lines[1:] and self._chance(headed)
            else []
        )
        for _ in range(self._random.choice([fewest, fewest, 2, 3, 4, 6, 9])):
            parts.append(
                self._main(
                    self._paragraph_tag,
                    self._text(1, self._random.choice([6, 40, 90, 200])),
                )
            )
            if self._chance(0.15):
                parts.append(self._figure())
            render_boilerplate = self._random.choice(
                [self._advert, self._sidebar, self._form, self._notice]
            )
            parts.append(self._inserts((0.12, render_boilerplate)))
        return "".join(parts)

    def _figure(self) -> str:
        """Render a list, quotation, table or code block that belongs to the article."""
        outer_tag, inner_tag = self._random.choice(
            [
                ("ul", "li"),
                ("ol", "li"),
                ("blockquote", "p"),
                ("dl", "dd"),
                ("figure", "figcaption"),
                ("tr", "td"),
            ]
            + [(None, "blockquote"), (None, "pre"), (None, "h3")]
        )
        if outer_tag is None:
            return self._main(inner_tag, self._text(2, 20))
        items = "".join(
            self._main(inner_tag, self._text(1, 14))
            for _ in range(self._random.randint(1, 5))
        )
        return (
            f"<table><tr>{items}</tr></table>"
            if outer_tag == "tr"
            else f"<{outer_tag}>{items}</{outer_tag}>"
        )

    def _main(self, tag: str | None, text: str) -> str:
        """Record and render a main-text line. As in real articles, some contain boilerplate terms or are link-only."""
        if self._main_lines and self._chance(0.04):
            text = f"{self._random.choice(_BOILERPLATE_PREFIXES)} {text}"
        self._main_lines.append(text)
        content = (
            f'<a href="/">{escape(text)}</a>'
            if self._chance(0.02)
            else self._linked(escape(text))
        )
        return (
            f"<{tag}{self._misleading_name(0.04)}>{content}</{tag}>"
            if tag
            else f"<hr>{content}<hr>"
        )

    def _linked(self, markup: str) -> str:
        words = markup.split(" ")
        if len(words) > 3 and self._chance(0.3):
            start = self._random.randrange(len(words))
            end = start + self._random.randint(1, len(words) // 2)
            words[start:end] = [f'<a href="/">{" ".join(words[start:end])}</a>']
        return " ".join(words)

    def _header(self, site: str) -> str:
        tag = self._random.choice(["div", "p", "h1", "h2"])
        site_title = self._random.choice(
            [escape(site), f'<a href="/">{escape(site)}</a>']
        )
        extras = self._some(
            (0.4, partial(self._paragraph, 14)), (0.5, self._menu), (0.2, self._form)
        )
        return self._region("header", f"<{tag}>{site_title}</{tag}>{extras}")

    def _menu(self) -> str:
        return self._region("menu", self._links(3))

    def _sidebar(self) -> str:
        def render_teaser() -> str:
            tag = "article" if self._chance(0.3 * self._semantic) else "div"
            return f'<{tag}><h4><a href="/">{self._prose(3, 9)}</a></h4>{self._paragraph(35)}</{tag}>'

        render_item = self._random.choice(
            [partial(self._links, 10), partial(self._paragraph, 70), render_teaser]
        )
        heading = f"<h3>{self._prose(1, 3)}</h3>" if self._chance(0.6) else ""
        return self._region(
            "sidebar",
            heading + "".join(render_item() for _ in range(self._random.randint(1, 3))),
        )

    def _advert(self) -> str:
        text = self._random.choice(
            ["", "", "", "Advertisement ", "Sponsored: "]
        ) + self._prose(1, 40)
        return self._region(
            "advert",
            self._random.choice(
                [text, text, f"<p>{text}</p>", f'<a href="/">{text}</a>']
            ),
        )

    def _notice(self) -> str:
        text = self._random.choice(
            ["", "We use cookies. ", "Your privacy matters. "]
        ) + self._prose(4, 35)
        return self._region(
            "notice", self._random.choice([text, f"<p>{self._linked(text)}</p>"])
        )

    def _form(self) -> str:
        label = self._random.choice(["Subscribe", "Log in", self._prose(1, 4)])
        fields = (
            self._some((0.5, partial(self._paragraph, 25)))
            + f"<label>{label}</label><input>"
        )
        return (
            f"<form>{fields}</form>"
            if self._chance(0.7)
            else self._region("form", fields)
        )

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        class_attr = self._name("comments")
        has_author = self._chance(0.7)
        has_reply_link = self._chance(0.4)

        def render_comment() -> str:
            author = f"<div><b>{self._prose(1, 3)}</b></div>" if has_author else ""
            text = "".join(
                self._paragraph(90) for _ in range(self._random.choice([1, 1, 2]))
            )
            return (
                f"<{tag}{class_attr}>{author}{text}"
                + ('<a href="/">Reply</a>' if has_reply_link else "")
                + f"</{tag}>"
            )

        render_item = (
            render_comment
            if tag == "li" or self._chance(0.7)
            else partial(self._paragraph, 120)
        )
        comments = "".join(render_item() for _ in range(self._random.randint(1, 6)))
        heading = self._random.choice(
            [
                "",
                "<h2>Comments</h2>",
                "<h3>3 replies</h3>",
                f"<h3>{self._prose(1, 3)}</h3>",
            ]
        )
        return self._region(
            "comments", heading + (f"<ol>{comments}</ol>" if tag == "li" else comments)
        )

    def _footer(self, site: str = "") -> str:
        line = (
            self._random.choice(["", "&copy; ", "Copyright "])
            + f"{escape(site)} {self._prose(1, 30)}"
        )
        extras = self._some(
            (0.4, partial(self._links, 3)), (0.3, partial(self._paragraph, 50))
        )
        return self._region(
            "footer", extras + self._random.choice([line, f"<p>{line}</p>"])
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._prose(1, max_words)}</a>'
            for _ in range(self._random.randint(1, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.35)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _region(self, region_type: str, content: str) -> str:
        if region_type in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = self._random.choice(_SEMANTIC_TAGS[region_type])
            return f"<{tag}>{content}</{tag}>"
        tag = "section" if self._chance(0.2 * self._semantic) else "div"
        return f"<{tag}{self._name(region_type)}>{content}</{tag}>"

    def _name(self, region_type: str) -> str:
        class_name = self._random.choice(
            REGION_KEYWORDS[region_type].split()
        ) + self._random.choice([""] * 4 + ["-box", "-custom"])
        return f' class="{class_name}"' if self._chance(self._named) else ""

    def _misleading_name(self, probability: float) -> str:
        """Randomly return an id or class attribute for article content that contains an unrelated region keyword."""
        attribute = self._random.choice(["id", "id", "class"])
        keyword = self._random.choice(AMBIGUOUS_KEYWORDS)
        return f' {attribute}="{keyword}-other"' if self._chance(probability) else ""

    def _wrapped(self, content: str) -> str:
        if not content or self._chance(0.6):
            return content
        if self._chance(0.2 * self._semantic):
            return f"<main>{content}</main>"
        class_names = (
            ["page", "row", "container", "site-content", "main", "has-sidebar"]
            if self._named
            else ["box"]
        )
        return f'<div class="{self._random.choice(class_names)}">{content}</div>'

    def _some(self, *parts: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            render() for probability, render in parts if self._chance(probability)
        )

    def _inserts(self, *parts: tuple[float, Callable[[], str]]) -> str:
        """Render in-article boilerplate only if class names are always set; otherwise it would look like main text."""
        return self._some(*parts) if self._named == 1 else ""

    def _paragraph(self, max_words: int) -> str:
        return f"<p>{self._linked(self._prose(1, max_words))}</p>"

    def _prose(self, fewest: int, max_words: int) -> str:
        return escape(self._text(fewest, max_words))

    def _text(self, fewest: int, max_words: int) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(fewest, max_words)
        )
        return " ".join(word[:40] for word in words) + (
            "." if len(words) > 5 and self._chance(0.8) else ""
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
