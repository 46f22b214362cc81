"""A small synthetic training set for main-text extraction, used when the caller has no labelled pages.

Pages are generated from common site components in three markup styles: semantic HTML5 elements, named divs and bare
divs. The classifier uses only counts and structure, so the pages contain placeholder text. As on real sites, some
markup is misleading: pages and articles are named after their features or topic, and teasers and comments also use
``<article>`` tags.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_PAGES_PER_STYLE = 300

# Names that content management systems assign to a whole page or article, and names that authors assign to sections.
_WRAPPER_NAMES = "no-sidebar has-sidebar fixed-footer menu-open ad-free category-legal comments-open tag-cookie".split()
_SECTION_NAMES = (
    "discussion related-work market-share notice-period methods results".split()
)


class _PageBuilder:
    """Builder for one synthetic page that records the ground-truth main text in ``main_blocks``."""

    def __init__(self, style: str, seed: int) -> None:
        self._style = style
        self._random = Random(f"{style} {seed}")
        self._clutter = self._random.choice([0, 0.2, 0.4, 0.6, 0.8, 0.8])
        self._is_article = self._random.random() < 0.8
        # Very short articles can only be distinguished from boilerplate by semantic markup.
        self._is_brief = style == "elements" and self._random.random() < 0.5
        self.main_blocks: list[str] = []

    def page(self) -> str:
        header = self._some(
            self._masthead(), self._menu(), self._notice(), self._advert()
        )
        main_column = self._article() + self._some(
            self._teasers(), self._comments(), self._signup()
        )
        if self._random.random() < 0.5:
            main_column = self._box("main", "content", main_column)
        columns = self._random.sample([main_column, self._some(self._sidebar())], 2)
        body_html = (
            header
            + "".join(columns)
            + self._some(self._advert(), self._footer(), self._notice())
        )
        wrapper = self._random.choice(
            ["{}", "{}", f"<div{self._misleading()}>{{}}</div>", "<form>{}</form>"]
        )
        return f"<html><body{self._misleading()}>{wrapper.format(body_html)}"

    def _misleading(self, names: list[str] = _WRAPPER_NAMES) -> str:
        has_id = self._style != "bare" and self._random.random() < 0.5
        return f' id="{self._random.choice(names)}"' if has_id else ""

    def _some(self, *fragments: str) -> str:
        return "".join(
            fragment for fragment in fragments if self._random.random() < self._clutter
        )

    def _box(self, tag: str, class_names: str, inner_html: str) -> str:
        class_name = self._random.choice(class_names.split())
        id_attr = self._misleading() if tag == "article" else ""
        if (
            self._style == "elements"
            and tag != "div"
            and (tag != "article" or self._is_article)
        ):
            return f"<{tag}{id_attr}>{inner_html}</{tag}>"
        has_class = self._style != "bare" and self._random.random() < 0.8
        return (
            f'<div class="{class_name}"{id_attr}>{inner_html}</div>'
            if has_class
            else f"<div>{inner_html}</div>"
        )

    def _filler(self, min_words: int, max_words: int, word: str = "aside") -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self._random.random())
        )

    def _links(self, max_links: int, max_words: int) -> str:
        links = [
            f'<a href="/">{self._filler(1, max_words)}</a>'
            for _ in range(self._random.randint(2, max_links))
        ]
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        plain_text = self._filler(min_words, max_words, "story")
        link_text = (
            self._filler(1, 8, "story")
            if tag == "p" and self._random.random() < 0.3
            else ""
        )
        self.main_blocks.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def _article(self) -> str:
        if self._is_brief:
            blocks = [
                self._main("h1", 1, 14),
                *(self._main("p", 1, 30) for _ in range(self._random.randint(0, 3))),
            ]
            return f"<article{self._misleading()}>{''.join(blocks)}</article>"
        title = (
            self._main(self._random.choice(["h1", "h1", "h2"]), 1, 14)
            if self._random.random() < 0.85
            else ""
        )
        if title.startswith("<h1>") and self._random.random() < 0.3:
            title = self._box(
                "header" if self._is_article else "div", "post-header", title
            )
        elif self._random.random() < 0.15:
            title = f"<div>{title}{self._main('p', 8, 30)}</div>"
        paragraph_tag, wrapper = self._random.choices(
            [("p", "{}"), ("div", "{}"), ("p", "<div>{}</div>")], [7, 1, 1]
        )[0]
        body_blocks = [self._main(paragraph_tag, 10, 120)]
        for _ in range(
            self._random.randint(
                0, 9 if self._style == "bare" else self._random.choice([3, 9])
            )
        ):
            body_blocks.append(
                self._main(paragraph_tag, 1, 200)
                if self._random.random() < 0.6
                else self._inset()
            )
        body_html = self._random.choice(["{}", "{}", "<div>{}</div>"]).format(
            "".join(map(wrapper.format, body_blocks))
        )
        footer_options = (
            f'<div id="comments">{self._comments()}</div>',
            f"<footer>{self._filler(2, 12)}</footer>",
        )
        footer_html = (
            self._some(self._some(*footer_options)) if self._style != "bare" else ""
        )
        return self._box(
            "article",
            "post entry-content story article-body",
            title + body_html + footer_html,
        )

    def _inset(self) -> str:
        match self._random.randrange(8):
            case 0:
                return self._main("h2", 1, 9) + self._main("p", 10, 120)
            case 1:
                return f"<ul>{self._main('li', 1, 20)}{self._main('li', 1, 20)}</ul>"
            case 2:
                return self._main("blockquote", 4, 60)
            case 3:
                return f"<table><tr>{self._main('td', 1, 9)}{self._main('td', 1, 9)}</table>"
            case 4:
                return self._box("div", "share", self._links(4, 6))
            case 5 | 6:
                heading_tags = self._random.choice([["h2"], ["h3"], []])
                section = "".join(
                    self._main(tag, 1, 5) for tag in heading_tags
                ) + self._main("p", 10, 120)
                return f"<section{self._misleading(_SECTION_NAMES)}>{section}</section>"
        class_name = self._random.choice(["ad-slot", "advert", "promo"])
        ad_template = self._random.choice(
            [
                f'<div class="{class_name}"><p>{{}}</div>',
                f'<p class="{class_name}">{{}}</p>',
            ]
        )
        return "" if self._style == "bare" else ad_template.format(self._filler(3, 50))

    def _masthead(self) -> str:
        site_title = self._random.choice(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>"]
        )
        site_title = site_title.format(self._filler(1, 4))
        return self._box(
            "header",
            "masthead site-header banner",
            site_title + self._some(f"<p>{self._filler(3, 30)}</p>"),
        )

    def _menu(self) -> str:
        return self._box("nav", "menu navbar breadcrumb", self._links(6, 2))

    def _notice(self) -> str:
        link = self._some(f'<a href="/">{self._filler(1, 2)}</a>')
        return self._box(
            "div",
            "cookie-notice consent cookie-banner popup",
            f"<p>{self._filler(8, 45)} {link}</p>",
        )

    def _advert(self) -> str:
        return self._box(
            "div", "ad ad ads advertisement sponsored", self._filler(3, 25)
        )

    def _teasers(self) -> str:
        if self._style == "elements" and self._random.random() < 0.5:
            heading_template = self._random.choice(
                ["<h2>{}</h2>", "<h3>{}</h3>", '<h3><a href="/">{}</a></h3>', ""]
            )
            return f"<article>{heading_template.format(self._filler(2, 8))}<p>{self._filler(5, 20)}</p></article>"
        return self._box(
            "div",
            "related recommended",
            f"<h3>{self._filler(1, 3)}</h3>{self._links(4, 12)}",
        )

    def _sidebar(self) -> str:
        description = self._some(f"<p>{self._filler(8, 60)}</p>")
        return self._box(
            "aside",
            "sidebar widget",
            f"<h3>{self._filler(1, 3)}</h3>{description}{self._links(5, 8)}",
        )

    def _comments(self) -> str:
        author = f'<a href="/">{self._filler(1, 2)}</a> {self._filler(1, 4)}'
        comment_template = self._random.choice(
            [f"<div>{author}<p>{{}}</p></div>", "<article><p>{}</article>", "<p>{}</p>"]
        )
        comments_html = "".join(
            comment_template.format(self._filler(3, 60))
            for _ in range(self._random.randint(1, 4))
        )
        heading = (
            f"<h3>{self._filler(1, 2)}</h3>"
            if self._style == "bare" or self._random.random() < 0.8
            else ""
        )
        return self._box(
            "div",
            "comments comments comment-list replies responses",
            heading + comments_html,
        )

    def _signup(self) -> str:
        return f"<form><p>{self._filler(2, 25)}</p><input><button>{self._filler(1, 2)}</button></form>"

    def _footer(self) -> str:
        legal_notice = self._random.choice(["<p>{}</p>", " {}"]).format(
            self._filler(3, 40)
        )
        return self._box(
            "footer",
            "footer site-footer contentinfo",
            self._some(self._links(4, 2)) + legal_notice,
        )


def generate_labelled_pages(
    spark: SparkSession, seeds: range = range(_PAGES_PER_STYLE)
) -> DataFrame:
    """Generate one row per seed and markup style, with the page's ``html`` and the text of its ``main_blocks``."""
    builders = [
        _PageBuilder(style, seed)
        for style in ("elements", "named", "bare")
        for seed in seeds
    ]
    rows = [
        {"html": builder.page(), "main_blocks": builder.main_blocks}
        for builder in builders
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
