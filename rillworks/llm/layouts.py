"""Generate weakly supervised training pages for the block classifier.

Pages with semantic article markup have their leaves (text blocks) labelled from that markup. Page
text is also inserted into synthetic layouts with many kinds of boilerplate. The data is then
augmented by renaming or removing the markup, so that the classifier does not depend on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import escape
from random import Random

from rillworks.llm.leaves import Leaf, extract_leaves

# Sectioning tags, with the class names that pages use in their place.
_CLASS_NAMES = {
    "article": "article post entry story entry-content post-body article-body main-text",
    "main": "main content main-content",
    "header": "header masthead site-header topbar banner",
    "nav": "nav navbar navigation menu main-menu breadcrumb breadcrumbs pagination",
    "aside": "aside sidebar side widget related related-posts recommended complementary",
    "footer": "footer site-footer copyright contentinfo legal",
}
# Class names for boilerplate that has no dedicated HTML tag.
_AD_CLASSES = "ad ads advert advertisement ad-slot sponsor sponsored promo"
_NOTICE_CLASSES = (
    "cookie cookies cookie-banner consent gdpr notice alert popup modal hidden"
)
_CALL_TO_ACTION_CLASSES = "share social newsletter subscribe signup login search"
_COMMENT_CLASSES = "comments comment comment-list replies reply discussion responses"
_WRAPPER_CLASSES = "container wrapper wrap row col inner page layout box"

# Typical boilerplate text.
_BOILERPLATE_PHRASES = (
    "We use cookies to improve your experience. Accept all",
    "Subscribe to our newsletter",
    "Advertisement",
    "Copyright 2020. All rights reserved. Privacy policy and terms of use",
    "Share this article",
    "Leave a reply",
    "Related articles",
    "Sign in or create an account",
)

_CONTENT_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_NAMES = frozenset(
    name
    for names in (
        *(_CLASS_NAMES[tag] for tag in ("header", "nav", "aside", "footer")),
        *(
            _AD_CLASSES,
            _NOTICE_CLASSES,
            _CALL_TO_ACTION_CLASSES,
            _COMMENT_CLASSES,
            "form dialog button select label",
        ),
    )
    for name in names.split()
)
_INFORMATIVE_NAMES = _CONTENT_NAMES | _BOILERPLATE_NAMES | {"a"}
_CONTAINER_TAG_PATTERN = re.compile(
    rf"<(/?)({'|'.join(_CLASS_NAMES)}|section|div)(\s[^<>]*)?>", re.IGNORECASE
)
_TABLE_CELL_TAGS = ("<table><tr><td", "</td></tr></table>")

LabelledPage = tuple[list[Leaf], list[bool]]


def is_main_content(leaf: Leaf) -> bool:
    """Return whether the leaf is inside a content element and outside any boilerplate.

    A header around the headline does not count as boilerplate.
    """
    boilerplate_names = leaf.path & _BOILERPLATE_NAMES
    is_headline = "<h1>" in leaf.path and boilerplate_names == {"header"}
    return bool(leaf.path & _CONTENT_NAMES) and (is_headline or not boilerplate_names)


def generate_training_pages(
    html_pages: Sequence[str], synthetic_count: int
) -> Iterator[tuple[str, list[bool]]]:
    """Yield ``(html, labels)`` pairs, where each label says whether a leaf is main content.

    The output has the ``html_pages`` that mark up their main content and their obfuscated copies,
    followed by ``synthetic_count`` pages generated from the input text.
    """
    rng = Random(0)
    paragraphs = []
    for html in html_pages:
        leaves = extract_leaves(html, _INFORMATIVE_NAMES)
        labels = [is_main_content(leaf) for leaf in leaves]
        paragraphs += [leaf.text for leaf in leaves if "a" not in leaf.path]
        if any(labels):
            yield html, labels
            if len(
                extract_leaves(
                    obfuscated_html := _obfuscate_containers(html, rng), known=()
                )
            ) == len(leaves):
                yield obfuscated_html, labels
    builder = _SyntheticPageBuilder(rng, paragraphs or _BOILERPLATE_PHRASES)
    for _ in range(synthetic_count):
        html = builder.page()
        labels = [
            is_main_content(leaf) for leaf in extract_leaves(html, _INFORMATIVE_NAMES)
        ]
        yield html if rng.random() < 0.3 else _obfuscate_containers(html, rng), labels


def _obfuscate_containers(html: str, rng: Random) -> str:
    """Replace container tags with divs or table cells, randomly dropping their attributes."""
    drop_probability = rng.choice((0, 0, 0.3, 1, 1))
    start_tag, end_tag = _TABLE_CELL_TAGS if rng.random() < 0.2 else ("<div", "</div>")

    def rewrite_tag(match: re.Match) -> str:
        closing_slash, tag, attributes = match.groups("")
        if closing_slash:
            return end_tag
        if class_names := _CLASS_NAMES.get(tag.lower()):
            attributes = f' id="{rng.choice(class_names.split())}"{attributes}'
        return (
            f"{start_tag}>"
            if rng.random() < drop_probability
            else f"{start_tag}{attributes}>"
        )

    return _CONTAINER_TAG_PATTERN.sub(rewrite_tag, html)


class _SyntheticPageBuilder:
    """Builds random pages with sectioning tags from the given paragraphs."""

    def __init__(self, rng: Random, paragraphs: Sequence[str]):
        self._random, self._prose = rng, paragraphs

    def page(self) -> str:
        article = self._article() if self._random.random() < 0.96 else ""
        main_column = self._some(0.2, self._menu, self._advert) + article
        main_column += self._some(
            0.4, self._comments, self._sidebar, self._form, self._advert
        )
        main_column = (
            f"<main>{main_column}</main>"
            if self._random.random() < 0.4
            else self._framed(main_column)
        )
        columns = (
            self._some(0.25, self._sidebar)
            + main_column
            + self._some(0.4, self._sidebar)
        )
        top = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(0.85, self._footer) + self._some(0.2, self._notice)
        return f"<body>{top or self._menu()}{self._framed(columns)}{bottom}</body>"

    def _some(self, probability: float, *builders) -> str:
        fragments = [
            builder() for builder in builders if self._random.random() < probability
        ]
        self._random.shuffle(fragments)
        return "".join(fragments)

    def _several(self, max_count: int, builder) -> str:
        return "".join(builder() for _ in range(self._random.randint(1, max_count)))

    def _text(self, max_words: int = 200) -> str:
        words = self._random.choice(self._prose).split()
        return escape(" ".join(words[: self._random.randint(1, max_words)]))

    def _filler(self) -> str:
        use_boilerplate_phrase = self._random.random() < 0.3
        text = (
            self._random.choice(_BOILERPLATE_PHRASES)
            if use_boilerplate_phrase
            else self._text(60)
        )
        templates = ("{}", "<p>{}</p>", "<p>{}</p>", "<a>{}</a>", "<p>{} <a>{}</a></p>")
        return self._random.choice(templates).format(text, self._text(3))

    def _named(
        self, class_names: str, inner_html: str, tags: str = "div div section"
    ) -> str:
        tag = self._random.choice(tags.split())
        class_name = self._random.choice(class_names.split())
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _framed(self, inner_html: str) -> str:
        return (
            self._named(_WRAPPER_CLASSES, inner_html)
            if self._random.random() < 0.3
            else inner_html
        )

    def _links(self) -> str:
        if self._random.random() < 0.3:
            return (
                f"<div>{self._several(7, lambda: f'<a>{self._text(2)}</a> | ')}</div>"
            )
        max_words = self._random.choice((2, 10))
        return f"<ul>{self._several(7, lambda: f'<li><a>{self._text(max_words)}</a></li>')}</ul>"

    def _article(self) -> str:
        headline_template = self._random.choice(
            ("<h1>{}</h1>",) * 5 + ("<header><h1>{}</h1></header>", "<h2>{}</h2>", "")
        )
        paragraph_template = self._random.choice(
            (
                *("<p>{}</p>",) * 7,
                "<div>{}</div>",
                "{}<br><br>",
                "<section><p>{}</p></section>",
                "<section><div><p>{}</p></div></section>",
            )
        )
        body = self._several(
            self._random.choice((2, 8, 20)), lambda: self._passage(paragraph_template)
        )
        boilerplate = self._some(
            0.1, self._footer, self._credits, self._comments, self._form
        )
        return f"<article>{headline_template.format(self._text(12))}{self._framed(body)}{boilerplate}</article>"

    def _passage(self, paragraph_template: str) -> str:
        if self._random.random() < 0.75:
            return paragraph_template.format(self._text()) + self._some(
                0.03, self._advert, self._sidebar
            )
        templates = (
            "<h2>{1}</h2><p>{0}</p>",
            "<h3>{1}</h3>",
            "<p><b>{0}</b></p>",
            "<p><em>{0}</em></p>",
            "<p>{0} <a>{1}</a> {2}</p>",
            "<blockquote>{0}</blockquote>",
            "<blockquote><p>{0}</p></blockquote>",
            "<pre>{0}</pre>",
            "<ul><li>{0}</li><li>{1}</li><li>{2}</li></ul>",
            "<ol><li>{1}</li><li>{0}</li></ol>",
            "<table><tr><td>{1}</td><td>{2}</td></tr></table>",
            "<figure><figcaption>{1}</figcaption></figure>",
        )
        return self._random.choice(templates).format(
            self._text(), self._text(8), self._text(20)
        )

    def _header(self) -> str:
        brand_template = self._random.choice(
            ("<h1>{}</h1>", "<div><a>{}</a></div>", "<p>{}</p>")
        )
        inner_html = brand_template.format(self._text(4)) + self._some(
            0.4, self._filler, self._menu
        )
        return f"<header>{inner_html}</header>"

    def _menu(self) -> str:
        return f"<nav>{self._links()}</nav>"

    def _sidebar(self) -> str:
        heading = self._some(0.6, lambda: f"<h3>{self._text(3)}</h3>")
        inner_html = self._several(
            3, lambda: self._random.choice((self._links, self._filler))()
        )
        return f"<aside>{self._framed(heading + inner_html)}</aside>"

    def _footer(self) -> str:
        return f"<footer>{self._framed(self._filler() + self._some(0.4, self._links))}</footer>"

    def _credits(self) -> str:
        """Build an article-level footer whose class also contains a content name."""
        return self._named(
            "entry-footer post-footer article-footer", self._text(20), "footer"
        )

    def _advert(self) -> str:
        if self._random.random() < 0.15:
            return self._named(f"{_AD_CLASSES} {_NOTICE_CLASSES}", self._text(60), "p")
        return self._named(f"{_AD_CLASSES} {_CALL_TO_ACTION_CLASSES}", self._filler())

    def _notice(self) -> str:
        return self._named(
            _NOTICE_CLASSES,
            self._filler() + self._some(0.5, lambda: "<button>OK</button>"),
        )

    def _form(self) -> str:
        fields = (
            f"<label>{self._text(4)}</label><input><button>{self._text(2)}</button>"
        )
        return f"<form>{self._some(0.5, self._filler)}{fields}</form>"

    def _comments(self) -> str:
        comment_template = self._random.choice(
            (
                "<div><div><a>{}</a></div><p>{}</p></div>",
                '<div class="comment"><b>{}</b><p>{}</p></div>',
                '<div class="comment"><p>{1}</p></div>',
                "<ul><li>{}: {}</li></ul>",
                "<article><h4>{}</h4><p>{}</p></article>",
                '<li><article><div class="comment-content"><p>{1}</p></div></article></li>',
                "<p>{1}</p>",
            )
        )
        heading = self._random.choice(
            ("", "<h2>Comments</h2>", f"<h3>{self._text(3)}</h3>")
        )
        max_comments = self._random.choice((3, 6, 6, 40))
        comments = self._several(
            max_comments, lambda: comment_template.format(self._text(2), self._text())
        )
        return self._named(_COMMENT_CLASSES, heading + comments)
