"""Synthetic training pages for the default model: random words in random site layouts.

Each site marks its sections with semantic tags, descriptive class names or neither, so the model
has to learn from structure as well as names. As on real sites, some class names are misleading: an
article's may mention its author or paywall, and a wrapper's may mention the sidebar it contains.
"""

import random
import string

from acoledger.llm.pages.features import KEYWORD_GROUPS

_SEMANTIC_TAGS = {
    "article": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "comments": "section",
}
_ARTICLE_CLASS_TEMPLATES = (
    " {}",
    " {}-ann",
    " category-{}",
    " tag-{} hentry",
    " has-{}",
    " {}-free",
)
_WRAPPER_CLASS_TEMPLATES = (
    "layout has-{}",
    "with-{}",
    "content-{}-wrap",
    "{}-right",
    "page {}-open",
    "row {}",
)


class _SyntheticSite:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.style = self.rng.choice(
            ("semantic", "semantic", "named", "named", "opaque")
        )
        self.main_blocks: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.rng.random())
        lengths = self.rng.choices(range(2, 10), k=count)
        return " ".join(
            "".join(self.rng.choices(string.ascii_lowercase, k=n)) for n in lengths
        )

    def several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.rng.randint(min_count, max_count)))

    def some(self, probability: float, *factories) -> str:
        selected = [factory for factory in factories if self.chance(probability)]
        return "".join(
            factory() for factory in self.rng.sample(selected, len(selected))
        )

    def misleading(self, probability: float, *templates: str) -> str:
        """With the given probability, return extra class names containing a boilerplate keyword."""
        if self.style == "opaque" or not self.chance(probability):
            return ""
        role = self.rng.choice(
            ("menu", "sidebar", "sidebar", "notice", "advert", "form", "byline")
        )
        return self.rng.choice(templates).format(
            self.rng.choice(KEYWORD_GROUPS[role].split())
        )

    def part(self, role: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element for ``role``, using the site's markup style."""
        tag = "div"
        class_name = self.rng.choice(KEYWORD_GROUPS[role].split())
        class_name = self.rng.choice(
            (
                class_name,
                class_name,
                f"site-{class_name}",
                f"{class_name}-box",
                f"post-{class_name}",
            )
        )
        if self.style == "opaque":
            class_name = f"x{self.rng.randrange(999)}"
        elif self.style == "semantic" and role in _SEMANTIC_TAGS:
            tag = _SEMANTIC_TAGS[role]
            class_name = class_name if role == "comments" or self.chance(0.3) else ""
        if role == "article":
            class_name += self.misleading(0.3, *_ARTICLE_CLASS_TEMPLATES)
        elif class_name and self.style != "opaque" and self.chance(0.1):
            class_name += self.rng.choice((" text", " content", " box", " is-open"))
        inner_html = f"<div>{inner_html}</div>" if self.chance(0.2) else inner_html
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a> '

    def links(self, max_words: int) -> str:
        if self.chance(0.3):
            return self.several(2, 8, lambda: self.link(max_words))
        return (
            f"<ul>{self.several(1, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        )

    def blurb(self) -> str:
        """Generate non-article text, kept short on opaque sites where length is the only signal."""
        return self.words(2, 20 if self.style == "opaque" else 120)

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def header(self) -> str:
        site_name = self.link(3) if self.chance(0.6) else self.words(1, 4)
        logo = (
            f"<h1>{site_name}</h1>" if self.chance(0.35) else f"<div>{site_name}</div>"
        )
        extras = self.some(0.4, self.menu, lambda: self.loose(self.blurb()))
        return self.part("header", logo + extras)

    def footer(self) -> str:
        return self.part(
            "footer", self.loose(self.blurb()) + self.some(0.4, lambda: self.links(3))
        )

    def sidebar(self) -> str:
        make_teaser = (
            self.card if self.style != "opaque" and self.chance(0.4) else self.teaser
        )
        body = self.links(9) if self.chance(0.6) else self.several(1, 3, make_teaser)
        return self.part("sidebar", self.some(0.6, self.caption) + body)

    def card(self) -> str:
        title = f"<h2>{self.link(8)}</h2>"
        return f'<article class="post">{title}{self.some(0.7, self.teaser)}</article>'

    def teaser(self) -> str:
        return f"<p>{self.blurb()} {self.some(0.4, self.link)}</p>"

    def caption(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>"

    def notice(self) -> str:
        button = self.some(0.5, lambda: f"<button>{self.words(1, 2)}</button>")
        return self.part("notice", self.loose(self.blurb()) + button)

    def advert(self) -> str:
        return self.part(
            "advert", self.link(9) if self.chance(0.3) else self.loose(self.blurb())
        )

    def form(self) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        form = f"<form>{self.some(0.5, self.teaser, self.caption)}{fields}</form>"
        return self.part("form", form) if self.chance(0.4) else form

    def byline(self) -> str:
        return self.part(
            "byline", self.words(1, 5) + " " + self.several(0, 3, self.link)
        )

    def comments(self) -> str:
        tag = "article" if self.style == "semantic" and self.chance(0.4) else "div"
        has_authors = self.style == "opaque" or self.chance(0.6)

        def make_comment() -> str:
            author = (
                f"<div>{self.link()}{self.words(1, 3)}</div>" if has_authors else ""
            )
            return f"<{tag}>{author}{self.loose(self.words(4, 150))}</{tag}>"

        return self.part(
            "comments", self.some(0.7, self.caption) + self.several(1, 7, make_comment)
        )

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        text = markup = self.words(min_words, max_words)
        if tag in ("p", "li") and self.chance(0.2):
            anchor = self.words(1, 8)
            suffix = self.words(1, 20)
            text, markup = (
                f"{text} {anchor} {suffix}",
                f'{text} <a href="/">{anchor}</a> {suffix}',
            )
        self.main_blocks.append(text)
        return f"<{tag}>{markup}</{tag}>" if tag else f"{markup}<br><br>"

    def passage(self, paragraph_tag: str) -> str:
        """Generate one element of the article body: either content or embedded boilerplate."""
        min_words = 12 if self.style == "opaque" else 1

        def make_row() -> str:
            return f"<tr>{self.several(2, 3, lambda: self.main('td', 1, 4))}</tr>"

        factory_weights = {
            lambda: self.main(paragraph_tag, min_words, 250): 24,
            lambda: self.main("h2", 1, 8): 3,
            lambda: self.main(self.rng.choice(("blockquote", "pre")), 4, 50): 1,
            lambda: f"<blockquote>{self.main('p', 4, 50)}</blockquote>": 1,
            lambda: f"<ul>{self.several(2, 5, lambda: self.main('li', 1, 25))}</ul>": 2,
            lambda: f"<table>{self.several(1, 3, make_row)}</table>": 1,
            lambda: f"<figure><img>{self.main('figcaption', 2, 15)}</figure>": 0.5,
            lambda: f"<section>{self.main('h2', 1, 8)}{self.body(paragraph_tag, 3)}</section>": 1,
            self.advert: 1.5,
            self.rng.choice((self.sidebar, self.form, self.notice)): 1,
        }
        return self.rng.choices(list(factory_weights), factory_weights.values())[0]()

    def body(self, paragraph_tag: str, max_passages: int) -> str:
        first_paragraph = self.main(
            paragraph_tag, 30 if self.style == "opaque" else 1, 200
        )
        return first_paragraph + self.several(
            0, max_passages, lambda: self.passage(paragraph_tag)
        )

    def article(self) -> str:
        title = self.main(self.rng.choice(("h1", "h1", "h1", "h2", "h2", "h3")), 1, 14)
        if self.chance(0.2):
            title = f'{title[:4]}<a href="/">{title[4:-5]}</a>{title[-5:]}'
        if self.chance(0.1):
            title, self.main_blocks = "", []
        title += self.some(0.25, self.byline)
        if title and self.chance(0.2):
            title = self.part("header", title)
        body = self.body(
            self.rng.choice(("p",) * 8 + ("div", "")), self.rng.choice((1, 6, 12, 30))
        )
        if self.chance(0.3):
            class_name = "" if self.style == "opaque" else "entry-content"
            body = f'<div class="{class_name}{self.misleading(0.4, *_ARTICLE_CLASS_TEMPLATES)}">{body}</div>'
        body += self.some(0.12, self.byline, self.footer, self.comments, self.menu)
        if title.startswith("<h1") and self.chance(0.1):
            return title + self.part("article", body)
        return self.part("article", title + body)

    def page(self) -> str:
        article = self.article() if self.chance(0.96) else ""
        column = article + self.some(
            0.3, self.comments, self.sidebar, self.form, self.advert
        )
        if self.chance(0.5):
            start_tag = {"semantic": "main", "named": 'div id="main"', "opaque": "div"}[
                self.style
            ]
            column = f"<{start_tag}>{self.some(0.2, self.menu)}{column}</{start_tag.split()[0]}>"
        columns = self.rng.sample([column, self.some(0.5, self.sidebar)], 2)
        middle = "".join(columns)
        if self.chance(0.08):
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif article and (
            class_name := self.misleading(0.35, *_WRAPPER_CLASS_TEMPLATES)
        ):
            middle = f'<div class="{class_name}">{middle}</div>'
        top = self.some(0.55, self.header, self.menu, self.notice, self.advert)
        html = (
            top + middle + self.some(0.15, self.notice) + self.some(0.85, self.footer)
        )
        for _ in range(self.rng.choice((0, 0, 0, 1, 2, 5))):
            html = f'<div class="{self.misleading(0.3, *_WRAPPER_CLASS_TEMPLATES)}">{html}</div>'
        return html


def synthetic_page(seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and main text."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.main_blocks)
