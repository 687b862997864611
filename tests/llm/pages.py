"""Generate synthetic web pages in varied layouts, each paired with its expected article text."""

import random

from tests.llm.corpus import prose, words

# Markup styles for page sections: HTML5 elements, descriptive class names, obfuscated class names, or no class names.
MARKUPS = ("semantic", "classes", "obscure", "bare")
_SEMANTIC = {
    "sidebar": "aside",
    **{tag: tag for tag in ("article", "footer", "header", "main", "nav")},
}


class PageGenerator:
    def __init__(self, markup: str, seed: int):
        self._markup = markup
        self._chance = random.Random(seed)

    def _text(self, num_words: int) -> str:
        return " ".join(prose(num_words, self._chance.getrandbits(32)).split())

    def _label(self, num_words: int) -> str:
        return " ".join(words(num_words, self._chance.getrandbits(32))).capitalize()

    def _links(self, num_links: int, words_per_link: int = 1) -> str:
        links = [
            f'<a href="/">{self._label(words_per_link)}</a>' for _ in range(num_links)
        ]
        return self._chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _box(self, section: str, inner_html: str) -> str:
        if self._markup == "semantic" and section in _SEMANTIC:
            return f"<{_SEMANTIC[section]}>{inner_html}</{_SEMANTIC[section]}>"
        class_name = {"obscure": f"k{sum(section.encode())}", "bare": ""}.get(
            self._markup, section
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _passages(self) -> list[tuple[str, list[str]]]:
        text, short_text, first, second = (
            self._text(self._chance.randint(15, 90)),
            self._text(2),
            *map(self._label, (3, 5)),
        )
        return [
            *[(f"<p>{text}</p>", [text])] * 3,
            (f"<p>{short_text}", [short_text]),
            (
                f'<p>{first} <a href="/">{second}</a> {short_text}</p>',
                [f"{first} {second} {short_text}"],
            ),
            (f"<h2>{first}</h2><blockquote><p>{text}</p></blockquote>", [first, text]),
            (f"<ul><li>{first}<li>{second}</ul>", [first, second]),
            (f"<table><tr><td>{first}<td>{second}</table>", [first, second]),
        ]

    def _comments(self) -> str:
        byline = self._chance.choice(
            ['<div><a href="/">{}</a> 3 May</div><p>', "<p><b>{}</b> wrote: ", "<p>"]
        )
        num_comments = self._chance.choice([0, 1, 3, 8])
        comments = (
            self._box("comment", byline.format(self._label(1)) + self._text(35))
            for _ in range(num_comments)
        )
        return self._box(
            "comments",
            self._chance.choice([f"<h3>{num_comments} Comments</h3>", ""])
            + "".join(comments),
        )

    def make(self) -> tuple[str, str]:
        choice = self._chance.choice
        wrap = self._box
        title = self._label(6)
        passages = [
            self._passages()[0],
            *(choice(self._passages()) for _ in range(choice([0, 1, 3, 11]))),
        ]
        fragments = [markup for markup, _ in passages]
        fragments.insert(
            1,
            choice(
                [
                    "",
                    wrap("ad", self._links(1, 8)),
                    wrap("related", f"<h3>More</h3>{self._links(4, 5)}"),
                ]
            ),
        )
        heading_tag = choice(["h1", "h1", "h2"])
        body = "".join(fragments)
        article = wrap(
            "article",
            f"<{heading_tag}>{title}</{heading_tag}>{choice([body, wrap('inner', body)])}",
        )
        sidebar = wrap(
            "sidebar",
            f"<h3>{self._label(2)}</h3>{choice([f'<p>{self._text(35)}</p>', self._links(5, 4)])}",
        )
        comments = self._comments()
        content = choice(
            [
                sidebar + article + comments,
                wrap("main", article + comments) + sidebar,
                article + comments,
            ]
        )
        header = wrap(
            "cookie-notice", f"<p>{self._text(20)}</p><button>OK</button>"
        ) + wrap("nav", self._links(6))
        footer = f"<form><label>Mail</label><input></form>{wrap('footer', f'<p>{self._text(10)}</p>{self._links(3)}')}"
        page = f"<title>{choice([title + ' - Site', 'Site'])}</title><body>{header}{content}{footer}"
        return page, "\n".join(
            [title, *(text for _, texts in passages for text in texts)]
        )
