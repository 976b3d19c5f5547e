"""A small labelled dataset of synthetic pages for training the default block classifier.

The classifier uses only structural features, so the text is filler. The layouts cover the common
cases: semantic elements, named `div`s, and bare markup where only text and links distinguish the
blocks. Any boilerplate around the article may be omitted, so block position is a weak signal.
"""

from random import Random

_LAYOUTS = (
    "<header>{line}<nav>{menu}</nav></header><div>{note}</div><main><article>{article}{links}"
    "</article><section>{talk}</section></main><aside>{note}{menu}</aside><footer>{note}</footer>",
    "<nav>{menu}</nav><div class=ad>{note}</div><article>{article}<aside>{note}</aside>"
    "<div class=comments>{talk}</div><footer>{line}</footer></article><div>{talk}</div>",
    "<div id=header><h1>{words}</h1>{menu}</div><div class=cookie-notice>{note}</div>"
    "<div class=content>{article}{links}<div class=share>{line}</div><form>{note}</form></div>"
    "<div id=comments>{talk}</div><div class=sidebar>{menu}{note}</div><div>{line}</div>",
    "<div class=menu>{menu}</div><div>{article}</div><div class=advert>{note}</div>"
    "<div class=comment>{talk}</div><div class=footer>{note}</div>",
    "<div>{menu}</div>{title}<div class=entry-content>{body}</div><div>{note}{menu}</div>",
    "<div>{menu}</div><div>{article}</div><div>{menus}</div><div>{credit}</div>",
    "<table><tr><td>{bar}</td><td>{article}</td></tr></table><div>{bar}</div><div>{credit}</div>",
)


def generate_sample_pages(count: int = 350) -> list[tuple[str, str]]:
    """Generate `count` deterministic (`html`, `main_text`) pairs."""
    rng = Random(0)
    return [_generate_page(_LAYOUTS[i % len(_LAYOUTS)], rng) for i in range(count)]


def _generate_page(layout: str, rng: Random) -> tuple[str, str]:
    def make_filler(min_words: int, max_words: int) -> str:
        return " ".join(["other"] * rng.randint(min_words, max_words))

    def make_links(min_links: int, max_links: int, max_words: int) -> list[str]:
        return [
            f"<a href=x>{make_filler(1, max_words)}</a>"
            for _ in range(rng.randint(min_links, max_links))
        ]

    title = (
        [_generate_main_block("h1", rng.randint(1, 12), 0)]
        if rng.random() < 0.85
        else []
    )
    body = [block for _ in range(rng.randint(1, 5)) for block in _generate_section(rng)]
    title_html, body_html = (
        "".join(html for html, _ in blocks) for blocks in (title, body)
    )
    boilerplate = {
        "words": make_filler(1, 4),
        "line": f"<p>{make_filler(1, 8)}</p>",
        "note": f"<p>{make_filler(5, 60)}</p>",
        "talk": "".join(
            f"<h4>{make_filler(1, 3)}</h4><p>{make_filler(3, 150)}</p>"
            for _ in range(2)
        ),
        "menu": f"<ul><li>{'<li>'.join(make_links(3, 5, 3))}</ul>",
        "links": f"<ul><li>{'<li>'.join(make_links(3, 5, 9))}</ul>",
        "menus": f"<p>{'<p>'.join([*make_links(2, 3, 3), make_filler(1, 4), *make_links(2, 3, 3)])}</p>",
        "bar": " | ".join(make_links(3, 9, 2)),
        "credit": f"{make_filler(1, 3)} {' '.join(make_links(3, 4, 3))}",
    }
    include_probability = rng.choice([0.2, 0.7, 1])
    sampled_boilerplate = {
        name: html * (rng.random() < include_probability)
        for name, html in boilerplate.items()
    }
    html = layout.format(
        title=title_html,
        body=body_html,
        article=title_html + body_html,
        **sampled_boilerplate,
    )
    return html, "\n".join(text for _, text in title + body)


def _generate_section(rng: Random) -> list[tuple[str, str]]:
    """Generate a paragraph of random length.

    It may be preceded by a heading, a list, or a paragraph and a standalone link.
    """
    num_words = round(2 ** rng.uniform(0, 8))
    paragraph = _generate_main_block(
        "p", num_words, int(num_words * rng.choice([0, 0, 0, 0.1, 0.4]))
    )
    prefix_options = [
        [],
        [_generate_main_block(rng.choice(["h2", "h3"]), rng.randint(1, 8), 0)],
        [_generate_main_block("li", rng.randint(1, 10), 0) for _ in range(3)],
        [
            paragraph,
            _generate_main_block(
                "p",
                link_block_words := rng.randint(1, 12),
                rng.randint(1, link_block_words),
            ),
        ],
    ]
    return [*rng.choices(prefix_options, weights=[5, 2, 1, 2])[0], paragraph]


def _generate_main_block(
    tag: str, num_words: int, num_link_words: int
) -> tuple[str, str]:
    html = f"<{tag}><a href=x>{'main ' * num_link_words}</a>{'main ' * (num_words - num_link_words)}</{tag}>"
    return html, " ".join(["main"] * num_words)
