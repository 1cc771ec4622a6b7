"""Main texts of random pages whose articles are known, because the test puts the pages together.
All page texts are made up."""

import html
import random

import pytest

from slicewise.llm.html_text import main_text

WORDS = "river, stone & light <b> over «hills»; it's 5 > 3 café naïve 日本語 end. \"quoted\" word's".split(" ")
TAGS = ["p", "p", "p", "p", "h2", "blockquote", "li"]
AROUND = [
    "<nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>",
    "<header><p>Site name, motto</p></header>",
    "<footer><p>All rights, addresses, hours</p></footer>",
    "<aside><p>Beside the point, truly</p></aside>",
    "<div class='sidebar'><p>Popular, recent, random</p></div>",
    "<div class=\"cookie-notice\"><p>We use cookies, sorry</p><button>Fine</button></div>",
    "<div class='advert'><p>Buy one, get one</p></div>",
    "<form action='/s'><label>Mail</label><input name='q'></form>",
    "<script>if (a < b) document.write('<p>no</p>')</script>",
    "<style>p > a { color: red }</style>",
    "<!-- <p>hidden, by comment</p> -->",
    "<section class='comments'><h3>Comments</h3><p>Great read, thanks, all</p></section>",
]


def written(draw: random.Random, words: list[str]) -> str:
    """The words as markup: escaped in one of several ways, some inside inline elements."""
    parts = []
    for word in words:
        text = html.escape(word, quote=draw.random() < 0.5)
        if draw.random() < 0.2:
            text = "".join(f"&#{ord(c)};" if draw.random() < 0.5 else f"&#x{ord(c):x};" for c in word)
        if draw.random() < 0.1:
            inline = draw.choice(["em", "strong", "span", "code", "a href='/x?a=1&b=2'"])
            text = f"<{inline}>{text}</{inline.split()[0]}>"
        parts.append(text)
    return "".join(text + draw.choice([" ", "\n", "\t ", "  "]) for text in parts)


def page(draw: random.Random, container: str) -> tuple[str, str]:
    """A page and the text of its article."""
    blocks = [draw.choices(WORDS, k=draw.randint(1, 6))]
    body = f"<h1>{written(draw, blocks[0])}</h1>"
    for _ in range(draw.randint(3, 12)):
        words = draw.choices(WORDS, k=draw.randint(25, 80))
        blocks.append(words)
        tag = draw.choice(TAGS)
        block = f"<{tag}>{written(draw, words)}</{tag}>"
        body += f"<ul>{block}</ul>" if tag == "li" else block
        if draw.random() < 0.2:
            body += draw.choice(AROUND[3:])
    before, after = (draw.sample(AROUND, k=draw.randint(0, 5)) for _ in range(2))
    whole = f"<!doctype html><html><head><title>T, t</title></head><body>{''.join(before)}" \
            f"<{container}>{body}</{container.split()[0]}>{''.join(after)}</body></html>"
    return whole, "\n\n".join(" ".join(words) for words in blocks)


@pytest.mark.parametrize("container", ["article", "main", "div", "div class='post-body'",
                                       "section id='related-work'"])
def test_article_of_random_pages(container):
    draw = random.Random(container)
    for _ in range(150):
        source, expected = page(draw, container)
        assert main_text(source) == expected, source
