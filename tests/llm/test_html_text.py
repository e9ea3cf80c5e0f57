"""Which parts of a page count as its article.  All pages are made up for the tests."""

from __future__ import annotations

import math
import random
import time

import pytest

from paylake.llm.html_text import Page, densities, main_text


@pytest.mark.parametrize("html, text", [
    ('<div class="content-with-sidebar"><article>The text.</article><div class="sidebar">No</div></div>', "The text."),
    ('<article><p>Intro.</p><section class="related-work">Earlier studies.</section><p id="share-price">Up 3%.</p></article>',
     "Intro.\n\nEarlier studies.\n\nUp 3%."),
    ('<article>The text.<div class="share-buttons">Send</div><div class="ad-slot-2">Buy</div></article>', "The text."),
    ('<body><div class="sidebar"><p>All of the text is in here, for once.</p></div><p>x</p></body>',
     "All of the text is in here, for once.\n\nx"),
    ('<article>The text.</article><div class="comments"><article class="comment-body">A long comment of a reader.</article></div>',
     "The text."),
    ('<article class="sponsored">The only text.</article>', "The only text."),
    ("", ""), ("<nav><a>Home</a></nav>", ""),
])
def test_names_alone_drop_no_article(html, text):
    assert main_text(html) == text


def test_unmatched_end_tags_cost_nothing():
    start = time.process_time()
    assert main_text("<b>" * 50_000 + "</i>" * 50_000 + "x") == "x"
    assert time.process_time() - start < 5


def random_tree(rng, depth=0):
    """(tag, parts), where a part is a text or another tree."""
    return (rng.choice(["div", "section", "span", "a"]) if depth else "div",
            [rng.choice(["word " * rng.randint(1, 9), "x"]) if depth > 3 or rng.random() < 0.4 else random_tree(rng, depth + 1)
             for _ in range(rng.randint(1, 4))])


def as_html(tree):
    return tree if isinstance(tree, str) else f"<{tree[0]}>{''.join(map(as_html, tree[1]))}</{tree[0]}>"


def counted(tree):
    """(characters, in links, tags, link tags) within an element, straight from the tree."""
    if isinstance(tree, str):
        return len(tree.replace(" ", "")), 0, 0, 0
    parts = [counted(part) for part in tree[1]]
    chars, links, tags, link_tags = (sum(p[i] for p in parts) for i in range(4))
    tags += sum(not isinstance(part, str) for part in tree[1])
    return (chars, chars, tags, tags + 1) if tree[0] == "a" else (chars, links, tags, link_tags)


def test_densities_equal_a_plain_recursion():
    rng = random.Random(8)
    for _ in range(60):
        tree = random_tree(rng)
        body_chars, body_links, *_ = counted(tree)
        expected = []

        def density(node):
            chars, links, tags, link_tags = counted(node)
            plain = chars / max(links, 1) * max(tags, 1) / max(link_tags, 1)
            base = math.log(chars / max(chars - links, 1) * links + body_links / body_chars * chars + math.e)
            return chars / max(tags, 1) * max(math.log(plain), 0) / base

        def visit(node):
            inner = [part for part in node[1] if not isinstance(part, str)]
            expected.append((density(node), sum(map(density, inner))))
            for part in inner:
                visit(part)

        visit(tree)
        own, sums, *_ = densities(Page(as_html(tree)))
        assert [x for pair in zip(own[1:], sums[1:]) for x in pair] == pytest.approx([x for pair in expected for x in pair])
