"""Main texts of pages whose articles have short blocks or misleading class names."""

from __future__ import annotations

import pytest

from cartwise.llm.extraction import main_text

PARAGRAPH = "<p>" + "Some words, and then a few more of them. " * 10 + "</p>"
MENU = "<ul>" + "<li><a href='/'>Menu entry</a></li>" * 6 + "</ul>"


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_short_blocks_of_an_article_stay(wrapper):
    items = [f"short item number {i} of the list" for i in range(8)]
    cells = [f"cell {i}" for i in range(6)]
    page = (f"<body>{MENU}<{wrapper}>{PARAGRAPH * 5}<ul>"
            + "".join(f"<li>{item}</li>" for item in items)
            + "</ul><p><a href='/x'>A linked line</a></p><table><tr>"
            + "".join(f"<td>{cell}</td>" for cell in cells)
            + f"</tr></table>{PARAGRAPH * 5}</{wrapper}>{MENU}</body>")
    found = main_text(page).split("\n\n")
    assert [t for t in found if not t.startswith("Some")] == [*items, "A linked line", *cells]


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "layout sidebar"])
def test_a_wrapper_named_like_boilerplate_keeps_its_article(name):
    page = (f"<body><div class='{name}'><h1>Title</h1>{PARAGRAPH * 3}"
            f"<div class='comments'>{PARAGRAPH.replace('Some', 'Other')}</div></div></body>")
    found = main_text(page)
    assert found.startswith("Title") and found.count("Some") == 30 and "Other" not in found
