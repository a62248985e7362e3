"""Main text of made-up pages."""

import pytest

from retailflow.llm.pages import main_text, tag_weights

ARTICLE = "<article><h1>Title</h1><p>Some words of text.</p></article>"
TEXT = "Title\nSome words of text."


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="has-sidebar">{ARTICLE}</body>',
        f'<html class="no-sidebar"><body><main id="menu">{ARTICLE}</main></body></html>',
        f'<body><div class="layout with-sidebar"><div>{ARTICLE}</div><div class="sidebar">Other</div></div></body>',
        f'<body>{ARTICLE.replace("<article>", "<article class=no-comments>")}</body>',
        f'<body><form id="page">{ARTICLE}</form></body>',
        f'<body>{ARTICLE}<div class="comments"><article class="comment">A reply that is longer than all of the text</article></div></body>',
        f'<body><div class="promo"><article>Buy</article></div>{ARTICLE}</body>',
        '<body><div class="has-sidebar"><main><h1>Title</h1><p>Some words of text.</p></main></div></body>',
        '<body><div class="has-sidebar"><h1>Title</h1><p>Some words of text.</p><div class="sidebar">Other</div></div></body>',
    ],
)
def test_wrappers_named_after_asides_stay(page):
    assert main_text(page, {}) == TEXT


def test_less_than_signs_are_text():
    page = "<article><p>if x < 5 then y <= 3 <b>or</b> 1<2</p><!-- a < b --><p>end <</p></article>"
    assert main_text(page, {}) == "if x < 5 then y <= 3 or 1<2\nend <"


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p>First.</p><p class="a"">Second words here.</p><p class="b">Third.</p></article>', "First.\nSecond words here.\nThird."),
        ("<article><p title=don't>First.</p><p title='it is'>Second > first.</p></article>", "First.\nSecond > first."),
        ('<article><p>First.</p><a title="x > y" href=/a/>link</a></article>', "First.\nlink"),
        ('<article><div class="share-price">Up by 3</div><div class="share-buttons">Send</div><div class="post comments">Nice</div></article>', "Up by 3"),
    ],
)
def test_attributes(page, text):
    assert main_text(page, {}) == text


def test_weights_choose_the_region_of_pages_without_an_article():
    menu = "<ul>" + "<li><a href=/x>Some place</a></li>" * 6 + "</ul>"
    story = "<h1>Title</h1>" + "<p>Many words of a story about boats and harbours.</p>" * 5
    weights = tag_weights([f"<body><div>{menu}</div><article>{story}</article><div>{menu}</div></body>"] * 20)
    assert weights["li"] > 1 and not weights.get("p")
    found = main_text(f"<body><div>{menu}</div><div>{story}</div><div>{menu}</div></body>", weights)
    assert found == "\n".join(["Title", *["Many words of a story about boats and harbours."] * 5])
