"""Broken pages, made up for the test, keep their text."""

import pytest

from wardline.llm.main_text import page_blocks


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<html><head><title>T</title><p>One</p><p>Two</p>", ["One", "Two"]),
        ("<html><head><noscript><img src=x></noscript><title>T</title></head><body>One</body>", ["One"]),
        ("<body><button>Menu<p>One</p><p>Two</p></body>", ["One", "Two"]),
        ("<body><button><div>Menu</div></button><p>One</p></body>", ["One"]),
        ("<p>un<img src=x>broken</p>", ["unbroken"]),
        ("", []),
    ],
)
def test_text_survives_unclosed_tags(html, texts):
    assert [text for _, text, _ in page_blocks(html)] == texts
