"""Reading the blocks of well-formed and broken pages, all made up for the tests."""

import time

import pytest

from shelfscope.llm.html_text import page_blocks


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("", []),
        ("<p title=it's>Hello, it's me</p>", ["Hello, it's me"]),
        ("<button>Menu<article><p>Text</p></article>", ["Text"]),
        ("a <button><div>x</div></button> b<p>c", ["a b", "c"]),
        ('<p>a <a href="x>link</a> more</p><p class="y">last</p>', ["a link more", "last"]),
        ('<p>a <a href="x>link</a> more</p>', ["a link more"]),
        ('<a title="a > b">t</a>', ["t"]),
        ("<object>kept<p>x", ["kept", "x"]),
        ("<script>if (a<b) '</p>'</script><p>1 < 2 &amp; 3\n > 2</p>", ["1 < 2 & 3 > 2"]),
        ("whole text, cut off <a hre", ["whole text, cut off"]),
    ],
)
def test_texts_of_blocks(html, texts):
    assert [block.text for block in page_blocks(html)] == texts


@pytest.mark.parametrize("part", ['<a "', '<a x="', '<a x=">"', "<a x='>\"", "<div>x", "<b><p>", "<template>", "<button>", "<option>a", "<!", "</b>"])
def test_a_megabyte_of_broken_markup_takes_seconds(part):
    start = time.monotonic()
    page_blocks(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 30
