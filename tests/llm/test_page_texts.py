"""Page extraction: markup as browsers read it, parts that are left out, and the best region."""

import random
import time

import pytest

from courtside.llm import html


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p title=it's>two</p><p>three</p>", "two\n\nthree"),
        ('<p>see <a href="x"">this</a></p>', "see this"),
        ('<p title="a > b">one', "one"),
        ('<p title="never closed>one</p><p>two', "one\n\ntwo"),
        ('<p>one</p><div class="box ad">Buy</div><div id="c7" class="comments">No</div><p>two', "one\n\ntwo"),
        ('<div data-id="comments">one</div>', "one"),
        ('<article class="share-price">Prices rose</article>', "Prices rose"),
        ('<div class="share-price">Prices rose</div><div class="commentList">No</div><div class="ad-300x250">Buy</div>', "Prices rose"),
        ('<article>one<article class="comment">No</article></article>', "one"),
        ('<body class="sidebar"><p>one<span class="ad"><b>Buy</b></span> two', "one two"),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a\n\nb\n\nc\n\nd"),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "a\n\nb\n\nc\n\nd"),
        ("one <svg/>two <svg><path d='M'/><text>No</text></svg>three", "one two three"),
        ("one<select><option>No<option>No</select> two<button><b>No</button> three <x-y>four</x-y>", "one two three four"),
        ("<!-->one<!-- > No --> two<!DOCTYPE x> &lt;b&gt; 1 < 2", "one two <b> 1 < 2"),
        ("<script>No('</p>')</script >one</b></i></div> two<style>No", "one\n\ntwo"),
        ("", ""),
        ("<", "<"),
    ],
)
def test_pages_read_as_browsers_read_them(monkeypatch, page, expected):
    monkeypatch.setattr(html, "PLAIN_TAG", 0.0)
    assert html.main_text(page, {}) == expected


def test_best_region_equals_all_regions():
    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.randint(-4, 4) for _ in range(draw.randrange(12))]
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1)]
        assert sum(scores[html.best_region(scores)]) == max(every, default=0)


@pytest.mark.parametrize("part", ["<li>x ", "<div>x ", "<i>x ", "<b><div>", "<div></span>", "</b>", "<!", '<a b="', "<svg>", "<p a='x "])
def test_time_grows_with_the_page(part):
    start = time.process_time()
    html.main_text(part * 100_000, {})
    assert time.process_time() - start < 20
