"""Tests for HTML template inference and main content extraction. All pages are synthetic."""

import html
import json
import re

import pytest
from hypothesis import given, settings, strategies
from tests.llm.samples import generate_text
from tillmart.llm import queries
from tillmart.llm.html_outline import PAGE_END, Outline
from tillmart.llm.html_templates import WHOLE_PAGE, Placement, Template

HTML_FRAGMENTS = [
    *"<>/='\" &#x",
    "p",
    "li",
    "td",
    "<article>",
    "</",
    "<h1>",
    "<b",
    "<!--",
]
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "bare\n text &amp;amp; &#233;&nbsp;&lt;b&gt; 1 < 2": "bare text &amp; é <b> 1 < 2",
    "<P>one<b>,<br>two<p>th<i>re</i>e</P><ul><li>a<li>b</ul>": "one,\ntwo\nthree\na\nb",
    "<title>t</title><script>x='</p>'</script><!-- <p>c --><p title='a>b'>kept<style>p{}": "kept",
    "<nav>m</nav><article><header><h1>Title</h1><p>by me</header><p>Body<span class=ad>buy</span></article>": (
        "Title\nBody"
    ),
    "<article><p>Body <a href=x>link</a><p><a href=y>all link</a><article>First!</article></article>": (
        "Body link\nall link"
    ),
    "<article>Body<section id='comments-3'><p>Nice</section><form>Name</form><p hidden>x</article>": "Body",
    "<form><div class='has-sidebar'><article>Body</article><aside><article>Long teaser</article></aside></div>": "Body",
    "<div class='cookie-notice'>We use cookies</div><main><p>Body<ul><li><a href=a>Next</a></ul></main><p>out": "Body",
    "<h1>Title</h1><div id=a><p>The long body of it all.<p>And more of that body.</div><div id=b>Aside</div>": (
        "Title\nThe long body of it all.\nAnd more of that body."
    ),
    "<footer>only furniture</footer>": "",
}


def make_non_semantic_page(paragraphs):
    """Build a page with no tags or attributes that distinguish boilerplate from the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div><div>Welcome to the site</div>{body}<div>{generate_text(0, 80)}</div></div>"


def test_template_rejects_unordered_overlapping_and_scattered_classes():
    template = Template(
        json.dumps(
            [
                {"number": n, "tokens": tokens}
                for n, tokens in enumerate([[1, 2, 3], [4, 5]])
            ]
        )
    )
    outer = {0: Placement((1, 2, 3), WHOLE_PAGE)}
    assert template.arrange([1, 4, 9, 5, 4, 5, 2, 3])[0] == {
        **outer,
        1: Placement((4, 5), (0, 1)),
    }
    for tokens in (
        [1, 4, 5, 5, 4, 2, 3],
        [1, 4, 2, 5, 3],
        [4, 1, 5, 2, 3],
        [1, 4, 5, 2, 4, 5, 3],
    ):
        assert template.arrange(tokens)[0] == outer


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<a ", "<b>", "</b>", "<p a='", "<!--", "<script>", "&#1", "1", "<h1>"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert Outline("<article>&#" + unit * 100_000).tokens[-1] == PAGE_END


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_start_and_end_tokens_are_balanced_for_any_markup(fragments):
    tag_tokens = [
        token for token in Outline("".join(fragments)).tokens if token % 2 == 0
    ]
    end_tokens = sorted(token for token in tag_tokens if token & PAGE_END)
    assert (
        sorted(token | PAGE_END for token in tag_tokens if not token & PAGE_END)
        == end_tokens
    )
