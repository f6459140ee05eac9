"""The main text of invented pages, with and without a marked article."""

import pytest

from restledger.llm.page_text import extract_text, main_text

PROSE = "The river rose in the night, slowly at first, and by dawn it had reached the lower road, the mill and the old bridge."
MORE = "People carried chairs, books and clocks upstairs, while the water, brown and quiet, went on rising until noon."
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News of the whole wide world, and more</a></li></ul>'
TEXT = f"High water\n{PROSE}\nA short line.\n{MORE}"
BODY = f"<h1>High water</h1><p>{PROSE}</p><p>A <b>short</b>\n  line.</p><p>{MORE}"


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>x</title><style>p{{}}</style></head><body><nav>{LINKS}</nav><article>{BODY}</article><footer>&copy; us</footer></body></html>",
        f"<body><div class='page-header'>Site</div><div id=content>{BODY}</div><div class='sidebar'><p>{PROSE}</p></div></body>",
        f"<body class='with-sidebar'><div class='wrap has-menu'>{LINKS}<div class='post'>{BODY}</div></div><script>if (a < b) '<p>{PROSE}</p>'</script>",
        f"<main><article>{BODY}<div class='share'><p>Share this, with all, of your friends</p></div></article>"
        f"<section id='comments'><h2>Comments</h2><p>{PROSE} {PROSE}</p><p>{MORE} {MORE}</p><p>{PROSE}</p></section></main>",
        f"<div class='cookie-notice'><p>We use cookies, as all do, to serve you better.</p></div><form><p>Sign up, today, for all our news</p><input name=q></form>"
        f"<div>{BODY}</div><div role='complementary'><p>{MORE}</p></div><aside><p>{MORE}</p></aside>",
        f"<div><section><h1>High water</h1><p>{PROSE}</p><p>A short line.</p></section><section><p>{MORE}</p></section></div>",
        f"<!-- <p>hidden</p> --><article title='a > b'><header><h1>High water</h1></header><p>{PROSE}<p>A short&nbsp;line.<br><p>{MORE}<div style='display: none'>no</div></article>",
    ],
)
def test_furniture_goes_and_every_block_of_the_text_stays(page):
    assert main_text(page) == TEXT


def test_references_and_plain_text():
    assert main_text("Tom &amp; Ann &lt;3 &#8364;5, a < b") == "Tom & Ann <3 €5, a < b"
    assert main_text(f"<nav>{LINKS}</nav>") == ""
    assert main_text("<p>never closed <a href='x") == "never closed <a href='x"


def test_deep_and_broken_pages_end():
    assert main_text("<div>" * 50_000 + PROSE) == PROSE
    assert main_text("<b>" * 50_000 + PROSE + "</i>" * 50_000) == PROSE
    assert main_text(f"<article><p>{'word, ' * 200_000}</p></article>") == ("word, " * 200_000).strip()


def test_every_row_is_kept(spark):
    rows = [(1, f"<p>{PROSE}</p>", "u", "old"), (1, f"<p>{PROSE}</p>", "u", "old"), (2, None, None, "old"), (None, "", "v", "old")]
    out = extract_text(spark.createDataFrame(rows, "page_id long, html string, url string, text string"))
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(1, "u", PROSE, len(PROSE))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=repr)
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).collect() == []
