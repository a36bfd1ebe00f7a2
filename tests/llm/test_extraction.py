"""Tests for main text extraction from synthetic HTML pages, with and without semantic markup."""

import pytest
from pyspark.sql.functions import regexp_replace

from cartlake.llm.extraction import extract_main_text
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, make_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
PROSE = " ".join(
    ["The river rose in the night, and by morning it was at the door of the mill."] * 3
)
GERMAN_PROSE = " ".join(
    ["Der Müller ist mit dem Boot in die Stadt gefahren, und er ist nicht zu sehen."]
    * 3
)
MEDIUM = (
    "It was the worst flood that the people of the valley had seen in a hundred years."
)
TERSE = "Rescue crews evacuated forty households overnight; engineers inspected bridges, culverts, dams."
KEYWORDS = " ".join(["cheap flights hotels deals discount coupons"] * 3)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News and weather</a></ul>'

CASES = {
    "bare page": (
        f"{LINKS}<div>Sign in</div><h1>Flood</h1><p>{PROSE}<p>It fell.<p>{GERMAN_PROSE}</p><p>Print</p><p>{KEYWORDS}<p>© Mill",
        ["Flood", PROSE, "It fell.", GERMAN_PROSE],
    ),
    "short block between bad ones": (
        f"<p>{PROSE}</p>{LINKS}<p>More</p>{LINKS}",
        [PROSE],
    ),
    "likely block beside a good one": (
        f"<p>{PROSE}<p>So.<p>{MEDIUM}<p>Top</p>{LINKS}",
        [PROSE, "So.", MEDIUM],
    ),
    "likely block on its own": (
        f"<p>{PROSE}</p>{LINKS}<p>{MEDIUM}</p>{LINKS}",
        [PROSE],
    ),
    "brief page": (f"{LINKS}<p>{MEDIUM}</p>{LINKS}", [MEDIUM]),
    "prose that is mostly a link": (
        f'<p>{PROSE}</p><p><a href="/x">{GERMAN_PROSE}</a></p>',
        [PROSE],
    ),
    "furniture of every kind": (
        f"""<header><p>{GERMAN_PROSE}</header><div id="cookie-notice"><div>{GERMAN_PROSE}</div><p>{GERMAN_PROSE}</div>
        <div class="page has-sidebar"><p>{PROSE}</p><aside>{GERMAN_PROSE}</aside><form><p>{GERMAN_PROSE}</p></form></div>
        <section class="comments"><article><p>{GERMAN_PROSE}</p></article></section><p hidden>{GERMAN_PROSE}<footer>{GERMAN_PROSE}""",
        [PROSE],
    ),
    "declared article": (
        f"""<p>{GERMAN_PROSE}</p><article><header><h1><a href="/self">Flood</a></h1></header><p>{KEYWORDS}</p>
        <p class="ad">Buy<p>Brief.</p><div class="ad">Buy</div><p>{PROSE}</p>{LINKS}<p>More</p>{LINKS}</article>""",
        ["Flood", KEYWORDS, "Brief.", PROSE],
    ),
    "sentences without stop words between good ones": (
        f"<p>{PROSE}<p>{TERSE}<p>{GERMAN_PROSE}",
        [PROSE, TERSE, GERMAN_PROSE],
    ),
    "article in a plain division": (
        f"""{LINKS}<div>{GERMAN_PROSE}</div><div><h1>Flood</h1><p>{TERSE}<p>{PROSE}<p>The end</div>
        <div><div><p>Ann<p>{GERMAN_PROSE}</div><div><p>Bob<p>{GERMAN_PROSE}</div></div>""",
        ["Flood", TERSE, PROSE, "The end"],
    ),
    "title apart from the body": (
        f"{LINKS}<div><h1>Flood</h1><p>{MEDIUM}</div><div><p>{PROSE}<p>{GERMAN_PROSE}<p>{TERSE}<p>So.</div><p>Print</p>",
        ["Flood", MEDIUM, PROSE, GERMAN_PROSE, TERSE, "So."],
    ),
    "division around the whole page": (
        f"<div><h1>Flood</h1><p>{PROSE}<p>Print<p>{KEYWORDS}<p>© Mill</div>",
        ["Flood", PROSE],
    ),
    "comments known by their heading": (
        f"<article><h1>Flood</h1><h4>2 comments</h4><p>{PROSE}<h3>Comments (2)</h3><p>{GERMAN_PROSE}<p>{GERMAN_PROSE}</article>",
        ["Flood", "2 comments", PROSE],
    ),
    "names in camel case": (
        f'<div class="hasSidebar"><p>{PROSE}<div id="cookieBar">{GERMAN_PROSE}</div></div>',
        [PROSE],
    ),
    "form around the whole page": (
        f"<form>{LINKS}<div><h1>Flood</h1><p>{PROSE}</div>{LINKS}</form>",
        ["Flood", PROSE],
    ),
    "nothing but a form": ("<form><h1>Sign in</h1><p>Enter your name.</p></form>", []),
    "main inside a form": (
        f"<form>{LINKS}<main><p>Brief.</p></main></form>",
        ["Brief."],
    ),
    "scripts, styles and comments": (
        '<article><script>a = "</p>" < 1</script>One<!-- <p>no --><STYLE>p {}</STYLE> <i title="a > b">two</i>',
        ["One two"],
    ),
    "references and white space": (
        "<article><p> A&amp;amp;B\n\t&lt;b&gt; &#x1F600;&nbsp;caf&eacute; 1 < 2 <b>un</b>split </p>",
        ["A&amp;B <b> 😀 café 1 < 2 unsplit"],
    ),
    "line breaks": (
        "<article>one<br>two<br> <br/>three <button>Like</button></article>",
        ["one two", "three"],
    ),
    "cut off": (f"<article><p>Kept &#{'9' * 5000};</div></b><a href='x", ["Kept �"]),
    "very long and deep": ("<article>" + f"<div><p>{PROSE}" * 20_000, [PROSE] * 20_000),
    "nothing but menus": (LINKS, []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = make_df(
        spark,
        [(i, name, html) for i, (name, (html, _)) in enumerate(CASES.items())],
        PAGES_SCHEMA,
    )
    return {
        url: rest
        for _, url, *rest in collect_rows(
            extract_main_text(with_clashing_columns(pages))
        )
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    expected = "\n\n".join(CASES[name][1])
    assert extracted[name] == [expected, len(expected)]


def test_extracts_sample_pages_without_semantic_markup(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    plain_html = regexp_replace(
        "html", r"<(/?)(article|aside|div|footer|header|main|nav)\b[^>]*>", "<$1div>"
    )
    unchanged = extract_main_text(pages.withColumn("html", plain_html)).intersectAll(
        extract_main_text(pages)
    )
    assert unchanged.count() >= 0.95 * pages.count()


def test_handles_duplicates_null_keys_and_empty_input(spark):
    pages = make_df(spark, [(None, None, "<main>Hi")] * 2, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS n_chars"
    )
    assert_rows(extract_main_text(pages), [(None, None, "Hi", 2)] * 2)
    assert_rows(extract_main_text(pages.limit(0)), [])
