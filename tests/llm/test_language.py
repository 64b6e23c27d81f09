"""Tests for language identification. All pages and URLs are synthetic."""

import pytest

from tests.llm.samples import (
    SYLLABLES,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from watchbook.llm import pages
from watchbook.llm.corpus import pages_with_metadata
from watchbook.llm.language import fit_text_model, identify_language

TEXTS_SCHEMA = "doc_id long, text string, declared string, host string"
# This word is equally frequent in every language's training examples.
NEUTRAL_TEXT = "xoxo"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 80, lang)} {NEUTRAL_TEXT}", tag)
        for lang, tag in (("en", "en-GB"), ("de", "DE"), ("fr", "fr"))
        for n in range(40)
    ]
    return fit_text_model(
        documents(spark, [*rows, (0, None, "en"), (1, "unlabelled", None)])
    )


def test_identifies_language_of_held_out_texts_and_edge_cases(spark, model):
    rows = [
        (lang, generate_text(f"new{n}", 8, lang), None, None)
        for lang in SYLLABLES
        for n in range(50)
    ]
    rows += [
        ("fr", generate_text("long", 300_000, "fr"), "de", "site.example.de"),
        rows[0],
    ]
    unknown_texts = (
        None,
        "",
        " 12 !? ",
        "Это текст на другом языке",
        "日本語の文章です",
    )
    rows += [("und", text, "en", "") for text in unknown_texts]
    texts = table(spark, TEXTS_SCHEMA.replace("long", "string"), rows)
    input_df = with_conflicting_columns(texts, "language", "prior", "row", "vote")
    actual = records(
        identify_language(input_df, model, ["doc_id", "language", "prior"])
    )
    assert len(actual) == len(rows) and {row["prior"] for row in actual} == {"clash"}
    for row in actual:
        assert (row["language"], row["kept"]) == (row["doc_id"], row["doc_id"] != "und")


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    def make_site_rows(host, lang, declared=None):
        return [
            (None, generate_text(f"{host}{n}", 30, lang), declared or lang, host)
            for n in range(60)
        ]

    site_rows = make_site_rows("a.one.example", "fr") + make_site_rows(
        "b.two.example", "en"
    )
    site_rows += make_site_rows("template.three.example", "de", declared="en")
    cases = [
        (1, NEUTRAL_TEXT, None, "a.one.example"),
        (2, NEUTRAL_TEXT, None, "new.one.example"),
        (3, NEUTRAL_TEXT, None, "unseen.example.de"),
        (4, NEUTRAL_TEXT, "en-US", None),
        (5, NEUTRAL_TEXT, "en", "template.three.example"),
        (6, NEUTRAL_TEXT, "tlh", None),
    ]
    predictions = identify_language(
        table(spark, TEXTS_SCHEMA, site_rows + cases), model, accepted=["fr", "en"]
    )
    actual = {row["doc_id"]: row for row in records(predictions)}
    assert [actual[n]["language"] for n in range(1, 6)] == [
        "fr",
        "fr",
        "de",
        "en",
        "de",
    ]
    assert [n for n in range(1, 7) if actual[n]["kept"]][:2] == [1, 2]
    assert (
        not actual[5]["kept"]
        and not actual[6]["kept"]
        and actual[6]["probability"] < 0.5
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_text_model(
        documents(spark, [(1, "same words", "nn"), (2, "same words", "nb")])
    )
    (row,) = records(
        identify_language(
            table(spark, TEXTS_SCHEMA, [(1, "same words", None, None)]), tied_model
        )
    )
    assert (row["language"], row["kept"]) == ("nb", False)


def test_extracts_page_text_and_metadata(spark):
    body = "<script>a = '</p>'</script><nav>Menu</nav><!-- x --><p>1 < 2 &amp;lt; <b>b</b>ig<style>"
    page_rows = [
        (
            1,
            "HTTPS://me@WWW.Shop.Example.co.uk:8080/News/1?q=/x/",
            f"<html a LANG='pt-BR'>{body}",
        ),
        (
            2,
            "http://192.0.2.7/page",
            '<meta content="de" http-equiv="Content-Language">',
        ),
        (3, "not an address", ""),
        (4, None, None),
    ]
    metadata_df = pages_with_metadata(table(spark, "pages", page_rows))
    actual = metadata_df.select(
        "*", pages.extract_domain("host"), pages.extract_tld("host")
    ).collect()
    assert actual[0].text.split() == ["1", "<", "2", "&lt;", "big"]
    assert [row[2:] for row in actual] == [
        ("pt", "shop.example.co.uk", "news", "example.co.uk", "uk"),
        ("de", "192.0.2.7", "", "192.0.2.7", None),
        (None, None, "", None, None),
        (None, None, None, None, None),
    ]


def test_decodes_html_entities_once_and_keeps_custom_element_text(spark):
    unchanged = "R&D && &nosuch; &#; &#0; &#xD800; &#x110000; &#xFFFFFFFF; &#123456789012; &amp &"
    expected = {
        "&Eacute;t&eacute;&nbsp;&#1069;&#x442;&#X43E; &#128512;&apos;": "Été Это 😀'",
        "&amp;#65; &#38;lt; &lt;b&gt;": "&#65; &lt; <b>",
        "<nav-card>One</nav-card> two<nav class=a>Menu</nav>three": "One two three",
        unchanged: unchanged,
        "": "",
        None: None,
    }
    html_df = table(spark, "html string", zip(expected))
    assert (
        dict(html_df.select("html", pages.extract_main_text("html")).collect())
        == expected
    )
