"""Tests for HTML parsing, text cleaning and stemming. All HTML and text samples are synthetic."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql.functions import array, col

from storytide.functions.markup import decode_references, paragraph_text, paragraphs
from storytide.functions.text import (
    LETTERS,
    LETTERS_AND_DIGITS,
    clean_text,
    keep_characters,
    words,
)
from storytide.operators import stemming
from tests import plain_python
from tests.made_up import make_df


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(col("text"))).collect())


def stems(spark, tokens) -> dict:
    df = make_df(spark, "token string", [(token,) for token in tokens]).repartition(4)
    return dict(stemming.with_stems(df).collect())


def test_paragraphs_handles_malformed_html(spark):
    cases = {
        None: None,
        "": [],
        "no markup": [],
        "<pre>a</pre><picture>b</picture>": [],
        "out<P CLASS='x'>a</P>out<p\n>b": ["a", "b"],
        "<p>a<p>b</div>c<p></p>": ["a", "b", ""],
        "<p>a</ARTICLE>x<p>b</section >x<p>c</body>x": ["a", "b", "c"],
        "<p>a</pre>b<br>c<b>d</b></p>": ["abcd"],
        "<p>1 < 2</p><p>3 > 2</p>": ["1 < 2", "3 > 2"],
        "<p>1 < 2 and 3 > 2</p>": ["1  2"],
        "<p>a<!-- <p>x</p> -->b</p>": ["ab"],
        '<p>a<SCRIPT a="1">"</p><p>x <!--"</script >b<style>p{}</style>c': ["abc"],
        "<p>a<script>never closed</p><p>b</p>": ["a"],
        "<p>a<!-- never closed</p><p>b</p>": ["a"],
        "<p>a<scripted>b</scripted></p>": ["ab"],
        "<p> $1 \\ \r\n</p>": [" $1 \\ \r\n"],
    }
    assert apply_to_texts(spark, paragraphs, cases) == cases


def test_paragraph_text_includes_empty_paragraphs(spark):
    cases = {None: None, "": "", "<p>a</p><p></p><p>&lt;b&gt;</p>": "a  <b>"}
    assert apply_to_texts(spark, paragraph_text, cases) == cases


def test_long_and_pathological_bodies_are_not_truncated(spark):
    cases = {
        "<p>" + "<b>word</b> " * 50_000 + "end": "word " * 50_000 + "end",
        "<p>" + "<" * 200_000: "<" * 200_000,
        "<!--" + "x" * 500_000 + "--><p>end": "end",
    }
    assert apply_to_texts(spark, paragraph_text, cases) == cases


def test_html_character_references_are_decoded_once(spark):
    cases = {
        "&amp;lt; &amp;amp;": "&lt; &amp;",
        "&#38;lt;": "&lt;",
        "a&nbsp;b &eacute;&Eacute; &mdash; &frac12;": "a\xa0b éÉ — ½",
        "&#233; &#x27; &#X1F4C8; &#0000000065; &#146;": "é ' 📈 A ’",
        "&#0; &#xD800; &#1114112; &#99999999999999999999; &#xFFFFFFFFFFFFFFFFF;": "� � � � �",
        "R&D; & && &; &#; &#x; &#1a; &amp &unknown; amp;": (
            "R&D; & && &; &#; &#x; &#1a; &amp &unknown; amp;"
        ),
        "lt; &": "lt; &",
    }
    assert apply_to_texts(spark, decode_references, cases) == cases


def test_clean_text_removes_matches_without_inserting_spaces(spark):
    cases = {
        None: None,
        "Up 5 points": "uppoints",
        "line\nfeed @some_one7 a@b.c": "linefeedac",
        "see https://example.com/a?b=1, http ahttpx": "seehttp a",
        " “Café” — ΟΔΟΣ\r\xa0📈 ": "caféοδος\r\xa0",
        "a \r": "a \r",
        " ": "",
    }
    assert apply_to_texts(spark, clean_text, cases) == cases


def test_clean_text_can_preserve_word_boundaries(spark):
    cases = {"Up 5 points\nnow  ": "up points now"}
    assert (
        apply_to_texts(spark, lambda text: clean_text(text, join_words=False), cases)
        == cases
    )


def test_clean_text_matches_python_reference_on_random_text(spark):
    fragments = [
        *"aZé市İß_@.’$7٣½📈 \t\n\r\xa0\u0301",
        "  ",
        "http",
        "HTTP",
        "ht",
        "tp",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    assert apply_to_texts(spark, clean_text, texts) == {
        text: plain_python.clean(text) for text in texts
    }


def test_words_are_split_only_on_unicode_whitespace(spark):
    cases = {
        None: None,
        "": [],
        "\ta\xa0b\r\u3000c\u200bd\x85市場\x1fe ": ["a", "b", "c\u200bd", "市場\x1fe"],
    }
    assert apply_to_texts(spark, words, cases) == cases


def test_character_filters_are_case_sensitive(spark):
    def apply_both_filters(text):
        return array(
            keep_characters(text, LETTERS), keep_characters(text, LETTERS_AND_DIGITS)
        )

    cases = {"Up 4.5% now": ["pnow", "p45now"], "É\n": ["", ""], None: [None, None]}
    assert apply_to_texts(spark, apply_both_filters, cases) == cases


def test_stemming_matches_known_stems(spark):
    pairs = """
        trading:trade traded:trade utilities:util news:news skies:sky dying:die caresses:caress
        ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi agreed:agre feed:feed hopping:hop
        hoping:hope luxuriated:luxuri innings:inning succeed:succeed cry:cri by:by say:say
        generously:generous communication:communic consignment:consign consistently:consist
        consolations:consol consolatory:consolatori consolingly:consol conspicuously:conspicu
        conspiracy:conspiraci conspirators:conspir constables:constabl constancy:constanc
        knackeries:knackeri knightly:knight knitting:knit knives:knive controlling:control
        relational:relat adoption:adopt analogies:analog yellow:yellow
    """
    cases = dict(pair.split(":") for pair in pairs.split())
    assert stems(spark, cases) == cases


def test_stemming_matches_python_reference_for_all_suffixes(spark):
    roots = "a y ay byy b hop hopp fall tr gener ars commun relat sess analo box éa 𠀀 𠀀a𠀁".split()
    suffixes = [
        *stemming.STEP_2_SUFFIXES,
        *stemming.STEP_3_SUFFIXES,
        *stemming.STEP_4_SUFFIXES,
    ]
    endings = [
        "",
        "s",
        "es",
        "ies",
        "ied",
        "us",
        "eed",
        "eedly",
        "ed",
        "ing",
        "ingly",
        "y",
        "e",
    ]
    tokens = set(
        map("".join, product(["", *roots], ["", "l", "logi", *suffixes], endings))
    )
    assert stems(spark, tokens) == {token: plain_python.stem(token) for token in tokens}
