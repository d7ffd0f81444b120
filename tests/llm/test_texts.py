"""Operators on single texts against the tokenizer library, regular expressions and hand-written pages."""

import collections
import os
import random
import re
import time

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from apertura.llm import chat, pages, quality, tokens

ODD = ["", " ", None, "aaaaaaaaaa aaa", "<|startoftext|>Hi<|endoftext|>", "ΑΣ Σ ΣΑΣ", "İstanbul é ẞ ﬁ", "a\x1cb\x85c d",
       "it's I'LL we'Ve 12345 ½ ٣ 中文字 😀😀!!", "\x00\x01 !!!!!!!!!!!", "x " * 3000, "one two three four five " * 4 + "\n\nb\nb"]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(sf001 + "/documents.parquet").select("text").limit(300).collect()
    return [r[0] for r in rows] + ODD


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert tokens.merger(path).counts(pa.array(texts)).tolist() == want


def _quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures(texts):
    found = quality.measures(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(found[n].tolist() for n in names))) == [_quality(t or "") for t in texts]


def test_longest_repeat_and_verdict(spark):
    clean = " ".join(f"word{i}" for i in range(400))
    quoted = clean + " " + " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, clean, 0), (2, quoted, 0), (3, None, 0), (4, "short", 0)], "doc_id long, text string, kept int")
    rows = {r.doc_id: r for r in quality.document_quality(docs).collect()}
    assert {i: (r.longest_repeat, r.base_failed, r.kept) for i, r in rows.items()} == {
        1: (0, False, True), 2: (20, False, True), 3: (0, True, False), 4: (0, True, False)}
    assert [r.doc_id for r in quality.good_documents(docs).collect()] == [1, 2]
    longer = clean + " " + " ".join(f"word{i}" for i in range(30))  # over a twentieth of its words in one repeat
    assert quality.good_documents(spark.createDataFrame([(longer,)], "text string")).count() == 0


def test_escapes_are_reversible_and_leave_no_mark():
    random.seed(1)
    parts = ["<", "s>", "/", "\\", "[", "INST]", "]", ">>", "ROLE]", "a", *chat.MARKS]
    for _ in range(20_000):
        text = "".join(random.choice(parts) for _ in range(random.randint(0, 8)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text and not any(m in escaped for m in chat.MARKS)


def test_chat_turns_round_trip():
    codec = chat.codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # made-up turns, one of which tries to close itself
    for role, text in [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]"), ("system", ""), ("", "x"), ("[ROLE]tool", "é😀\n")]:
        ids, mask = codec.encode_turn(role, text)
        assert codec.decode_turn(ids) == (role, text)
        assert codec.text(ids[mask == 1]) == (text if role == "assistant" else "")


def test_main_text_without_semantic_markup():
    # made-up pages of one host
    page = ("<body class='has-sidebar'><div class=ad>buy</div><div id=top>Start | News</div><p>Hello <b>w</b>orld&nbsp;&amp; co<br>x</p>"
            "<div class='reader-comments'><p>nice</p></div><p>Imprint</body>")
    other = "<body><div id=top>Start | News</div><p>Other</p><p>Imprint</body>"
    lines = pages.text_lines
    assert pages.main_text(lines(page), lines(other)) == "Hello world & co x"
    assert pages.main_text(lines(page), lines(page)) == "Start | News\n\nHello world & co x\n\nImprint"


def test_an_article_keeps_lines_that_another_shares(spark):
    html = "<nav>Menu {0}</nav><article><header><h1>Title</h1></header><p>Same</p><aside>See {0}</aside><p>Own {0}</article><footer>F</footer>"
    rows = [(i, f"http://a.example/x/{i}", html.format(i)) for i in range(3)] + [(3, None, None), (4, "odd", "")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**{i: f"Title\n\nSame\n\nOwn {i}" for i in range(3)}, 3: "", 4: ""}


def test_the_comparison_decides_on_pages_with_articles():
    # made-up pages of one host
    def text(html, *others):
        return pages.main_text(pages.text_lines(html), *map(pages.text_lines, others))

    # the text in a plain element, teasers in a sidebar and in another plain element
    page = "<div>Long text {0}</div><aside><article><p>Teaser {0}</article></aside><div><article><p>Top story</article></div>"
    assert text(page.format(1), page.format(2)) == "Long text 1"
    # repeated lines inside a main or article element
    page = "<main><div>Sign up</div><article><h1>Title</h1><p>Own text {0}</p><div>Rate this</div></article><p>All rights reserved</main>"
    assert text(page.format(1), page.format(2)) == "Title\n\nOwn text 1"


def test_copies_and_single_pages_keep_their_article():
    # made-up pages of one host
    def text(html, *others):
        return pages.main_text(pages.text_lines(html), *map(pages.text_lines, others))

    body = "A sentence of the text. " * 9
    page = "<div>Menu</div><div>{0} views</div><main><p>{1}</p></main>"
    copy, different = page.format(2, body), page.format(3, "Something else")
    assert text(page.format(1, body), copy, different) == f"1 views\n\n{body.strip()}"
    assert text(page.format(1, body), copy, copy) == f"1 views\n\n{body.strip()}"
    assert text(page.format(1, body)) == body.strip()
    assert text(f"<div>Skip</div><div class='with-sidebar'><nav>Menu</nav><article><p>{body}</article></div>", different) == f"Skip\n\n{body.strip()}"


def test_neighbours_are_found_across_tasks(spark):
    # made-up pages of one host, about one for each task
    rows = [(i, f"http://a.example/{i}", f"<div>Menu</div><div>Text {i}</div>") for i in range(8)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.page_id, r.text) for r in found) == [(i, f"Text {i}") for i in range(8)]


def test_shared_lines_are_a_longest_common_subsequence():
    random.seed(2)
    for _ in range(300):
        a, b = ([random.choice("abcd") for _ in range(random.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        assert len(pages.shared_lines(a, b)) == best[-1][-1]


def test_left_out_end_tags_lose_no_text():
    # made-up pages that leave out end tags which HTML doesn't ask for
    text = lambda html: pages.main_text(pages.text_lines(html))
    assert text("<head><title>T</title><meta charset=utf-8><p>One<p>Two") == "One\n\nTwo"
    assert text("<head><script>x</script>Plain") == "Plain"
    assert text("<p>One<p class=ad>Buy<p>Two<div>Three</div>") == "One\n\nTwo\n\nThree"
    assert text("<ul><li>One<ul><li class=ad>Buy</ul><li class=ad>Buy<li>Two</ul><p>Three") == "One\n\nTwo\n\nThree"
    assert text("<table><tr><td class=ad>Buy<td>One<tr><th>Two</table><dl><dt class=ad>Buy<dd>Three</dl>") == "One\n\nTwo\n\nThree"


def test_marks_inside_sentences_and_anchors_keep_text():
    text = lambda html: pages.main_text(pages.text_lines(html))
    assert text('<p>See <a class="related">this study</a> for more</p><p><a class="share">Share</a></p>') == "See this study for more"
    assert text("<p>One <svg><path/></svg>line<script>x</script> here</p>") == "One line here"
    page = "<article><p>Intro</p><section id='search-results'><p>Found</p></section><div id='comments'><p>Nice</p></div></article>"
    assert text(page) == "Intro\n\nFound"


def test_repeated_lines_are_aligned_in_little_time():
    random.seed(7)
    a, b = ([random.choice(("yes", "no", "maybe")) for _ in range(12_000)] for _ in range(2))
    start = time.monotonic()
    assert len(pages.shared_lines(a, b)) > 8000
    assert time.monotonic() - start < 10
