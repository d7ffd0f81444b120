"""The namespace-aware path evaluation, on small documents written for the test."""

import pytest

from apertura.functions.xmlparse import Rule, extract_map
from apertura.functions.xpath import CompiledPath, UnsupportedPath, parse_document

XLINK = "http://www.w3.org/1999/xlink"
DOC = f"""<article xmlns:xlink="{XLINK}" xmlns:o="urn:other" xml:lang="pt" article-type="letter">
<front><journal-meta><issn pub-type="ppub">4321-7656</issn><issn pub-type="epub">5555-1111</issn></journal-meta>
<article-meta><article-id pub-id-type="doi">10.1/x</article-id>
<title-group><article-title>Carta <italic>ao</italic> editor &amp; mais</article-title></title-group>
<permissions><license xlink:href="http://a/licenses/by/4.0/" o:href="X" href="Y"><p>text</p></license>
<license xmlns:xl="{XLINK}" xl:href="http://b/licenses/by-nc/4.0/"/></permissions></article-meta></front></article>"""


def values(path, ns=None, doc=DOC):
    return CompiledPath(path, ns).values(parse_document(doc))


def test_text_first_and_all():
    assert values('/article/front/article-meta/article-id[@pub-id-type="doi"]/text()') == ["10.1/x"]
    assert values('/article/front/journal-meta/issn[@pub-type="ppub"]/text()') == ["4321-7656"]
    assert "".join(values("/article/front//article-title//text()")) == "Carta ao editor & mais"
    assert values("/article/front/article-meta/title-group/article-title/text()") == ["Carta ", " editor & mais"]


def test_attributes_and_elements():
    assert values("/article/@article-type") == ["letter"]
    assert values("/article/@xml:lang") == ["pt"]
    assert values("/article/front/article-meta/title-group/article-title") == ["Carta ao editor & mais"]
    assert values("/article/@missing") == []
    assert values("/nothing/text()") == []


def test_prefix_matches_by_namespace_uri_not_by_prefix():
    got = values("//permissions/license/@x:href", {"x": XLINK})
    assert got == ["http://a/licenses/by/4.0/", "http://b/licenses/by-nc/4.0/"]
    assert values("//permissions/license/@y:href", {"y": "urn:other"}) == ["X"]
    assert values("//permissions/license/@href") == ["Y"]
    assert values("//permissions/license/@z:href", {}) == []


def test_descendant_text_is_not_repeated_for_nested_matches():
    doc = "<a><b>1<b>2</b>3</b></a>"
    assert values("//b//text()", doc=doc) == ["1", "2", "3"]
    assert values("//b", doc=doc) == ["123", "2"]


def test_positional_predicate():
    doc = "<a><s><p>x</p><p>y</p></s><s><p>z</p></s></a>"
    assert values("/a/s/p[1]/text()", doc=doc) == ["x", "z"]


def test_unsupported_paths_are_refused():
    with pytest.raises(UnsupportedPath):
        CompiledPath("count(//a)")
    with pytest.raises(UnsupportedPath):
        CompiledPath("/a/following-sibling::b")
    with pytest.raises(UnsupportedPath):
        CompiledPath("//a | //b")
    assert CompiledPath('//a[@x="p|q"]/text()').element_path == './/a[@x="p|q"]'


def test_modes_and_first_line_wins():
    doc = parse_document(DOC)
    rules = [
        Rule(5, "title", 7, "/article/front//article-title//text()", {}, (1,)),
        Rule(6, "none0", 0, "/article/nothing/text()", {}, (1,)),
        Rule(7, "none1", 1, "/article/nothing/text()", {}, (1,)),
        Rule(8, "none4", 4, "/article/nothing/text()", {}, (1,)),
        Rule(9, "odd", 9, "/article/@article-type", {}, (1,)),
        Rule(10, "title", 2, "/article/@article-type", {}, (1,)),
        Rule(11, "other_dtd", 2, "/article/@article-type", {}, (2,)),
    ]
    got = dict(extract_map(rules, doc, 1))
    assert got == {"title": "Carta ao editor & mais", "none1": "", "none4": ""}
    assert extract_map(rules, doc, 3) is None
    assert extract_map(rules, doc, None) is None


def test_a_comment_or_instruction_ends_a_text_node():
    text = "<!-- before --><?pi a?><a><b>x<!--c-->y<?pi b?>z</b><!--d--><b>w</b></a><!-- after -->"
    doc = parse_document(text, nodes=True)
    assert CompiledPath("/a/b/text()").values(doc) == ["x", "y", "z", "w"]
    assert CompiledPath("/a//text()").values(doc) == ["x", "y", "z", "w"]
    assert CompiledPath("/a/b").values(doc) == CompiledPath("/a/*").values(doc) == CompiledPath("//*/b").values(doc) == ["xyz", "w"]
    assert CompiledPath("/a/b[2]/text()").values(doc) == ["w"]
