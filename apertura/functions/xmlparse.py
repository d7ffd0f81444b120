"""Arrow-batched XML work: well-formedness, rule extraction, places of elements, and their text.

Each function returns a scalar Arrow UDF.  Spark ships only the argument columns to the Python worker in Arrow
batches; every other column of the row stays in the JVM, so no join back is needed.  A document is parsed once per
UDF call, however many rules are evaluated on it.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apertura.functions.text import word_runs
from apertura.functions.xpath import CompiledPath, UnsupportedPath, parse_document

#: Where elements stand in a document: offset and length in UTF-8 bytes, and the namespaces declared around the element.
SPANS = T.MapType(
    T.StringType(),
    T.StructType().add("start", T.IntegerType()).add("length", T.IntegerType()).add("xmlns", T.StringType()),
)
_PA_SPANS = pa.map_(pa.string(), pa.struct([("start", pa.int32()), ("length", pa.int32()), ("xmlns", pa.string())]))

KX_TYPE = T.MapType(T.StringType(), T.StringType())
CHECK_TYPE = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("kx", KX_TYPE),
        T.StructField("kx_lines", T.MapType(T.StringType(), T.LongType())),
        T.StructField("elements", SPANS),
    ]
)
_PA_KX = pa.map_(pa.string(), pa.string())
_PA_LINES = pa.map_(pa.string(), pa.int64())

# Transducer modes of the rule table: how the selected nodes become one value.
FIRST_OR_NULL = (0, 2)
FIRST_OR_EMPTY = (1, 3)
ALL_JOINED = (4, 5, 6, 7)


@dataclass
class Rule:
    """One accepted extraction rule, ready for evaluation."""

    line_no: int
    jkey: str
    transducer: int | None
    xpath_str: str
    namespaces: dict = field(default_factory=dict)
    dtds: tuple = ()

    def __post_init__(self):
        try:
            self.compiled = CompiledPath(self.xpath_str, self.namespaces)
        except UnsupportedPath:
            # evaluated by Spark's built-in XPath instead (see apertura.operators.harvest.builtin_rule_values)
            self.compiled = None
        self.dtd_set = frozenset(self.dtds)


def rule_value(rule: Rule, doc: ET.Element, order=None) -> str | None:
    """The value one rule gives on a parsed document, by its transducer mode."""
    mode = rule.transducer
    if mode in FIRST_OR_NULL:
        vals = rule.compiled.values(doc, order)
        return vals[0] if vals else None
    if mode in FIRST_OR_EMPTY:
        vals = rule.compiled.values(doc, order)
        return vals[0] if vals else ""
    if mode in ALL_JOINED:
        return "".join(rule.compiled.values(doc, order))
    return None


def extract_map(rules: list[Rule], doc: ET.Element, dtd_id: int | None, lines: dict | None = None):
    """The metadata map of one document: rules whose DTD list holds ``dtd_id``, NULL values left out, the smaller
    line number winning a shared key.  None when no rule applies.  ``lines``, when given, receives the line number
    that set each key."""
    if dtd_id is None:
        return None
    applicable = [r for r in rules if dtd_id in r.dtd_set]
    if not applicable:
        return None
    out: dict[str, str] = {}
    for rule in applicable:
        if rule.jkey in out or rule.compiled is None:
            continue
        value = rule_value(rule, doc)
        if value is not None:
            out[rule.jkey] = value
            if lines is not None:
                lines[rule.jkey] = rule.line_no
    return list(out.items())


class _Found(Exception):
    """Every element is located: the rest of the document needn't be read."""


START_TAG = re.compile(rb"""<(?:[^>"']|"[^"]*"|'[^']*')*>""")


def element_spans(text: str) -> list[tuple[str, dict]]:
    """Where two elements stand in a well-formed document, by kind; missing ones are left out.

    ``abstract`` is the first one inside ``front``, ``license`` the first child of that name of the first ``permissions`` there.
    A fragment cut out of the text needs the namespaces that its surroundings declare, so they are kept with it."""
    data = text.encode()
    parser = expat.ParserCreate("utf-8")
    open_names: list[str | None] = []  # None for names in a namespace
    scopes: list[dict] = [{}]
    starts: dict[int, tuple[str, int, str]] = {}  # by depth
    found: dict[str, dict] = {}
    wanted = {"abstract", "license"}
    permissions = None  # depth of the first one

    def start(name: str, attributes: dict) -> None:
        nonlocal permissions
        around = scopes[-1]
        own = {k: v for k, v in attributes.items() if k == "xmlns" or k.startswith("xmlns:")}
        scope = {**around, **own} if own else around
        scopes.append(scope)
        plain = name if ":" not in name and not scope.get("xmlns") else None
        in_front = "front" in open_names
        open_names.append(plain)
        if not in_front:
            return
        if plain == "permissions" and permissions is None:
            permissions = len(open_names)
        child = permissions is not None and len(open_names) == permissions + 1
        if plain in wanted and (plain == "abstract" or child):
            wanted.discard(plain)
            declared = "".join(f" {k}={quoteattr(v)}" for k, v in around.items() if k not in own)
            starts[len(open_names)] = plain, parser.CurrentByteIndex, declared

    def end(_: str) -> None:
        nonlocal permissions
        depth = len(open_names)
        if depth in starts:
            kind, at, declared = starts.pop(depth)
            tag = START_TAG.match(data, at)
            stop = tag.end() if tag[0].endswith(b"/>") else data.index(b">", parser.CurrentByteIndex) + 1
            found[kind] = {"start": at, "length": stop - at, "xmlns": declared}
        if depth == permissions:
            permissions = -1
            wanted.discard("license")
        open_names.pop()
        scopes.pop()
        if not wanted and not starts:
            raise _Found

    parser.StartElementHandler, parser.EndElementHandler = start, end
    try:
        parser.Parse(data, True)
    except _Found:
        pass
    return list(found.items())


def cut_element(body: F.Column, kind: str, span: F.Column) -> F.Column:
    """An element as an XML fragment, cut out of its document by its span: nothing is parsed.  NULL without a span."""
    inside = F.substring(body.cast("binary"), span["start"] + len(kind) + 2, span["length"] - len(kind) - 1).cast("string")
    return F.concat(F.lit(f"<{kind}"), span["xmlns"], inside)


def document_check(rules: list[Rule] | None = None, locate: bool = False):
    """UDF ``(body, dtd_id) -> struct<well_formed, kx, kx_lines, elements>``.

    ``well_formed`` is NULL for a NULL body.  ``kx`` is computed only for well-formed bodies with a non-NULL
    ``dtd_id``; pass a NULL ``dtd_id`` to check well-formedness alone.  ``elements`` (see ``element_spans``) are
    located only with ``locate``.
    """
    rules = sorted(rules or [], key=lambda r: r.line_no)

    @F.arrow_udf(CHECK_TYPE)
    def check(body: pa.Array, dtd_id: pa.Array) -> pa.Array:
        well_formed, maps, set_by, elements = [], [], [], []
        for text, dtd in zip(body.to_pylist(), dtd_id.to_pylist()):
            if text is None:
                well_formed.append(None)
                maps.append(None)
                set_by.append(None)
                elements.append(None)
                continue
            try:
                doc = parse_document(text, nodes=True)
            except ET.ParseError:
                well_formed.append(False)
                maps.append(None)
                set_by.append(None)
                elements.append(None)
                continue
            well_formed.append(True)
            lines: dict = {}
            maps.append(extract_map(rules, doc, dtd, lines) if rules else None)
            set_by.append(list(lines.items()) if lines else None)
            elements.append(element_spans(text) if locate else None)
        return pa.StructArray.from_arrays(
            [pa.array(well_formed, pa.bool_()), pa.array(maps, _PA_KX), pa.array(set_by, _PA_LINES), pa.array(elements, _PA_SPANS)],
            names=["well_formed", "kx", "kx_lines", "elements"],
        )

    # one evaluation per row: Catalyst must not copy the parse into several operators
    return check.asNondeterministic()


def _first_in(doc: ET.Element, container: str, name: str, direct_child: bool = False):
    """First element ``name`` (no namespace) inside the first-matching ``container`` elements, in document order."""
    for box in doc.iter(container):
        if direct_child:
            for child in box:
                if child.tag == name:
                    return child
            return None
        for el in box.iter(name):
            if el is not box:
                return el
    return None


def element_text(kind: str):
    """UDF ``body -> string``: all text inside the first element of a kind (see ``_locate``)."""

    @F.arrow_udf(T.StringType())
    def text_of(body: pa.Array) -> pa.Array:
        out = []
        for text in body.to_pylist():
            el = _locate(kind, text)
            out.append(None if el is None else "".join(el.itertext()))
        return pa.array(out, pa.string())

    return text_of.asNondeterministic()


def _locate(kind: str, text: str | None):
    if text is None:
        return None
    try:
        doc = parse_document(text)
    except ET.ParseError:
        return None
    if kind == "abstract":
        return _first_in(doc, "front", "abstract")
    if kind == "license":
        permissions = _first_in(doc, "front", "permissions")
        if permissions is None:
            return None
        for child in permissions:
            if child.tag == "license":
                return child
        return None
    if kind == "any_license":
        return _first_in(doc, "front", "license")
    raise ValueError(kind)


def _part(person: ET.Element, name: str) -> str:
    return "".join(next(person.iter(name), ET.Element(name)).itertext()).strip()


def author_names(text: str | None) -> list[str] | None:
    """Given names and surname of each author in the front matter, in document order; authors without either are left out."""
    if text is None:
        return None
    doc = parse_document(text)
    people = {id(c): c for front in doc.iter("front") for c in front.iter("contrib") if c.get("contrib-type") == "author"}
    names = (" ".join(filter(None, (_part(p, "given-names"), _part(p, "surname")))) for p in people.values())
    return [n for n in names if n]


def reference_words(text: str | None) -> list[str] | None:
    """The words of each reference in the back matter, joined by spaces.  A word never runs on into the next text node."""
    if text is None:
        return None
    doc = parse_document(text, nodes=True)
    references = {id(r): r for back in doc.iter("back") for r in back.iter("ref")}
    return [" ".join(w for node in r.itertext() for w in word_runs(node)) for r in references.values()]


def listed(values):
    """UDF ``body -> array<string>`` that applies ``values`` to each well-formed document."""

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def lists(body: pa.Array) -> pa.Array:
        return pa.array([values(text) for text in body.to_pylist()], pa.list_(pa.string()))

    return lists.asNondeterministic()


def match_flags(rules: list[Rule]):
    """UDF ``body -> array<boolean>``: for each rule, whether its path selects at least one node."""

    @F.arrow_udf(T.ArrayType(T.BooleanType()))
    def flags(body: pa.Array) -> pa.Array:
        out = []
        for text in body.to_pylist():
            if text is None:
                out.append(None)
                continue
            try:
                doc = parse_document(text, nodes=True)
            except ET.ParseError:
                out.append(None)
                continue
            out.append([None if r.compiled is None else bool(r.compiled.values(doc)) for r in rules])
        return pa.array(out, pa.list_(pa.bool_()))

    return flags.asNondeterministic()


def path_values(path: str, namespaces: dict | None = None):
    """UDF ``body -> array<string>``: string values of all nodes one path selects, in document order."""
    compiled = CompiledPath(path, namespaces)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def values(body: pa.Array) -> pa.Array:
        out = []
        for text in body.to_pylist():
            if text is None:
                out.append(None)
                continue
            try:
                doc = parse_document(text, nodes=True)
            except ET.ParseError:
                out.append(None)
                continue
            out.append(compiled.values(doc))
        return pa.array(out, pa.list_(pa.string()))

    return values.asNondeterministic()
