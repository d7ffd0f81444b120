"""Namespace-aware evaluation of extraction paths on a parsed document.

Spark's built-in ``xpath`` functions parse without namespace support, so a rule such as ``//license/@x:href`` with
``x`` bound to XLink can never tell ``xlink:href`` from an ``href`` in another namespace.  Rules are evaluated here
on an ``xml.etree.ElementTree`` tree instead, whose names carry namespace URIs.  A rule path is split into the part
ElementTree's own path language handles (child and descendant steps, ``*``, predicates such as ``[@a="v"]`` or
``[1]``, prefixes bound by the rule) and an optional last step ``text()``, ``@name`` or ``@*``, which ElementTree has
no syntax for.  Values are XPath string values: a text node's text, an attribute's value, an element's
concatenated descendant text.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

XML_NS = "http://www.w3.org/XML/1998/namespace"


class UnsupportedPath(ValueError):
    """The path uses XPath features outside the supported subset."""


def _split_steps(path: str) -> list[str]:
    steps, buf, depth, quote = [], [], 0, None
    for ch in path:
        if quote:
            buf.append(ch)
            if ch == quote:
                quote = None
            continue
        if ch in "'\"":
            quote = ch
        elif ch == "[":
            depth += 1
        elif ch == "]":
            depth -= 1
        if ch == "/" and depth == 0:
            steps.append("".join(buf).strip())
            buf = []
        else:
            buf.append(ch)
    steps.append("".join(buf).strip())
    return steps


def _outside_quotes_and_brackets(path: str, chars: str) -> bool:
    depth, quote = 0, None
    for ch in path:
        if quote:
            quote = None if ch == quote else quote
        elif ch in "'\"":
            quote = ch
        elif ch == "[":
            depth += 1
        elif ch == "]":
            depth -= 1
        elif depth == 0 and ch in chars:
            return True
    return False


def _qualify(name: str, namespaces: dict[str, str]) -> str | None:
    """ElementTree key of a possibly prefixed attribute name; None when the prefix is unbound."""
    if ":" not in name:
        return name
    prefix, local = name.split(":", 1)
    uri = namespaces.get(prefix)
    return None if uri is None else "{%s}%s" % (uri, local)


class CompiledPath:
    """A rule path prepared once and applied to many documents."""

    def __init__(self, path: str, namespaces: dict[str, str] | None = None):
        self.path = path
        self.namespaces = {"xml": XML_NS, **(namespaces or {})}
        if _outside_quotes_and_brackets(path, "|$"):
            # unions and variables are XPath expressions, not location paths ElementTree could read
            raise UnsupportedPath(path)
        steps = _split_steps(path.strip())
        if steps and steps[0] == "":
            steps = steps[1:]
        if not steps or steps[-1] == "":
            raise UnsupportedPath(path)
        terminal = None
        last = steps[-1]
        if last == "text()" or last.startswith("@"):
            terminal = last
            steps = steps[:-1]
        self.terminal_descendant = bool(steps) and steps[-1] == ""
        if self.terminal_descendant:
            steps = steps[:-1]
        self.terminal = terminal
        parts, descendant = [], False
        for step in steps:
            if step == "":
                descendant = True
                continue
            if "(" in step.split("[", 1)[0] or "::" in step:
                raise UnsupportedPath(path)
            parts.append(("//" if descendant else "/") + step)
            descendant = False
        if not parts:
            self.element_path = None
        else:
            first = parts[0]
            self.element_path = (".//" + first[2:] if first.startswith("//") else first[1:]) + "".join(parts[1:])
            self.needs_order = "//" in self.element_path.lstrip("./")
            try:
                ET.Element("probe").findall(self.element_path, self.namespaces)
            except (SyntaxError, KeyError) as exc:
                raise UnsupportedPath(path) from exc
        if terminal is not None and terminal.startswith("@"):
            name = terminal[1:]
            self.attr_key = "*" if name == "*" else _qualify(name, self.namespaces)
        else:
            self.attr_key = None

    def _elements(self, doc: ET.Element, order: dict | None) -> list[ET.Element]:
        if self.element_path is None:
            return list(doc)
        # comments and processing instructions have a function for a tag
        found = [el for el in doc.findall(self.element_path, self.namespaces) if isinstance(el.tag, str)]
        if len(found) > 1:
            seen, unique = set(), []
            for el in found:
                if id(el) not in seen:
                    seen.add(id(el))
                    unique.append(el)
            found = unique
            if self.needs_order:
                if order is None:
                    order = {id(el): i for i, el in enumerate(doc.iter())}
                found.sort(key=lambda el: order[id(el)])
        return found

    def values(self, doc: ET.Element, order: dict | None = None) -> list[str]:
        """String values of the selected nodes in document order.  ``doc`` wraps the root element."""
        elements = self._elements(doc, order)
        if self.terminal_descendant:
            # descendant-or-self of every context element, each node once
            covered, roots = set(), []
            for el in elements:
                if id(el) in covered:
                    continue
                roots.append(el)
                covered.update(id(d) for d in el.iter())
            if self.terminal == "text()":
                return [t for el in roots for t in el.itertext()]
            elements = [d for el in roots for d in el.iter()]
        if self.terminal == "text()":
            out = []
            for el in elements:
                if el.text:
                    out.append(el.text)
                for child in el:
                    if child.tail:
                        out.append(child.tail)
            return out
        if self.terminal is not None:
            if self.attr_key is None:
                return []
            if self.attr_key == "*":
                return [v for el in elements for v in el.attrib.values()]
            return [el.attrib[self.attr_key] for el in elements if self.attr_key in el.attrib]
        return ["".join(el.itertext()) for el in elements]


def parse_document(text: str, nodes: bool = False) -> ET.Element:
    """Parse a document and wrap its root in a document node, so absolute paths start at the root's parent.

    Raises ``ET.ParseError`` when the text is not a well-formed XML 1.0 document.  No DTD or external entity is
    ever loaded: expat only knows the five predefined entities and character references.

    With ``nodes``, comments and processing instructions stay in the tree as empty comments: they end a text node for
    ``text()``, and their own text belongs to no value.
    """
    empty = lambda *_: ET.Comment()
    builder = ET.TreeBuilder(comment_factory=empty, pi_factory=empty, insert_comments=nodes, insert_pis=nodes)
    root = ET.fromstring(text, ET.XMLParser(target=builder))
    doc = ET.Element("#document")
    doc.append(root)
    return doc


def first_value(values: list[str]) -> str | None:
    return values[0] if values else None
