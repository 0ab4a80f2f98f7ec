"""Lenient parser for malformed HTML, which Spark's XML functions reject.

Missing elements and end tags are not inferred. An end tag closes the nearest open element with the
same name and all its descendants. Unmatched end tags are ignored, and any remaining elements are
closed at the end of the page. Comments, scripts and styles produce neither elements nor text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# The HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_TAG = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})
      | !--.*?(?:--(?=>)|\Z)
      | [!?/][^>]*+
    )(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Require the semicolon in attribute values so that URLs such as "?a=1&region=2" stay intact.
_ENTITY = re.compile(r"&#?\w+;")

ROOT_ELEMENT = -1


def _is_self_closing(attributes: str) -> bool:
    return attributes.endswith("/") and _ATTRIBUTE.sub(" ", attributes).endswith("/")


class HtmlPage:
    """A parsed HTML page. Each element is identified by the index of its start tag."""

    def __init__(self, html: str):
        tokens = _TAG.split(html)
        self._texts, _, slashes, tag_names, self._attributes = (
            tokens[i::5] for i in range(5)
        )
        self._names: list[str | None] = [None] * len(tag_names)
        # The extra trailing entry is the end index of ROOT_ELEMENT.
        self._ends = [len(tag_names)] * (len(tag_names) + 1)
        self._known_classes: dict[str, list[str]] = {}

        open_elements: list[int] = []
        open_counts: dict[str, int] = defaultdict(int)
        for tag_index, name in enumerate(tag_names):
            if name is None:
                continue
            name = name.lower()
            if not slashes[tag_index]:
                self._names[tag_index] = name
                if name in _VOID_ELEMENTS or _is_self_closing(
                    self._attributes[tag_index]
                ):
                    self._ends[tag_index] = tag_index
                else:
                    open_elements.append(tag_index)
                    open_counts[name] += 1
            elif open_counts[name]:
                closed_name = None
                while closed_name != name:
                    element = open_elements.pop()
                    self._ends[element] = tag_index
                    closed_name = self._names[element]
                    open_counts[closed_name] -= 1

    def find_all(self, selector: str, scope: int = ROOT_ELEMENT) -> Iterator[int]:
        """Yield the descendants that match ``tag`` or ``tag.class``, in document order."""
        name, _, class_name = selector.partition(".")
        element = scope
        while True:
            try:
                element = self._names.index(name, element + 1, self._ends[scope])
            except ValueError:
                return
            if not class_name or class_name in self._classes(element):
                yield element

    def find(self, path: str, scope: int = ROOT_ELEMENT) -> int | None:
        """Follow space-separated selectors, taking the first matching descendant at each step."""
        for selector in path.split():
            scope = next(self.find_all(selector, scope), None)
            if scope is None:
                break
        return scope

    def text(self, element: int | None) -> str | None:
        """Return an element's concatenated text content, untrimmed and with entities decoded."""
        if element is None:
            return None
        return "".join(
            map(unescape, self._texts[element + 1 : self._ends[element] + 1])
        )

    def attribute(self, element: int | None, name: str) -> str | None:
        """Return the value of an element's attribute, with entities decoded."""
        if element is None:
            return None
        for key, *value_groups in _ATTRIBUTE.findall(self._attributes[element]):
            if key.lower() == name:
                return _ENTITY.sub(
                    lambda entity: unescape(entity[0]), "".join(value_groups)
                )
        return None

    def _classes(self, element: int) -> list[str]:
        # Job cards repeat the same tags, so cache the parsed classes by attribute string.
        attributes = self._attributes[element]
        if attributes not in self._known_classes:
            self._known_classes[attributes] = (
                self.attribute(element, "class") or ""
            ).split()
        return self._known_classes[attributes]
