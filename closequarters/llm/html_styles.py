"""Resolve each element's CSS from a page's embedded style sheets and ``style`` attributes.

Compound selectors (tag, classes and ID) are matched exactly and ranked by the CSS cascade. Other
rules depend on ancestors, state or media queries. These conditional rules may unhide elements that
match their rightmost compound selector but never hide them, so text is kept in ambiguous cases.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from closequarters.llm.html_tree import Element

# Properties that affect text extraction, and declarations that hide an element.
_PROPERTIES = re.compile(
    r"display|visibility|white-space|list-style(?:-type)?", re.IGNORECASE
)
_HIDING_DECLARATIONS = frozenset(
    (("display", "none"), ("visibility", "hidden"), ("visibility", "collapse"))
)

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?|<!--|-->""", re.DOTALL
)
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_NAME = r"(?:[\w-]|\\.)++"
_SIMPLE_SELECTOR = re.compile(rf"[.#:]?{_NAME}")
_COMPOUND_SELECTOR = re.compile(rf"\*|\*?(?:[.#]?{_NAME})++")
_INLINE_SPECIFICITY = (1 << 30,)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    important: bool
    specificity: tuple[int, ...]
    order: tuple[int, int]
    name: str
    value: str
    certain: bool


class StyleSheet:
    """The rules of a page's ``style`` elements, each indexed by one of its simple selectors."""

    def __init__(self, styles: Iterable[Element] = ()):
        self._index = defaultdict(lambda: defaultdict(list))
        self._known = {}
        rules = (rule for style in styles for rule in _parse_rules(style))
        for order, (selectors, body, all_screens) in enumerate(rules):
            for selector in map(str.strip, _ARGUMENTS.sub(":x", selectors).split(",")):
                parts = _parse_selector_subject(selector)
                unconditional = all_screens and bool(
                    _COMPOUND_SELECTOR.fullmatch(selector)
                )
                specificity = (
                    selector.count("#"),
                    selector.count("."),
                    len(_SIMPLE_SELECTOR.findall(selector)),
                )
                declarations = _parse_declarations(
                    body, specificity, order, unconditional
                )
                if unconditional or parts:
                    self._index[min(parts, default="*")][parts] += declarations

    def declared_for(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set by a rule or the inline style."""
        if not self._index and "style" not in element.attributes:
            return {}
        cache_key = element.tag, *(
            element.attributes.get(attr, "") for attr in ("id", "class", "style")
        )
        if cache_key not in self._known:
            self._known[cache_key] = self._cascade(*cache_key)
        return self._known[cache_key]

    def _cascade(
        self, tag: str, element_id: str, classes: str, inline_style: str
    ) -> dict[str, str]:
        element_selectors = {
            "*",
            tag,
            f"#{element_id}",
            *(f".{name}" for name in classes.split()),
        }
        matching = _parse_declarations(inline_style, _INLINE_SPECIFICITY, 0, True)
        for part in element_selectors & self._index.keys():
            for parts, declarations in self._index[part].items():
                matching += declarations if parts <= element_selectors else []
        values = {}
        for *_, name, value, unconditional in sorted(matching):
            if unconditional:
                values[name] = value
            elif (name, values.get(name)) in _HIDING_DECLARATIONS and (
                name,
                value,
            ) not in _HIDING_DECLARATIONS:
                del values[name]
        return values


def _parse_rules(style: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body, and whether it applies to all screens."""
    all_screens = style.attributes.get("media", "").strip().lower() in (
        "",
        "all",
        "screen",
    )
    tokens = re.split(
        r"([{}])", _COMMENT_OR_STRING.sub("", "".join(style.children)) + "}"
    )
    preludes = []
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif (
            preludes
            and not (prelude := preludes.pop()).startswith("@")
            and _PROPERTIES.search(text)
        ):
            yield prelude, text, all_screens and not preludes


def _parse_selector_subject(selector: str) -> frozenset[str]:
    """Return the tag, ``.class`` and ``#id`` parts of the rightmost compound selector."""
    parts = _SIMPLE_SELECTOR.findall(re.split(r"[\s>+~]", selector)[-1])
    names = (part.replace("\\", "") for part in parts if not part.startswith(":"))
    return frozenset(
        name if name.startswith((".", "#")) else name.lower() for name in names
    )


def _parse_declarations(
    body: str, specificity: tuple, order: int, unconditional: bool
) -> list[_Declaration]:
    declarations = {}
    for position, part in enumerate(body.lower().split(";")):
        name, _, rest = map(str.strip, part.partition(":"))
        value, important, _ = map(str.strip, rest.partition("!"))
        if value and _PROPERTIES.fullmatch(name):
            precedence = bool(important), specificity, (order, position)
            declarations[name, important] = _Declaration(
                *precedence, name.removesuffix("-type"), value, unconditional
            )
    return list(declarations.values())
