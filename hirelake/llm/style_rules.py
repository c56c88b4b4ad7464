"""Elements that a page's style sheets hide on an ordinary screen.

Rules are read with the blocks around them, so that what is hidden only in
print or on a telephone counts as visible. Selectors of a single element name,
class or id are understood; others hide nothing.
"""

from __future__ import annotations

import re

# The screen that pages are read on. Lengths are in pixels, resolutions in dots per pixel.
SCREEN = {
    "width": 1280, "height": 720, "device-width": 1280, "device-height": 720, "aspect-ratio": 16 / 9,
    "device-aspect-ratio": 16 / 9, "resolution": 1, "-webkit-device-pixel-ratio": 1, "color": 8, "color-index": 0,
    "monochrome": 0, "grid": 0, "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine",
    "any-pointer": "fine", "update": "fast", "scripting": "enabled", "display-mode": "browser", "color-gamut": "srgb",
    "overflow-block": "scroll", "overflow-inline": "scroll", "prefers-color-scheme": "light",
    "prefers-reduced-motion": "no-preference", "prefers-contrast": "no-preference", "forced-colors": "none",
}
_UNITS = {
    "": 1, "px": 1, "em": 16, "rem": 16, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4, "pt": 96 / 72, "pc": 16,
    "dppx": 1, "x": 1, "dpi": 1 / 96, "dpcm": 2.54 / 96,
}
_COMPARE = {
    "<": float.__lt__, "<=": float.__le__, ">": float.__gt__, ">=": float.__ge__, "=": float.__eq__,
}
# Comments, strings and addresses may hold braces and semicolons that mean nothing.
_OPAQUE = re.compile(r"""/\*.*?(?:\*/|\Z)|<!--|-->|"(?:[^"\\\n]|\\.)*"?|'(?:[^'\\\n]|\\.)*'?|url\([^)"']*""", re.S | re.I)
_PART = re.compile(r"([^{};]*)([{};]|\Z)")
_HIDES = re.compile(r"\s*display\s*:\s*none\b", re.I)
_SIMPLE = re.compile(r"([a-z][a-z0-9]*|\*)?([.#][\w-]+)?", re.I)
# Parentheses in parentheses that a condition may have; one with more holds nowhere.
_DEEPEST = 100
_AT_RULE = re.compile(r"@([\w-]*)(.*)", re.S)
_INNERMOST = re.compile(r"\(([^()]*)\)")
_NUMBER = re.compile(r"([+-]?[\d.]+)(?:\s*/\s*([\d.]+))?\s*([a-z]*)")


def _value(text: str) -> float | str | None:
    """A number in the units of SCREEN, the screen's own value of a feature, or the word itself."""
    text = text.strip()
    if m := _NUMBER.fullmatch(text):
        try:
            return float(m[1]) / float(m[2] or 1) * _UNITS[m[3]]
        except (KeyError, ValueError, ZeroDivisionError):
            return None
    return text


def _feature(text: str) -> bool:
    """Whether the screen has a feature such as ``max-width: 600px`` or ``400px <= width``."""
    name, colon, wanted = (part.strip() for part in text.partition(":"))
    if colon:
        bound = re.match(r"(-webkit-)?(min|max)-", name)
        own = SCREEN.get((bound[1] or "") + name[bound.end() :] if bound else name)
        value = _value(wanted)
        if isinstance(own, str) or isinstance(value, str) or own is None or value is None:
            return own is not None and own == value
        return own >= value if bound and bound[2] == "min" else own <= value if bound else abs(own - value) < 1e-6
    parts = re.split(r"([<>]=?|=)", text)
    if len(parts) == 1:
        return SCREEN.get(name) not in (None, 0, "none")
    values = [SCREEN.get(v, v) if isinstance(v := _value(p), str) else v for p in parts[::2]]
    if any(v is None or isinstance(v, str) for v in values):
        return False
    return all(_COMPARE[sign](float(a), float(b)) for a, sign, b in zip(values, parts[1::2], values[1:]))


def _condition(text: str) -> bool:
    """A condition without parentheses, in which 1 and 0 stand for what was in them."""
    words = text.split()
    if words[:1] == ["only"]:
        del words[0]
    if words[:1] == ["not"] and words[1:2] not in (["0"], ["1"]):
        return not _condition(" ".join(words[1:]))  # "not print and ..." turns all of it round
    return any(
        all((term.split()[-1:] in (["1"], ["all"], ["screen"])) != term.startswith("not ") for term in re.split(r"\s+and\s+", choice))
        for choice in re.split(r"\s+or\s+", " ".join(words))
    )


def on_screen(media: str) -> bool:
    """Whether a list of media queries applies to the screen; an empty one does."""

    def held(m: re.Match) -> str:
        boolean = re.fullmatch(r"\s*(?:not\s+)?[01](?:\s+(?:and|or)\s+(?:not\s+)?[01])*\s*", m[1])
        return f" {int(_condition(m[1]) if boolean else _feature(m[1]))} "

    media = media.lower()
    for _ in range(_DEEPEST):
        media, found = _INNERMOST.subn(held, media)
        if not found:
            break
    return not media.strip() or any(_condition(query) for query in media.split(","))


def hidden_names(css: str) -> set[tuple[str, str]]:
    """(element name or ``*``, class or id with its sign or '') of what ``css`` hides."""
    hidden = set()
    # For each open block, whether it applies and the selectors it belongs to.
    blocks = [(True, "")]
    for text, mark in _PART.findall(_OPAQUE.sub(" ", css)):
        applies, selectors = blocks[-1]
        if mark == "{":
            text = text.strip()
            if rule := _AT_RULE.fullmatch(text):
                blocks.append((applies and (rule[1].lower() != "media" or on_screen(rule[2])), selectors))
            else:
                # A rule inside another one means only elements within those.
                blocks.append((applies, "&" if selectors else text))
            continue
        if applies and _HIDES.match(text):
            for one in selectors.split(","):
                if (m := _SIMPLE.fullmatch(one.strip())) and m[0]:
                    hidden.add(((m[1] or "*").lower(), m[2] or ""))
        if mark == "}" and len(blocks) > 1:
            blocks.pop()
    return hidden
