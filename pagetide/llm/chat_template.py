"""A reversible chat template: rendered text parses back to the original turns for any content."""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

START_MARKER = "<s>"
# Opening and closing markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the first two markers wrap the role name and the third closes the turn.
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

_MARKER_PATTERN = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


class Turn(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Delimits turns with bracketed control strings and escapes those strings in turn text.

    Escaping inserts a backslash after a control string's opening bracket, even if it is already
    escaped. All other text is unchanged, which preserves code and formulas.
    ``reserved`` lists additional strings to escape, such as a tokenizer's special tokens.
    """

    def __init__(
        self,
        role_markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        reserved: Iterable[str] = (),
    ):
        self.role_markers = dict(role_markers)
        self._roles = {
            open_marker: role for role, (open_marker, _) in role_markers.items()
        }
        markers = (marker for pair in role_markers.values() for marker in pair)
        self.controls = list(
            dict.fromkeys([START_MARKER, *markers, *OTHER_ROLE_MARKERS, *reserved])
        )
        if invalid := [
            marker for marker in self.controls if not _MARKER_PATTERN.fullmatch(marker)
        ]:
            raise ValueError(
                f"control strings must be a name within one pair of brackets: {invalid}"
            )
        if len({*self._roles, OTHER_ROLE_MARKERS[0]}) <= len(role_markers):
            raise ValueError("each role needs an opening marker of its own")
        names = "|".join(re.escape(marker[1:]) for marker in self.controls)
        self._imitation = re.compile(rf"[<\[](?=\\*(?:{names}))")
        self._escaped = re.compile(rf"([<\[])\\(?=\\*(?:{names}))")
        self._control = re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    def escape(self, text: str) -> str:
        return self._imitation.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(
        self, turns: Iterable[Turn], add_start_marker: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the span of each turn's escaped text within it."""
        parts = [START_MARKER] if add_start_marker else []
        spans = []
        offset = sum(map(len, parts))
        for role, text in turns:
            fallback = (
                OTHER_ROLE_MARKERS[0] + self.escape(role) + OTHER_ROLE_MARKERS[1],
                OTHER_ROLE_MARKERS[2],
            )
            prefix, suffix = self.role_markers.get(role, fallback)
            body = self.escape(text)
            spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
            parts += (prefix, body, suffix)
            offset = spans[-1][1] + len(suffix)
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation back into its turns."""
        parts = iter(self._control.split(rendered.removeprefix(START_MARKER))[1:])
        segments = zip(parts, parts, strict=True)
        turns = []
        for open_marker, text in segments:
            role = self._roles.get(open_marker)
            if role is None:
                role = self.unescape(text)
                text = next(segments)[1]
            turns.append(Turn(role, self.unescape(text)))
            next(segments)
        return turns
