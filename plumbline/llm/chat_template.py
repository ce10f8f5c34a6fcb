"""Chat template with a deterministic parser for round-trip validation of rendered text.

The grammar is ``(turn_start role "\\n" text turn_end "\\n")*``, and neither role nor text may contain
a control string. Control strings in content are escaped with a backslash after their first
character, as in ``<\\|im_end|>``. Sequences that already look escaped get an extra backslash and the
parser removes one, so escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

#: A ``(role, text)`` pair.
Turn = tuple[str, str]

# Escape levels. A turn's level increases only while it fails the round-trip check.
_VERBATIM, _TEXT_ESCAPED, _ALL_ESCAPED = range(3)

_ROLE_ESCAPE = re.compile(r"\\([\\n])")


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """Defines the turn delimiters and other ``reserved`` strings that content must not contain."""

    def __init__(
        self,
        turn_start: str = "<|im_start|>",
        turn_end: str = "<|im_end|>",
        reserved: Sequence[str] = ("<|endoftext|>",),
    ) -> None:
        controls = [turn_start, turn_end, *reserved]
        forbidden_chars = {control[:1] for control in controls} | {"\\", "\n"}
        if any(
            len(control) < 2 or forbidden_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "Control strings must not overlap, or hold backslashes or newlines."
            )

        self._start = turn_start
        self._end = f"{turn_end}\n"
        self._control = re.compile("|".join(map(re.escape, controls)))
        parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in parts)
        )

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Render turns, escaping them as needed until they all round-trip through the parser.

        Returns the rendered text, the parsed turns and the number of escaped turns.
        """
        levels = [_VERBATIM] * len(turns)
        while max(levels, default=_VERBATIM) <= _ALL_ESCAPED:
            rendered_turns = [
                self._render_turn(turn, level) for turn, level in zip(turns, levels)
            ]
            text = "".join(rendered_turns)
            parsed = self.parse(text)
            if parsed is not None and [
                parsed_turn.turn for parsed_turn in parsed
            ] == list(turns):
                return text, parsed, sum(level > _VERBATIM for level in levels)

            # Parse each turn from its own offset so that one mismatch cannot mask the next.
            offsets = accumulate(map(len, rendered_turns), initial=0)
            reparsed = [
                self._parse_turn(text, offset) for offset, _ in zip(offsets, turns)
            ]
            mismatches = [
                actual is None or actual.turn != turn
                for actual, turn in zip(reparsed, turns)
            ]
            if not any(mismatches):
                break
            levels = [level + mismatch for level, mismatch in zip(levels, mismatches)]
        raise ValueError("This template cannot render the turns reversibly.")

    def parse(self, text: str) -> list[ParsedTurn] | None:
        """Parse rendered text into unescaped turns, or return None if it violates the grammar."""
        parsed, offset = [], 0
        while offset < len(text):
            if (parsed_turn := self._parse_turn(text, offset)) is None:
                return None
            parsed.append(parsed_turn)
            offset = parsed_turn.end + len(self._end)
        return parsed

    def escape(self, content: str) -> str:
        """Insert a backslash after the first character of each control string."""
        return self._to_escape.sub(lambda match: f"{match[0]}\\", content)

    def unescape(self, content: str) -> str:
        """Undo :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][0], content)

    def _render_turn(self, turn: Turn, escape_level: int) -> str:
        role, text = turn
        if escape_level >= _TEXT_ESCAPED:
            text = self.escape(text)
        if escape_level >= _ALL_ESCAPED:
            role = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return f"{self._start}{role}\n{text}{self._end}"

    def _parse_turn(self, text: str, offset: int) -> ParsedTurn | None:
        role_start = offset + len(self._start)
        control_match = self._control.search(text, role_start)
        if not text.startswith(self._start, offset) or control_match is None:
            return None
        end = control_match.start()
        start = text.find("\n", role_start, end) + 1
        if not start or not text.startswith(self._end, end):
            return None
        role = self.unescape(text[role_start : start - 1])
        role = _ROLE_ESCAPE.sub(lambda match: "\n" if match[1] == "n" else "\\", role)
        return ParsedTurn((role, self.unescape(text[start:end])), start, end)
