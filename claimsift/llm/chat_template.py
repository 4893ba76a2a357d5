"""Chat template for serializing and parsing conversations.

Each turn is wrapped in its role's delimiters. A delimiter inside a message is escaped with a
backslash after its first character, so content cannot open or close a turn. All other text is
left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

START = "<s>"
SYSTEM, ASSISTANT = "system", "assistant"

_ROLE_DELIMITERS = {
    SYSTEM: ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("", "</s>"),
}
# Any other role is named explicitly: [ROLE]tool[TEXT]...[/ROLE].
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    START,
    _ROLE,
    _TEXT,
    _END_ROLE,
    *filter(None, sum(_ROLE_DELIMITERS.values(), ())),
)


def _escape_pattern(backslashes: str) -> re.Pattern:
    """Build a regex matching a control string's first character followed by ``backslashes``."""
    alternatives = (
        rf"(?<={re.escape(delimiter[0])}){backslashes}(?=\\*{re.escape(delimiter[1:])})"
        for delimiter in CONTROL_STRINGS
    )
    return re.compile(rf"([<\[])(?:{'|'.join(alternatives)})")


_TO_ESCAPE = _escape_pattern("")
_TO_UNESCAPE = _escape_pattern(r"\\")
_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ROLE_BY_END_DELIMITER = {
    closing: role for role, (_, closing) in _ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Escape the control strings in ``text``; already escaped ones get an extra backslash."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``escape``."""
    return _TO_UNESCAPE.sub(r"\1", text)


def role_delimiters(role: str) -> tuple[str, str]:
    """Return the opening and closing delimiters that wrap a turn's escaped text."""
    return _ROLE_DELIMITERS.get(role) or (_ROLE + escape(role) + _TEXT, _END_ROLE)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn."""
    parts = _CONTROL.split(formatted_text)
    for i in range(1, len(parts), 2):
        if parts[i] in _ROLE_BY_END_DELIMITER:
            yield _ROLE_BY_END_DELIMITER[parts[i]], unescape(parts[i - 1])
        elif parts[i] == _END_ROLE:
            yield unescape(parts[i - 3]), unescape(parts[i - 1])
