"""Chat template with reserved control token ids and reversible content escaping.

    <s>[SYS]system[/SYS][INST]user[/INST][REPLY]assistant</s>[ROLE]any other[TEXT]its text[/ROLE]

Content is encoded separately and wrapped in reserved ids, so no token spans a boundary and content
can never produce a reserved id. Escaping keeps the rendered string unambiguous as well.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from promptaudit.llm.tokens import LosslessEncoder

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[TEXT]"
OTHER_END = "[/ROLE]"

# Listed in token id order, starting after the last vocabulary id.
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(token for delimiters in ROLE_DELIMITERS.values() for token in delimiters),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)

# Matches the first character of a control string, even if backslashes already follow it.
_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_UNESCAPED = re.compile(f"({_ESCAPE_PATTERN})")
_ESCAPED = re.compile(rf"({_ESCAPE_PATTERN})\\")

_ROLE_BY_START_TOKEN = {
    start_token: role for role, (start_token, _) in ROLE_DELIMITERS.items()
}


def escape(text: str) -> str:
    """Insert one backslash into each control string, including those already escaped."""
    return _UNESCAPED.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatTemplate:
    """Converts between (role, text) pairs and token ids."""

    def __init__(self, encoder: LosslessEncoder):
        self._encoder = encoder

    @cached_property
    def reserved_ids(self) -> dict[str, int]:
        return {
            control: self._encoder.size + i for i, control in enumerate(CONTROL_STRINGS)
        }

    def assemble(
        self, turns: Iterable[tuple[str, str]], add_bos: bool = True
    ) -> list[int]:
        reserved = self.reserved_ids
        encode = self._encoder.encode
        ids = [reserved[BOS_TOKEN]] if add_bos else []
        for role, text in turns:
            if role not in ROLE_DELIMITERS:
                ids += [reserved[OTHER_ROLE], *encode(escape(role))]
            start_token, end_token = ROLE_DELIMITERS.get(role, (OTHER_TEXT, OTHER_END))
            ids += [reserved[start_token], *encode(escape(text)), reserved[end_token]]
        return ids

    def loss_mask(self, ids: np.ndarray, learn_to_stop: bool) -> np.ndarray:
        """Mark the tokens inside assistant replies, plus their end tokens if `learn_to_stop`."""
        is_start, is_end = (
            ids == self.reserved_ids[token] for token in ROLE_DELIMITERS[ASSISTANT]
        )
        in_reply = np.cumsum(is_start) - is_start > np.cumsum(is_end)
        return in_reply | is_end if learn_to_stop else in_reply

    def render(self, ids: np.ndarray) -> str:
        return "".join(control + content for control, content in self._segments(ids))

    def read_turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        turns, other_role = [], ""
        for control, content in self._segments(ids):
            if control == OTHER_ROLE:
                other_role = unescape(content)
            elif control == OTHER_TEXT or control in _ROLE_BY_START_TOKEN:
                turns.append(
                    (_ROLE_BY_START_TOKEN.get(control, other_role), unescape(content))
                )
        return turns

    def read_masked(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode the content selected by `mask`, unescaping each segment separately."""
        selected_ids = ids[mask | (ids >= self._encoder.size)]
        return "".join(unescape(content) for _, content in self._segments(selected_ids))

    def _segments(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Yield each control string with the still-escaped content that follows it."""
        vocab_size = self._encoder.size
        for segment in np.split(ids, np.flatnonzero(ids >= vocab_size))[1:]:
            yield CONTROL_STRINGS[segment[0] - vocab_size], self._encoder.decode(
                segment[1:].tolist()
            )
