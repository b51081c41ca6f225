"""Chat template that escapes message content to prevent special token injection."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Control strings are the three markers plus the ``reserved`` strings used by other templates.
    Within a role or text, each is escaped by inserting a backslash after its first character.
    Control strings that already have backslashes in that position get one more, which makes
    escaping reversible while leaving all other backslashes unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        forbidden_chars = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or forbidden_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "No control string may hold a backslash or the start of another."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return self.markers + self.reserved

    def _inside_controls(self, escape_pattern: str) -> str:
        parts = (
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        )
        return "|".join(
            rf"{first}{escape_pattern}(?=\\*+{rest})" for first, rest in parts
        )

    def escape(self, text: Column) -> Column:
        """``text`` without any control string in it."""
        return regexp_replace(text, self._inside_controls(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return regexp_replace(text, f"(?=(.))(?:{self._inside_controls(r'\\')})", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            body = substr(raw_turn, lit(len(self.turn_start) + 1))
            role, text = (
                substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return struct(self.unescape(role), self.unescape(text))

        raw_turns = array_remove(split(formatted, re.escape(self.turn_end)), "")
        return transform(raw_turns, parse_turn).cast(
            "array<struct<role: string, text: string>>"
        )
