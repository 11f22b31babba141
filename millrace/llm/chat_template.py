"""Chat template for formatting conversation turns as a single string and parsing them back."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a conversation turn, formatted as `<s>[INST]role[/INST]text</s>` by default.

    A delimiter inside a role or text is escaped by inserting a backslash after its first character. An already
    escaped delimiter gets one more backslash. This keeps message content from being parsed as a delimiter, is
    reversible, and leaves all other text unchanged.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self) -> None:
        if any(len(delim) < 2 or "\\" in delim for delim in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delim in self._controls:
            if any(delim[0] in other[1:] for other in self._controls):
                raise ValueError(f"{delim} could begin inside a control string")
            if sum(other.startswith(delim) for other in self._controls) > 1:
                raise ValueError(f"{delim} is the beginning of another control string")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_start, self.role_end, self.turn_end

    def _first_character(self) -> str:
        """Return a regex that captures the first character of a delimiter escaped zero or more times."""
        return (
            "("
            + "|".join(
                rf"{re.escape(delim[0])}(?=\\*+{re.escape(delim[1:])})"
                for delim in self._controls
            )
            + ")"
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_character(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_character() + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(
            lit(self.turn_start + self.role_start),
            self.escape(role),
            lit(self.role_end),
        )

    def read_turns(self, conversation: Column) -> Column:
        """Parse a formatted conversation into an array of structs with each turn's unescaped `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(
                substring_index(turn, self.role_end, 1), self.role_start, -1
            )
            text = substring_index(turn, self.role_end, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(conversation, re.escape(self.turn_end)), ""), parse_turn
        )
