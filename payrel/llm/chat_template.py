"""Chat template markers, and the escaping that keeps them out of message content."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    flatten,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from payrel.llm.texts import bind

# Disallow inner brackets and backslashes so markers cannot overlap or form across concatenated texts.
_MARKER_PATTERN = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``start`` followed by messages, whose turns are separated by ``joiner``.

    ``roles`` maps each role to its opening and closing markers. Any other role is written by name,
    using the three ``named`` markers: before the name, before the text and after the text.
    Every marker must be a word in angle or square brackets.
    """

    start: str
    roles: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]
    joiner: str

    def __post_init__(self) -> None:
        if invalid := [
            marker for marker in self.markers if not _MARKER_PATTERN.fullmatch(marker)
        ]:
            raise ValueError(f"markers must be words in <> or []: {invalid}")
        if any(self.markers.count(opener) > 1 for opener in self._openers):
            raise ValueError("a marker that opens a message cannot have another use")

    @property
    def markers(self) -> list[str]:
        """All markers used by the template."""
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return [self.start, *role_markers, *self.named, self.joiner]

    @property
    def closers(self) -> list[str]:
        """The markers that end a message."""
        return [self.named[2], *(closer for _, closer in self.roles.values())]

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the opening bracket of each marker, even if already escaped.

        For example, ``</s>`` becomes ``<\\/s>``. All other backslashes are left unchanged.
        """
        return regexp_replace(text, rf"([<\[])({self._marker_rest})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, rf"([<\[])\\({self._marker_rest})", "$1$2")

    def opening(self, role: Column) -> Column:
        """Return the message prefix for ``role``."""
        named_prefix = concat(lit(self.named[0]), self.escape(role), lit(self.named[1]))
        role_cases = (when(role == name, pair[0]) for name, pair in self.roles.items())
        return coalesce(*role_cases, named_prefix)

    def closing(self, role: Column) -> Column:
        """Return the end-of-message marker for ``role``."""
        role_cases = (when(role == name, pair[1]) for name, pair in self.roles.items())
        return coalesce(*role_cases, lit(self.named[2]))

    def turns(self, chat: Column) -> Column:
        """Parse a formatted chat back into the ``role`` and ``text`` of each turn."""
        chunks = split(chat, f"(?={_build_marker_regex(self._openers)})")
        messages = F.filter(chunks, lambda _, index: index > 0)
        return flatten(transform(messages, self._turns_of))

    def _turns_of(self, message: Column) -> Column:
        role_cases = [
            when(message.startswith(pair[0]), name) for name, pair in self.roles.items()
        ]
        # Splitting leaves an empty field before the first marker and after the last.
        num_skipped = when(message.startswith(self.named[0]), 2).otherwise(1)

        def parse_fields(fields: Column) -> Column:
            role = coalesce(*role_cases, self.unescape(fields[1])).alias("role")
            texts = F.slice(fields, num_skipped + 1, size(fields) - num_skipped - 1)
            return transform(
                texts, lambda text: struct(role, self.unescape(text).alias("text"))
            )

        return bind(split(message, _build_marker_regex(self.markers)), parse_fields)

    @property
    def _openers(self) -> list[str]:
        return [self.named[0], *(opener for opener, _ in self.roles.values())]

    @property
    def _marker_rest(self) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in self.markers)
        return rf"\\*+(?:{suffixes})"


INSTRUCT = ChatTemplate(
    start="<s>",
    roles={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    named=("[ROLE]", "[TEXT]", "[/ROLE]"),
    joiner="[MORE]",
)
CHATML = ChatTemplate(
    start="<|startoftext|>",
    roles={},
    named=("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
    joiner="<|im_more|>",
)


def _build_marker_regex(markers: Iterable[str]) -> str:
    """Build a regex for the markers. A bracket lookahead skips the alternation at most positions."""
    return rf"(?=[<\[])(?:{'|'.join(map(re.escape, markers))})"
