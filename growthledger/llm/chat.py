"""Format conversations for fine-tuning, with round-trip validation.

A turn that contains the template's special tokens could inject additional turns. To prevent this,
every rendered conversation is parsed and compared with its source. Turns that fail the round trip
are escaped with increasingly strict rules until they pass. All other text is left unchanged.
"""

import hashlib
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, expr, isnotnull

from growthledger.llm.rows import chunk_by_size, map_rows, sanitize_text

_FORMATTED_SCHEMA = (
    "conv_id long, part long, piece int, whole boolean, n_turns int, text string, "
    "loss_spans array<struct<start: int, end: int>>"
)
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


class Turn(NamedTuple):
    """A single chat message: the speaker's role and the message text."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template with the grammar `(turn_start role role_end text turn_end separator)*`. Defaults to ChatML.

    A rendered role or text must not contain `turn_start`, `turn_end` or the tokenizer's other `reserved`
    tokens. Backslashes and delimiter characters can be written as escape sequences such as `\u{3c}`.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return a string that parses back to exactly these turns, and the offsets of each turn's text."""
        rendered_turns = [self._write(*turn) for turn in turns]
        escape_levels = iter(self._remedies)
        while (
            spans := self._spans_if_identical("".join(rendered_turns), turns)
        ) is None:
            if (escape_patterns := next(escape_levels, None)) is None:
                raise ValueError(
                    f"{self} is ambiguous even with all of its characters escaped"
                )
            for i, turn in enumerate(turns):
                if self._spans_if_identical(rendered_turns[i], [turn]) is None:
                    rendered_turns[i] = self._write(
                        *map(_escape, escape_patterns, turn)
                    )
        return "".join(rendered_turns), spans

    def parse(self, rendered: str) -> Iterator[tuple[Turn, tuple[int, int]]]:
        """Yield each turn with the offsets of its text, parsing left to right without backtracking."""
        position = 0
        terminator = self.turn_end + self.separator
        while position < len(rendered):
            if not rendered.startswith(self.turn_start, position):
                raise ChatSyntaxError(f"expected {self.turn_start!r} at {position}")
            role_start = position + len(self.turn_start)
            token_match = self._control.search(rendered, role_start)
            if not token_match or not rendered.startswith(
                terminator, token_match.start()
            ):
                raise ChatSyntaxError(
                    f"the turn at {position} is not closed by {terminator!r}"
                )
            role_end = rendered.find(self.role_end, role_start, token_match.start())
            if role_end < 0:
                raise ChatSyntaxError(f"the turn at {position} has no role")
            start = role_end + len(self.role_end)
            end = token_match.start()
            yield Turn(
                self.unescape(rendered[role_start:role_end]),
                self.unescape(rendered[start:end]),
            ), (start, end)
            position = end + len(terminator)

    def unescape(self, escaped: str) -> str:
        """Decode the escape sequences in a rendered role or text."""
        return self._escapes.sub(lambda match: chr(int(match[0][3:-1], 16)), escaped)

    def _write(self, role: str, text: str) -> str:
        return f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}{self.separator}"

    def _spans_if_identical(
        self, rendered: str, turns: Sequence[Turn]
    ) -> list[tuple[int, int]] | None:
        try:
            parsed = list(self.parse(rendered))
        except ChatSyntaxError:
            return None
        return (
            [span for _, span in parsed]
            if [turn for turn, _ in parsed] == list(turns)
            else None
        )

    @cached_property
    def _control(self) -> re.Pattern:
        return _compile_alternation([self.turn_start, self.turn_end, *self.reserved])

    @cached_property
    def _escapable(self) -> set[str]:
        return set(
            chain("\\", self.turn_start, self.role_end, self.turn_end, *self.reserved)
        )

    @cached_property
    def _escapes(self) -> re.Pattern:
        return _compile_alternation(
            [_escape_sequence(character) for character in self._escapable]
        )

    @cached_property
    def _remedies(self) -> list[tuple[re.Pattern, re.Pattern]]:
        """Cumulative (role, text) escape patterns: special tokens, literal escape sequences, all escapable characters."""
        conflicts = [
            self._control.pattern,
            self._escapes.pattern,
            _compile_alternation(self._escapable).pattern,
        ]
        text_patterns = ["|".join(conflicts[:level]) for level in (1, 2, 3)]
        return [
            (
                _compile_first_char_pattern(f"{pattern}|{re.escape(self.role_end)}"),
                _compile_first_char_pattern(pattern),
            )
            for pattern in text_patterns
        ]


CHATML = ChatTemplate()


def _compile_alternation(strings: Collection[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, sorted(strings))))


def _compile_first_char_pattern(pattern: str) -> re.Pattern:
    return re.compile(f"(?={pattern}).", re.DOTALL)


def _escape_sequence(character: str) -> str:
    return f"\\u{{{ord(character):x}}}"


def _escape(characters: re.Pattern, content: str) -> str:
    return characters.sub(lambda match: _escape_sequence(match[0]), content)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1_024,
    chars_per_piece: int = 1_000_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training examples.

    Each output row has the rendered `text`, `n_turns` and `loss_spans`, the code point offsets of the
    messages from `loss_roles`. A row usually holds a `whole` conversation. To avoid overloading a task,
    long conversations are split at turn boundaries: into a `part` per range of turn numbers, then a
    `piece` per `chars_per_piece`. Concatenating by part (nulls last) and piece gives the full text.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls last), with ties broken
    by role and text, and are not deduplicated. Rows with a null id form one conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    turns_with_part = turns.select(
        col("conv_id").cast("long"),
        expr(f"CAST(turn AS LONG) DIV {turns_per_part:d}").alias("part"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    # A null-role sentinel row sorts first in its part and tells the task that the conversation has multiple parts.
    sentinel_rows = (
        turns_with_part.select("conv_id", "part")
        .distinct()
        .withColumn("parts", count("*").over(Window.partitionBy("conv_id")))
        .filter("parts > 1")
        .drop("parts")
    )
    sorted_turns = (
        turns_with_part.unionByName(sentinel_rows, allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", isnotnull("role"), asc_nulls_last("turn"), "role", "text"
        )
        .drop("turn")
    )
    return map_rows(
        sorted_turns,
        partial(_render_parts, template, frozenset(loss_roles), chars_per_piece),
        _FORMATTED_SCHEMA,
    )


def _render_parts(
    template: ChatTemplate,
    loss_roles: Collection[str],
    chars_per_piece: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    for (conv_id, part), group in groupby(rows, itemgetter(0, 1)):
        turns = (Turn(role, text) for _, _, role, text in group)
        first_turn = next(turns)
        is_single_part = first_turn.role is not None
        chunks = chunk_by_size(
            chain([first_turn], turns) if is_single_part else turns,
            _turn_size,
            chars_per_piece,
        )
        for piece, (chunk, next_chunk) in enumerate(pairwise(chain(chunks, [None]))):
            text, spans = template.render(chunk)
            loss_spans = [
                span
                for turn, span in zip(chunk, spans, strict=True)
                if turn.role in loss_roles
            ]
            yield conv_id, part, piece, is_single_part and piece == 0 and next_chunk is None, len(
                chunk
            ), text, loss_spans


def _turn_size(turn: Turn) -> int:
    return 1 + len(turn.role) + len(turn.text)


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    r"""Compute per-conversation checksums of `format_conversations` output, to reconcile with the source or another run.

    `turns_sha256` hashes the role, \n, text, \n of each of the `n_turns` turns. `loss_sha256` hashes the
    `loss_chars` code points of unescaped text in the loss spans, and `formatted_chars` is the total
    length. SHA-256 must be computed sequentially, so the rows of a split conversation are shuffled
    to one task and streamed in order. Unsplit conversations are not shuffled.
    """
    columns = ["conv_id", "text", "loss_spans"]
    digest_fn = partial(_digest_conversations, template)
    split_rows = formatted.filter("NOT whole").repartition("conv_id")
    sorted_rows = split_rows.sortWithinPartitions(
        "conv_id", asc_nulls_last("part"), "piece"
    ).select(columns)
    return map_rows(
        formatted.filter("whole").select(columns), digest_fn, _AUDIT_SCHEMA
    ).union(map_rows(sorted_rows, digest_fn, _AUDIT_SCHEMA))


def _digest_conversations(
    template: ChatTemplate, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_spans in pieces:
            formatted_chars += len(text)
            for turn, _ in template.parse(text):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in loss_spans:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
