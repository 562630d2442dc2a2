"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from loanstrata.llm.reply_trees import select_best_branches
from loanstrata.llm.rows import pack_columns, unpack_columns

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``<turn_start>role<text_start>text<turn_end>``.

    To prevent control token injection, texts and roles are escaped wherever they contain these delimiters or the
    ``reserved`` special tokens of common tokenizers. Escaping inserts a backslash after the token's first
    character, even if backslashes are already there. Nothing else changes, so removing one restores the original.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        special_chars = {token[:1] for token in self._controls} | {"\\"}
        if any(
            len(token) < 2 or token[0] == "\\" or special_chars & set(token[1:])
            for token in self._controls
        ):
            raise ValueError(
                "A control string has no backslash, and a first character that occurs only in first place"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def _opener_pattern(self, suffix: str) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(token[0])}{suffix}(?=\\*{re.escape(token[1:])})"
                for token in self._controls
            )
        )

    @cached_property
    def _unescaped(self) -> re.Pattern:
        return self._opener_pattern("")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._opener_pattern(r"\\")

    def escape(self, text: str) -> str:
        return self._unescaped.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[Mapping[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the code point spans of the text from ``trained_roles``."""
        rendered_turns, spans, offset = [], [], 0
        for turn in turns:
            header = self.turn_start + self.escape(turn["role"]) + self.text_start
            body = self.escape(turn["text"])
            if turn["role"] in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            rendered_turns.append(header + body + self.turn_end)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` into ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self.turn_start).partition(self.text_start)
            for turn in text.split(self.turn_end)
        )
        return [
            (self.unescape(role), self.unescape(body))
            for role, delimiter, body in turns
            if delimiter
        ]


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1
) -> DataFrame:
    """Format the best ``branches`` paths of each reply tree as one conversation per path.

    Returns ``conv_id``, ``branch``, ``score``, ``text`` and ``loss_spans``: the ``start`` and exclusive ``stop``,
    in code points, of each text to train on. See :func:`~loanstrata.llm.reply_trees.select_best_branches` for the
    input schema and the handling of nulls, ties and duplicate rows. Turns may be empty or of any length, and other
    columns are ignored.
    """
    render_udf = _make_row_udf(
        template.render, pa.struct({"text": pa.string(), "loss_spans": _SPANS_TYPE})
    )
    rendered = select_best_branches(messages, branches).withColumn(
        "rendered", render_udf("turns")
    )
    return rendered.select("conv_id", "branch", "score", "rendered.*")


def parse_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns`` and ``loss_text`` (all text within the loss spans), using only ``text`` and ``loss_spans``."""

    def parse_row(
        text: str, spans: list[Mapping[str, int]]
    ) -> tuple[list[tuple[str, str]], str]:
        return template.parse(text), "".join(
            template.unescape(text[span["start"] : span["stop"]]) for span in spans
        )

    parse_udf = _make_row_udf(
        parse_row, pa.struct({"turns": _TURNS_TYPE, "loss_text": pa.string()})
    )
    parsed = parse_udf(coalesce("text", lit("")), coalesce("loss_spans", array()))
    return unpack_columns(
        pack_columns(formatted, found=parsed),
        turns=col("found.turns"),
        loss_text=col("found.loss_text"),
    )


def _make_row_udf(
    row_func: Callable[..., tuple], result_type: pa.DataType
) -> Callable[..., Column]:
    @arrow_udf(from_arrow_type(result_type))
    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [row_func(*(value.as_py() for value in row)) for row in rows], result_type
        )

    return apply
