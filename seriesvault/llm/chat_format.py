"""Formats conversations as training text and marks what the model is to learn."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesvault.llm.chat_template import compile_template, unescape, unescape_line

#: Turns between control strings; only what an assistant says is learned.
TEMPLATE = """\
{% for turn in turns %}<|im_start|>{{ turn.role | escape_line }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>
{% endfor %}"""

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def format_turns(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row ``(conv_id, turn, formatted, loss)`` per row of ``turns``.

    ``loss`` holds the start and end, in code points of ``formatted``, of each
    stretch that a generation block covers. Null roles and texts count as empty.
    Turns are rendered where they are read, so a long conversation is spread
    over many tasks. What the template has around the loop is not repeated here.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = compile_template(template)
        for pdf in batches:
            texts, spans = [], []
            for role, text in zip(pdf.pop("role"), pdf.pop("text"), strict=True):
                at, own, pieces = 0, [], compiled.turn({"role": role, "text": text})
                for piece, marked in pieces:
                    if marked:
                        own.append({"start": at, "end": at + len(piece)})
                    at += len(piece)
                texts.append("".join(p for p, _ in pieces))
                spans.append(own)
            yield pdf.assign(formatted=texts, loss=spans)

    rows = turns.select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    kinds = turns.select("conv_id", "turn").schema
    return rows.mapInPandas(
        render, "conv_id string, turn string, formatted string, loss array<struct<start: bigint, end: bigint>>"
    ).withColumns({x.name: F.col(x.name).cast(x.dataType) for x in kinds})


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts as they were before formatting."""
    return [(unescape_line(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conv_id: str | None, around: int):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, around, 0
        self.all, self.loss = sha256(), sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        self.chars += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        for span in spans:
            text = unescape(formatted[span["start"] : span["end"]])
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation that proves what its formatted text holds.

    Turns follow the order of ``turn``, nulls first, and of their formatted text where
    that is equal; repeated rows are repeated turns. A digest needs its conversation's
    turns in order, so they stream, sorted, through one task without being gathered.
    """
    compiled = compile_template(template)
    around = len(compiled.before) + len(compiled.after)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for pdf in batches:
            for conv_id, formatted, loss in zip(pdf["conv_id"], pdf["formatted"], pdf["loss"], strict=True):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id, around)
                current.add(formatted, loss)
            yield pd.DataFrame(done, columns=columns)
            done = []
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    rows = format_turns(turns, template).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    kind = turns.schema["conv_id"].dataType
    return rows.select(F.col("conv_id").cast("string"), "formatted", "loss").mapInPandas(
        read, "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ).withColumn("conv_id", F.col("conv_id").cast(kind))
