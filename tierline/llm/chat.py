"""Format conversations for training, with loss masks aligned by token offsets.

Each conversation is rendered in full and tokenized once, so its tokens exactly match the model's
input. The character span of each assistant message is then intersected with the sorted token spans
by binary search. The template's markers are special tokens, so no token crosses a span boundary.
"""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tierline.llm.frames import among, with_prefix_sum, without
from tierline.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENS_PER_BATCH = 1 << 19
_OUTPUT_SCHEMA = (
    "conv_id bigint, part bigint, text string, input_ids array<int>, loss_mask array<boolean>, "
    "loss_spans array<struct<start: int, end: int>>"
)
_OUTPUT_ARROW_TYPES = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "text": pa.string(),
    "input_ids": pa.list_(pa.int32()),
    "loss_mask": pa.list_(pa.bool_()),
    "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
}


@dataclass(frozen=True)
class ChatTemplate:
    r"""A chat template that renders each turn as ``<|turn|>role<|text|>text<|end|>``.

    Loss is computed on messages from ``learned_roles``. Roles and texts are escaped by doubling
    backslashes and inserting one after the first character of any marker or ``reserved`` string.
    The escaping is reversible and prevents message content from injecting a turn.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ()
    learned_roles: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        return [self.turn, self.text, self.end]

    def escape(self, text: str) -> str:
        return self._control.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the spans of non-empty messages from ``learned_roles``."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.turn}{self.escape(role)}{self.text}"
            body = self.escape(text)
            if body and role in self.learned_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            segments += [header, body, self.end]
            offset += len(header) + len(body) + len(self.end)
        return "".join(segments), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation back into ``(role, text)`` pairs."""
        turns = (turn.removesuffix(self.end) for turn in rendered.split(self.turn)[1:])
        return [tuple(map(self.unescape, turn.split(self.text))) for turn in turns]

    @cached_property
    def _control(self) -> re.Pattern:
        special_tokens = [
            token for token in (*self.markers, *self.reserved) if len(token) > 1
        ]
        return re.compile(
            "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in special_tokens)
        )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render and tokenize conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has ``conv_id``, ``part``, the rendered ``text``, its ``input_ids``, a per-token
    ``loss_mask``, and ``loss_spans`` (the code point ranges of the tokens included in the loss).
    Each conversation produces one row, part 0, unless it exceeds ``part_chars``. Longer ones are
    split at turn boundaries; concatenating the parts in order reproduces the full text and tokens.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Null roles and
    texts are treated as empty, duplicate rows are kept, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. ``tokenizer_path`` is a ``tokenizers`` file on the
    driver and defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = load_tokenizer(tokenizer_path, template)
    added_tokens = tuple(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    turns = turns.select(
        col("conv_id").cast("bigint"),
        struct(
            isnull("turn").alias("last"),
            "turn",
            coalesce("role", lit("")).alias("role"),
            coalesce(make_valid_utf8("text"), lit("")).alias("text"),
        ).alias("turn"),
    )
    encode = partial(
        _encode_batches, tokenizer.to_str(), replace(template, reserved=added_tokens)
    )
    return (
        _assign_parts(turns, template, part_chars)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .mapInArrow(encode, _OUTPUT_SCHEMA)
    )


def load_tokenizer(
    path: str | None = None, template: ChatTemplate = ChatTemplate()
) -> Tokenizer:
    """Load a tokenizer, add template markers, and disable truncation, padding and offset trimming."""
    path = path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.add_special_tokens(template.markers)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Flag the tokens that overlap a loss span. Both inputs are sorted ``(start, end)`` rows."""
    starts = np.searchsorted(token_spans[:, 1], loss_spans[:, 0], side="right")
    stops = np.searchsorted(token_spans[:, 0], loss_spans[:, 1], side="left")
    mask = np.zeros(len(token_spans), bool)
    for start, stop in zip(starts, stops):
        mask[start:stop] = True
    return mask


def _assign_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Assign each turn a ``part`` so that no part exceeds ``part_chars`` by more than one turn."""
    turn_chars = (
        length("turn.role") + length("turn.text") + len("".join(template.markers))
    )
    conv_key = struct("conv_id")
    first_part = lit(0).cast("bigint")
    conv_lengths = turns.groupBy(conv_key.alias("key")).agg(
        F.sum(turn_chars).alias("chars")
    )
    oversized_keys = materialize(
        conv_lengths.where(col("chars") > part_chars).select("key")
    )
    if oversized_keys.isEmpty():
        return turns.withColumn("part", first_part)

    turn_counts = materialize(
        among(turns, conv_key, oversized_keys).groupBy("conv_id", "turn").count()
    )
    starts = sequence(
        "before", col("before") + turn_chars * (col("count") - 1), turn_chars
    )
    split_turns = (
        with_prefix_sum(turn_counts, ["conv_id"], ["turn"], turn_chars * col("count"))
        .select("conv_id", "turn", explode(starts).alias("start"))
        .select("conv_id", "turn", floor(col("start") / part_chars).alias("part"))
    )
    return (
        without(turns, conv_key, oversized_keys)
        .withColumn("part", first_part)
        .unionByName(split_turns)
    )


def _encode_batches(
    tokenizer_json: str, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    schema = pa.schema(_OUTPUT_ARROW_TYPES)
    buffered_rows, token_count = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            text, target_spans = template.render(
                (t["role"], t["text"]) for t in row.pop("turns")
            )
            encoding = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoding.offsets)
            mask = loss_mask(offsets, np.array(target_spans).reshape(-1, 2))
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            loss_spans = zip(
                offsets[edges[::2], 0].tolist(), offsets[edges[1::2] - 1, 1].tolist()
            )
            row |= {"text": text, "input_ids": encoding.ids, "loss_mask": mask}
            buffered_rows.append(row | {"loss_spans": list(loss_spans)})
            token_count += len(mask)
            if token_count >= _TOKENS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, token_count = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
