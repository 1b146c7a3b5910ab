"""Render conversations as training text with a loss mask, and parse that text back."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.llm.template_compiler import Template
from weirwatch.operators import ordered
from weirwatch.operators.lookup import attach
from weirwatch.session import truncate_lineage

ROWS_PER_BATCH = 256
FORMATTED_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see `template_syntax`) and the control strings reserved for it.

    Each message has a `role` and a `content`. `turn_pattern` extracts both from the rendered text.
    """

    template: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        # Match case-insensitively because a template filter could change the case.
        return re.compile("|".join([r"\\", *first_char_patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Remove the backslashes inserted by `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


HEADER_FORMAT = ChatFormat(
    template=r"""
        {{- bos_token -}}
        {%- for message in messages -%}
            {{- '<|start_header_id|>' ~ message.role ~ '<|end_header_id|>\n\n' -}}
            {%- if message.role == 'assistant' -%}
                {%- generation -%} {{- message.content -}} {%- endgeneration -%}
            {%- else -%}
                {{- message.content -}}
            {%- endif -%}
            {{- '<|eot_id|>' -}}
        {%- endfor -%}
        {{- eos_token -}}
    """,
    # This template's special tokens, plus those of other common formats a tokenizer may recognize.
    control_strings=(
        *("<s>", "</s>", "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"),
        *("[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    ),
    turn_pattern=r"(?s)<\|start_header_id\|>(.*?)<\|end_header_id\|>\n\n(.*?)<\|eot_id\|>",
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat = HEADER_FORMAT, part_turns: int = 256
) -> DataFrame:
    """Render conversations from rows of `conv_id`, `turn`, `role` and `text`, ordered by `turn`.

    Returns `conv_id`, `first_turn`, `n_turns`, `text`, `loss_spans` (in code points) and
    `is_whole`. A conversation with up to `part_turns` rows produces one row. Longer ones are split
    into parts rendered across tasks; concatenating the parts by `first_turn` gives the full text.

    Null roles and texts are treated as empty strings, and long texts are never truncated. Rows with
    a null `conv_id` form a single conversation, and rows with a null `turn` sort first. Rows with
    the same `turn`, including duplicates, are all rendered, ordered by role and then text. Other
    columns are ignored, and empty input produces no rows.
    """
    template = Template(chat_format.template, chat_format.constants)
    normalized_df = turns_df.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        coalesce(col("turn").cast("bigint"), lit(-(2**63))).alias("turn"),
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    sizes_df = normalized_df.groupBy("conversation").agg(count("*").alias("total"))
    long_sizes_df = truncate_lineage(sizes_df.where(col("total") > part_turns))

    unsplit_df = attach(normalized_df, long_sizes_df, ["conversation"], "left_anti")
    unsplit_df = unsplit_df.selectExpr(
        "*", "0L AS part", "0L AS earlier", "bigint(NULL) AS total"
    )
    formatted_df = _render_conversations(
        unsplit_df, chat_format, template, part_turns
    ).withColumn("is_whole", lit(True))
    if long_sizes_df.isEmpty():
        return formatted_df
    parts_df = _render_conversations(
        _split_long_conversations(normalized_df, long_sizes_df, part_turns),
        chat_format,
        template,
        part_turns,
    )
    return formatted_df.union(parts_df.withColumn("is_whole", lit(False)))


def compute_round_trip_digests(
    formatted_df: DataFrame, chat_format: ChatFormat = HEADER_FORMAT
) -> DataFrame:
    """Parse formatted text and compute digests for validating it against the source.

    Returns one row per conversation with `n_turns`; `turns_sha256` over each turn's
    newline-terminated role and text; `loss_chars` and `loss_sha256` over the unescaped text in the
    loss spans; and `formatted_chars`. Digests must be computed sequentially, so the parts of a long
    conversation are streamed through a single task, one at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                _compute_digests(*conversation, chat_format)
                for conversation in conversations
            ),
            schema,
        )

    parts_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    parts_df = parts_df.sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        digest_partition, DIGEST_SCHEMA
    )
    return (
        formatted_df.where("is_whole")
        .mapInArrow(digest_partition, DIGEST_SCHEMA)
        .union(parts_df)
    )


def _split_long_conversations(
    turns_df: DataFrame, long_sizes_df: DataFrame, part_turns: int
) -> DataFrame:
    """Return long conversations' rows with `part`, `earlier` (preceding row count) and `total`."""
    turn_counts_df = (
        attach(turns_df, long_sizes_df, ["conversation"])
        .groupBy("conversation", "turn", "total")
        .count()
    )
    turn_counts_df = truncate_lineage(turn_counts_df)
    boundaries = ordered.compute_block_boundaries(turn_counts_df, "turn")
    preceding_count = ordered.sum_before(col("count"))
    offsets_df = ordered.with_running_aggregates(
        turn_counts_df, ["conversation"], "turn", boundaries, earlier=preceding_count
    )
    offsets_df = offsets_df.withColumn("part", expr(f"earlier DIV {part_turns}")).drop(
        "count"
    )
    return attach(turns_df, truncate_lineage(offsets_df), ["conversation", "turn"])


def _render_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, template: Template, part_turns: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, _), part in groupby(
            _iter_rows(batches), itemgetter("conv_id", "part")
        ):
            first_turn = None
            for turns in batched(part, part_turns):
                first_turn = (
                    turns[0]["earlier"]
                    if first_turn is None
                    else first_turn + part_turns
                )
                messages = [
                    {
                        "role": chat_format.escape(turn["role"]),
                        "content": chat_format.escape(turn["text"]),
                    }
                    for turn in turns
                ]
                output = template.render(messages, first_turn, turns[0]["total"])
                yield conv_id, first_turn, len(turns), output.text, output.spans

    flat_df = turns_df.select(
        "conversation.conv_id", "part", "turn", "role", "text", "earlier", "total"
    )
    sorted_df = flat_df.repartition("conv_id", "part").sortWithinPartitions(
        flat_df.columns[:5]
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(render_partition(batches), schema),
        FORMATTED_SCHEMA,
    )


def _compute_digests(
    conv_id: int | None, parts: Iterable[dict], chat_format: ChatFormat
) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in re.findall(chat_format.turn_pattern, part["text"]):
            turns_hash.update(
                f"{chat_format.unescape(role)}\n{chat_format.unescape(text)}\n".encode()
            )
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
