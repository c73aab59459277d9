"""Format conversations as token sequences with a loss mask, for supervised fine-tuning.

Roles and texts are encoded separately and the reserved marker ids are inserted between them, so no token crosses
a turn boundary and content can never be encoded as a marker. Control strings in the content are also escaped,
which gives the formatted text the same protection against injection.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillvec.functions.batches import from_ragged, lengths_to_offsets, to_numpy
from quillvec.llm.arrays import from_flat, concat_ranges, to_flat
from quillvec.llm.bpe import (
    ENCODE_CHUNK_BYTES,
    PACKED_ID_DTYPE,
    Encoder,
    Vocabulary,
    concat_by_offsets,
)
from quillvec.llm.texts import chunks, sanitize_utf8
from quillvec.operators.ordering import with_group_row_index
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint, choose_task_count

_KEY_COLUMNS = ["conv_id", "part", "n_parts"]
_CONTENT_COLUMNS = ["ids", "loss_mask", "formatted"]
_PARTS_SCHEMA = "conv_id bigint, part bigint, n_parts bigint, ids binary, loss_mask binary, formatted string"
_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_DIGEST_COLUMNS = ["turns_sha256", "loss_sha256"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    The three markers are assigned the first ids after the vocabulary. A control string in the content is escaped
    by inserting a backslash after its first character, even if it already has backslashes there.

    :param also_escaped: control strings of other templates, which are also escaped to prevent injection.
    :param trained_roles: roles whose texts are included in the loss mask.
    :param train_on_turn_end: whether the mask also includes those roles' ``turn_end``, so the model learns to stop.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    also_escaped: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = self.markers + self.also_escaped
        forbidden = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and openers that only open them."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def _gap(self) -> str:
        """Return a regex that matches the first character of any control string, escaped or not."""
        controls = self.markers + self.also_escaped
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in controls
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        return F.regexp_replace(text, self._gap(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, rf"({self._gap()})\\", "$1")


def _split_into_parts(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Return the turns of single-part and of multi-part conversations, both with ``part`` and ``n_parts`` added."""
    content_cols = [
        F.coalesce(sanitize_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns = turns.select(F.col("conv_id").cast("bigint"), "turn", *content_cols).dropna(
        subset="conv_id"
    )
    part_counts = turns.groupBy("conv_id").agg(
        F.ceil(F.count("*") / part_turns).alias("n_parts")
    )
    turns = join_aggregates(
        turns, part_counts.where("n_parts > 1"), "conv_id", ["turn", "text"]
    )
    # A unique row id breaks ties, so even heavily duplicated rows can be ranked across many tasks.
    multi_part = checkpoint(
        turns.where("n_parts IS NOT NULL").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    ranked = with_group_row_index(
        multi_part, "conv_id", [*_turn_order(), "row"], "rank"
    )
    return _as_single_part(turns.where("n_parts IS NULL")), ranked.withColumn(
        "part", F.expr(f"rank DIV {part_turns}")
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _as_single_part(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"part": F.lit(0).cast("bigint"), "n_parts": F.lit(1).cast("bigint")}
    )


def _rebatch_by_part(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted turns on part boundaries, yielding each batch with the row offsets of its parts."""
    pending = []
    for chunk in chunks(batches, "text", ENCODE_CHUNK_BYTES):
        turns = pa.concat_batches([*pending, chunk])
        is_boundary = (np.diff(to_numpy(turns["conv_id"])) != 0) | (
            np.diff(to_numpy(turns["part"])) != 0
        )
        offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
        pending = [turns[offsets[-1] :]]
        if offsets[-1]:
            yield turns[: offsets[-1]], offsets
    yield from ((turns, np.array([0, len(turns)])) for turns in pending)


def _assemble_parts(
    turns: DataFrame, vocabulary: Vocabulary, template: ChatTemplate
) -> DataFrame:
    """Tokenize and format ``turns`` into one row per conversation part."""
    encoder = Encoder(vocabulary)
    tokens = pa.concat_arrays(
        [vocabulary.tokens, pa.array(template.markers, pa.binary())]
    )
    turn_start, text_start, turn_end = range(len(vocabulary), len(tokens))

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part_offsets in _rebatch_by_part(batches):
            content_ids, offsets = to_flat(
                encoder.encode(pa.concat_arrays([batch["role"], batch["text"]])),
                PACKED_ID_DTYPE,
            )
            role_sizes, text_sizes = np.split(np.diff(offsets), 2)
            turn_offsets = lengths_to_offsets(
                role_sizes + text_sizes + len(template.markers)
            )
            role_pos = turn_offsets[:-1] + 1
            end_pos = turn_offsets[1:] - 1
            text_pos = end_pos - text_sizes
            ids = np.empty(turn_offsets[-1], PACKED_ID_DTYPE)
            ids[concat_ranges(np.append(role_pos, text_pos), np.diff(offsets))] = (
                content_ids
            )
            ids[role_pos - 1], ids[text_pos - 1], ids[end_pos] = (
                turn_start,
                text_start,
                turn_end,
            )

            is_trained = to_numpy(batch["trained"])
            mask_deltas = np.zeros(len(ids) + 1, np.int8)
            mask_deltas[text_pos[is_trained]] += 1
            mask_deltas[end_pos[is_trained] + template.train_on_turn_end] -= 1
            mask = np.cumsum(mask_deltas[:-1], dtype=np.int8)
            token_offsets = turn_offsets[part_offsets]

            part_keys = batch.select(_KEY_COLUMNS).take(part_offsets[:-1])
            formatted = concat_by_offsets(tokens.take(ids), token_offsets).cast(
                pa.string()
            )
            content_arrays = [
                from_flat(ids, token_offsets),
                from_flat(mask, token_offsets),
                formatted,
            ]
            yield pa.record_batch(
                part_keys.columns + content_arrays,
                names=_KEY_COLUMNS + _CONTENT_COLUMNS,
            )

    ordered = turns.repartition(choose_task_count(turns), "conv_id", "part")
    ordered = ordered.sortWithinPartitions("conv_id", "part", *_turn_order())
    escaped = [template.escape(F.col(name)).alias(name) for name in ("role", "text")]
    ordered = ordered.select(
        *_KEY_COLUMNS,
        F.col("role").isin(*template.trained_roles).alias("trained"),
        *escaped,
    )
    return ordered.mapInArrow(assemble, _PARTS_SCHEMA)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training example per conversation.

    Each example has its ``conv_id``, packed ``ids``, a ``loss_mask`` with one byte per id, and the ``formatted`` text
    that the ids decode to. Spark limits a single value to 2 GB; use :func:`format_parts` for larger conversations.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and text is never truncated. Rows with a null ``conv_id`` are dropped,
    as are other columns. Empty input produces no examples.

    :param part_turns: longer conversations are split into parts of this many turns and formatted in parallel.
        Does not affect the result.
    """
    single_part, multi_part = (
        _assemble_parts(df, vocabulary, template)
        for df in _split_into_parts(turns, part_turns)
    )
    return single_part.select("conv_id", *_CONTENT_COLUMNS).union(
        merge_parts(multi_part)
    )


def format_parts(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
) -> DataFrame:
    """Like :func:`format_conversations`, but return one row per ``part_turns`` turns, with ``part`` and ``n_parts``.

    No task has to hold a whole conversation. Later parts lack their prompt, so they are not standalone examples.
    """
    return DataFrame.union(
        *(
            _assemble_parts(df, vocabulary, template)
            for df in _split_into_parts(turns, part_turns)
        )
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the output of :func:`format_parts` into one example per conversation."""
    concat_exprs = (
        F.expr(f"listagg({name}) WITHIN GROUP (ORDER BY part)").alias(name)
        for name in _CONTENT_COLUMNS
    )
    return parts.groupBy("conv_id").agg(*concat_exprs)


def decode_examples(
    examples: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``ids`` and ``loss_mask`` with the decoded and unescaped ``roles``, ``texts`` and ``loss_texts``.

    For each turn, ``loss_texts`` holds the text of the tokens included in the loss mask.
    """
    tokens = pa.concat_arrays(
        [vocabulary.tokens, pa.array(template.markers, pa.binary())]
    )
    marker_ids = range(len(vocabulary), len(tokens))
    decoded_cols = ["roles", "texts", "loss_texts"]
    examples = examples.drop(*decoded_cols)
    passthrough_schema = examples.drop("ids", "loss_mask").schema

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "ids", ENCODE_CHUNK_BYTES):
            ids, offsets = to_flat(chunk["ids"], PACKED_ID_DTYPE)
            turn_starts, text_starts, turn_ends = (
                np.flatnonzero(ids == marker) for marker in marker_ids
            )
            spans = [
                (left + 1, right - left - 1)
                for left, right in pairwise([turn_starts, text_starts, turn_ends])
            ]
            loss_indices = np.flatnonzero(to_flat(chunk["loss_mask"])[0])
            selections = [
                (concat_ranges(starts, sizes), lengths_to_offsets(sizes))
                for starts, sizes in spans
            ]
            selections.append(
                (
                    loss_indices,
                    loss_indices.searchsorted(np.append(turn_starts, len(ids))),
                )
            )
            per_turn = (
                concat_by_offsets(tokens.take(ids[indices]), turn_offsets).cast(
                    pa.string()
                )
                for indices, turn_offsets in selections
            )
            list_arrays = [
                from_ragged(values, turn_starts.searchsorted(offsets))
                for values in per_turn
            ]
            yield pa.record_batch(
                chunk.select(passthrough_schema.names).columns + list_arrays,
                names=passthrough_schema.names + decoded_cols,
            )

    schema = StructType(
        passthrough_schema.fields
        + StructType.fromDDL(
            ", ".join(f"{name} array<string>" for name in decoded_cols)
        ).fields
    )
    unescaped = {name: F.transform(name, template.unescape) for name in decoded_cols}
    return examples.mapInArrow(parse, schema).withColumns(unescaped)


def audit_examples(
    examples: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of examples or parts, for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_sha256`` covers the text
    included in the loss mask. Partial digests cannot be merged, so a long conversation's parts are hashed sequentially.
    """
    examples = examples if "part" in examples.columns else _as_single_part(examples)
    lines = F.zip_with(
        "roles",
        "texts",
        lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")),
    )
    parts = decode_examples(
        examples.withColumn("formatted", F.length("formatted")), vocabulary, template
    ).select(
        *_KEY_COLUMNS,
        F.size("roles").alias("n_turns"),
        F.col("formatted").alias("formatted_chars"),
        F.array_join(lines, "").alias("turns_sha256"),
        F.array_join("loss_texts", "").alias("loss_sha256"),
    )
    # Hash single-part conversations up front, so only multi-part conversations shuffle their text.
    digest_exprs = {
        name: F.when(F.col("n_parts") == 1, F.sha2(name, 256)).otherwise(F.col(name))
        for name in _DIGEST_COLUMNS
    }
    parts = parts.withColumns({"loss_chars": F.length("loss_sha256"), **digest_exprs})
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def aggregate_parts(rows: Iterator[dict]) -> dict:
        totals = dict.fromkeys(_COUNT_COLUMNS, 0)
        hashes = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for row in rows:
            for name in _COUNT_COLUMNS:
                totals[name] += row[name]
            for name in _DIGEST_COLUMNS:
                hashes[name].update(row[name].encode())
        return totals | {name: digest.hexdigest() for name, digest in hashes.items()}

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_part_filter = pc.field("n_parts") == 1
        split_batches = (
            batch.filter(condition)
            for batch in batches
            for condition in (single_part_filter, ~single_part_filter)
        )
        for is_single_part, group in groupby(
            filter(len, split_batches), lambda batch: batch["n_parts"][0].as_py() == 1
        ):
            if is_single_part:
                yield from (
                    batch.select(schema.names).cast(arrow_schema) for batch in group
                )
                continue
            for conv_id, rows in groupby(
                (row for batch in group for row in batch.to_pylist()),
                itemgetter("conv_id"),
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": conv_id, **aggregate_parts(rows)}], arrow_schema
                )

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("n_parts", *_KEY_COLUMNS[:2])
        .mapInArrow(audit_partition, schema)
    )
