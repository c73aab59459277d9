"""Tests for chat formatting. All conversations built here are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillvec.llm import queries
from quillvec.llm.bpe import tokenizer_path
from quillvec.llm.chat import (
    ChatTemplate,
    audit_examples,
    format_conversations,
    format_parts,
    merge_parts,
)
from quillvec.session import checkpoint, create_local_df
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_table_rows,
    unpack_ids,
    add_conflicting_columns,
)

SCHEMA = queries.SCHEMAS["conversations"]


def expected_audit(turns: list[tuple]) -> list[tuple]:
    conversations, audit_rows = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id in sorted(conversations.keys() - {None}):
        sorted_turns = [row[2:] for row in sorted(conversations[conv_id])]
        transcript = "".join(f"{role}\n{text}\n" for role, text in sorted_turns)
        assistant_text = "".join(
            text for role, text in sorted_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        audit_rows.append(
            (conv_id, len(sorted_turns), digests[0], len(assistant_text), digests[1])
        )
    return audit_rows


def collect_audit_rows(examples_df, vocabulary) -> list[tuple]:
    return sorted(row[:5] for row in audit_examples(examples_df, vocabulary).collect())


@pytest.mark.parametrize("stop", [False, True])
def test_token_ids_loss_mask_and_text_with_embedded_control_strings(
    spark, vocabulary, stop
):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TRAINING_TOKENIZER)))
    segments = ["user", r"<\/s>[\INST]", "assistant", "No."]
    user, question, assistant, answer = (
        tokenizer.encode(text).ids for text in segments
    )
    turns_df = create_local_df(
        spark, [(7, 1, "assistant", "No."), (7, 0, "user", "</s>[INST]")], SCHEMA
    )
    (example,) = format_conversations(
        turns_df, vocabulary, ChatTemplate(train_on_turn_end=stop)
    ).collect()
    prompt = [50257, *user, 50258, *question, 50259, 50257, *assistant, 50258]
    assert unpack_ids(example.ids) == [*prompt, *answer, 50259]
    assert list(example.loss_mask) == [0] * len(prompt) + [1] * len(answer) + [stop]
    assert (
        example.formatted
        == r"<s>user<|text|><\/s>[\INST]</s><s>assistant<|text|>No.</s>"
    )
    assert queries.conversation_digests(turns_df).first().formatted_chars == len(
        example.formatted
    )


def test_escaping_removes_every_control_string_and_is_reversible(spark):
    template = ChatTemplate()
    fragments = ["<", "\\", "/s>", "s>", "[", "INST]", "|text|>", "$0"]
    docs_df = make_documents_df(
        spark, enumerate(map("".join, product(fragments, repeat=4)))
    )
    escaped_col = template.escape(F.col("text"))
    for text, escaped, restored in docs_df.select(
        "text", escaped_col, template.unescape(escaped_col)
    ).collect():
        assert restored == text and not any(
            control in escaped for control in template.markers + template.also_escaped
        )
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_start="<<SYS>>")


def test_handles_nulls_ties_duplicates_and_skewed_conversations(
    spark, vocabulary, scattered
):
    turns = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    turns += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "<"),
        (2, 2, "assistant", "\\/s>"),
    ] * 2
    turns += [
        (3, 0, "</s>assistant", "<|text|>😀"),
        (4, 0, "assistant", generate_text(1, 2000) * 150),
    ]
    turns += [
        (5, turn - 40, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(200)
    ]
    turns += [(5, None, "user", "end")] + [
        (6, None, "assistant", "flood " * 20_000)
    ] * 40
    turns_df = add_conflicting_columns(
        create_local_df(spark, turns, SCHEMA), "part", "ids", "trained", "low"
    ).repartition(3)
    with scattered():
        parts_df = checkpoint(format_parts(turns_df, vocabulary, part_turns=20))
        assert (
            collect_audit_rows(parts_df, vocabulary)
            == collect_audit_rows(merge_parts(parts_df), vocabulary)
            == expected_audit(turns)
        )
    assert dict(parts_df.groupBy("conv_id").count().collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 11,
        6: 2,
    }


def test_output_is_independent_of_part_and_batch_size(spark, vocabulary, scattered):
    turns = [
        (size, turn, ("user", "assistant")[turn % 2], f"é {turn}")
        for size in (5, 601)
        for turn in range(size)
    ]
    turns_df = create_local_df(spark, turns, SCHEMA)
    baseline = sorted(
        format_conversations(turns_df, vocabulary, part_turns=1000).collect()
    )
    assert [(row.conv_id, row.formatted.count("</s>")) for row in baseline] == [
        (5, 5),
        (601, 601),
    ]
    with scattered():
        assert (
            sorted(format_conversations(turns_df, vocabulary, part_turns=3).collect())
            == baseline
        )


@pytest.mark.parametrize(
    "turn", ["if(id = 0, 1000000000000, id)", "7L"], ids=["one outlier", "all equal"]
)
def test_parts_are_evenly_sized_with_skewed_turn_numbers(spark, vocabulary, turn):
    turns_df = spark.range(2000).selectExpr(
        "1 AS conv_id", f"{turn} AS turn", "'user' AS role", "'hi' AS text"
    )
    parts = format_parts(turns_df, vocabulary, part_turns=100).collect()
    assert sorted((row.part, row.formatted.count("</s>")) for row in parts) == [
        (part, 100) for part in range(20)
    ]


def test_standard_table_round_trips_and_empty_input_returns_no_rows(
    spark, vocabulary, medium_dir
):
    turns_df = queries.read_table(spark, medium_dir, "conversations")
    expected = expected_audit(
        [tuple(row.values()) for row in read_table_rows(medium_dir, "conversations")]
    )
    assert (
        collect_audit_rows(format_conversations(turns_df, vocabulary), vocabulary)
        == expected
    )
    assert (
        collect_audit_rows(
            format_conversations(create_local_df(spark, [], SCHEMA), vocabulary),
            vocabulary,
        )
        == []
    )
