"""Small versions of the standard tables, populated with edge-case rows. All data is synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from quillvec.sources.tables import table_path

_TIME = pa.timestamp("us", "UTC")
_VECTOR = pa.list_(pa.float32())
_WORDS = pa.list_(pa.string())
_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_LOOKUP_TYPE = pa.list_(pa.struct({"tag": _TEXT, "slot": _INT}))
_COLUMNS = {
    "review_lines": dict(
        line_id=_LONG,
        folder=_TEXT,
        file_name=_TEXT,
        line_no=_INT,
        film_id=_LONG,
        text=_TEXT,
        posted_at=_TIME,
        received_at=_TIME,
    ),
    "documents": dict(doc_id=_LONG, text=_TEXT),
    "tagged_docs": dict(doc_id=_LONG, tags=_WORDS, words=_WORDS, created_at=_TIME),
    "tag_labels": dict(tag=_TEXT, label=pa.float64(), labelled_at=_TIME),
    "saved_vectors": dict(tag=_TEXT, vector=_VECTOR, saved_at=_TIME),
    "vector_blocks": dict(
        block_id=_LONG, lookup=_LOOKUP_TYPE, vectors=pa.list_(_VECTOR), saved_at=_TIME
    ),
    "training_samples": dict(
        sample_id=_LONG,
        shard_id=_LONG,
        epoch=_INT,
        tag=_TEXT,
        word=_TEXT,
        noise_words=_WORDS,
    ),
    "weight_deltas": dict(
        shard_id=_LONG, epoch=_INT, matrix=_TEXT, word_id=_LONG, delta=_VECTOR
    ),
    "word_model": dict(
        word=_TEXT,
        word_id=_LONG,
        word_count=_LONG,
        word_vector=_VECTOR,
        output_weights=_VECTOR,
    ),
    "linear_models": dict(model_id=_LONG, weights=pa.list_(pa.float64())),
    "probe_vectors": dict(probe_id=_LONG, vector=_VECTOR),
}

WORDS = [
    "the",
    "a",
    "",
    "The",
    "größe",
    "ツカ",
    "🎬",
    "\uffee",
    *(f"w{i}" for i in range(22)),
]
TEXTS = [
    None,
    "",
    " \t\u3000\x1c",
    "Hello, World!",
    "Good. I agree. Plan B",
    "Wait... what?!",
    "ok , ; : fine",
    "see http://example.com/a_b (*)\\.",
    "Größe ÉTÉ nin\u0303o\xa0ツカ 🎬 🎬🎬",
    '\ufeffthe "well-made" film isn\'t\x85a\u2028flop',
    "one\ntwo.\r\nthree\r",
]


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def write(path: str | Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the named table's schema, in row groups of 50."""
    records = [dict(zip(_COLUMNS[name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(_COLUMNS[name])),
        path,
        row_group_size=50,
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name in _COLUMNS:
        write(table_path(str(output_dir), name), name, rows_by_table.get(name, []))
    return str(output_dir)


@cache
def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


@cache
def awkward_rows() -> dict[str, list[tuple]]:
    """Return rows per table with nulls, duplicates, ties, malformed vectors and skew (one hot key with a third of the rows)."""
    rng = np.random.default_rng(7)

    def choice(options: list):
        return options[rng.integers(len(options))]

    def random_vector(scale: float = 0.15) -> list[float]:
        return (rng.normal(size=100) * scale).tolist()

    def random_words(n: int) -> list[str | None]:
        def random_word() -> str | None:
            return choice(
                [
                    "the",
                    choice(WORDS[:-2]),
                    choice([*WORDS[:12], None, "new", f"rare{rng.integers(60)}"]),
                ]
            )

        return [random_word() for _ in range(n)]

    malformed_vectors = [None, [], random_vector()[:99], [*random_vector(), 0.0]]
    malformed_vectors += [
        [value, *random_vector()[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    tags = ["hot", "Hot", "hot ", "", "🎬", "\uffee", *(f"t{i}" for i in range(54))]
    duplicate_vector = random_vector()
    saved_vectors = [
        random_vector() if i % 3 < 2 else duplicate_vector for i in range(50)
    ] + [[0.0] * 100, random_vector(1e-30), *malformed_vectors]

    def random_tag() -> str:
        return choice(["hot", choice(tags), choice([*tags, "unsaved", "unsaved too"])])

    lines = [
        (
            5_000_000_000 + i,
            choice(
                [
                    "positive",
                    "negative",
                    choice(["positive", "unsorted", "Positive", "negative ", None]),
                ]
            ),
            choice(["9.txt", "10.txt"]),
            int(rng.integers(1, 9)),
            choice([1, int(rng.integers(2, 9)), choice([None, 2, 3])]),
            (
                TEXTS[i % 11]
                if i < 33
                else " ".join(word or "." for word in random_words(12))
            ),
            choice([None, timestamp_for_day(i / 40), timestamp_for_day(i / 40)]),
            timestamp_for_day(i / 40 + 0.4),
        )
        for i in range(90)
    ]
    lines.append((1, "negative", "9.txt", 1, 99, None, None, timestamp_for_day(40)))
    edge_case_docs = [
        (None, random_words(6)),
        ([], random_words(6)),
        ([None, "t1"], random_words(6)),
        (["t50"], None),
        (["no words"], []),
        (["no words"], ["never seen", None]),
        (["t2"], ["w3"]),
        (["glossary"], WORDS),
        (["t3"], ["the"] * 150),
    ]
    docs = edge_case_docs + [
        ([random_tag(), "second"], random_words(int(rng.integers(1, 25))))
        for _ in range(70)
    ]

    def random_block(block_id: int) -> tuple:
        lookup = [
            {
                "tag": choice([random_tag(), random_tag(), None]),
                "slot": choice([0, 1, 2, 3, -1, 4, None]),
            }
            for _ in range(8)
        ]
        return (
            block_id,
            lookup + lookup[:2],
            [
                random_vector(),
                duplicate_vector,
                random_vector(),
                choice(malformed_vectors),
            ],
            timestamp_for_day(choice([1, 2, 2, 3])),
        )

    blocks = [random_block(block_id) for block_id in range(30)]
    blocks += [
        (30, None, None, timestamp_for_day(9)),
        (31, [], [], timestamp_for_day(9)),
        (32, [{"tag": "t1", "slot": 0}], None, timestamp_for_day(9)),
    ]
    blocks += [
        (
            block_id,
            [{"tag": "twins", "slot": 0}],
            [duplicate_vector],
            timestamp_for_day(2),
        )
        for block_id in (33, 34, 35)
    ]
    word_ids = [3_000_000_000 + 2 * int(i) for i in rng.permutation(len(WORDS))]
    deltas = {
        (
            int(rng.integers(4)),
            choice([0, 0, 3]),
            choice(["word", "output", "other"]),
            choice([*word_ids[:9], 1]),
        ): delta
        for delta in [random_vector(0.01) for _ in range(60)] + malformed_vectors
    }
    deltas = [(*key, delta) for key, delta in deltas.items()] + [
        (9, 3, "word", word_ids[0], None)
    ]

    return {
        "review_lines": lines + [lines[40]] * 40 + lines[:5],
        "documents": list(enumerate(TEXTS * 2 + [line[5] for line in lines[33:]])),
        "tagged_docs": [
            (
                7_000_000_000 - n,
                *doc,
                choice(
                    [
                        None,
                        timestamp_for_day(1),
                        timestamp_for_day(2),
                        timestamp_for_day(3),
                    ]
                ),
            )
            for n, doc in enumerate(docs)
        ],
        "tag_labels": [
            (
                random_tag(),
                choice([0, 1, 0, 1, None, 0.5, -1]),
                timestamp_for_day(choice([1, 1.6, 2])),
            )
            for _ in range(260)
        ],
        "saved_vectors": [
            (tag, vector, timestamp_for_day(2))
            for tag, vector in zip(tags, saved_vectors, strict=True)
        ],
        "vector_blocks": blocks + blocks[:4],
        "training_samples": [
            (
                int(sample_id),
                choice([0, 0, -1, 2**40]),
                choice([0, 1, 4]),
                random_tag(),
                random_words(1)[0],
                choice([None, [], random_words(3), random_words(8), random_words(8)]),
            )
            for sample_id in rng.permutation(150)
        ]
        + [
            (150, 7, 1, "unsaved", "the", ["a"]),
            (151, 8, 2, "hot", "never seen", ["a"]),
        ],
        "weight_deltas": deltas + deltas[:1] * 20,
        "word_model": [
            (
                word,
                word_id,
                max(5, 400 // (rank + 1) ** 2),
                choice(
                    [random_vector(), random_vector(), duplicate_vector, [0.0] * 100]
                ),
                choice([random_vector(), random_vector(), duplicate_vector]),
            )
            for rank, (word, word_id) in enumerate(zip(WORDS, word_ids))
        ],
        "linear_models": [
            (7, random_vector(1)),
            (3, random_vector(0.2)),
            (9, [0.0] * 100),
            (11, random_vector(40)),
        ],
        "probe_vectors": list(
            enumerate(
                [
                    *(random_vector() for _ in range(20)),
                    duplicate_vector,
                    duplicate_vector,
                    [0.0] * 100,
                    *malformed_vectors,
                ]
            )
        ),
    }
