from __future__ import annotations

import pytest

from quillvec.llm.bpe import Vocabulary, tokenizer_path
from quillvec.llm.queries import TRAINING_TOKENIZER
from quillvec.session import BROADCAST_BYTES, HOT_KEY_ROWS


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_tokenizer_json(tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture
def scattered(configured):
    """Return a context manager that disables broadcasts and partition coalescing, and forces tiny batches and many hot keys."""
    settings = {
        BROADCAST_BYTES.key: 0,
        HOT_KEY_ROWS.key: 10,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    return lambda: configured(settings)
