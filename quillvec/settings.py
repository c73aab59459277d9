"""Settings for word models and training runs."""

from __future__ import annotations

import math
from dataclasses import dataclass

VECTOR_SIZE = 100
MIN_COUNT = 5
N_NOISE = 8
WINDOW_SIZE = 5
INITIAL_LEARNING_RATE = 0.025
SHARDS = 5
MANY_SHARDS = 256
PART_TOKENS = 2048
SEED = 42
# Negative samples are drawn in proportion to word count raised to this power (Mikolov et al., 2013).
NOISE_POWER = 0.75


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if value is not None and not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class ModelSettings:
    """Word model hyperparameters, saved with the model.

    :param vector_size: embedding dimension.
    :param n_noise: number of negative samples per target word.
    :param window_size: maximum distance between a target word and a context word.
    :param min_count: minimum number of occurrences for a word to be included in the vocabulary.
    :param max_vocab_size: if set, limit the vocabulary to this many of the most frequent words.
    """

    vector_size: int = VECTOR_SIZE
    n_noise: int = N_NOISE
    window_size: int = WINDOW_SIZE
    min_count: int = MIN_COUNT
    max_vocab_size: int | None = None

    def __post_init__(self) -> None:
        _require_positive(
            self, "vector_size", "n_noise", "window_size", "min_count", "max_vocab_size"
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a training run.

    :param rate: initial learning rate; see :meth:`rate_in` for the decay schedule.
    :param epochs: number of passes over the corpus.
    :param shards: number of corpus partitions trained independently between merges, one per task. Defaults
        to 5 for joint training and 256 for word training. Does not affect the vectors from frozen training.
    :param learn_hidden: whether to update the output weights.
    :param learn_words: whether to update the word vectors.
    :param exclusive_noise: whether to exclude the current document's words from negative sampling.
    :param seed: random seed for vector initialisation, shard assignment, window sizes and negative sampling.
    :param with_context: whether to predict each word from the document vector plus the mean of its context
        word vectors (distributed memory, PV-DM). Only supported for frozen training.
    """

    rate: float = INITIAL_LEARNING_RATE
    epochs: int = 100
    shards: int | None = None
    learn_hidden: bool = True
    learn_words: bool = False
    exclusive_noise: bool = False
    seed: int = SEED
    with_context: bool = False

    def __post_init__(self) -> None:
        _require_positive(self, "rate", "epochs", "shards")

    def rate_in(self, epoch: int) -> float:
        """Return the learning rate for a zero-based epoch, using inverse square root decay."""
        return self.rate / math.sqrt(epoch + 1)


# Presets for the standard jobs.
JOINT = TrainingSettings(epochs=20, shards=SHARDS, learn_words=True)
FINE_TUNING = TrainingSettings(epochs=10, shards=SHARDS, learn_words=True)
WORDS_ONLY = TrainingSettings(epochs=5, shards=MANY_SHARDS, learn_words=True)
DOCS_AND_OUTPUT = TrainingSettings(epochs=10, shards=SHARDS, exclusive_noise=True)
OUTPUT_ADAPTATION = TrainingSettings(epochs=10, shards=64, exclusive_noise=True)
HIERARCHICAL = TrainingSettings(epochs=20, shards=SHARDS)
FROZEN = TrainingSettings(epochs=10, learn_hidden=False)
FROZEN_EXCLUSIVE = TrainingSettings(epochs=10, learn_hidden=False, exclusive_noise=True)
FROZEN_WITH_CONTEXT = TrainingSettings(
    epochs=10, learn_hidden=False, exclusive_noise=True, with_context=True
)
