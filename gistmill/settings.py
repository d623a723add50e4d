"""Configuration for building a dataset."""

from dataclasses import dataclass

# Words whose trailing period does not end a sentence, in lowercase and without the period.
ABBREVIATIONS = ("e.g", "i.e", "al", "vs", "fig", "dr")

# Table name of a saved sentence model within its folder.
SENTENCE_MODEL_TABLE = "sentence_model"


@dataclass(frozen=True)
class Settings:
    """Dataset thresholds and sizes. Output is deterministic for the same settings and input.

    Attributes:
        min_abstract_children: minimum number of child nodes for an abstract to count as sectioned.
        min_abstract_chars: minimum character count to keep a rendered abstract section.
        min_body_words: minimum word count to keep a body section.
        abbreviations: words whose trailing period does not end a sentence.
        seed: seed for assigning articles to the train, val and test splits.
        vocabulary_size: number of tokens kept before removing sentence and section markers.
        n_shards: number of shard files per split.
        sentence_model: folder of a saved `SentenceModel`. If set, the model is used instead of
            `abbreviations` to detect sentence boundaries in training examples.
    """

    min_abstract_children: int = 2
    min_abstract_chars: int = 5
    min_body_words: int = 6
    abbreviations: tuple[str, ...] = ABBREVIATIONS
    seed: int = 45
    vocabulary_size: int = 200_000
    n_shards: int = 1000
    sentence_model: str | None = None

    def __post_init__(self) -> None:
        for name in ("min_body_words", "vocabulary_size", "n_shards"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )


DEFAULTS = Settings()
