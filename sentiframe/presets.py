"""The two task presets: message polarity (A) and polarity toward a topic (B)."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TaskPreset:
    task: str
    classes: tuple[str, ...]
    maxlen: int
    units: int
    dropout: float
    spatial_dropout: float = 0.2
    epochs: int = 50
    batch_size: int = 128
    test_size: float = 0.1
    validation_fraction: float = 0.2
    report_epoch: int = 28
    metrics: tuple[str, ...] = ("loss", "accuracy", "auc")
    seed: int = 0
    vector_dim: int = 100
    vector_window: int = 5
    vector_min_count: int = 1
    vector_epochs: int = 100
    topic_prefix: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def depth(self) -> int:
        return len(self.classes)


# Class names in index order for each task.
POLARITY_CLASSES = ("negative", "neutral", "positive")
TOPIC_CLASSES = ("negative", "positive")

TASK_A = TaskPreset(
    task="A",
    classes=POLARITY_CLASSES,
    maxlen=64,
    units=128,
    dropout=0.5,
    report_epoch=28,
    metrics=("loss", "accuracy", "auc", "precision", "recall"),
)

TASK_B = TaskPreset(
    task="B",
    classes=TOPIC_CLASSES,
    maxlen=100,
    units=64,
    dropout=0.4,
    report_epoch=24,
    metrics=("loss", "accuracy", "auc"),
    topic_prefix=True,
)

PRESETS = {"A": TASK_A, "B": TASK_B}
