"""Model interfaces used by the operators.

Models are pickled and sent to the executors, so they should open clients and load weights lazily
on first use rather than in the constructor.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, Self

import numpy as np

Message = dict[str, str]
"""A chat message with a ``role`` (``system`` or ``user``) and ``content``."""


class ModelSetupError(RuntimeError):
    """An error that would affect every row, such as a rejected API key. It fails the job."""


class CallsFailed(RuntimeError):
    """Some model calls failed. Successful replies are cached, so a rerun sends only the rest."""


class ModelNotRestorable(LookupError):
    """A saved model cannot be restored, or the supplied model does not match it."""


class Model(ABC):
    name: str
    is_cheap = False
    """Whether a call costs less than shuffling its row. If not, rows are repartitioned first."""

    @property
    def max_tasks(self) -> int | None:
        """Maximum number of tasks that may call the model concurrently, or None if unlimited."""
        return None

    @property
    def threads(self) -> int:
        """Number of concurrent calls per task."""
        return 1

    def saved_settings(self) -> dict[str, Any] | None:
        """Return JSON-serializable settings for :meth:`from_settings`. Never include secrets.

        A model that returns None must be supplied again whenever its run is reloaded.
        """
        return None

    def identity(self) -> dict[str, Any]:
        """Return JSON values that distinguish any two models whose replies may differ."""
        return {"name": self.name, "settings": self.saved_settings()}

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Self:
        return cls(**settings)


class Embedder(Model):
    dimension: int

    @abstractmethod
    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of ``dimension`` finite values per text."""


class ChatModel(Model):
    @abstractmethod
    def reply(
        self, messages: Sequence[Message], temperature: float, max_tokens: int
    ) -> str:
        """Return the model's reply. An exception is recorded on the row that caused it."""


def describe_model(model: Model) -> dict[str, Any]:
    """Return the metadata saved for a model: its name, qualified class name and settings."""
    return {
        "name": model.name,
        "kind": _qualified_class_name(type(model)),
        "settings": model.saved_settings(),
    }


def restore_model(
    metadata: Mapping[str, Any], supplied_model: Model | None = None
) -> Model:
    """Rebuild a model from its metadata, or return the supplied one after validating its name.

    No modules are imported, so the model's class must already be defined in this process.
    """
    if supplied_model:
        if supplied_model.name != metadata["name"]:
            raise ModelNotRestorable(
                f"the run used {metadata['name']}, not {supplied_model.name}"
            )
        return supplied_model
    candidate_classes = [Model]
    while metadata["settings"] is not None and candidate_classes:
        model_class = candidate_classes.pop()
        if _qualified_class_name(model_class) == metadata["kind"]:
            return model_class.from_settings(metadata["settings"])
        candidate_classes += model_class.__subclasses__()
    raise ModelNotRestorable(
        f"{metadata['name']} ({metadata['kind']}) cannot be rebuilt; supply it"
    )


def _qualified_class_name(model_class: type) -> str:
    return f"{model_class.__module__}.{model_class.__qualname__}"
