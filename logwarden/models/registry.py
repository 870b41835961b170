"""Where fitted models of this session live, so that scoring jobs reuse a
model another job of the same session has already trained and saved."""

from __future__ import annotations

from collections.abc import Callable

_SAVED: dict[tuple[str, str], str] = {}


def saved_model_path(name: str, base_dir: str, train: Callable[[], str]) -> str:
    """Path of the saved model ``name`` trained on ``base_dir``; trains and
    saves it with ``train`` (which returns the path) the first time."""
    key = (name, base_dir)
    if key not in _SAVED:
        _SAVED[key] = train()
    return _SAVED[key]


def remember(name: str, base_dir: str, path: str) -> None:
    _SAVED[(name, base_dir)] = path
