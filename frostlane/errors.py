"""Exceptions for expected job failures."""

from collections.abc import Mapping
from typing import TypeVar

Choice = TypeVar("Choice")


class FrostlaneError(Exception):
    """Base class for expected errors; the CLI prints the message and exits with status 1."""


class GateFailed(FrostlaneError):
    """Data failed a quality gate and must not be passed downstream."""


class StoreError(FrostlaneError):
    """A store or snapshot cannot be read or modified as requested."""


class SchemaMismatch(FrostlaneError):
    """A table is missing or does not match its declared schema."""


def resolve_choice(choices: Mapping[str, Choice], name: str) -> Choice:
    """Look up a user-supplied name, or raise `FrostlaneError` listing the valid choices."""
    if name not in choices:
        raise FrostlaneError(f"{name} is not one of: {', '.join(sorted(choices))}")
    return choices[name]
