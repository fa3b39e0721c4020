"""Argument validation that fails before any Spark job starts."""

from collections.abc import Collection


def require_choice(name: str, value: object, choices: Collection) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown {name} {value!r}; choose from {', '.join(map(str, choices))}"
        )


def require_positive_int(name: str, value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, not {value!r}")
