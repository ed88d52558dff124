"""Strict JSON parsing for the Python helpers that validate stored documents.

Spark's ``from_json`` is too lenient for validation: it accepts trailing text, and it can't
distinguish ``0.9`` from ``"0.9"`` in map values.
"""

from __future__ import annotations

import json
from typing import Any, NoReturn


def parse_object(text: str | None) -> dict[str, Any] | None:
    """Parse the text as exactly one JSON object, returning None if it is anything else.

    All numbers are parsed as floats. Duplicate keys keep the last occurrence's value and position.
    """
    if text is None:
        return None
    try:
        parsed = json.loads(
            text,
            parse_int=float,
            parse_constant=_reject_constant,
            object_pairs_hook=_deduplicate_members,
        )
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _reject_constant(token: str) -> NoReturn:
    raise ValueError(f"{token} is not JSON")


def _deduplicate_members(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        for key, _ in pairs:
            members[key] = members.pop(key)
    return members
