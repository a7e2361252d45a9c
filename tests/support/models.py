"""Pure-Python reference implementations of the decoding rules, used to verify the Spark expressions."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote_plus


def parse_query_params(query_string: str) -> dict[str, str | None]:
    params: dict[str, str | None] = {}
    for pair in query_string.replace("%", "").split("&"):
        match pair.rstrip("=").split("="):
            case [name, raw_value]:
                escaped = raw_value.replace("\\x", "%")
                params[name] = (
                    None
                    if re.search("%(?![0-9a-fA-F]{2})", escaped)
                    else unquote_plus(escaped)
                )
    return params


def parse_json_object(text: str | None) -> dict | None:
    """Parse `text` as exactly one strict JSON object, returning None for any other input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_events(messages: list[dict]) -> dict[int, dict]:
    """Return parsed payloads keyed by message ID, skipping malformed messages."""
    parsed = {
        message["msg_id"]: parse_json_object(message["payload"]) for message in messages
    }
    return {msg_id: event for msg_id, event in parsed.items() if event is not None}


def integer(value: object) -> int | None:
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def normalize_id(value: object) -> str | None:
    return str(value) if type(value) in (int, str) else None


def extra_fields(event: dict) -> dict:
    return {name: value for name, value in event.items() if name not in ("key", "uid")}


def canonical_json(value: object) -> str:
    """Serialize a value to canonical JSON, keeping 1, 1.0 and true distinct."""
    return json.dumps(value, sort_keys=True)
