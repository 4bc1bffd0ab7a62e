"""Column expressions built only from Spark's built-in functions, so they stay
inside whole-stage code generation."""
from feedweave.functions.payload import decode_body, encode_payload, parse_payload
from feedweave.functions.rating import DEFAULT_ACTION_WEIGHTS, action_rating
from feedweave.functions.text import (iso_utc_text, normalize_action, title_words,
                                      trim_unicode)

__all__ = [
    "decode_body", "encode_payload", "parse_payload",
    "DEFAULT_ACTION_WEIGHTS", "action_rating", "iso_utc_text", "normalize_action",
    "title_words", "trim_unicode",
]
