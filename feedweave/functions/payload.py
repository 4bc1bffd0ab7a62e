"""Message bodies: decoding, permissive JSON parsing and compact encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedweave.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA


def decode_body(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; a null value stays null."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_payload(body: Column | str = "body") -> Column:
    """Parse a body against the fixed payload schema.

    Permissive: a body that is not exactly one complete JSON object (text after
    it, two objects, single quotes) yields a struct whose six fields are all null; a mistyped field (quoted, fractional or oversized
    integer, scalar in place of the tag array) is null on its own; a number in a
    text field becomes its text.  Keys match case-sensitively and unknown keys
    are ignored.
    """
    col = F.col(body) if isinstance(body, str) else body
    # The parser stops after the first value, so what follows it is found by
    # counting the elements of the body put into an array.  A body that closes this
    # array itself hides the element put after it.
    alone = ((F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1)
             & (F.json_array_length(F.concat(F.lit("["), col, F.lit(",0]"))) == 2))
    return F.from_json(F.when(alone, col).when(col.isNotNull(), F.lit("")), PAYLOAD_SCHEMA,
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def encode_payload(prefix: str = "") -> Column:
    """Compact JSON object of the six payload fields, in their canonical order.

    Null fields are left out (a row of nulls gives ``{}``); non-ASCII text is
    written as is.
    """
    return F.to_json(F.struct(*[F.col(prefix + f).alias(f) for f in PAYLOAD_FIELDS]),
                     {"ignoreNullFields": "true"})
