"""Tokenizers from vocabulary files, and safe places to cut long texts.

Files are opened by path inside the tasks, so the path must be readable on
every machine.  One tokenizer per file is kept in each Python process.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

# Split pattern of the byte-level pre-tokenizer.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A single space between two non-space characters.  Every supported tokenizer
# starts a new word at such a space, so no token reaches across it.
SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
SEGMENT_CHARS = 1 << 16


def default_path(file_name: str) -> str:
    """``file_name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def segments(text: str, limit: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe boundaries into parts of about ``limit`` characters.

    Parts after the first begin with the space they were cut at.  A stretch
    without any boundary stays whole, however long.
    """
    start = 0
    while len(text) - start > limit:
        cut = SAFE_BOUNDARY.search(text, start + limit)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: bytes
    that print stand for themselves, the others follow from code point 256."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_level_encoding(path: str):
    """The byte-level BPE of a ``tokenizers`` JSON file as a ``tiktoken``
    encoding, which gives the same ids several times faster; None when the file
    describes another kind of tokenizer."""
    import tiktoken
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    words = spec.get("pre_tokenizer") or {}
    if (spec["model"]["type"] != "BPE" or spec.get("normalizer") or words.get("type") != "ByteLevel"
            or words.get("add_prefix_space") or not words.get("use_regex", True)):
        return None
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    byte_of = _byte_of_char()
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


@lru_cache(maxsize=4)
def library_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_level_ids(path: str, part: str) -> np.ndarray:
    """Ids of ``part`` by the byte-level BPE of ``path``.  The fast encoder fails on
    runs of hundreds of thousands of spaces; those go to the file's own library."""
    try:
        return byte_level_encoding(path).encode_to_numpy(part, allowed_special="all")
    except ValueError:
        return np.array(library_tokenizer(path).encode(part, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=4)
def segment_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from a list of text segments to their token counts, without
    begin, end or added special tokens."""
    if path.endswith(".model"):
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        # This library puts a space before each text, so the one cut at goes.
        return lambda parts: [len(x) for x in pieces.encode(
            [p[1:] if SAFE_BOUNDARY.match("x" + p, 1) else p for p in parts], num_threads=1)]
    encoding = byte_level_encoding(path)
    if encoding is not None:
        def count(parts: list[str]) -> list[int]:
            try:
                return [len(x) for x in encoding.encode_batch(parts, num_threads=1, allowed_special="all")]
            except ValueError:
                return [len(byte_level_ids(path, part)) for part in parts]
        return count
    tokenizer = library_tokenizer(path)
    return lambda parts: [len(x) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
