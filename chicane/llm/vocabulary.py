"""Tokenizer file loading and word-level tokenisation with a bounded cache."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

Loaded = TypeVar("Loaded")

ID_TYPE = "<u4"
ID_BYTES = 4

# Bytes per cache entry on top of the word and its token ids: two Python object headers and a dict slot.
_ENTRY_OVERHEAD = 140

_worker_cache: dict[tuple, object] = {}
_requested_loaders: set[Callable] = set()


def read_vocabulary(filename: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.

    The contents are serialised with the tasks, so only the submitting machine needs the directory.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def load_cached(loader: Callable[..., Loaded], *files: bytes) -> Loaded:
    """Return `loader(*files)`, cached across the tasks of a Python worker.

    Each worker caches one value at a time, regardless of which job loaded it.
    """
    key = (loader, *files)
    _requested_loaders.add(loader)
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = loader(*files)
    return _worker_cache[key]


@contextmanager
def dropping_unused_resident() -> Iterator[None]:
    """Clear the worker cache when the block completes, unless the block called `load_cached`."""
    _requested_loaders.clear()
    yield
    if not _requested_loaders:
        _worker_cache.clear()


class WordEncoder(dict[bytes, bytes]):
    """Cache of token ids by word, for tokenizers whose tokens never span whitespace.

    About 90% of lookups are cache hits, so the tokenizer rarely runs. When the cache reaches `capacity`
    words or exceeds `max_bytes`, the newest quarter is evicted, because frequent words are cached early.
    """

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        capacity: int = 800_000,
        longest_word: int = 64,
        max_bytes: int = 64 << 20,
    ) -> None:
        super().__init__()
        self._encode = encode
        self._capacity = capacity
        self._longest_word = longest_word
        self._free_bytes = max_bytes

    def __missing__(self, word: bytes) -> bytes:
        token_ids = self._encode(word.decode(errors="replace"))
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        if len(self) >= self._capacity or self._free_bytes < 0:
            for _ in range(1 + len(self) // 4):
                self._free_bytes += _ENTRY_OVERHEAD + sum(map(len, self.popitem()))
        if len(word) <= self._longest_word:
            self[word] = packed_ids
            self._free_bytes -= _ENTRY_OVERHEAD + len(word) + len(packed_ids)
        return packed_ids

    def ids(self, words: Iterable[bytes]) -> bytes:
        """Return the token ids of `words` in order, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, words))
