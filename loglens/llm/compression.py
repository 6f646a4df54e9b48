"""Compressed sizes of a text under several zstandard raw-content dictionaries.

A text written in the manner of a dictionary finds longer matches in it and
shrinks more. Texts are cut into chunks that are compressed on their own, so
the dictionary matters over the whole length of a long text and not only at
its start.
"""

from __future__ import annotations

from collections.abc import Sequence

import zstandard

from .sampling import hash_order


def raw_dictionary(texts: Sequence[str], max_bytes: int = 65_536, slice_bytes: int = 300) -> bytes:
    """Join one slice of each text, from a place fixed by the text itself, up to ``max_bytes``."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "replace")
        start = hash_order(text) % max(1, len(data) - slice_bytes)
        parts.append(data[start:start + slice_bytes])
        size += len(parts[-1]) + 1
        if size >= max_bytes:
            break
    return b" ".join(parts)[:max_bytes]


class DictionarySizes:
    """Sizes of a text compressed with each of several dictionaries."""

    def __init__(self, dictionaries: Sequence[bytes], level: int, chunk_bytes: int):
        self.chunk_bytes = chunk_bytes
        self.compressors = []
        for data in dictionaries:
            held = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(
                level=level, dict_data=held, write_content_size=False, write_dict_id=False))

    def of(self, data: bytes) -> list[int]:
        """Total compressed bytes over all chunks of ``data``, one number per dictionary."""
        totals = [0] * len(self.compressors)
        for start in range(0, len(data), self.chunk_bytes):
            chunk = data[start:start + self.chunk_bytes]
            for k, compressor in enumerate(self.compressors):
                totals[k] += len(compressor.compress(chunk))
        return totals
