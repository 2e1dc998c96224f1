"""Dictionary compression as a measure of similarity to a reference text."""

from __future__ import annotations

import zstandard

# Input size that the compressors are tuned for.
CHUNK_BYTES = 4_096


def build_dictionary_compressor(
    content: bytes, level: int, shortest_match: int
) -> zstandard.ZstdCompressor:
    """Build a compressor for short texts, using ``content`` as its raw-content dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=CHUNK_BYTES, dict_size=len(content), min_match=shortest_match
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
