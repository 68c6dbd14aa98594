"""Compressed lengths using zstandard dictionaries, the metric used by both text classifiers."""

from collections.abc import Callable, Iterable

import numpy as np
import zstandard

CompressedLengthFunction = Callable[[Iterable[bytes]], np.ndarray]


def make_compressed_length_function(
    dictionary: bytes, **parameters: int
) -> CompressedLengthFunction:
    """Build a function that compresses each chunk independently with the raw `dictionary` and returns the lengths."""
    zstd_params = zstandard.ZstdCompressionParameters(
        window_log=20, write_content_size=False, **parameters
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=zstd_params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=zstd_params
    ).compress
    return lambda chunks: np.fromiter(map(len, map(compress, chunks)), np.int64)
