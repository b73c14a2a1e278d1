"""Helpers that generate test files in the formats the library reads."""

import io
import struct
import zlib

import numpy as np

# Column offset, row offset, column stride and row stride for each pass of an interlaced PNG.
_ADAM7 = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)


def npy_bytes(values: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def _filter_scanlines(samples: np.ndarray, rng: np.random.Generator) -> bytes:
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    left, up, upper_left = neighbours = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    residuals = (
        samples - np.stack([0 * left, left, up, (left + up) // 2, paeth])
    ).astype(np.uint8)
    filter_types = rng.integers(5, size=len(samples))
    return b"".join(
        bytes([filter_type]) + residuals[filter_type, row].tobytes()
        for row, filter_type in enumerate(filter_types)
    )


def random_png(
    rng: np.random.Generator, size: tuple[int, int] | None = None
) -> tuple[bytes, np.ndarray]:
    """Generate a PNG with random size, colour type, row filters and interlacing. Return its bytes and RGB pixels."""
    colour_type, channels = ((0, 1), (2, 3), (3, 1), (4, 2), (6, 4))[rng.integers(5)]
    (height, width), interlaced = (
        size or rng.integers(1, 12, size=2),
        rng.random() < 0.3,
    )
    samples = rng.integers(256, size=(height, width, channels), dtype=np.uint8)
    palette = rng.integers(256, size=(256, 3), dtype=np.uint8)
    subimages = (
        [samples[y::dy, x::dx] for x, y, dx, dy in _ADAM7] if interlaced else [samples]
    )
    compressed = zlib.compress(
        b"".join(
            _filter_scanlines(subimage, rng) for subimage in subimages if subimage.size
        )
    )
    chunks = [
        (
            b"IHDR",
            struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, interlaced),
        )
    ]
    chunks += (
        [(b"PLTE", palette.tobytes())]
        if colour_type == 3
        else [(b"tEXt", b"Title\0test")]
    )
    chunks += [(b"IDAT", compressed[:7]), (b"IDAT", compressed[7:]), (b"IEND", b"")]
    pixels = (
        palette[samples[..., 0]]
        if colour_type == 3
        else samples[..., [0, 1, 2] if channels > 2 else [0, 0, 0]]
    )
    return (
        b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in chunks),
        pixels,
    )
