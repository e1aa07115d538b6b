"""Small PNG reader used inside Arrow/pandas tasks.

Stored images are read from a ``binaryFile``-shaped table (path, content), so
the pixels are decoded from the bytes in the executor. Only what factory
images use is supported: 8-bit greyscale, grey+alpha, RGB and RGBA,
non-interlaced. Anything else, a truncated stream or a bad checksum counts as
undecodable.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Magic numbers of common encodings, used to name a file's format from its bytes.
MAGIC = [
    (b"\x89PNG\r\n\x1a\n", "png"),
    (b"\xff\xd8\xff", "jpeg"),
    (b"GIF87a", "gif"),
    (b"GIF89a", "gif"),
    (b"BM", "bmp"),
]
# Samples per pixel for each PNG colour type.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def sniff_format(data: bytes | None) -> str | None:
    if not data:
        return None
    for magic, name in MAGIC:
        if data.startswith(magic):
            return name
    return None


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    buf = np.frombuffer(raw, dtype=np.uint8)[: height * (stride + 1)].reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        ftype = buf[y, 0]
        line = buf[y, 1:].astype(np.int32)
        if ftype == 0:
            cur = line
        elif ftype == 2:
            cur = (line + prev) & 0xFF
        elif ftype in (1, 3, 4):
            cur = np.empty(stride, dtype=np.int32)
            for i in range(stride):
                left = cur[i - bpp] if i >= bpp else 0
                up = prev[i]
                if ftype == 1:
                    pred = left
                elif ftype == 3:
                    pred = (left + up) >> 1
                else:
                    ul = prev[i - bpp] if i >= bpp else 0
                    p = left + up - ul
                    pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
                    pred = left if (pa <= pb and pa <= pc) else (up if pb <= pc else ul)
                cur[i] = (line[i] + pred) & 0xFF
        else:
            raise ValueError("bad filter")
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes | None) -> np.ndarray | None:
    """Decode PNG bytes to an (height, width, channels) uint8 array, or None."""
    if not data or not data.startswith(PNG_SIGNATURE):
        return None
    try:
        pos, idat, header, ended = 8, [], None, False
        while pos + 8 <= len(data):
            (length,) = struct.unpack(">I", data[pos:pos + 4])
            ctype = data[pos + 4:pos + 8]
            if pos + 12 + length > len(data):
                return None
            body = data[pos + 8:pos + 8 + length]
            (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
            if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
                return None
            if ctype == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif ctype == b"IDAT":
                idat.append(body)
            elif ctype == b"IEND":
                ended = True
                break
            pos += 12 + length
        if header is None or not idat or not ended:
            return None
        width, height, depth, ctype_, _, _, interlace = header
        if depth != 8 or interlace != 0 or ctype_ not in _CHANNELS or width == 0 or height == 0:
            return None
        channels = _CHANNELS[ctype_]
        raw = zlib.decompress(b"".join(idat))
        if len(raw) < height * (width * channels + 1):
            return None
        pixels = _unfilter(raw, height, width, channels)
        return pixels.reshape(height, width, channels)
    except (zlib.error, ValueError, struct.error):
        return None


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Grey values repeated into R, G and B; alpha dropped."""
    channels = pixels.shape[2]
    if channels in (1, 2):
        return np.repeat(pixels[:, :, :1], 3, axis=2)
    return pixels[:, :, :3]


def luminance_mean(pixels: np.ndarray) -> np.ndarray:
    """Per-pixel mean over colour channels (the grey value for grey images)."""
    channels = pixels.shape[2]
    colour = pixels[:, :, :1] if channels in (1, 2) else pixels[:, :, :3]
    return colour.astype(np.float64).mean(axis=2)


def resize_bilinear(rgb: np.ndarray, size: int) -> np.ndarray:
    """Bilinear resize to size x size; pixel centres at half-integers, edges clamped."""
    h, w, _ = rgb.shape

    def axis(n_in):
        src = (np.arange(size) + 0.5) * (n_in / size) - 0.5
        src = np.clip(src, 0, n_in - 1)
        lo = np.floor(src).astype(np.int64)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, src - lo

    y0, y1, fy = axis(h)
    x0, x1, fx = axis(w)
    img = rgb.astype(np.float32)
    fx32, fy32 = fx.astype(np.float32)[None, :, None], fy.astype(np.float32)[:, None, None]
    across = img[:, x0] * (1 - fx32) + img[:, x1] * fx32
    return across[y0] * (1 - fy32) + across[y1] * fy32


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode an (h, w, 3) or (h, w, 1) uint8 array as a PNG (filter 0)."""
    h, w, c = pixels.shape
    ctype = {1: 0, 3: 2, 4: 6}[c]
    rows = b"".join(b"\x00" + pixels[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))
