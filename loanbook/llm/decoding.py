"""Decode one layer of URL encoding, Unicode escapes, base64 or compression while tracking source offsets.

Decoded bytes are stored as Latin-1 text. All patterns are ASCII, so payloads need not be valid UTF-8.
"""

import binascii
import bz2
import html
import lzma
import re
import struct
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard

# A payload becomes a layer only if it has this many consecutive printable characters or is compressed.
MIN_PRINTABLE_CHARS = 12

URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
# Form encoding uses a plus sign for a space, which matters next to an escaped colon or equals sign.
FORM_SPACE = r"\+(?=%3[AaDd])|(?<=%3[AaDd])\+"
# Backslash escapes, HTML character references, full-width ASCII, invisible characters and UTF-16 null bytes.
# The last line matches the full-width and invisible characters as UTF-8 bytes in a decoded payload.
UNICODE_ESCAPE = (
    r"""\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|x[0-9A-Fa-f]{2}|[\\/"'nrt])"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|apos|colon|equals|lowbar|percnt|plus|quot|sol);"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff\\x00]"
    "|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
# Standard or URL-safe base64. Lines of 60+ characters may wrap, as in email, key files and indented config.
BASE64_RUN = (
    r"(?:[A-Za-z0-9+/]{60,}\r?\n[ \t]*)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)

# Magic bytes for each compression format. For zip, this is the fixed header of a deflated member.
_COMPRESSION_SIGNATURES = {
    "gzip": "\x1f\x8b\x08",
    "zlib": "x[\x01\x5e\x9c\xda]",
    "bzip2": "BZh[1-9]1AY&SY",
    "xz": "\xfd7zXZ\x00",
    "zip": "PK\x03\x04(?s:.{4}\x08\x00.{20})",
    "zstd": "\\(\xb5/\xfd",
}
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS + 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=2**27),
    "zip": partial(zlib.decompressobj, -zlib.MAX_WBITS),
    "deflate": partial(zlib.decompressobj, -zlib.MAX_WBITS),
}
COMPRESSION_HEADER = "|".join(
    f"(?P<{codec}>{signature})" for codec, signature in _COMPRESSION_SIGNATURES.items()
)
ANY_ENCODING = "|".join([URL_ESCAPE, UNICODE_ESCAPE, "[A-Za-z0-9+/_-]{16}"])

_PLAUSIBLE_PAYLOAD = re.compile(
    f"(?:[ -~]\\x00?){{{MIN_PRINTABLE_CHARS}}}|^(?:{COMPRESSION_HEADER})"
)
_CHUNK_BYTES = 4096
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n\t =")


@dataclass(frozen=True)
class Layer:
    """Text produced by decoding `encodings`, listed outermost first.

    Character `i` maps to `starts[i]:ends[i]` in the source document. When the whole layer maps to a
    single span, as with compression, both arrays have length one.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()

    @classmethod
    def of_document(cls, text: str) -> "Layer":
        """Create the outermost layer, where each character maps to its own offset."""
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:])

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer to offsets in the source document."""
        return int(self.starts.take(start, mode="clip")), int(
            self.ends.take(end - 1, mode="clip")
        )

    def unwrapped(
        self,
        encoding: str,
        text: str,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
    ) -> "Layer":
        """Create a child layer whose character `i` maps to `first_indices[i]` through `last_indices[i]` in this one."""
        starts = self.starts.take(first_indices, mode="clip")
        ends = self.ends.take(last_indices, mode="clip")
        return Layer(text, starts, ends, (*self.encodings, encoding))


def inner_layers(layer: Layer, max_chars: Callable[[], int]) -> Iterator[Layer]:
    """Yield every layer produced by decoding `layer` once. Each decompression is capped at `max_chars()`."""
    yield from _unescape_layer(layer, "url", URL_ESCAPE, _decode_url_escape)
    if "%3" in layer.text and re.search(FORM_SPACE, layer.text):
        yield from _unescape_layer(
            layer, "form", f"{URL_ESCAPE}|{FORM_SPACE}", _decode_url_escape
        )
    yield from _unescape_layer(layer, "unicode", UNICODE_ESCAPE, _decode_unicode_escape)
    yield from _decode_base64_layer(layer)
    # Raw compressed bytes cannot appear in the original text, so check only decoded layers.
    if layer.encodings:
        yield from _decompress_layer(layer, max_chars)


def _decode_url_escape(escape: str) -> str:
    return " " if escape == "+" else chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) > 1 and not escape.isascii():
        escape = escape.encode("latin-1").decode()
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) in ("Cc", "Cf")
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    return chr(int(escape[2:].strip("{}"), 16))


def _unescape_layer(
    layer: Layer, encoding: str, pattern: str, decode_escape: Callable[[str], str]
) -> Iterator[Layer]:
    """Decode each line that contains escapes. Yield the full line, as a secret may be only partly escaped."""
    regex = re.compile(pattern)
    text = layer.text
    end = 0
    while first_match := regex.search(text, end):
        start = text.rfind("\n", 0, first_match.start()) + 1
        end = text.find("\n", first_match.end())
        end = len(text) if end < 0 else end
        parts, position = [], start
        keep_mask = np.ones(end - start, bool)
        last_indices = np.arange(start, end)
        for match in regex.finditer(text, start, end):
            parts += [text[position : match.start()], decode_escape(match[0])]
            position = match.end()
            keep_mask[match.start() - start + len(parts[-1]) : position - start] = False
            last_indices[match.start() - start] = position - 1
        if line := "".join(parts) + text[position:end]:
            yield layer.unwrapped(
                encoding,
                line,
                start + np.flatnonzero(keep_mask),
                last_indices[keep_mask],
            )


def _decode_base64_layer(layer: Layer) -> Iterator[Layer]:
    for match in re.finditer(BASE64_RUN, layer.text):
        encoded = match[0].translate(_STANDARD_ALPHABET)
        # Try each alignment: the match may include leading text, such as a path, that shifts the payload.
        for offset in range(min(4, len(encoded) - 15)):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            payload = binascii.a2b_base64(aligned + "==").decode("latin-1")
            if (
                _PLAUSIBLE_PAYLOAD.search(payload)
                or not offset
                and _is_raw_deflate(payload)
            ):
                positions = (
                    match.start()
                    + np.flatnonzero(
                        np.frombuffer(match[0].encode(), np.uint8) > ord(" ")
                    )[offset:]
                )
                encoded_starts = np.arange(len(payload)) * 4 // 3
                last_indices = np.append(
                    positions[encoded_starts[:-1] + 1], match.end() - 1
                )
                yield layer.unwrapped(
                    "base64", payload, positions[encoded_starts], last_indices
                )


def _is_raw_deflate(payload: str) -> bool:
    """Detect raw deflate, which has no header, by checking whether a prefix decompresses to a plausible payload."""
    try:
        prefix = _DECOMPRESSORS["deflate"]().decompress(
            payload[:_CHUNK_BYTES].encode("latin-1"), _CHUNK_BYTES
        )
    except zlib.error:
        return False
    return bool(_PLAUSIBLE_PAYLOAD.search(prefix.decode("latin-1")))


def _decompress_layer(layer: Layer, max_chars: Callable[[], int]) -> Iterator[Layer]:
    candidates = [
        (match.lastgroup, match.start())
        for match in re.finditer(COMPRESSION_HEADER, layer.text)
    ]
    if layer.encodings[-1] == "base64" and _is_raw_deflate(layer.text):
        candidates.append(("deflate", 0))
    data = memoryview(layer.text.encode("latin-1", "replace")) if candidates else b""
    for codec, start in candidates:
        # A zip member's fixed header ends with the lengths of the file name and extra field that follow it.
        header_size = (
            30 + sum(struct.unpack_from("<HH", data, start + 26))
            if codec == "zip"
            else 0
        )
        payload, n_trailing = _decompress(
            codec, data[start + header_size :], max_chars()
        )
        if payload:
            source_span = np.array([start]), np.array([len(data) - n_trailing - 1])
            yield layer.unwrapped(codec, payload.decode("latin-1"), *source_span)


def _decompress(
    codec: str, stream: memoryview, limit: int, step: int = _CHUNK_BYTES
) -> tuple[bytearray, int]:
    """Return up to `limit` decompressed bytes and the number of trailing bytes after the end of the stream."""
    payload, position = bytearray(), 0
    if codec == "zstd":
        with suppress(zstandard.ZstdError):
            payload += zstandard.ZstdDecompressor().stream_reader(stream).read(limit)
        return payload, 0
    decompressor = _DECOMPRESSORS[codec]()
    try:
        while position < len(stream) and len(payload) < limit and not decompressor.eof:
            payload += decompressor.decompress(
                stream[position : position + step], limit - len(payload)
            )
            position += step
    except (zlib.error, lzma.LZMAError, OSError):
        # Retry byte by byte to recover everything before the corruption, so a bad checksum cannot hide content.
        return (payload, 0) if step == 1 else _decompress(codec, stream, limit, step=1)
    return payload, (
        len(decompressor.unused_data) + len(stream[position:])
        if decompressor.eof
        else 0
    )
