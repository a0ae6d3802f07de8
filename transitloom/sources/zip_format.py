"""Assemble ZIP archives from independently compressed chunks.

Deflate streams that are flushed but not finalized can be concatenated, and their checksums can be
combined without rereading the data. All sizes use ZIP64 fields to avoid the 4 GiB limit.
"""

import struct
import zlib
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple

_CRC32_POLYNOMIAL = 0xEDB88320
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP_VERSION = 45
# Version needed to extract, data descriptor flag, deflate method, and mtime of 1980-01-01 00:00.
_COMMON_HEADER_FIELDS = struct.pack("<5H", _ZIP_VERSION, 0x08, 8, 0, 0x21)


class Chunk(NamedTuple):
    """A chunk of `deflated` bytes, with the `size` and `crc` of the uncompressed data."""

    deflated: bytes
    size: int
    crc: int


def deflate(data: bytes) -> Chunk:
    """Compress bytes into a chunk that can be concatenated with other chunks."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    deflated = compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return Chunk(deflated, len(data), zlib.crc32(data))


def _multiply_mod_polynomial(left: int, right: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = (right >> 1) ^ (_CRC32_POLYNOMIAL * (right & 1))
    return product


def combine_crc32(crc: int, chunk: Chunk) -> int:
    """Return the CRC-32 after appending `chunk`: crc * x^(8 * chunk.size) + chunk.crc over GF(2)."""
    power = 1 << (31 - 8)
    for bit in range(chunk.size.bit_length()):
        crc = _multiply_mod_polynomial(power, crc) if chunk.size >> bit & 1 else crc
        power = _multiply_mod_polynomial(power, power)
    return crc ^ chunk.crc


def write_zip(stream: BinaryIO, members: Iterable[tuple[str, Iterable[Chunk]]]) -> None:
    """Write a ZIP archive, holding one chunk in memory at a time. Member names must be ASCII."""
    central_directory = []
    for name, chunks in members:
        offset = stream.tell()
        crc = 0
        size = 0
        compressed_size = len(_FINAL_DEFLATE_BLOCK)
        stream.write(b"PK\3\4" + _COMMON_HEADER_FIELDS)
        stream.write(
            struct.pack("<3I2H", 0, _ZIP64_SENTINEL, _ZIP64_SENTINEL, len(name), 20)
        )
        stream.write(name.encode("ascii") + struct.pack("<2H2Q", 1, 16, 0, 0))
        for chunk in chunks:
            crc = combine_crc32(crc, chunk)
            size = size + chunk.size
            compressed_size += stream.write(chunk.deflated)
        stream.write(
            _FINAL_DEFLATE_BLOCK
            + b"PK\7\x08"
            + struct.pack("<I2Q", crc, compressed_size, size)
        )
        header_fields = (
            crc,
            _ZIP64_SENTINEL,
            _ZIP64_SENTINEL,
            len(name),
            28,
            0,
            0,
            0,
            0,
            _ZIP64_SENTINEL,
        )
        central_directory.append(
            (b"PK\1\2" + struct.pack("<H", _ZIP_VERSION) + _COMMON_HEADER_FIELDS)
            + (struct.pack("<3I5H2I", *header_fields) + name.encode("ascii"))
            + struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
        )

    directory_offset = stream.tell()
    entry_count = len(central_directory)
    directory_size = stream.write(b"".join(central_directory))
    eocd_fields = (0, 0, entry_count, entry_count, directory_size)
    stream.write(
        b"PK\6\6"
        + struct.pack(
            "<Q2H2I4Q", 44, _ZIP_VERSION, _ZIP_VERSION, *eocd_fields, directory_offset
        )
    )
    stream.write(
        b"PK\6\7" + struct.pack("<IQI", 0, directory_offset + directory_size, 1)
    )
    stream.write(
        b"PK\5\6"
        + struct.pack("<4H2IH", *eocd_fields, min(directory_offset, _ZIP64_SENTINEL), 0)
    )
