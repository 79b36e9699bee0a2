"""Reading fields out of a raw 128-byte sniffer record.

Offsets are 0-based. Byte 0 is the signed RSSI; bytes 12-13 are the
little-endian 802.11 frame-control word (version bits 0-1, type bits 2-3,
subtype bits 4-7 of byte 12; to-DS bit 0 and from-DS bit 1 of byte 13);
bytes 22-27 are the sender address; byte 37 the SSID length and the SSID
starts at byte 38, at most 86 bytes long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the sniffer record (0-based offsets).
RSSI_OFFSET = 0
FRAME_CONTROL_OFFSET = 12
FLAGS_OFFSET = 13
SENDER_OFFSET = 22
SSID_LENGTH_OFFSET = 37
SSID_OFFSET = 38
SSID_MAX_BYTES = 86


def frame_len(frame: Column) -> Column:
    return F.octet_length(frame)


def has_byte(frame: Column, offset: int) -> Column:
    return F.octet_length(frame) > F.lit(offset)


def unsigned_byte(frame: Column, offset: int) -> Column:
    """Byte at ``offset`` as 0..255; NULL when the frame is NULL or too short."""
    one = F.substring(frame, offset + 1, 1)
    return F.when(has_byte(frame, offset), F.conv(F.hex(one), 16, 10).cast("int"))


def signed_byte(frame: Column, offset: int) -> Column:
    """Byte at ``offset`` read as a two's-complement signed byte, -128..127."""
    b = unsigned_byte(frame, offset)
    return F.when(b >= 128, b - 256).otherwise(b)


def bits(value: Column, shift: int, width: int) -> Column:
    return F.shiftright(value, shift).bitwiseAND((1 << width) - 1)


def version(frame: Column) -> Column:
    return bits(unsigned_byte(frame, FRAME_CONTROL_OFFSET), 0, 2)


def frame_type(frame: Column) -> Column:
    return bits(unsigned_byte(frame, FRAME_CONTROL_OFFSET), 2, 2)


def frame_subtype(frame: Column) -> Column:
    return bits(unsigned_byte(frame, FRAME_CONTROL_OFFSET), 4, 4)


def to_ds(frame: Column) -> Column:
    return bits(unsigned_byte(frame, FLAGS_OFFSET), 0, 1)


def from_ds(frame: Column) -> Column:
    return bits(unsigned_byte(frame, FLAGS_OFFSET), 1, 1)


def is_probe_request(frame: Column) -> Column:
    """Management frame (type 0) of subtype 4; version and DS bits ignored."""
    fc = unsigned_byte(frame, FRAME_CONTROL_OFFSET)
    return F.coalesce(fc.bitwiseAND(0xFC) == F.lit(0x40), F.lit(False))


def format_mac(frame: Column, offset: int = SENDER_OFFSET) -> Column:
    """Six bytes from ``offset`` as lower-case, colon-separated hex."""
    raw = F.lower(F.hex(F.substring(frame, offset + 1, 6)))
    return F.when(
        has_byte(frame, offset + 5),
        F.concat_ws(":", *[F.substring(raw, 2 * i + 1, 2) for i in range(6)]),
    )


def ssid_length(frame: Column) -> Column:
    return unsigned_byte(frame, SSID_LENGTH_OFFSET)


def ssid(frame: Column) -> Column:
    """The requested network name, cut at 86 bytes and at the frame's end.

    NULL when the bytes are not valid UTF-8; empty for a broadcast request.
    """
    n = F.least(ssid_length(frame), F.lit(SSID_MAX_BYTES))
    raw = F.substring(frame, F.lit(SSID_OFFSET + 1), n)
    return F.when(ssid_length(frame).isNotNull(), F.try_validate_utf8(raw.cast("string")))
