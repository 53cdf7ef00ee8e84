"""Fields of the canonical 44-byte WAV header."""

from clipscribe.recognizers.protocol import CHANNELS, SAMPLE_BITS, SAMPLE_RATE_HZ

HEADER_BYTES = 44

# Byte offset and width of each header field. All are unsigned little-endian integers.
HEADER_FIELDS = {
    "channels": (22, 2),
    "sample_rate": (24, 4),
    "sample_bits": (34, 2),
    "data_bytes": (40, 4),
}


def is_wav(content: str) -> str:
    return f"(length({content}) >= {HEADER_BYTES} AND startswith({content}, binary('RIFF')))"


def extract_header_field(content: str, name: str) -> str:
    """Extract one of ``HEADER_FIELDS`` as an integer, or null if the content is not a WAV file."""
    offset, width = HEADER_FIELDS[name]
    big_endian = ", ".join(
        f"substr({content}, {offset + n}, 1)" for n in range(width, 0, -1)
    )
    return (
        f"IF({is_wav(content)}, bigint(conv(hex(concat({big_endian})), 16, 10)), NULL)"
    )


def has_recognizer_format(content: str) -> str:
    """Check whether the header declares the format recognizers expect; null without a header."""
    expected = {
        "channels": CHANNELS,
        "sample_rate": SAMPLE_RATE_HZ,
        "sample_bits": SAMPLE_BITS,
    }
    return " AND ".join(
        f"{extract_header_field(content, name)} = {n}" for name, n in expected.items()
    )


def duration_ms(content: str) -> str:
    """Return the duration in ms of the complete samples, or null if the format is unsupported."""
    num_samples = f"(length({content}) - {HEADER_BYTES}) div {SAMPLE_BITS // 8}"
    return f"IF({has_recognizer_format(content)}, {num_samples} * 1000 / {SAMPLE_RATE_HZ}, NULL)"
