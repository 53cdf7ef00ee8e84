"""A fake recognizer for synthetic audio, used to test the workflow without a speech service."""

import struct

from clipscribe.functions.wav import HEADER_BYTES
from clipscribe.recognizers.protocol import CHANNELS, SAMPLE_BITS, Request, Results

# WAV header fields: magic bytes, channel count, sample rate and bits per sample.
_HEADER_LAYOUT = "<4s18xHI6xH8x"
_BYTES_PER_LETTER = 16


class ToneRecognizer:
    """Decodes every 16th data byte of a WAV file as UTF-8 text, skipping zero bytes as silence.

    The text is prefixed with the language code, so test runs show which language was requested.
    Implements both ``Recognizer`` and ``LongRunningRecognizer``.
    """

    def recognize(self, request: Request) -> Results:
        expected_header = (b"RIFF", CHANNELS, request.sample_rate_hz, SAMPLE_BITS)
        if struct.unpack_from(_HEADER_LAYOUT, request.content) != expected_header:
            raise ValueError(
                f"not mono {request.encoding} audio at {request.sample_rate_hz} Hz"
            )
        text = (
            request.content[HEADER_BYTES::_BYTES_PER_LETTER]
            .replace(b"\0", b"")
            .decode()
        )
        parts = [f"{request.language_code}:", text] if text else []
        return [{"alternatives": [{"transcript": part}]} for part in parts]

    def submit(self, request: Request) -> Request:
        return request

    def poll(self, operation: Request) -> Results:
        return self.recognize(operation)
