"""Download audio from URLs in untrusted manifests."""

import math
import time
import urllib.request
from dataclasses import dataclass
from functools import cached_property
from urllib.error import URLError
from urllib.parse import urlsplit

_CHUNK_BYTES = 1 << 16


class FileTooLargeError(ValueError):
    """Raised when a file exceeds the configured size limit."""


def download_error_code(error: Exception) -> str:
    """Return the error code for the limit a download violated, or ``NOT_FOUND`` otherwise."""
    codes = {
        FileTooLargeError: "TOO_LARGE",
        TimeoutError: "TIMEOUT",
        PermissionError: "NOT_ALLOWED",
    }
    cause = error.reason if isinstance(error, URLError) else error
    return next(
        (code for exc_type, code in codes.items() if isinstance(cause, exc_type)),
        "NOT_FOUND",
    )


@dataclass(frozen=True)
class Downloader:
    """Fetches a URL into memory; pass an instance as ``Settings.download``.

    Attributes:
        schemes: Allowed URL schemes, checked for the initial URL and every redirect.
        hosts: Allowed hostnames, in lowercase; ``None`` allows any host.
        timeout_seconds: Socket inactivity timeout.
        max_seconds: Maximum total download time; unlimited by default.
        max_bytes: Maximum file size; unlimited by default. Larger files are rejected, not truncated.
        handlers: Additional ``urllib`` handlers, for proxies, credentials or other schemes.
    """

    schemes: tuple[str, ...] = ("https",)
    hosts: tuple[str, ...] | None = None
    timeout_seconds: float = 60
    max_seconds: float = math.inf
    max_bytes: float = math.inf
    handlers: tuple[urllib.request.BaseHandler, ...] = ()

    def __call__(self, url: str) -> bytes:
        self.check(url)
        deadline = time.monotonic() + self.max_seconds
        content = bytearray()
        with self._opener.open(url, timeout=self.timeout_seconds) as response:
            content_length = response.headers.get("Content-Length")
            while chunk := response.read1(_CHUNK_BYTES):
                content += chunk
                if len(content) > self.max_bytes:
                    raise FileTooLargeError(
                        f"the file is larger than {self.max_bytes} bytes"
                    )
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"the download took over {self.max_seconds} seconds"
                    )
        if content_length is not None and len(content) < int(content_length):
            raise ConnectionError(
                f"only {len(content)} of {content_length} bytes arrived"
            )
        return bytes(content)

    def check(self, url: str) -> None:
        """Validate the URL exactly as given, raising if it is malformed or not allowed."""
        parts = urlsplit(url)
        if url != url.strip() or not url.isprintable():
            raise ValueError("the URL is padded or holds control characters")
        if parts.scheme not in self.schemes:
            raise PermissionError(f"the scheme {parts.scheme!r} is not allowed")
        if self.hosts is not None and parts.hostname not in self.hosts:
            raise PermissionError(f"the host {parts.hostname!r} is not allowed")

    def __getstate__(self) -> dict:
        """Exclude the opener, whose TLS context cannot be pickled; each task builds its own."""
        return {name: value for name, value in vars(self).items() if name != "_opener"}

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        """Build the opener once, since loading CA certificates can take longer than a download."""
        return urllib.request.build_opener(
            _ValidatingRedirectHandler(self), *self.handlers
        )


class _ValidatingRedirectHandler(urllib.request.HTTPRedirectHandler):
    def __init__(self, downloader: Downloader):
        self._downloader = downloader

    def redirect_request(self, request, response, code, message, headers, new_url):
        self._downloader.check(new_url)
        return super().redirect_request(
            request, response, code, message, headers, new_url
        )
