"""A client for speech models that are hosted behind a JSON API."""

import base64
import json
import time
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote

from clipscribe.recognizers.protocol import Request, Results

_RETRYABLE_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)


@dataclass
class HostedRecognizer:
    """Calls ``speech:recognize``, ``speech:longrunningrecognize`` and ``operations/NAME``.

    Attributes:
        endpoint: Base URL of the API.
        headers: Returns the headers for each request, so credentials can be refreshed mid-run.
        timeout_seconds: Socket inactivity timeout for each request.
        pauses_seconds: Backoff delay before each retry after an HTTP 429 or 503 response.
        open_url: Sends a request; override it to use a proxy or client certificates.
    """

    endpoint: str
    headers: Callable[[], Mapping[str, str]] = field(default=dict, repr=False)
    timeout_seconds: float = 120
    pauses_seconds: tuple[float, ...] = (1, 4, 16)
    open_url: Callable[..., Any] = urllib.request.urlopen

    def recognize(self, request: Request) -> Results:
        return self._call("speech:recognize", _build_request_body(request)).get(
            "results", []
        )

    def submit(self, request: Request) -> str:
        return self._call("speech:longrunningrecognize", _build_request_body(request))[
            "name"
        ]

    def poll(self, operation: str) -> Results | None:
        payload = self._call(f"operations/{quote(operation)}")
        return payload["response"].get("results", []) if payload.get("done") else None

    def _call(self, path: str, body: bytes | None = None) -> dict:
        for delay in self.pauses_seconds:
            try:
                return self._call_once(path, body)
            except HTTPError as error:
                if error.code not in _RETRYABLE_STATUSES:
                    raise
            time.sleep(delay)
        return self._call_once(path, body)

    def _call_once(self, path: str, body: bytes | None) -> dict:
        url = f"{self.endpoint.rstrip('/')}/{path}"
        http_request = urllib.request.Request(
            url, body, {"Content-Type": "application/json"}
        )
        for name, value in self.headers().items():
            http_request.add_unredirected_header(name, value)
        with self.open_url(http_request, timeout=self.timeout_seconds) as response:
            payload = json.load(response)
        if "error" in payload:
            raise RuntimeError(f"the speech service answered {payload['error']}")
        return payload


def _build_request_body(request: Request) -> bytes:
    config = {
        "encoding": request.encoding,
        "sampleRateHertz": request.sample_rate_hz,
        "languageCode": request.language_code,
    }
    audio = {"content": base64.b64encode(request.content).decode()}
    return json.dumps({"config": config, "audio": audio}).encode()
