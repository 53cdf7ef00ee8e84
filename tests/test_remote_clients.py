"""Tests for the download and speech clients, using fake transports to avoid network access."""

import base64
import io
import json
import pickle
import time
import urllib.request
import urllib.response
from email.message import Message
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import pytest

from clipscribe.recognizers.hosted import HostedRecognizer
from clipscribe.recognizers.protocol import Request
from clipscribe.sources.download import (
    Downloader,
    FileTooLargeError,
    download_error_code,
)

RESULTS = [{"alternatives": [{"transcript": "hello"}]}]


class FakeSpeechService:
    """Return canned responses in order; an integer raises an HTTPError with that status code."""

    def __init__(self, *responses):
        self.answers = list(responses)
        self.calls = []

    def __call__(self, request, timeout):
        self.calls.append((request, timeout))
        response = self.answers.pop(0)
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "", Message(), None)
        return io.BytesIO(json.dumps(response).encode())

    def client(self, **options):
        return HostedRecognizer(
            "https://speech.example/v1/",
            pauses_seconds=(0, 0),
            open_url=self,
            **options
        )


class FakeHttpsHandler(urllib.request.HTTPSHandler):
    def __init__(self, status=200, seconds=0, **headers):
        self.status = status
        self.seconds = seconds
        self.headers = Message()
        for name, value in headers.items():
            self.headers[name.replace("_", "-")] = value

    def https_open(self, request):
        time.sleep(self.seconds)
        body = io.BytesIO(b"audio")
        response = urllib.response.addinfourl(
            body, self.headers, request.full_url, self.status
        )
        response.msg = ""
        return response


def test_request_includes_audio_format_credentials_and_timeout():
    service = FakeSpeechService({"results": RESULTS}, {})
    # Dummy token, not a real credential.
    client = service.client(
        headers=lambda: {"Authorization": "Bearer abc"}, timeout_seconds=5
    )
    assert client.recognize(Request(b"\0\1", "ja-JP")) == RESULTS
    assert client.recognize(Request(b"", "ja-JP")) == []
    request, timeout = service.calls[0]
    assert (request.full_url, timeout) == (
        "https://speech.example/v1/speech:recognize",
        5,
    )
    assert request.unredirected_hdrs == {"Authorization": "Bearer abc"}
    assert json.loads(request.data) == {
        "config": {
            "encoding": "LINEAR16",
            "sampleRateHertz": 16000,
            "languageCode": "ja-JP",
        },
        "audio": {"content": base64.b64encode(b"\0\1").decode()},
    }


def test_retries_only_transient_http_errors():
    request = Request(b"", "en-US")
    assert (
        FakeSpeechService(429, 503, {"results": RESULTS}).client().recognize(request)
        == RESULTS
    )
    for responses in [(400, {}), (429, 429, 429, {})]:
        with pytest.raises(HTTPError):
            FakeSpeechService(*responses).client().recognize(request)


def test_long_running_operation_is_polled_by_name():
    success = {"done": True, "response": {"results": RESULTS}}
    service = FakeSpeechService(
        {"name": "7"}, {}, success, {"done": True, "error": {"code": 3}}
    )
    client = service.client()
    operation = client.submit(Request(b"", "en-US"))
    assert [client.poll(operation), client.poll(operation)] == [None, RESULTS]
    assert service.calls[1][0].full_url.endswith("/v1/operations/7")
    with pytest.raises(RuntimeError):
        client.poll(operation)


def test_download_returns_full_content():
    download = Downloader(
        hosts=("a.example",), handlers=(FakeHttpsHandler(Content_Length="5"),)
    )
    assert download("https://A.example/x.wav") == b"audio"


@pytest.mark.parametrize(
    ("url", "host", "limits", "error"),
    [
        ("file:///x.wav", FakeHttpsHandler(), {}, PermissionError),
        ("https://a.example@b.example/x", FakeHttpsHandler(), {}, PermissionError),
        (" https://a.example/x", FakeHttpsHandler(), {}, ValueError),
        (
            "https://a.example/x",
            FakeHttpsHandler(302, Location="https://b.example/x"),
            {},
            PermissionError,
        ),
        (
            "https://a.example/x",
            FakeHttpsHandler(302, Location="http://a.example/x"),
            {},
            PermissionError,
        ),
        (
            "https://a.example/x",
            FakeHttpsHandler(Content_Length="6"),
            {},
            ConnectionError,
        ),
        (
            "https://a.example/x",
            FakeHttpsHandler(),
            {"max_bytes": 4},
            FileTooLargeError,
        ),
        (
            "https://a.example/x",
            FakeHttpsHandler(seconds=0.05),
            {"max_seconds": 0.01},
            TimeoutError,
        ),
    ],
)
def test_download_raises_on_disallowed_url_truncation_or_exceeded_limit(
    url, host, limits, error
):
    with pytest.raises(error):
        Downloader(hosts=("a.example",), handlers=(host,), **limits)(url)


def test_download_errors_map_to_distinct_error_codes():
    errors = [
        FileTooLargeError(),
        URLError(TimeoutError()),
        PermissionError(),
        ConnectionError(),
    ]
    codes = ["TOO_LARGE", "TIMEOUT", "NOT_ALLOWED", "NOT_FOUND"]
    assert list(map(download_error_code, errors)) == codes


def test_downloader_reuses_opener_and_remains_picklable(monkeypatch):
    build_opener = Mock(wraps=urllib.request.build_opener)
    monkeypatch.setattr(urllib.request, "build_opener", build_opener)
    download = Downloader(schemes=("data",))
    assert [download("data:,a"), download("data:,b")] == [b"a", b"b"]
    assert build_opener.call_count == 1
    assert pickle.loads(pickle.dumps(download))("data:,c") == b"c"
