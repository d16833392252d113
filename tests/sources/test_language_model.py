"""Tests for the chat client using mocked HTTP responses. The URL and API key are dummy values."""

import io
import json
import urllib.error
import urllib.request

import pytest

from tallyworks.sources.language_model import (
    API_KEY_ENV_VAR,
    NAME_SETTING,
    URL_SETTING,
    ChatCompletionsClient,
    ModelError,
    get_configured_model,
)
from tests.helpers import session_settings

SERVICE = ChatCompletionsClient(
    "https://models.invalid/chat", "small", attempts=3, first_pause_seconds=0
)
GOOD_RESPONSE = json.dumps({"choices": [{"message": {"content": "hello"}}]})


@pytest.fixture
def respond_with(monkeypatch):
    """Provide a function that mocks responses (bodies or HTTP error codes) and returns the list capturing requests."""

    def mock_responses(*responses):
        requests = []

        def fake_urlopen(request, timeout):
            response = responses[len(requests)]
            requests.append(request)
            if isinstance(response, int):
                raise urllib.error.HTTPError(
                    request.full_url, response, "refused", {}, None
                )
            return io.BytesIO(response.encode())

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        return requests

    return mock_responses


def test_throttling_and_server_errors_are_retried(respond_with, monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up")
    requests = respond_with(429, 503, GOOD_RESPONSE)
    assert SERVICE("hi") == "hello"
    assert json.loads(requests[-1].data)["messages"] == [
        {"role": "user", "content": "hi"}
    ]
    assert requests[-1].get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize("responses", [(401,), (500, 500, 500), ("{}",), ("<html>",)])
def test_unrecoverable_failures_raise_model_error(respond_with, responses):
    requests = respond_with(*responses)
    with pytest.raises(ModelError):
        SERVICE("hi")
    assert len(requests) == len(responses)


def test_client_is_built_from_session_config(spark):
    assert get_configured_model(spark) is None
    with session_settings(
        spark, {URL_SETTING: SERVICE.url, NAME_SETTING: SERVICE.name}
    ):
        assert get_configured_model(spark) == ChatCompletionsClient(
            SERVICE.url, SERVICE.name
        )
