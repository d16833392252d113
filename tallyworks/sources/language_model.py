"""LLM inference from Spark tasks. A model is any picklable callable that maps a prompt to a reply."""

import json
import math
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

LanguageModel = Callable[[str], str]

URL_SETTING = "spark.tallyworks.model.url"
NAME_SETTING = "spark.tallyworks.model.name"
API_KEY_ENV_VAR = "TALLYWORKS_MODEL_KEY"
REQUESTS_PER_TASK = 4

# Model name recorded in outputs when the built-in rules are used as a fallback.
OFFLINE_MODEL_NAME = "offline-rules"


class ModelError(Exception):
    """Raised when the model fails to return a usable reply to a prompt."""


@dataclass(frozen=True)
class ChatCompletionsClient:
    """Chat completions client. The API key is read on the executor, so it never appears in a query plan or log."""

    url: str
    name: str
    timeout_seconds: float = 120
    attempts: int = 4
    first_pause_seconds: float = 2

    def __call__(self, prompt: str) -> str:
        for attempt in range(1, self.attempts + 1):
            try:
                return self._request(prompt)
            except (OSError, HTTPException) as error:
                if attempt == self.attempts or not _is_retryable(error):
                    raise ModelError(str(error)) from error
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        raise ValueError("at least one attempt is needed")

    def _request(self, prompt: str) -> str:
        body = {
            "model": self.name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if API_KEY_ENV_VAR in os.environ:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[API_KEY_ENV_VAR]}"
            )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            try:
                return json.load(response)["choices"][0]["message"]["content"]
            except (ValueError, LookupError, TypeError) as error:
                raise ModelError("the response is not a chat completion") from error


def _is_retryable(error: Exception) -> bool:
    """Return True for network errors, rate limiting and server errors, and False for other HTTP errors."""
    if not isinstance(error, urllib.error.HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


def get_configured_model(spark: SparkSession) -> ChatCompletionsClient | None:
    """Return a client for the endpoint in the session config, or None if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    return ChatCompletionsClient(url, spark.conf.get(NAME_SETTING)) if url else None


def get_model_name(model: LanguageModel | None) -> str:
    """Return the name under which a model's replies are stored."""
    if model is None:
        return OFFLINE_MODEL_NAME
    return getattr(model, "name", None) or getattr(
        model, "__name__", type(model).__name__
    )


def query_model(
    prompts: DataFrame, model: LanguageModel, parallel_requests: int
) -> DataFrame:
    """Call the model on each row's `prompt` and add its `reply`, or an `error` if the call fails.

    At most `parallel_requests` requests run concurrently, a few per task. Materialize the result before
    using it, because every evaluation calls the model again.
    """
    num_tasks = math.ceil(parallel_requests / REQUESTS_PER_TASK)
    threads_per_task = parallel_requests // num_tasks

    def call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = model(prompt)
        except ModelError as error:
            return None, str(error)
        return (reply, None) if reply else (None, "the reply is empty")

    @pandas_udf("reply string, error string")
    def model_udf(batch: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(threads_per_task) as pool:
            return pd.DataFrame(pool.map(call_model, batch), columns=["reply", "error"])

    partitioned = prompts.repartition(num_tasks, "prompt")
    return partitioned.withColumn(
        "_answer", model_udf.asNondeterministic()("prompt")
    ).select(*prompts.columns, "_answer.*")
