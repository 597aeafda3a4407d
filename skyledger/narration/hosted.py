"""LLM client for the chat-completions HTTP API, which most hosted providers support."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from urllib.request import Request, urlopen

from skyledger.sources.web import Opener, RetryPolicy


@dataclass(frozen=True)
class HostedModel:
    """Client for the model `name` served at `url`, the full chat-completions endpoint URL.

    `key_variable` names the environment variable that holds the API key on the executors, so the
    key never appears in a Spark plan, log or stored table. `opener` sends the request and can be
    overridden to add a proxy or a different authentication scheme.
    """

    name: str
    url: str
    key_variable: str | None = None
    timeout_s: float = 120.0
    retry: RetryPolicy = RetryPolicy()
    opener: Opener = urlopen

    def complete(
        self, prompt: str, *, response_schema: dict, temperature: float
    ) -> str:
        """Request structured output and return the content of the first choice."""
        body = {
            "model": self.name,
            "temperature": temperature,
            "messages": [{"role": "user", "content": prompt}],
            "response_format": {
                "type": "json_schema",
                "json_schema": {
                    "name": "narratives",
                    "strict": True,
                    "schema": response_schema,
                },
            },
        }
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable is not None:
            api_key = os.environ[self.key_variable].strip()
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        message = self.retry.run(lambda: self._send(request))["choices"][0]["message"]
        if message.get("content") is None:
            raise ValueError(f"the model gave no text: {message.get('refusal')}")
        return message["content"]

    def _send(self, request: Request) -> dict:
        with self.opener(request, timeout=self.timeout_s) as response:
            return json.load(response)
