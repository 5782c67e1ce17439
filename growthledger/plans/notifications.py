"""Run status notifications."""

import json
from collections.abc import Callable
from urllib import request


def webhook_notifier(url: str, timeout_seconds: float = 10) -> Callable[[str], None]:
    """Return a `notify` callback that posts to `url` in the `{"text": message}` format used by chat webhooks."""

    def notify(message: str) -> None:
        http_request = request.Request(
            url,
            json.dumps({"text": message}).encode(),
            {"Content-Type": "application/json"},
        )
        request.urlopen(http_request, timeout=timeout_seconds).close()

    return notify
