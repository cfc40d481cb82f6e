"""Transports and retry logic for a single request. This code runs on the executors."""

import json
import pkgutil
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from assaylake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Takes a request row, the 1-based attempt number and a timeout in seconds. Returns the HTTP status and the
# body, or raises if no response arrives in time.
Transport = Callable[[dict, int, float], tuple[int, str | None]]


@dataclass(frozen=True)
class RetryPolicy:
    """Per-request retry settings, including whether exhausting all attempts fails the job."""

    attempts: int = 3
    timeout_seconds: float = 30.0
    pause_seconds: float = 1.0
    stop_on_failure: bool = False


REPLAY, HTTP = "replay", "http"

TOLERANT_POLICY = RetryPolicy()
STRICT_POLICY = RetryPolicy(attempts=1, pause_seconds=0.0, stop_on_failure=True)


def http_transport(
    request: dict, attempt: int, timeout: float
) -> tuple[int, str | None]:
    """GET the request's ``url``, or POST its JSON ``payload`` there if it has one."""
    payload = request.get("payload")
    headers = {"Accept": "application/json", "Content-Type": "application/json"}
    http_request = urllib.request.Request(
        request["url"], payload.encode() if payload else None, headers
    )
    try:
        with urllib.request.urlopen(http_request, timeout=timeout) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as exc:
        return exc.code, None


def replay_transport(
    request: dict, attempt: int, timeout: float
) -> tuple[int, str | None]:
    """Replay the request's recorded ``replies``, one per attempt, without delay."""
    replies = request["replies"] or []
    reply = replies[attempt - 1] if attempt <= len(replies) else None
    if reply is None or reply["http_status"] is None:
        raise ConnectionError("connection lost")
    if reply["elapsed_ms"] is None or reply["elapsed_ms"] > timeout * 1000:
        raise TimeoutError(f"no answer within {timeout:g} s")
    return reply["http_status"], reply["body"]


def resolve_transport(transport: str | Transport) -> Transport:
    """Resolve ``replay``, ``http`` or ``module:function`` to a transport. A callable is returned unchanged."""
    if callable(transport):
        return transport
    return {REPLAY: replay_transport, HTTP: http_transport}.get(
        transport
    ) or pkgutil.resolve_name(transport)


def send_with_retries(request: dict, transport: Transport, policy: RetryPolicy) -> dict:
    """Retry until the response is valid or attempts run out. Well-formed JSON that reports errors counts as valid."""
    error = None
    for attempt in range(1, policy.attempts + 1):
        try:
            body = _validate_response(
                *transport(request, attempt, policy.timeout_seconds)
            )
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            time.sleep(policy.pause_seconds)
        else:
            return {"attempts": attempt, "succeeded": True, "body": body, "error": None}
    return {
        "attempts": policy.attempts,
        "succeeded": False,
        "body": None,
        "error": error,
    }


def _validate_response(status: int, body: str | None) -> str:
    if status >= 400:
        raise OSError(f"HTTP status {status}")
    json.loads(body or "", parse_int=str, parse_constant=_reject_json_constant)
    return body


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
