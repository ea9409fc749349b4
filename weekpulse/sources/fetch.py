"""Download a single archive file to bronze. This module runs inside Spark tasks."""

import gzip
import time
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError, URLError
from urllib.request import Request, urlopen
from uuid import uuid4

from pyarrow import fs as arrow_fs

from weekpulse.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

STORED = "stored"
SKIPPED = "skipped"
FAILED = "failed"

# Opens the file at a URL, given a timeout in seconds.
Opener = Callable[[str, float], BinaryIO]

_CHUNK_BYTES = 2**20
_BAD_ARCHIVE_ERRORS = (gzip.BadGzipFile, zlib.error, EOFError)
_HTTP_REASONS = {404: "not_found", 408: "timeout", 410: "not_found"}


@dataclass(frozen=True)
class RetryPolicy:
    """Download retry settings. Backoff doubles from one second, clamped to the min and max wait."""

    attempts: int = 5
    timeout_s: float = 60
    min_wait_s: float = 2
    max_wait_s: float = 30
    pause: Callable[[float], object] = time.sleep

    def wait_after(self, attempt: int) -> float:
        return min(max(2 ** (attempt - 1), self.min_wait_s), self.max_wait_s)


class FetchError(Exception):
    """Raised when reading from the source fails. Unlike a storage error, it is retryable."""


def open_source(url: str, timeout_s: float) -> BinaryIO:
    """Open a file over HTTP(S) or from a file system mirror of the archive."""
    if url.startswith(("http://", "https://")):
        return urlopen(
            Request(url, headers={"User-Agent": "weekpulse"}), timeout=timeout_s
        )
    mirror_fs, path = arrow_fs.FileSystem.from_uri(url)
    return mirror_fs.open_input_stream(path, compression=None)


def land_file(
    url: str,
    store: arrow_fs.FileSystem,
    target: str,
    policy: RetryPolicy,
    opener: Opener = open_source,
) -> dict:
    """Stream the file at ``url`` to ``target`` and return the status and attempt history.

    Data is written to a hidden temporary file that is renamed only once it is a complete gzip
    file. If an earlier attempt of the same task has since created the target, that file is kept.
    """
    temp_path = f"{target.rpartition('/')[0]}/_draft-{uuid4().hex}"
    history = []
    try:
        for attempt in range(1, policy.attempts + 1):
            try:
                with _wrap_source_errors():
                    source = opener(url, policy.timeout_s)
                n_lines = _copy_and_count_lines(source, store, temp_path)
            except (FetchError, *_BAD_ARCHIVE_ERRORS) as error:
                cause = error.__cause__ or error
                wait_s = (
                    policy.wait_after(attempt) if attempt < policy.attempts else None
                )
                detail = f"{type(cause).__name__}: {cause}"
                history.append((attempt, _classify_error(cause), wait_s, detail))
                if wait_s:
                    policy.pause(wait_s)
                continue
            if not store.get_file_info(target).is_file:
                store.move(temp_path, target)
            history.append((attempt, STORED, None, None))
            file_stats = {
                "n_lines": n_lines,
                "n_bytes": store.get_file_info(target).size,
            }
            return {
                "status": STORED,
                "attempts": attempt,
                "history": history,
            } | file_stats
        return {"status": FAILED, "attempts": policy.attempts, "history": history}
    finally:
        if store.get_file_info(temp_path).is_file:
            store.delete_file(temp_path)


def _classify_error(error: BaseException | str) -> str:
    if isinstance(error, HTTPError):
        return _HTTP_REASONS.get(
            error.code, "server_error" if error.code >= 500 else "refused"
        )
    if isinstance(error, URLError):
        return _classify_error(error.reason)
    reasons = {
        TimeoutError: "timeout",
        FileNotFoundError: "not_found",
        _BAD_ARCHIVE_ERRORS: "bad_archive",
    }
    return next(
        (
            reason
            for error_type, reason in reasons.items()
            if isinstance(error, error_type)
        ),
        "unreachable",
    )


@contextmanager
def _wrap_source_errors() -> Iterator[None]:
    try:
        yield
    except (OSError, HTTPException) as error:
        raise FetchError(error) from error


def _copy_and_count_lines(
    source: BinaryIO, store: arrow_fs.FileSystem, path: str
) -> int:
    with (
        closing(source),
        store.open_output_stream(path, compression=None) as sink,
        gzip.GzipFile(fileobj=_TeeReader(source, sink), mode="rb") as gzip_file,
    ):
        n_newlines, last_byte = 0, b"\n"
        while chunk := gzip_file.read(_CHUNK_BYTES):
            n_newlines += chunk.count(b"\n")
            last_byte = chunk[-1:]
        return n_newlines + (last_byte != b"\n")


class _TeeReader:
    """Reader that copies every byte it reads from a source to a sink."""

    def __init__(self, source: BinaryIO, sink: BinaryIO):
        self._source = source
        self._sink = sink

    def read(self, size: int) -> bytes:
        with _wrap_source_errors():
            data = self._source.read(size)
        self._sink.write(data)
        return data
