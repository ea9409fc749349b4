"""Tests for archive downloads. The source is mocked, and its files and errors are synthetic."""

import gzip
from io import BytesIO
from urllib.error import HTTPError, URLError

import pytest
from pyarrow.fs import LocalFileSystem

from weekpulse.sources import fetch
from weekpulse.sources.fetch import RetryPolicy, land_file

URL = "https://source.invalid/2025-01-15-0.json.gz"
ARCHIVE = gzip.compress(b"first\n\nlast without a line break")


@pytest.fixture
def waits() -> list[float]:
    return []


@pytest.fixture
def answers(monkeypatch) -> list[bytes | Exception]:
    """Mock urlopen with a queue of response bodies or exceptions. Requests raise URLError once it is empty."""
    responses = []

    def fake_urlopen(_request, timeout):
        assert timeout == 60
        response = responses.pop(0) if responses else URLError("no route")
        if isinstance(response, Exception):
            raise response
        return BytesIO(response)

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    return responses


@pytest.fixture
def land(waits):
    def download(target_path, attempts: int = RetryPolicy.attempts) -> dict:
        policy = RetryPolicy(attempts, pause=waits.append)
        return land_file(URL, LocalFileSystem(), str(target_path), policy)

    return download


def test_stores_exact_bytes_after_network_error_and_truncated_download(
    tmp_path, answers, waits, land
):
    answers += [URLError("no route"), ARCHIVE[:-5], ARCHIVE]
    result = land(tmp_path / "file")
    history = [attempt[:3] for attempt in result.pop("history")]
    assert history == [
        (1, "unreachable", 2),
        (2, "bad_archive", 2),
        (3, "stored", None),
    ]
    assert result == {
        "status": "stored",
        "attempts": 3,
        "n_lines": 3,
        "n_bytes": len(ARCHIVE),
    }
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [ARCHIVE]
    assert waits == [2, 2]


def test_fetch_fails_after_five_attempts_and_leaves_no_files(
    tmp_path, answers, waits, land
):
    answers += [b"<html>an error page</html>", URLError(TimeoutError("timed out"))]
    answers += [HTTPError(URL, code, "No", None, None) for code in (404, 403, 503)]
    result = land(tmp_path / "file")
    _, reasons, retry_delays, details = zip(*result.pop("history"))
    assert result == {"status": "failed", "attempts": 5}
    assert reasons == ("bad_archive", "timeout", "not_found", "refused", "server_error")
    assert details[2] == "HTTPError: HTTP Error 404: No"
    assert retry_delays == (*waits, None) == (2, 2, 4, 8, None)
    assert not list(tmp_path.iterdir())


def test_backoff_is_capped_at_max_wait(tmp_path, answers, waits, land):
    land(tmp_path / "file", attempts=8)
    assert waits[-3:] == [16, 30, 30]


def test_existing_file_is_not_overwritten(tmp_path, answers, land):
    answers += [ARCHIVE]
    (tmp_path / "file").write_bytes(b"earlier")
    land(tmp_path / "file")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"earlier"]


def test_storage_error_is_raised_without_retry(tmp_path, answers, waits, land):
    answers += [ARCHIVE, ARCHIVE]
    with pytest.raises(OSError):
        land(tmp_path / "missing-folder" / "file")
    assert waits == []
