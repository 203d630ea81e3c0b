"""Test that Unix domain sockets are enabled only where they are known to work."""

import tempfile

import pytest

from cartilha.session import get_socket_settings


@pytest.mark.parametrize(
    ("master", "folder", "expected"),
    [
        ("local", "/tmp", True),
        ("local[8]", "/tmp", True),
        ("local[*]", "/tmp" + "/deep" * 20, False),
        ("local-cluster[2,1,1024]", "/tmp", False),
        ("yarn", "/tmp", False),
    ],
)
def test_unix_sockets_require_local_master_and_short_path(
    monkeypatch, master, folder, expected
):
    monkeypatch.setattr(tempfile, "gettempdir", lambda: folder)
    assert bool(get_socket_settings(master)) == expected
