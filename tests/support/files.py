"""Helper for verifying that a job does not read certain files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path


@contextmanager
def unreadable(folder: Path, pattern: str = "**/*.parquet") -> Iterator[None]:
    """Corrupt the existing Parquet files in ``folder`` with zero bytes; restore them on exit."""
    original_contents = {
        file: file.read_bytes() for file in folder.glob(pattern) if file.is_file()
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
