"""Texts of an Arrow column, one at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def each_text(column: pa.Array) -> Iterator[str]:
    """Each text in turn, null as empty.

    A batch may hold many long texts; only one of them is a Python string at any time.
    """
    return (value.as_py() or "" for value in column)
