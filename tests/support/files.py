"""Helpers for verifying that a job skips certain files and for measuring how many rows it scans."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame


@contextmanager
def unreadable(folder: str | Path, pattern: str) -> Iterator[None]:
    """Temporarily overwrite matching files with zero bytes, preserving their size and timestamps."""

    def overwrite_file(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in Path(folder).glob(pattern)}
    assert original_contents
    try:
        for path, content in original_contents.items():
            overwrite_file(path, bytes(len(content)))
        yield
    finally:
        for path, content in original_contents.items():
            overwrite_file(path, content)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total output rows of the file scans in its physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            total += node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
    return total
