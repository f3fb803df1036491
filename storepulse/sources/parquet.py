"""Parquet sinks."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme and parsed.scheme != "file":
        return f"{parsed.scheme}://{parsed.netloc}{os.path.normpath(parsed.path or '/')}"
    return os.path.normpath(os.path.abspath(parsed.path if parsed.scheme == "file" else path))


def check_output_path(output: str, inputs: list[str]) -> None:
    """Refuse an output path that equals or lies inside any input folder, so
    that replacing the output can never delete input data."""
    out = _normalise(output)
    for folder in inputs:
        src = _normalise(folder)
        if out == src or out.startswith(src.rstrip("/") + "/"):
            raise ValueError(f"output path {output!r} is the same as or inside input folder {folder!r}")


def write_parquet(df: DataFrame, path: str, inputs: list[str] | None = None) -> None:
    """Write ``df`` as unpartitioned Parquet at ``path``, replacing whatever
    the folder held. Spark commits the new files and removes the old ones as
    part of the overwrite, so no file of an earlier write remains."""
    if inputs:
        check_output_path(path, inputs)
    df.write.mode("overwrite").parquet(path)
