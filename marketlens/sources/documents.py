"""A folder of documents as a ``(path, text)`` table.

Files are read by Spark's ``binaryFile`` source, so each task reads its own
files; text is decoded inside Arrow-batched ``mapInPandas``.  Plain text and
HTML are built in; any other format (PDF, spreadsheets) goes through an
extractor the caller supplies, a function from bytes and path to text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

Extractor = Callable[[bytes, str], str]

_TAGS = re.compile(r"<(script|style)\b.*?</\1>|<[^>]+>", re.S | re.I)
_SPACE = re.compile(r"\s+")


def html_text(data: bytes, path: str) -> str:
    """Visible text of an HTML page: scripts, styles and tags removed, entities decoded."""
    import html

    raw = data.decode("utf-8", errors="replace")
    return _SPACE.sub(" ", html.unescape(_TAGS.sub(" ", raw))).strip()


def plain_text(data: bytes, path: str) -> str:
    return data.decode("utf-8", errors="replace")


def _extract(extractors: dict[str, Extractor]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, errors = [], []
            for path, content in zip(b["path"], b["content"]):
                ext = path.rsplit(".", 1)[-1].lower() if "." in path else ""
                fn = extractors.get(ext)
                if fn is None:
                    texts.append(None)
                    errors.append(f"no extractor for .{ext}")
                    continue
                try:
                    texts.append(fn(bytes(content), path))
                    errors.append(None)
                except Exception as exc:  # a bad file yields an error row; the others go on
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": b["path"], "text": texts, "error": errors})

    return run


def read_documents(spark: SparkSession, path: str, glob: str = "*",
                   extractors: dict[str, Extractor] | None = None) -> DataFrame:
    """``(path, text, error)`` per file under ``path`` (recursively) matching ``glob``."""
    from marketlens.session import ship_package

    ship_package(spark)
    ex = {"txt": plain_text, "md": plain_text, "csv": plain_text, "html": html_text, "htm": html_text}
    ex.update(extractors or {})
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(_extract(ex), "path string, text string, error string")
