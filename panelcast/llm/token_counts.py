"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens at their edges than the model will see.
Here the document is encoded once, tokens are laid over its characters, and each token
goes to the section that holds its first or its last character.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.tokens import encoder

VOCABULARY = "byte_bpe_50k.json"


def line_starts(text: str) -> list[int]:
    """Sections of a text by line: the place of each line's first character. A line keeps its line break."""
    starts = [0]
    while (at := text.find("\n", starts[-1]) + 1) and at < len(text):
        starts.append(at)
    return starts


def _byte_places(text: str, data: bytes, places: np.ndarray) -> np.ndarray:
    """The byte offsets of characters; the text's length maps to that of its bytes."""
    if len(text) == len(data):
        return places
    first_bytes = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return np.append(first_bytes, len(data))[places]


def count_tokens(docs: DataFrame, tokenizer: str, sections: Callable[[str], list[int]] = line_starts,
                 rule: Literal["first", "last"] = "first") -> DataFrame:
    """One row per section of each row of ``docs(doc_id, text)``.

    ``sections`` gives the ascending starts of a text's sections, the first being 0; each
    ends where the next starts. ``rule`` says whether a token that crosses sections belongs
    to that of its first or of its last byte, so the counts of a document's sections always
    add up to the document's. Columns: doc_id, section (from 0), start and end (characters,
    end exclusive), n_tokens and document_tokens. A null or empty text is one empty section.
    """
    names = ["doc_id", "section", "start", "end", "n_tokens", "document_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        for batch in batches:
            which, parts = [], []
            for at, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = text.encode()
                ends = np.cumsum(code.widths[np.frombuffer(code.encode(text), "<u4")])
                bounds = np.append(np.array(sections(text), np.int64), len(text))
                edges = _byte_places(text, data, bounds)
                # Tokens up to each edge: those that start, or that end, before it.
                upto = np.searchsorted(ends, edges, "right")
                if rule == "first":
                    upto += (edges > np.append(0, ends)[upto]) & (upto < len(ends))
                n = len(bounds) - 1
                which += [at] * n
                parts.append(np.stack([np.arange(n), bounds[:-1], bounds[1:], np.diff(upto), np.full(n, len(ends))]))
            columns = np.concatenate(parts, 1) if parts else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which, pa.int64())), *map(pa.array, columns)],
                                             names=names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in names[1:])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def token_counts_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every line of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
