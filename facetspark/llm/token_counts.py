"""Token counts of documents and of their parts, from one encoding of the whole text.

Encoding parts one by one gives other tokens at their edges than the model will
see. So the whole document is encoded once, the tokens' lengths in bytes give
their places, and each token is counted for the part that holds it. A token
that crosses an edge belongs to the part with most of its bytes, of equal
shares to the first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions.text import WHITE_SPACE

#: How texts are split before bytes are merged to tokens, as the vocabulary expects it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space would exhaust the stack of the splitting pattern.
LONG_SPACE = re.compile(f"[{re.escape(WHITE_SPACE)}]{{1000,}}")


def encoder(vocabulary: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from a text to its tokens.

    ``SPLIT`` takes a run of white space up to its last character as one piece,
    or all of it at the end of a text. Long runs are cut there beforehand and
    encoded without the pattern, with the same result.
    """
    split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
    whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary, special_tokens={})

    def encode(text: str) -> list[int]:
        tokens, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            tokens += split.encode_ordinary(text[at : run.start()]) + whole.encode_ordinary(text[run.start() : end])
            at = end
        return tokens + split.encode_ordinary(text[at:])

    return encode


def attribute(token_bytes: np.ndarray, part_bytes: np.ndarray) -> np.ndarray:
    """The number of tokens in each part, given the lengths of both in text order; they cover the same bytes."""
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    edges = np.concatenate([[0], np.cumsum(part_bytes)])
    first = np.searchsorted(edges, starts, "right") - 1
    last = np.searchsorted(edges, ends, "left") - 1
    for i in np.flatnonzero(last > first):
        shares = np.minimum(edges[first[i] + 1 : last[i] + 2], ends[i]) - np.maximum(edges[first[i] : last[i] + 1], starts[i])
        first[i] += int(np.argmax(shares))
    return np.bincount(first, minlength=len(part_bytes))


def _count(ranks: Callable[[], dict[bytes, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = ranks()
        encode = encoder(vocabulary)
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        for batch in batches:
            counts = []
            for parts in batch.column("parts"):
                texts = pc.fill_null(parts.values, "") if parts.is_valid else pa.array([], pa.string())
                lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
                tokens = encode("".join(texts.to_pylist()))
                counts.append(attribute(sizes[tokens], lengths) if len(lengths) else lengths)
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array([int(c.sum()) for c in counts], pa.int64()), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "part_tokens"])

    return scan


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``part_tokens`` for each row of ``documents``.

    ``parts`` is an array of texts, such as fields or sections with their
    separators, which make up the document in this order. ``vocabulary`` is a
    file with a token (base64) and its rank on each line; the driver reads it
    and sends it to the executors. Null or empty parts have no tokens, a null
    array has no parts. Other columns are ignored.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    return documents.select("doc_id", "parts").mapInArrow(_count(lambda: shared.value), "doc_id long, n_tokens long, part_tokens array<long>")


def run_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of every document and of each of its lines, in the vocabulary of the folder ``TOKENIZER_DIR``."""
    lines = F.split("text", "(?<=\n)", -1)
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", lines.alias("parts"))
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
