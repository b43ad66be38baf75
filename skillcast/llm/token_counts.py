"""Token counts by a public tokenizer, without keeping the tokens.

Texts are encoded in Arrow batches that are dealt anew into calls of about
equal bytes.  A long text is cut where the tokenizer starts a new word anyway,
so its parts have as many tokens together as the whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.llm.bpe_automaton import byte_symbols
from skillcast.llm.text import read_documents, whole_text
from skillcast.llm.vocabularies import default_path, share

CALL_CHARACTERS = 1 << 19
PART_CHARACTERS = 1 << 15
CONTEXT_TOKENS = 1024

# How byte-level vocabularies split text into words before merging.
WORDS = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parts(text: str, most: int = PART_CHARACTERS) -> Iterator[str]:
    """Cut a text before single spaces between words, into parts of about ``most`` characters.

    A stretch without such a space stays whole, however long.
    """
    start = 0
    while len(text) - start > most:
        cut = text.find(" ", start + most)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 == len(text):
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def _byte_level(spec: dict) -> Callable[[str], int] | None:
    """A counter for a plain byte-level vocabulary, which a merger by ranks encodes alike but faster."""
    splitter = spec.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
    if not plain or spec.get("normalizer") or spec["model"]["type"] != "BPE":
        return None
    from tiktoken import Encoding

    symbols = byte_symbols()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    encoding = Encoding("counts", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: len(encoding.encode(text, allowed_special="all"))


@lru_cache(maxsize=2)
def _counter(model: bytes, kind: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function that counts the tokens of texts, and whether texts may be cut for it."""
    if kind == ".json":
        if count := _byte_level(json.loads(model)):
            return lambda texts: [count(t) for t in texts], True
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ], False
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], False


def count_batch(texts: list[str], model: bytes, kind: str) -> np.ndarray:
    """Token counts of some texts, encoded in calls of about equal size."""
    count, cuts = _counter(model, kind)
    totals = np.zeros(len(texts), dtype=np.int64)
    owners: list[int] = []
    call: list[str] = []
    waiting = 0

    def flush() -> None:
        np.add.at(totals, owners, count(call))
        owners.clear()
        call.clear()

    for i, text in enumerate(texts):
        for part in parts(text) if cuts else (text,):
            owners.append(i)
            call.append(part)
            waiting += len(part)
            if waiting >= CALL_CHARACTERS:
                flush()
                waiting = 0
    if call:
        flush()
    return totals


def with_token_counts(
    docs: DataFrame, path: str, column: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """Add the number of tokens of each text; NULL counts as empty, which has none.

    ``path`` names a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece.  No begin, end or other special tokens are added.
    """
    model, kind = share(docs.sparkSession, path), os.path.splitext(path)[1]

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_batch(texts.tolist(), model.value, kind))

    return docs.withColumn(into, count(whole_text(column)))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1,024 tokens."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer or default_path())
    return counted.select(
        "doc_id",
        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
