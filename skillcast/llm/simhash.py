"""Near-duplicates by SimHash, found through Golay-code fuzzy hashing.

Fingerprints that differ in three bits or fewer are linked.  A fingerprint's 64
bits are cut into segments of 23, 23 and 18 bits; of two linked fingerprints at
least two segments then differ in one bit at most.  The perfect Golay code
decodes any 23 bits to the one codeword within three bits, so a segment and its
one-bit neighbours reach few codewords.  For each pair of segments a fingerprint
is filed under the codewords near one segment with the codeword of the other,
and the other way round: linked fingerprints always share a key.  Fingerprints
under one key are then compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from skillcast.llm.components import components
from skillcast.llm.text import DOCUMENT_COLUMNS, read_documents, whole_text
from skillcast.session import cut_lineage

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

GENERATOR = 0b101011100011  # of the binary Golay code with words of 23 bits
SEGMENTS = ((0, 23), (23, 23), (46, 18))
ALL_PAIRS_UP_TO = 16


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """A text's fingerprint: each bit is set if it is in over half the shingle hashes."""
    words = WORD.findall(text.encode().translate(LOWER))
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series(np.array([simhash(t) for t in texts], dtype=np.uint64).view(np.int64))


def fingerprint(text: Column) -> Column:
    """The 64-bit SimHash of a text as a signed long; no words give zero."""
    return _fingerprint(F.coalesce(text, F.lit("")))


def _remainders(values: np.ndarray) -> np.ndarray:
    """Of 23-bit values divided by the code's generator: zero for codewords."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= np.where(values >> bit & 1, GENERATOR << (bit - 11), 0)
    return values


def _correction_table() -> np.ndarray:
    """For each remainder, the up to three bits whose change leads to a codeword."""
    errors = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    errors = np.array(errors, dtype=np.int64)
    table = np.zeros(2048, dtype=np.int64)
    table[_remainders(errors)] = errors
    return table


CORRECTIONS = _correction_table()


def codewords(values: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit value."""
    return (values ^ CORRECTIONS[_remainders(values)]) >> 11


def near_codewords(values: np.ndarray, width: int) -> np.ndarray:
    """A row for each value: the codewords of the value and its one-bit neighbours; -1 for repeats."""
    changes = np.array([0, *(1 << b for b in range(width))], dtype=np.int64)
    found = np.sort(codewords((values[:, None] ^ changes).ravel()).reshape(len(values), -1), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of fingerprints, as (row number, key); one below the other."""
    unsigned = prints.view(np.uint64)
    parts = [((unsigned >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
    own = [codewords(p) for p in parts]
    near = [near_codewords(p, w) for p, (_, w) in zip(parts, SEGMENTS, strict=True)]
    rows, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for fuzzy, exact, up, down in ((i, j, 12, 0), (j, i, 0, 12)):
            row, column = np.nonzero(near[fuzzy] >= 0)
            rows.append(row)
            keys.append(pair << 24 | near[fuzzy][row, column] << up | own[exact][row] << down)
    return np.concatenate(rows), np.concatenate(keys)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, nodes = (batch.column(n).to_numpy() for n in ("print", "node"))
        for start in range(0, len(prints), 20_000):
            row, key = fuzzy_keys(prints[start : start + 20_000])
            table = pd.DataFrame({"key": key, "print": prints[start + row], "node": nodes[start + row]})
            yield pa.RecordBatch.from_pandas(table.drop_duplicates(), preserve_index=False)


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def _links_of_run(prints: np.ndarray, nodes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is joined within one large run, one for each member at most."""
    links, left = [], np.arange(len(prints))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = _close(prints[left], prints[at])
            found, left = left[near], left[~near]
            links.append((np.full(len(found), nodes[at]), nodes[found]))
            frontier.extend(found)
    return links


def _links_of_runs(key: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """Links between fingerprints that share a key; rows come sorted by key."""
    starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1)) if len(key) else np.array([], int)
    sizes = np.diff(starts, append=len(key))
    links = []
    for s, n in zip(starts[sizes > ALL_PAIRS_UP_TO], sizes[sizes > ALL_PAIRS_UP_TO], strict=True):
        links += _links_of_run(prints[s : s + n], nodes[s : s + n])
    small = np.repeat(sizes <= ALL_PAIRS_UP_TO, sizes)
    key, prints, nodes = key[small], prints[small], nodes[small]
    for step in range(1, ALL_PAIRS_UP_TO):
        at = np.flatnonzero(key[step:] == key[:-step])
        if not len(at):
            break
        at = at[_close(prints[at], prints[at + step])]
        links.append((nodes[at], nodes[at + step]))
    a, b = (np.concatenate([x[i] for x in links] or [np.array([], np.int64)]) for i in (0, 1))
    table = pd.DataFrame({"a": a.astype(np.int64), "b": b.astype(np.int64)}).drop_duplicates()
    return pa.RecordBatch.from_pandas(table, preserve_index=False)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows under each key, carrying a key's rows over from batch to batch."""
    kept = [np.array([], np.int64)] * 3
    for batch in batches:
        columns = [batch.column(n).to_numpy() for n in ("key", "print", "node")]
        columns = [np.concatenate(x) for x in zip(kept, columns, strict=True)]
        last = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
        kept = [c[last:] for c in columns]
        yield _links_of_runs(*(c[:last] for c in columns))
    yield _links_of_runs(*kept)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between nodes whose fingerprints differ in three bits at most.

    ``prints`` has distinct ``print`` values with an integer ``node`` each.  Not
    every linked pair has a row, but whatever links join is joined.
    """
    filed = prints.select("print", "node").mapInArrow(_file, "key long, print long, node long")
    by_key = filed.repartition("key").sortWithinPartitions("key", "print")
    return by_key.mapInArrow(_compare, "a long, b long")


def _row_key() -> Column:
    """The same for rows with equal id and text only."""
    return F.xxhash64("doc_id", whole_text())


def _grouped(docs: DataFrame) -> DataFrame:
    """Key, id, fingerprint and component of each row."""
    prints = cut_lineage(docs.select(_row_key().alias("row_key"), "doc_id", fingerprint(whole_text()).alias("print")))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    found = components(near_links(nodes.filter("node IS NOT NULL")))
    labelled = nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, "print")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and the smallest ``doc_id`` it is linked to, directly or through others.

    Missing texts count as empty; all texts without words share fingerprint
    zero.  Copies are reduced to one row per fingerprint before the search.  A
    row without id belongs where its fingerprint does; its component is NULL if
    no row with an id shares the fingerprint.
    """
    return _grouped(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without their near-duplicates: of each group one row with its smallest ``doc_id`` stays.

    Rows without id whose fingerprint no row with an id shares are a group for each fingerprint.
    """
    unnamed = F.when(F.col("component_id").isNull(), F.col("print"))
    firsts = (
        _grouped(docs)
        .filter("component_id IS NULL OR doc_id = component_id")
        .groupBy("component_id", unnamed)
        .agg(F.min("row_key").alias("_row"))
        .select("_row")
    )
    keyed = docs.select(*DOCUMENT_COLUMNS, _row_key().alias("_row"))
    return keyed.join(firsts, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, tables_dir))
