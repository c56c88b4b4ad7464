"""Token files that give any token without decoding a block.

Ids are stored as directly addressable codes. The first level holds the low
byte of every id, and a bitmap says which ids go on. Their next bytes make up
the second level, and so on. A rank directory over each bitmap tells where an
id goes on in the next level, so the i-th id is found by one step a level.
Small ids take a byte, those of a vocabulary of up to 65,536 two at most.

``write_tokens`` writes the files in id order together with an index table of
documents; ``read_tokens`` reads them back through that index.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.column_tokens import ColumnTokenizer
from hirelake.llm.common import slices
from hirelake.llm.files import new_file, open_storage

# Tokens gathered for one file at most, unless a single document has more.
FILE_TOKENS = 1 << 23
_SLICE = 4 << 20
# Characters split into words at a time. Each distinct word is encoded once in them.
_TEXT_SLICE = 16 << 20
# Bits between two entries of a rank directory.
_RANK_BITS = 512
_HEADER = 256


def pack(ids: np.ndarray) -> bytes:
    """The file content for some ids (unsigned 32-bit)."""
    levels, sections = [], []
    rest = ids.astype(np.uint32)
    while True:
        on = rest > 255
        more = np.packbits(on, bitorder="little")
        more = np.pad(more, (0, -len(more) % (_RANK_BITS // 8)))
        ranks = np.cumsum(np.bitwise_count(more).reshape(-1, _RANK_BITS // 8).sum(1, dtype=np.int64))
        levels.append(len(rest))
        sections += [rest.astype(np.uint8).tobytes(), more.tobytes(), np.r_[0, ranks].astype("<i8").tobytes()]
        if not on.any():
            break
        rest = rest[on] >> np.uint32(8)
    return json.dumps({"levels": levels}).encode().ljust(_HEADER) + b"".join(sections)


class TokenFile:
    """Random access to packed ids."""

    def __init__(self, content: bytes):
        self.levels = []
        at = _HEADER
        for n in json.loads(content[:_HEADER])["levels"]:
            blocks = -(-n // _RANK_BITS)
            low = np.frombuffer(content, np.uint8, n, at)
            more = np.frombuffer(content, np.uint8, blocks * _RANK_BITS // 8, at + n)
            at += n + len(more)
            ranks = np.frombuffer(content, "<i8", blocks + 1, at)
            at += 8 * (blocks + 1)
            self.levels.append((low, more, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(more: np.ndarray, ranks: np.ndarray, i: int) -> int:
        """Set bits before bit ``i``."""
        block, byte = i // _RANK_BITS, i // 8
        count = int(ranks[block]) + int(np.bitwise_count(more[block * _RANK_BITS // 8 : byte]).sum())
        return count + (int(more[byte]) & (1 << i % 8) - 1).bit_count() if i % 8 else count

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions start to stop - 1."""
        ids = np.zeros(stop - start, np.uint32)
        where = np.arange(stop - start)
        for level, (low, more, ranks) in enumerate(self.levels):
            if start >= stop:
                break
            ids[where] |= low[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(more[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]
            where = where[bits == 1]
            start = self._rank(more, ranks, start)
            stop = start + len(where)
        return ids

    def __getitem__(self, i: int) -> int:
        return int(self.read(i, i + 1)[0])


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ColumnTokenizer:
    """One tokenizer per Python worker."""
    return ColumnTokenizer(definition)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each and write the ids in
    ascending order of ``id_col`` to files in ``folder``/tokens.

    The tokenizer is a byte-level BPE of the tokenizers library, used as it is: a
    special token's name in a text becomes that token's id. Returns the index
    table written to ``folder``/index: one row (id, file, first, n_tokens) for each
    document, in which ``first`` is the position in the file. NULL texts count as
    empty, NULL ids come first, repeated rows are written repeatedly. A failed
    task's files are not in the index.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    tokens = f"{folder}/tokens"
    storage, path = open_storage(tokens)
    storage.create_dir(path, recursive=True)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(definition)
        storage, _ = open_storage(tokens)
        ids: list[pa.Array] = []
        found: list[bytes] = []
        number = 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, found, number
            name = new_file(tokens, number, ".dac")
            with storage.open_output_stream(open_storage(name)[1], compression=None) as out:
                out.write(pack(np.frombuffer(b"".join(found), "<u4")))
            counts = np.fromiter((len(f) // 4 for f in found), np.int64, len(found))
            columns = [pa.concat_arrays(ids), pa.array([name] * len(found)), pa.array(np.cumsum(counts) - counts), pa.array(counts)]
            ids, found, number = [], [], number + 1
            return pa.RecordBatch.from_arrays(columns, [id_col, "file", "first", "n_tokens"])

        total = 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for low, high in slices(pc.utf8_length(texts).to_pylist(), _TEXT_SLICE):
                part = [f + end for f in encode(texts.slice(low, high - low))]
                size = sum(map(len, part)) // 4
                if found and total + size > FILE_TOKENS:
                    yield flush()
                    total = 0
                ids.append(batch.column(0).slice(low, high - low))
                found += part
                total += size
        if found:
            yield flush()

    in_order = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    written = in_order.mapInArrow(run, f"`{id_col}` {kind}, file string, first long, n_tokens long")
    written.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_tokens(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) of the documents of an index table, read from its files.
    ``ids`` holds 4 bytes an id, little-endian; ``start`` counts the ids of all
    documents before it, over all files."""
    kind = index.schema[id_col].dataType.simpleString()
    # One row for each file, so the running sum is over a small table.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"))
    offset = F.sum("_tokens").over(Window.orderBy("file")) - F.col("_tokens")
    placed = index.join(files.select("file", offset.alias("_offset")), "file")
    placed = placed.select(id_col, "file", "first", "n_tokens", (F.col("_offset") + F.col("first")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[1:4]]
            for low, high in slices(columns[2], _SLICE):
                found = []
                for file, first, count in zip(*(c[low:high] for c in columns)):
                    if file != name:
                        storage, path = open_storage(file)
                        with storage.open_input_file(path) as f:
                            name, opened = file, TokenFile(f.read())
                    found.append(opened.read(first, first + count).astype("<u4").tobytes())
                ids = pa.array(found, pa.binary())
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(4), ids], [id_col, "start", "ids"])

    by_file = placed.repartitionByRange("file", "first").sortWithinPartitions("file", "first")
    return by_file.mapInArrow(run, f"`{id_col}` {kind}, start long, ids binary")
