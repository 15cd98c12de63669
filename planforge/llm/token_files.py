"""Tokenized documents as flat binary files that training jobs map into memory.

A folder holds, for each part, the token ids of its documents one after the
other (``.bin``, unsigned 16 or 32 bits), where each document begins and the
last ends (``.idx``, unsigned 64 bits) and the document ids (``.ids``, signed
64 bits, the lowest value for null).  All are little-endian.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planforge.llm import bpe_text
from planforge.llm.shared_files import Draft, open_store
from planforge.llm.worker_memory import REMEMBERED_BYTES, WordMemory, keep_tool

NO_ID = np.iinfo("<i8").min


class TextEncoder:
    """Token ids of whole texts, as the tokenizers library gives them.

    The library's model merges each different word once; texts are then put
    together from their words.
    """

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(tokenizer_path)
        self._model = self._library.model
        self.dtype = np.dtype("<u2" if self._library.get_vocab_size() <= 1 << 16 else "<u4")
        special = bpe_text.special_strings(bpe_text.load(tokenizer_path))
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._split = regex.compile(bpe_text.WORDS).findall
        self._symbols = dict(enumerate(bpe_text.byte_symbols()))
        self._space = self._symbols[ord(" ")]
        self._written = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self._library.get_vocab_size())]
        # Ids of what stands between spaces, and of the other words in it.
        self._spaced, self._words = WordMemory(REMEMBERED_BYTES * 3 // 4), WordMemory(REMEMBERED_BYTES // 4)
        self._spaced.compute, self._words.compute = self._after_space, self._merged

    def _merged(self, word: str) -> bytes:
        return self._ids(word.encode().decode("latin-1").translate(self._symbols))

    def _ids(self, symbols: str) -> bytes:
        written = self._written
        return b"".join([written[token.id] for token in self._model.tokenize(symbols)])

    def _after_space(self, part: str) -> bytes:
        if part.isalpha():  # ASCII letters are their own symbols
            return self._ids(self._space + part) if part.isascii() else self._merged(" " + part)
        first, *others = self._split(" " + part)
        first = self._spaced[first[1:]] if first[1:].isalpha() else self._words[first]
        return first + b"".join(map(self._words.__getitem__, others))

    def __call__(self, text: str) -> bytes:
        if self._special.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        self._spaced.make_room()
        self._words.make_room()
        first, *spaced = bpe_text.cut_at_spaces(text)
        return b"".join([*map(self._words.__getitem__, self._split(first)), *map(self._spaced.__getitem__, spaced)])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order and return the parts.

    ``end_id`` is appended to each document, so a null or empty text is that
    id alone.  Null ids come first; rows that share an id are all written, in
    order of their text.  Returned are ``part``, ``n_docs``, ``n_tokens`` and
    ``base``, the number of tokens in all parts before.
    """
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = keep_tool(TextEncoder, tokenizer_path)
        end = np.array([end_id], encode.dtype).tobytes()
        store, path = open_store(folder)
        part = TaskContext.get().partitionId()
        files = None
        n_docs = n_tokens = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                files = [Draft(store, path, f"{part:08d}.{kind}") for kind in ("bin", "idx", "ids")]
                files[1].write(np.zeros(1, "<u8").tobytes())
            ends = []
            for text in batch.column(1):
                ids = encode(text.as_py()) + end
                files[0].write(ids)
                n_tokens += len(ids) // encode.dtype.itemsize
                ends.append(n_tokens)
            files[1].write(np.array(ends, "<u8").tobytes())
            files[2].write(batch.column(0).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            n_docs += batch.num_rows
        if files is not None:
            for file in files:
                file.commit()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "n_docs": [n_docs], "n_tokens": [n_tokens], "width": [encode.dtype.itemsize]}
            )

    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    # One row for each part comes back: prefix sums over them give the bases.
    parts = sorted(ordered.mapInArrow(write, "part long, n_docs long, n_tokens long, width long").collect())
    bases = accumulate((p.n_tokens for p in parts), initial=0)
    return docs.sparkSession.createDataFrame(
        [(*p, base) for p, base in zip(parts, bases)], "part long, n_docs long, n_tokens long, width long, base long"
    )


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The file's numbers: mapped into memory where the store is a mounted folder, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """One row per document from written files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before it.  The checksum is
    over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{path}/{row['part']:08d}"
                tokens = _mapped(store, f"{name}.bin", f"<u{row['width']}")
                bounds = _mapped(store, f"{name}.idx", "<u8").astype("int64")
                ids = np.array(_mapped(store, f"{name}.ids", "<i8"))
                sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(bounds[:-1] + row["base"]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    n = max(1, parts.count())
    return parts.repartition(n, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
