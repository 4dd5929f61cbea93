"""Token-id files of a corpus: written in document order, read back by position.

Documents are dealt by id range, so that files follow each other in
document order, and each task encodes its range and writes one file. A
file holds packed blocks of ids (:mod:`clickscope.llm.packing`), then the
index of block starts, then each document's id and length, then a fixed
tail that says where these begin.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, compress, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.files import read_file, whole_file
from clickscope.llm.packing import BLOCK, BLOCK_HEAD, pack, unpack
from clickscope.llm.tables import read_table, saved
from clickscope.llm.words import portions

END_ID = 1
ROWS_PER_FILE = 20_000
READ_BLOCKS = 2048
CACHED_WORDS = 1_000_000
DOCUMENT = np.dtype([("doc_id", "<i8"), ("tokens", "<u8")])
TAIL = np.dtype([("blocks_at", "<u8"), ("documents_at", "<u8"), ("tokens", "<u8"), ("magic", "S8")])
MAGIC = b"PFORIDS1"


class _Places(dict):
    """The place of every word met so far; a new word takes the next one."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Each distinct word is encoded once and its ids are remembered, until
    ``CACHED_WORDS`` words are. A full stop or comma that ends a word after
    a letter or digit is looked up apart from it. Words of ASCII
    letters go straight to the tokenizer's model in lower case, as its other
    steps would hand them over. ``by_word=False`` hands over whole texts instead,
    for tokenizers that keep white space.
    """

    _closing = re.compile(r"(?<=[^\W_])([.,])(?=[ \n]|$)")

    def __init__(self, path: str, by_word: bool = True):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = by_word
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` with the end id after each, and the ids per text."""
        if not self.by_word:
            found = [np.array([*e.ids, END_ID], np.uint32) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        if len(self.places) > CACHED_WORDS:
            self._forget()
        known = len(self.places)
        split = [self._closing.sub(r" \1", t).encode().split() for t in texts]
        counts = np.array([len(words) for words in split], np.int64)
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        self._learn(list(islice(self.places, known, None)))
        sizes = self.sizes[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        lengths = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])]) + 1
        gather = np.arange(ends[-1]) + np.repeat(self.starts[places] - ends[:-1], sizes)
        out = np.full(int(lengths.sum()), END_ID, np.uint32)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(lengths) - 1] = False
        out[keep] = self.ids[gather]
        return out, lengths

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, given in the order of their places."""
        plain = np.array([w.isalpha() for w in words], bool)
        letters = [[t.id for t in self.tokenizer.model.tokenize(w.lower().decode())] for w in compress(words, plain)]
        rest = [w.decode() for w in compress(words, ~plain)]
        found = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = [len(x) for x in letters]
        sizes[~plain] = np.bincount(np.array(found.word_ids, np.int64), minlength=len(rest))
        starts = np.zeros(len(words), np.int64)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain(chain.from_iterable(letters), found.ids), np.uint32)])


_ENCODERS: dict[tuple[str, bool], WordEncoder] = {}


def _encoder(path: str, by_word: bool) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words."""
    if (path, by_word) not in _ENCODERS:
        _ENCODERS[path, by_word] = WordEncoder(path, by_word)
    return _ENCODERS[path, by_word]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, by_word: bool = True, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; returns one row per file: part, file, tokens.

    A null text is empty; every document ends with the end id. Files are
    numbered in document order. ``tokenizer`` is the path of a tokenizer
    file that the executors can read. Rows with equal ids follow each
    other in any order; rows without an id come first.
    """
    files = max(1, -(-docs.count() // rows_per_file))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(frames, None)
        if first is None:
            return
        encoder, number = _encoder(tokenizer, by_word), TaskContext.get().partitionId()
        name = f"part-{number:06d}.ids"
        documents, heads, position, tokens, rest = [], [], 0, 0, np.zeros(0, np.uint32)
        with whole_file(folder, name) as out:
            for frame in chain([first], frames):
                texts = frame["text"].fillna("")
                for rows in portions(texts):
                    found, lengths = encoder.encode(texts.iloc[rows].tolist())
                    entry = np.zeros(len(lengths), DOCUMENT)
                    entry["doc_id"], entry["tokens"] = frame["doc_id"].iloc[rows], lengths
                    documents.append(entry)
                    tokens += len(found)
                    rest = np.concatenate([rest, found])
                    whole = len(rest) // BLOCK * BLOCK
                    data, index = pack(rest[:whole], position)
                    rest, position = rest[whole:], position + len(data)
                    heads.append(index)
                    out.write(data)
            data, index = pack(rest, position)
            heads.append(index)
            tail = np.zeros(1, TAIL)
            index_bytes = np.concatenate(heads).tobytes()
            blocks_at = position + len(data)
            tail[0] = (blocks_at, blocks_at + len(index_bytes), tokens, MAGIC)
            for piece in (data, index_bytes, np.concatenate(documents).tobytes(), tail.tobytes()):
                out.write(piece)
        yield pd.DataFrame({"part": [number], "file": [name], "tokens": [tokens]})

    placed = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    return placed.mapInPandas(write, "part int, file string, tokens long")


def read_ids(folder: str, name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents of a file with their ids: runs of (document entries, their ids), a bounded number of blocks at a time."""
    with read_file(folder, name) as file:
        size = file.size()
        tail = np.frombuffer(file.read_at(TAIL.itemsize, size - TAIL.itemsize), TAIL)[0]
        if tail["magic"] != MAGIC:
            raise ValueError(f"{name} is not a token-id file")
        blocks_at, documents_at = int(tail["blocks_at"]), int(tail["documents_at"])
        heads = np.frombuffer(file.read_at(documents_at - blocks_at, blocks_at), BLOCK_HEAD)
        documents = np.frombuffer(file.read_at(size - TAIL.itemsize - documents_at, documents_at), DOCUMENT)
        ends = np.cumsum(documents["tokens"].astype(np.int64))
        held, done, taken = np.zeros(0, np.uint32), 0, 0
        for i in range(0, len(heads), READ_BLOCKS):
            some = heads[i : i + READ_BLOCKS]
            begin = int(some["start"][0])
            stop = int(heads["start"][i + READ_BLOCKS]) if i + READ_BLOCKS < len(heads) else blocks_at
            values = unpack(file.read_at(stop - begin, begin), some, begin)
            if i + READ_BLOCKS >= len(heads):
                values = values[: int(tail["tokens"]) - i * BLOCK]
            held = np.concatenate([held, values])
            upto = int(np.searchsorted(ends, taken + len(held), side="right"))
            if upto > done:
                used = int(ends[upto - 1]) - taken
                yield documents[done:upto], held[:used]
                held, done, taken = held[used:], upto, taken + used


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, start in zip(frame["file"], frame["start"], strict=True):
                for documents, ids in read_ids(folder, name):
                    tokens = documents["tokens"].astype(np.int64)
                    ends = np.cumsum(tokens)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    yield pd.DataFrame({
                        "doc_id": documents["doc_id"],
                        "start": start + ends - tokens,
                        "n_tokens": tokens,
                        "ids_crc32": [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), tokens.tolist(), strict=True)],
                    })
                    start += int(ends[-1])

    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids to files in document order and report each document from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rounds = saved(spark, "token_files")
    folder = f"{rounds.root}/ids"
    files = rounds.save(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer))
    return read_token_files(files, folder)
