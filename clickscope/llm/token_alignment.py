"""Alignment of two tokenizers over the same texts: which ids of one cover the bytes of which ids of the other.

Both tokenizers cut a text into byte ranges. Laid over each other, they
fall into groups that begin and end where both have a boundary; inside a
group, every two tokens whose ranges overlap are linked. How many documents
hold a link between two ids tells which id is the other's usual partner.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.files import map_array, whole_file
from clickscope.llm.tables import read_table, saved
from clickscope.llm.words import portions

CHARS_AT_ONCE = 1_000_000
CACHED_TOKENS = 4_000_000
PAIRS_PER_FILE = 4_000_000


def group_tokens(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each byte range, counted from 0 in the order of their starts.

    A range begins a group if it starts at or after the end of all before it.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), bool)
    begins[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(begins) - 1
    return groups


def overlapping(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of two rows of adjoining tokens whose ranges overlap; tokens are given by their ends."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    beyond = np.searchsorted(b_ends, a_ends, side="left") + 1
    counts = beyond - first
    a = np.repeat(np.arange(len(a_ends)), counts)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class _Places(dict):
    """The place of every stretch of text met so far; a new one takes the next place."""

    def __missing__(self, stretch: str) -> int:
        place = self[stretch] = len(self)
        return place


class Aligner:
    """Aligns a byte-level tokenizer (a) with a piece tokenizer (b) that puts a space before each text.

    Neither joins characters across a space that follows a visible one, so
    a text falls into stretches that are aligned by themselves, and each
    distinct stretch only once, until ``CACHED_TOKENS`` tokens are known.
    """

    # A stretch begins with a space after a visible character; white space at the end belongs to the last one.
    _stretches = re.compile(r" \s*(?:\S+(?:[^\S ]\s*\S+)*(?:\s*\Z)?|\Z)")

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        values = byte_characters()
        added = {t.content for t in self.a.get_added_tokens_decoder().values()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = token.encode() if token in added else bytes(values[c] for c in token)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.IdToPiece, range(self.b.GetPieceSize())))
        ]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.places = _Places()
        # By stretch: tokens of a, tokens of b, groups, links, where its links start, and whether both give its bytes.
        self.facts = np.zeros((0, 6), np.int64)
        self.written: list[bytes] = []
        self.links = np.zeros(0, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, given in the order of their places."""
        if not stretches:
            return
        found = self.a.encode(stretches, is_pretokenized=True, add_special_tokens=False)
        a_ids = np.array(found.ids, np.int64)
        a_counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(stretches))
        b_split = self.b.encode([s[1:] for s in stretches], num_threads=1)
        a_split = np.split(a_ids, np.cumsum(a_counts)[:-1])
        same = np.array([
            b"".join([self.a_bytes[i] for i in a.tolist()]) == (text := s.encode()) == b"".join([self.b_bytes[i] for i in b])
            for s, a, b in zip(stretches, a_split, b_split, strict=True)
        ])
        a_ids = a_ids[np.repeat(same, a_counts)]
        b_counts = np.array([len(b) if ok else 0 for b, ok in zip(b_split, same, strict=True)], np.int64)
        b_ids = np.fromiter(chain.from_iterable(b for b, ok in zip(b_split, same, strict=True) if ok), np.int64, b_counts.sum())
        a_counts = np.where(same, a_counts, 0)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        ends = np.concatenate([a_ends, b_ends])
        groups = group_tokens(ends - np.concatenate([self.a_sizes[a_ids], self.b_sizes[b_ids]]), ends)

        # Tokens group by group, those of a first, each with what parts it from the next.
        order = np.argsort(groups, kind="stable")
        from_a = order < len(a_ids)
        last = np.append(np.diff(groups[order]) > 0, True)[: len(order)]
        turn = np.append(from_a[:-1] & ~from_a[1:], False)[: len(order)]
        signs = np.where(last, 2, np.where(turn, 1, 0))
        texts = [f"{i}{',|;'[s]}" for i, s in zip(np.concatenate([a_ids, b_ids])[order].tolist(), signs.tolist(), strict=True)]
        cuts = np.concatenate([[0], np.cumsum(a_counts + b_counts)])
        self.written += ["".join(texts[i:j]).encode() for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

        a, b = overlapping(a_ends, b_ends)
        stretch = np.repeat(np.arange(len(stretches)), a_counts)
        links = np.bincount(stretch[a], minlength=len(stretches))
        in_group = np.bincount(stretch, np.append(np.diff(groups[: len(a_ids)]) > 0, True)[: len(a_ids)], len(stretches))
        starts = len(self.links) + np.cumsum(links) - links
        self.links = np.concatenate([self.links, a_ids[a] << 32 | b_ids[b]])
        self.facts = np.concatenate([self.facts, np.column_stack([a_counts, b_counts, in_group.astype(np.int64), links, starts, same])])

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row per text: n_a, n_b, n_groups, n_links, groups_sha256, pairs (a's id times 2**32 plus b's) and times of each."""
        if len(self.links) > CACHED_TOKENS:
            self._forget()
        known = len(self.places)
        split = [self._stretches.findall(" " + t) if t else [] for t in texts]
        counts = np.array([len(s) for s in split], np.int64)
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        self._learn(list(islice(self.places, known, None)))
        text = np.repeat(np.arange(len(texts)), counts)
        whole = np.bincount(text, self.facts[places, 5] == 0, len(texts)) == 0
        places, text = places[whole[text]], text[whole[text]]
        facts = self.facts[places]
        sums = [np.bincount(text, facts[:, i], len(texts)).astype(np.int64) for i in range(4)]
        ends = np.searchsorted(text, np.arange(len(texts)), side="right")
        listed = places.tolist()
        digests = [
            sha256(b"".join([self.written[p] for p in listed[i:j]])[:-1]).hexdigest() if j > i else ""
            for i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)
        ]
        # Every link of every text, then each text's distinct ones.
        sizes = facts[:, 3]
        codes = self.links[np.arange(sizes.sum()) + np.repeat(facts[:, 4] - np.cumsum(sizes) + sizes, sizes)]
        owner = np.repeat(text, sizes)
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        times = np.diff(np.append(at, len(codes))).astype(np.int32)
        cuts = np.searchsorted(owner[at], np.arange(1, len(texts)))
        return pd.DataFrame({
            "n_a": sums[0], "n_b": sums[1], "n_groups": sums[2], "n_links": sums[3], "groups_sha256": digests,
            "pairs": np.split(codes[at], cuts), "times": np.split(times, cuts),
        })


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per worker process, so that later tasks find its stretches."""
    if (a_path, b_path) not in _ALIGNERS:
        _ALIGNERS[a_path, b_path] = Aligner(a_path, b_path)
    return _ALIGNERS[a_path, b_path]


def align_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """:meth:`Aligner.align` for every row of ``docs`` (doc_id, text); the executors read both tokenizer files."""

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("")
            for rows in portions(texts, CHARS_AT_ONCE):
                found = _aligner(a_path, b_path).align(texts.iloc[rows].tolist())
                found.insert(0, "doc_id", frame["doc_id"].iloc[rows].to_numpy())
                yield found

    return docs.select("doc_id", "text").mapInPandas(
        align,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>",
    )


def write_pair_counts(aligned: DataFrame, folder: str) -> int:
    """Write how many rows of ``aligned`` hold each pair, in sorted files dealt by a's id; returns the number of files.

    Beside each count stands whether it is the highest of its a's id. There
    are at most as many pairs as a's ids times b's, whatever the corpus.
    """
    spark = aligned.sparkSession
    rounds = saved(spark, "pairs")
    counts = rounds.save(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count())
    files = max(1, -(-counts.count() // PAIRS_PER_FILE))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f for f in frames if len(f)]
        if not rows:
            return
        table = pd.concat(rows).sort_values("pair", ignore_index=True)
        highest = table.groupby(table["pair"] // 2**32)["count"].transform("max")
        number = int(table["file"].iloc[0])
        for name, column in (("pair", table["pair"]), ("count", table["count"]), ("best", (table["count"] == highest).astype(np.int8))):
            with whole_file(folder, f"{number}.{name}") as out:
                out.write(column.to_numpy().tobytes())
        yield pd.DataFrame({"file": [number]})

    dealt = counts.withColumn("file", (F.shiftright("pair", 32) % files).cast("int"))
    dealt.repartitionById(files, F.col("file")).mapInPandas(write, "file int").collect()
    return files


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How two tokenizers cut every text of ``docs`` (doc_id, text), and how usual the links between their ids are.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links that
    no other partner of their a's id exceeds in documents), count_sum
    (documents that hold the link's pair, summed over all links) and
    groups_sha256 (of ``a1,a2|b1;a3|b2``, the ids group by group). Null and
    empty texts, and those that the tokenizers don't give back byte by
    byte, have zeros and no hash. Repeated ids keep their rows.
    """
    rounds = saved(docs.sparkSession, "alignment")
    aligned = rounds.save(align_texts(docs, a_path, b_path))
    folder = f"{rounds.root}/counts"
    files = write_pair_counts(aligned, folder)

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["pairs"].map(len).to_numpy()
            pairs = np.concatenate([np.zeros(0, np.int64), *frame["pairs"]])
            times = np.concatenate([np.zeros(0, np.int64), *frame["times"]])
            counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            dealt = (pairs >> 32) % files
            for number in np.unique(dealt):
                here = np.flatnonzero(dealt == number)
                at = np.searchsorted(map_array(folder, f"{number}.pair", "<i8"), pairs[here])
                counts[here] = map_array(folder, f"{number}.count", "<i8")[at]
                best[here] = map_array(folder, f"{number}.best", "i1")[at]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield frame.drop(columns=["pairs", "times"]).assign(
                n_best=np.diff(np.concatenate([[0], np.cumsum(times * best)])[ends]),
                count_sum=np.diff(np.concatenate([[0], np.cumsum(times * counts)])[ends]),
            )

    return aligned.mapInPandas(
        rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
