"""Removing passages that an earlier document already has, to the byte.

Documents are cut into suffixes that are dealt by the hash of their
window's anchor, so equal windows meet in one task. There, batches of
documents in order of their ids go through a family of suffix arrays
(:mod:`clickscope.llm.suffix_index`), which compares all bytes of a
match: hashes only decide what is compared. Anchors that stand in one document
only are dropped before, which leaves little to be sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.slots import may_hold, slot_flags, slots_for
from clickscope.llm.suffix_index import ANCHOR, SuffixFamily, byte_hashes, find_anchors
from clickscope.llm.tables import brief_shuffles, read_table, saved
from clickscope.llm.words import portions

LENGTH = 50
ROWS_PER_BATCH = 20_000
ANCHORS_PER_BUCKET = 50_000
# A task looks into its anchors in so many parts, one after the other, and holds the suffixes of one of them only.
PARTS_PER_BUCKET = 10
# Suffixes are looked into in so many passes over the texts: each keeps that share of them on local disks.
PASSES = 2


def _join_texts(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each begins (and the last ends)."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.concatenate([[0], np.cumsum([len(e) for e in encoded], dtype=np.int64)])


def _anchor_places(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all texts: text, place in ``data``, hash."""
    hashes = byte_hashes(data)
    texts, places = [], []
    for i, (begin, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if end - begin >= length:
            found = np.flatnonzero(find_anchors(hashes[begin : end - ANCHOR + 1], length)) + begin
            places.append(found)
            texts.append(np.full(len(found), i))
    place = np.concatenate([np.zeros(0, np.int64), *places])
    return np.concatenate([np.zeros(0, np.int64), *texts]), place, hashes[place] if len(place) else np.zeros(0, np.uint64)


def list_anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per batch of texts and anchor hash: anchor, and whether several documents of the batch have it."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in portions(frame["text"]):
                text, _, hashes = _anchor_places(*_join_texts(frame["text"].iloc[rows]), length)
                ids = frame["doc_id"].iloc[rows].to_numpy()[text]
                order = np.argsort(hashes)
                keys, starts = np.unique(hashes[order], return_index=True)
                if len(keys):
                    low, high = np.minimum.reduceat(ids[order], starts), np.maximum.reduceat(ids[order], starts)
                    yield pd.DataFrame({"anchor": keys.view(np.int64), "several": low < high})

    return docs.select("doc_id", "text").mapInPandas(find, "anchor long, several boolean")


def anchored_runs(bounds: np.ndarray, length: int, text: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor the windows that it stands for: the first one's place, and one past the last one's.

    A window belongs to the lowest anchor in it, of equals to the first.
    From one anchor to the next, windows change over when the next one
    comes in, if it is lower, or else when the former one is left behind.
    """
    first = np.ones(len(place), bool)
    first[1:] = text[1:] != text[:-1]
    starts = np.empty(len(place), np.int64)
    starts[1:] = np.where(hashes[1:] >= hashes[:-1], place[:-1] + 1, place[1:] - (length - ANCHOR))
    starts[first] = bounds[text[first]]
    starts = np.minimum.accumulate(starts[::-1])[::-1]
    return starts, np.minimum(np.append(starts[1:], np.iinfo(np.int64).max), bounds[text + 1] - length + 1)


def _in_first(found: pd.DataFrame) -> pd.Series:
    """Whether each run's document is the first one that has the same bytes as a run."""
    return found["doc_id"] == found.groupby("data", sort=False)["doc_id"].transform("min")


def cut_suffixes(docs: DataFrame, length: int, shared: np.ndarray, part: int = 0, parts: int = 1) -> DataFrame:
    """Runs of suffixes whose anchor may stand in another document, of one of ``parts`` equal parts of all anchors.

    Returns deal, doc_id, start, windows and data, the bytes of the run,
    whose suffixes begin at its first ``windows`` places. Of equal runs in
    one portion of texts only the first document's needs to be looked into:
    the others come without data, as repeats already known, joined where
    they touch and dealt by document, so a passage that very many documents
    have doesn't meet in one task.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for rows in portions(frame["text"]):
                data, bounds = _join_texts(frame["text"].iloc[rows])
                text, place, hashes = _anchor_places(data, bounds, length)
                starts, ends = anchored_runs(bounds, length, text, place, hashes) if len(place) else (place, place)
                # By the upper bits, as the lower ones choose the slot.
                mine = (hashes >> np.uint64(40)) % np.uint64(parts) == part
                kept = np.flatnonzero((ends > starts) & mine & may_hold(shared, hashes))
                raw = data.tobytes()
                found = pd.DataFrame({
                    "deal": hashes[kept].view(np.int64),
                    "doc_id": frame["doc_id"].iloc[rows].to_numpy()[text[kept]],
                    "start": starts[kept] - bounds[text[kept]],
                    "windows": ends[kept] - starts[kept],
                    "data": [raw[a : b + length - 1] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)],
                })
                known = ~_in_first(found)
                yield found[~known]
                repeats = found[known].drop(columns="data")
                apart = (repeats["doc_id"] != repeats["doc_id"].shift()) | (repeats["start"] != (repeats["start"] + repeats["windows"]).shift())
                joined = repeats.groupby(apart.cumsum()).agg({"doc_id": "first", "start": "first", "windows": "sum"})
                yield joined.assign(deal=joined["doc_id"], data=b"")

    return docs.select("doc_id", "text").mapInPandas(cut, "deal long, doc_id long, start long, windows long, data binary")


def _spans(rows: pd.DataFrame, repeated: np.ndarray, length: int) -> pd.DataFrame:
    """Byte ranges that the repeated ones of all suffixes of ``rows`` cover."""
    windows = rows["windows"].to_numpy()
    firsts = np.cumsum(windows) - windows
    row = np.repeat(np.arange(len(rows)), windows)
    at = np.flatnonzero(repeated)
    begins = np.ones(len(at), bool)
    begins[1:] = (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]])
    ends = np.append(begins[1:], True)[: len(at)]
    offset = rows["start"].to_numpy() - firsts
    low, high = at[begins], at[ends]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[low]], "low": low + offset[row[low]], "high": high + offset[row[high]] + length})


def find_repeats(suffixes: DataFrame, length: int, buckets: int) -> DataFrame:
    """Byte ranges of documents that earlier documents have: doc_id, low, high."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = family = None
        for rows in _in_batches(frames):
            if rows["part"].iloc[0] != part:
                part, family = rows["part"].iloc[0], SuffixFamily(length)
            # Without data, or with that of an earlier document's run, every suffix is a repeat.
            known = (rows["data"].str.len() == 0).to_numpy() | ~_in_first(rows).to_numpy()
            whole, new = rows[known], rows[~known]
            yield pd.DataFrame({"doc_id": whole["doc_id"], "low": whole["start"], "high": whole["start"] + whole["windows"] + length - 1})
            if len(new):
                windows = new["windows"].to_numpy()
                sizes = windows + length - 1
                inside = np.arange(windows.sum()) + np.repeat((np.cumsum(sizes) - sizes) - (np.cumsum(windows) - windows), windows)
                data = np.frombuffer(b"".join(new["data"]), np.uint8)
                yield _spans(new, family.add(data, inside, np.repeat(new["doc_id"].to_numpy(), windows)), length)

    parted = suffixes.withColumn("part", F.pmod(F.xxhash64("deal"), F.lit(PARTS_PER_BUCKET)))
    placed = parted.repartition(buckets, "deal").sortWithinPartitions("part", "doc_id")
    return placed.mapInPandas(scan, "doc_id long, low long, high long")


def _in_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by part and document in batches of about ROWS_PER_BATCH, each of one part, none of which cuts a document."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        *ended, held = (rows for _, rows in (frame if held is None else pd.concat([held, frame])).groupby("part"))
        yield from ended
        if len(held) >= ROWS_PER_BATCH:
            last = held["doc_id"] == held["doc_id"].iloc[-1]
            if not last.all():
                yield held[~last]
                held = held[last]
    if held is not None:
        yield held


def _keep_rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text without its spans."""
    for frame in frames:
        found = []
        for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"], strict=True):
            raw = text.encode("utf-8", "surrogatepass")
            kept, done, removed, runs = hashlib.sha256(), 0, 0, 0
            for low, high in sorted((s["low"], s["high"]) for s in spans) if spans is not None else []:
                if low > done or not runs:
                    kept.update(raw[done:low])
                    runs += 1
                    done = low
                removed += max(0, high - done)
                done = max(done, high)
            kept.update(raw[done:])
            found.append((doc_id, len(raw), removed, runs, kept.hexdigest()))
        yield pd.DataFrame(found, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every document of ``docs`` (doc_id, text) without passages of earlier documents.

    A byte goes when it lies in a string of ``length`` bytes that also
    starts in a document with a smaller doc_id. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes), kept_sha256. A null text is
    empty; rows of one doc_id count as one document's.
    """
    spark = docs.sparkSession
    rounds = saved(spark, "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    anchors = list_anchors(texts, length).groupBy("anchor").agg(((F.count("*") > 1) | F.max("several")).alias("shared"))
    with brief_shuffles(spark):
        shared = rounds.save(anchors.where("shared").select("anchor"))
        count = shared.count()
        flags = slot_flags(shared, "anchor", slots_for(count))
        buckets = max(spark.sparkContext.defaultParallelism, -(-count // (PASSES * ANCHORS_PER_BUCKET)))
        spans = [rounds.save(find_repeats(cut_suffixes(texts, length, flags, part, PASSES), length, buckets)) for part in range(PASSES)]
    gathered = reduce(DataFrame.union, spans).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return texts.join(gathered, "doc_id", "left").mapInPandas(_keep_rest, schema)


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without what earlier documents have in strings of 50 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
