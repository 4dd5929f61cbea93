"""Language identification by character models learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.files import join_files, whole_file
from clickscope.llm.language_model import ORDER, LanguageModels, count_grams
from clickscope.llm.tables import read_table, saved
from clickscope.llm.words import portions

UNKNOWN = "und"
#: Probabilities, of all languages together, that a task smooths at a time.
CELLS_AT_ONCE = 500_000
SHARPNESS = 10.0
ACCEPTED_SHARE = 0.999


def write_level(models: LanguageModels, order: int, counts: DataFrame) -> None:
    """Write the level of ``models`` for n-grams of length ``order`` from all their ``counts`` (lang, gram, n).

    Tasks smooth all n-grams of some contexts at a time, then sort them by
    ranges of their hashes; the driver only joins the ranges' files.
    """
    seen = counts.groupBy("lang").agg(
        F.count("*").alias("grams"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")
    )
    seen = seen.toPandas().set_index("lang").loc[models.languages]
    discount = np.clip(seen["once"] / np.maximum(seen["once"] + 2 * seen["twice"], 1), 0.1, 0.9).to_numpy()
    groups = 1 + int(seen["grams"].sum()) * len(seen) // CELLS_AT_ONCE
    shift = np.uint64(64 - groups.bit_length())

    def smooth(rows: pd.DataFrame) -> pd.DataFrame:
        level, pieces = models.smooth(rows, discount), []
        for kind, keys, shares in (("grams", level.keys, level.chances), ("contexts", level.contexts, level.left)):
            ranges, begins = np.unique(keys >> shift, return_index=True)
            for number, begin, end in zip(ranges.tolist(), begins, [*begins[1:], len(keys)], strict=True):
                pieces.append((kind, number, keys[begin:end].tobytes(), shares[begin:end].astype("f4").tobytes()))
        return pd.DataFrame(pieces, columns=["kind", "range", "keys", "shares"])

    def write(pieces: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(pieces["keys"]), "u8")
        shares = np.frombuffer(b"".join(pieces["shares"]), "f4").reshape(len(keys), -1)
        places = np.argsort(keys)
        name = f"{order}.{pieces['kind'].iloc[0]}.{pieces['range'].iloc[0]}"
        for part, values in (("keys", keys), ("shares", shares)):
            with whole_file(models.folder, f"{name}.{part}") as out:
                out.write(values[places].tobytes())
        return pieces[["kind", "range"]].iloc[:1]

    context = F.substring("gram", 1, order - 1)
    smoothed = counts.groupBy(F.pmod(F.xxhash64(context), F.lit(groups))).applyInPandas(smooth, "kind string, range long, keys binary, shares binary")
    written = smoothed.groupBy("kind", "range").applyInPandas(write, "kind string, range long").toPandas().sort_values("range")
    for kind, rows in written.groupby("kind"):
        for part in ("keys", "shares"):
            join_files(models.folder, [f"{order}.{kind}.{number}.{part}" for number in rows["range"]], f"{order}.{kind}.{part}")


def learn_languages(labelled: DataFrame) -> LanguageModels | None:
    """Models of every ``lang`` in ``labelled`` (lang, text), or None without any text.

    The models hold every n-gram of every row. They are files in the shared
    folder, so neither the driver nor a task keeps them in its own memory.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                for run in portions(rows["text"]):
                    yield count_grams(rows["text"].iloc[run].tolist()).assign(lang=lang)

    rounds = saved(labelled.sparkSession, "language_models")
    texts = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = texts.mapInPandas(count, "gram string, n long, lang string").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    tables = {ORDER: rounds.save(counted)}
    for order in reversed(range(1, ORDER)):  # a shorter n-gram counts the different characters seen before it
        shorter = F.substring("gram", 2, order).alias("gram")
        tables[order] = rounds.save(tables[order + 1].groupBy("lang", shorter).agg(F.count("*").alias("n")))
    languages = sorted(r.lang for r in tables[1].select("lang").distinct().collect())
    if not languages:
        return None
    models = LanguageModels(f"{rounds.root}/levels", languages, tables[1].select("gram").distinct().count() + 1)
    for order in range(1, ORDER + 1):
        write_level(models, order, tables[order])
    return models


def score_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` without its text, with lang_pred, score and cross_entropy (bits per character in that language).

    Null texts, and those without a letter, are ``und`` with score 0. The
    score is the share of the chosen language when every language weighs
    2 to the power of minus ``SHARPNESS`` times its cross-entropy. Of equal
    languages the first by name is chosen.
    """
    others = [c for c in docs.columns if c != "text"]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("")
            for run in portions(texts):
                rows = frame.iloc[run][others].copy()
                rows["lang_pred"], rows["score"], rows["cross_entropy"] = UNKNOWN, 0.0, np.nan
                if models is not None:
                    bits, letters = models.cross_entropies(texts.iloc[run].tolist())
                    best = bits.argmin(axis=1)
                    least = bits.min(axis=1)
                    known = letters > 0
                    rows.loc[known, "lang_pred"] = np.array(models.languages, object)[best[known]]
                    rows.loc[known, "score"] = 1 / np.exp2(-SHARPNESS * (bits - least[:, None])).sum(axis=1)[known]
                    rows.loc[known, "cross_entropy"] = least[known]
                yield rows

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "lang_pred string, score double, cross_entropy double"])
    return docs.mapInPandas(score, schema)


def identify_languages(docs: DataFrame, training: Column, accepted: float = ACCEPTED_SHARE) -> DataFrame:
    """The language of every document of ``docs`` (doc_id, text, lang), learned from its ``training`` rows.

    Returns doc_id, lang_pred, score, cross_entropy and ``rejected``:
    whether the text fits its language worse than all but the worst
    thousandth of that language's training texts do, as texts in none of
    the learned languages would. ``lang`` is read of training rows alone.
    """
    rounds = saved(docs.sparkSession, "languages")
    learning = F.coalesce(training, F.lit(False)) & F.col("lang").isNotNull()
    models = learn_languages(docs.where(learning))
    slim = docs.select("doc_id", "text", F.when(learning, F.col("lang")).alias("taught"))
    scored = rounds.save(score_languages(slim, models))
    limits = (
        scored.where(F.col("taught") == F.col("lang_pred"))
        .groupBy("lang_pred")
        .agg(F.percentile_approx("cross_entropy", accepted, 10_000).alias("limit"))
    )
    return scored.join(F.broadcast(limits), "lang_pred", "left").select(
        "doc_id",
        "lang_pred",
        "score",
        "cross_entropy",
        F.coalesce(F.col("cross_entropy") > F.col("limit"), F.lit(True)).alias("rejected"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them, chosen by the checksum of their id, are held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
