"""Text operators on small made-up documents, against brute-force versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickscope.llm.archives import read_archives, write_archives
from clickscope.llm.decontamination import find_passages
from clickscope.llm.languages import identify_languages
from clickscope.llm.mixing import mix_sources, mixed_documents
from clickscope.llm.repeated_passages import _in_batches, cut_suffixes, remove_repeats
from clickscope.llm.sharding import shard_rows
from clickscope.llm.similar_documents import similar_documents
from clickscope.llm.tables import saved
from clickscope.llm.token_files import WordEncoder, read_token_files, write_token_files
from clickscope.llm.toxicity import fold, learn_toxicity, score_toxicity
from clickscope.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, shard string"
WORDS = [f"w{i * i % 9973}x{i % 7}" for i in range(4000)]


def _prose(start: int, n: int = 60) -> str:
    return " ".join(WORDS[(start * 61 + i) % len(WORDS)] for i in range(n))


# Made-up documents: originals, exact and near copies, a shared passage, and odd ones.
SHARED = _prose(50, 20)
TEXTS = [
    *[_prose(i) for i in range(20)],
    _prose(3),
    _prose(3),
    _prose(4).replace(WORDS[4 * 61 + 10], "changed"),
    f"{_prose(30)} {SHARED} {_prose(31)}",
    f"{SHARED} {_prose(32)}",
    None, "", " \t\n", "one", "one", "ONE", "a" * 300, "a" * 120, "\u00e9\u00e8 \u6f22\u5b57 " * 30, _prose(40, 5000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 2 else None, f"s{i % 4}" if i % 5 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, none):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        windows = [raw[j : j + 50] for j in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for j, window in enumerate(windows):
            if window in seen:
                gone[j : j + 50] = b"\1" * 50
        seen.update(windows)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in remove_repeats(docs).collect()} == want
    assert remove_repeats(none).count() == 0


def test_suffixes_are_looked_into_in_small_batches():
    """A batch holds one part only, few rows, and every row that a document has in the part."""
    rows = pd.DataFrame({"part": np.arange(90_000) // 30_000, "doc_id": np.arange(90_000) % 30_000 // 7})
    batches = list(_in_batches(rows[i : i + 10_000] for i in range(0, 90_001, 10_000)))
    assert pd.concat(batches).equals(rows)
    assert all(b["part"].nunique() == 1 and len(b) <= 30_000 for b in batches)
    assert sum(len(b.groupby(["part", "doc_id"])) for b in batches) == len(rows.drop_duplicates())


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, none, length, percent):
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        runs = {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert {r[0]: tuple(r[1:]) for r in similar_documents(docs, length, percent).collect()} == want
    assert similar_documents(none).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark, docs, none):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 50 + 1).alias("size"), F.when(F.col("id") > 1000, F.col("id")).alias("text"))
    rows = shard_rows(many, 7, "size", "text", "doc_id").groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot"), F.countDistinct("slot")).collect()
    sizes = [r[1] for r in rows]
    assert len(rows) == 7 and max(sizes) < 1.1 * min(sizes)
    assert all(r[2] == r[3] + 1 == r[4] for r in rows)
    sized = docs.withColumn("size", F.octet_length("text"))
    assert shard_rows(sized, 3, "size", "text", "doc_id").count() == len(TEXTS)
    assert shard_rows(none.withColumn("size", F.lit(1)), 3, "size", "text", "doc_id").count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    rows = [(i, " ".join(["w"] * (1 + i * i % 97)), None, None if i % 5 == 4 else f"s{i % 5}", "") for i in range(1000)]
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA))
    assert mix.where("taken > 3 * size OR copies < 0").isEmpty()
    for r in mix.groupBy("target", F.col("source_size").alias("of")).agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect():
        assert r.size == r.of and abs(r.taken - r.target) <= 2
    assert mix_sources(docs).count() == len(TEXTS)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(none).count() == 0


def test_token_files_give_back_every_id(spark, docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[i] = (start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids)))
        start += len(ids)
    for source, expected in ((docs, want), (none, {})):
        rounds = saved(spark, "token-test")
        files = rounds.save(write_token_files(source, f"{rounds.root}/ids", path, rows_per_file=9))
        assert {r[0]: tuple(r[1:]) for r in read_token_files(files, f"{rounds.root}/ids").collect()} == expected


def test_words_are_encoded_as_written():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Plain WORDS, here", "<|ENDOFTEXT|> <|endoftext|>", "J\u030c j\u030c H\u0331 T\u0308"]
    ids, _ = WordEncoder(path).encode(texts)
    tokenizer = Tokenizer.from_file(path)
    assert ids.tolist() == [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 1]]


def test_archives_give_back_every_page(spark):
    html = [None, "", "<p>same</p>", "<p>same</p>", "<p>\u00e9</p>", "x" * 100_000]
    pages = spark.createDataFrame([(i, "http://a b" if i % 2 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    rounds = saved(spark, "archive-test")
    files = rounds.save(write_archives(pages, f"{rounds.root}/warc"))
    rows = {r.page_id: r for r in read_archives(files, f"{rounds.root}/warc").collect()}
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len((h or "").encode()) for i, h in enumerate(html)}
    assert {i: r.refers_to for i, r in rows.items()} == {0: 1, 1: None, 2: 3, 3: None, 4: None, 5: None}
    assert all(r.sound and (r.record_type == "revisit") == (r.refers_to is not None) for r in rows.values())


def test_passages_are_found_with_changed_words(spark, none):
    item = _prose(70, 30).split()
    changed = " ".join("other" if i in (7, 19) else w for i, w in enumerate(item))
    texts = [f"{_prose(71)} {' '.join(item)} {_prose(72)}", f"{_prose(73)} {changed.upper()}", _prose(74), " ".join(item[:8]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    assert {tuple(r) for r in find_passages(docs, benchmark).collect()} == {(0, 5, 30, 30), (1, 5, 28, 30)}
    assert find_passages(none, benchmark).count() == 0


def test_excerpts_and_passages_with_added_words_are_found(spark):
    item, long_item = _prose(70, 36).split(), _prose(80, 300)
    added = " ".join([*item[:12], "other", *item[12:24], "other", *item[24:]])
    pieces = " ".join([*item[:9], "other", *item[9:18], "other", *item[18:27], "other", *item[27:]])
    texts = [f"{_prose(71)} {added} {_prose(72)}", pieces, f"{_prose(73)} {' '.join(long_item.split()[100:240])}", " ".join(item[:11])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, long_item)], "item_id long, text string")
    assert {tuple(r) for r in find_passages(docs, benchmark).collect()} == {(0, 5, 36, 36), (1, 5, 36, 36), (2, 6, 140, 300)}


def test_short_items_with_a_changed_word_are_found(spark):
    items = [(n, _prose(70 + n, n).split()) for n in (12, 14, 16)]
    docs = []
    for n, words in items:
        for i in range(n):
            changed = [*words[:i], "other", *words[i + 1 :]]
            docs.append((100 * n + i, " ".join([_prose(90, 20), *changed, _prose(95, 20)])))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items], "item_id long, text string")
    found = {tuple(r) for r in find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert {(d, i, n) for d, i, _, n in found} == {(d, d // 100, d // 100) for d, _ in docs}


def test_short_items_remove_no_document(spark, tmp_path):
    texts = ["yes", f"yes {_prose(1)}", f"{_prose(2)} {_prose(70, 20)}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(1, "yes"), (2, _prose(70, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == [0, 1, 3]


def test_folding_sees_through_hidden_characters():
    assert fold("gr\u200bonk gr\u00adonk gro\u0301nk gr\u00f3nk GR0NK") == " gronk" * 5 + " "
    assert fold("\ufb01nger, a-b") == " finger a b "


def test_short_items_are_found_word_for_word(spark):
    texts = ["Who wrote: it, and when?", "they asked who wrote it and when, twice: who wrote it and when", "who wrote it and then", "who wrote it", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(5, "Who wrote it, and when?"), (6, _prose(70, 11)), (7, "?"), (8, None), (9, "twice")]
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 5, 5, 5), (1, 5, 5, 5), (1, 9, 1, 1)]


def test_similar_documents_of_few_words_alone_in_their_partition(spark):
    texts = ["one two", "one two three", "one two", "one two three"]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 4), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(docs).collect()} == {0: 0, 1: 1, 2: 0, 3: 1}
    assert [len(shingle_sets([text], 5)[0]) for text in texts] == [1] * 4


def test_languages_and_toxicity_learn_from_labels(spark, none):
    # Made-up languages and a made-up insult.
    texts = [("ba", "bado kibo dabo " * 9), ("zu", "zirul muzil luzir " * 9)] * 30
    rows = [(i, t, lang, None, None) for i, (lang, t) in enumerate(texts)] + [(100, None, None, None, None), (101, "12 !", "ba", None, None), (102, "dabo kibo", None, None, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") < 40).collect()}
    assert all(found[i].lang_pred == lang for i, (lang, _) in enumerate(texts))
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und", "und", "ba"]
    assert identify_languages(none, F.lit(True)).count() == 0

    taught = [(i, f"{_prose(i)} {'you gronk' if i % 3 == 0 else 'you friend'} {_prose(i + 1)}", int(i % 3 == 0)) for i in range(120)]
    model = learn_toxicity(spark.createDataFrame(taught, "doc_id long, text string, toxic int"))
    asked = [(1, "what a GR0NK you are"), (2, "what a friend"), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > 0.3 > max(scores[2], scores[3], scores[4])


def test_a_small_language_stays_beside_a_large_one(spark):
    # Made-up texts: a language of over a million different n-grams, and one of a single short text.
    letters = np.random.default_rng(5).integers(0x4E00, 0x9FA5, (12, 100_000)).astype("<u4")
    rows = [(i, line.tobytes().decode("utf-32-le"), "aa", None, None) for i, line in enumerate(letters)]
    rows += [(20, "zirul muzil luzir", "zu", None, None), (21, "luzir zirul", None, None, None)]
    found = identify_languages(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {**dict.fromkeys(range(12), "aa"), 20: "zu", 21: "zu"}


def test_corpus_keeps_no_document_predicted_toxic(spark, tmp_path, monkeypatch):
    # Made-up scores, one between the threshold and a half.
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (4, "c"), (6, "d")], "doc_id long, text string")
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "learn_toxicity", lambda labelled: None)
    monkeypatch.setattr(corpus_pipeline, "score_toxicity", lambda docs, model: docs.select("doc_id", (F.col("doc_id") / 10).alias("score")))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 2}


def test_passes_share_the_suffixes(spark):
    """Each pass over the texts keeps its share of the suffixes on disk, and none is left out."""
    docs = spark.range(60).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 40), k -> sha2(concat(id div 2, '-', k), 256))) text")
    every = np.full(1 << 10, 255, np.uint8)
    whole, *halves = ({(r.doc_id, r.start, r.windows) for r in cut_suffixes(docs, 50, every, part, parts).where("length(data) > 0").collect()} for part, parts in ((0, 1), (0, 2), (1, 2)))
    assert halves[0] | halves[1] == whole and not halves[0] & halves[1]
    assert all(0.4 < len(half) / len(whole) < 0.6 for half in halves)
