import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickscope.llm.neighbours import nearest_neighbours
from clickscope.llm.packing import pack, unpack
from clickscope.llm.suffix_index import SuffixFamily


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[99]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = vectors.astype(float) @ vectors.T.astype(float)
    hits = 0
    for i in range(0, 600, 20):
        order = [j for j in np.lexsort((np.arange(600), -scores[i])) if j != i][:10]
        hits += len({*found[i]} & {*order})
        assert len(found[i]) == 10
    assert len(found) == 30 and hits >= 0.9 * 300
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_long_vectors_are_found_in_every_direction(spark):
    """Vectors of very different lengths, in shards larger than a search looks at."""
    random = np.random.default_rng(4)
    vectors = random.normal(size=(40_000, 8)) * random.uniform(0.5, 2, (40_000, 1))
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(40_000), "embedding": [v.tolist() for v in vectors]}), "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") % 200 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for i in range(0, 40_000, 200):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        hits += len(found[i] & {*np.argpartition(-scores, 20)[:20].tolist()})
    assert hits >= 0.95 * 200 * 20


def test_packing_round_trip():
    random = np.random.default_rng(2)
    for n in (0, 1, 1023, 1024, 5000):
        values = random.integers(0, 50, n).astype(np.uint32)
        values[random.random(n) < 0.02] = 2**32 - 1
        data, heads = pack(values, 7)
        assert (unpack(data, heads, 7)[:n] == values).all()


def test_suffix_family_finds_earlier_documents():
    family, seen, random = SuffixFamily(), {}, np.random.default_rng(3)
    for batch in range(20):
        suffixes = random.integers(0, 3000, 200).astype(np.uint64)
        documents = np.sort(random.integers(batch * 10, batch * 10 + 10, 200))
        found = family.add(suffixes, documents)
        for s, d in zip(suffixes.tolist(), documents.tolist()):
            seen[s] = min(d, seen.get(s, d))
        assert found.tolist() == [seen[s] < d for s, d in zip(suffixes.tolist(), documents.tolist())]
    assert len(family.levels) <= 8
