import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clickscope.llm.token_alignment import align_tokenizers, byte_characters, document_alignment, group_tokens, overlapping

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _expected(docs, paths):
    """Whole texts through both libraries, tokens compared two by two."""
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=paths[1])
    values = byte_characters()
    texts = {i: t for t, i in a.get_vocab().items()}
    found = {}
    for doc_id, text in docs:
        found[doc_id] = [], [], [], []
        if not text:
            continue
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_parts = [bytes(values[c] for c in texts[i]) for i in a_ids]
        b_parts = [bytes([int(p[3:5], 16)]) if b.IsByte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.IdToPiece(i)) for i in b_ids)]
        if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            continue
        a_ends, b_ends = np.cumsum([len(p) for p in a_parts]).tolist(), np.cumsum([len(p) for p in b_parts]).tolist()
        links, groups, i, j = [], [], 0, 0
        while i < len(a_ids):
            group = [[a_ids[i]], [b_ids[j]]]
            links.append((a_ids[i], b_ids[j]))
            while a_ends[i] != b_ends[j]:
                if a_ends[i] < b_ends[j]:
                    i += 1
                    group[0].append(a_ids[i])
                else:
                    j += 1
                    group[1].append(b_ids[j])
                links.append((a_ids[i], b_ids[j]))
            groups.append("|".join(",".join(map(str, side)) for side in group))
            i, j = i + 1, j + 1
        found[doc_id] = a_ids, b_ids, groups, links
    counts = Counter(pair for *_, links in found.values() for pair in set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return sorted(
        (
            doc_id, len(a_ids), len(b_ids), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
            sum(counts[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, (a_ids, b_ids, groups, links) in found.items()
    )


def test_ranges_fall_into_groups():
    a, b = np.array([2, 5, 6, 9]), np.array([1, 2, 4, 9])
    ends = np.concatenate([a, b])
    starts = np.concatenate([[0], a[:-1], [0], b[:-1]])
    assert group_tokens(starts, ends).tolist() == [0, 1, 1, 1, 0, 0, 1, 1]
    assert list(zip(*(x.tolist() for x in overlapping(a, b)))) == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 3)]


def test_alignment_matches_whole_texts(spark, paths):
    texts = [
        "The quick brown fox", "the  double   spaces ", " leading and trailing ", "a\n\n  b\t c\n", "\n", " ", "  ", "x", None, "",
        "Straße naïve 東京タワー 🙂🙂 é", "special <|endoftext|> <s> </s> <unk> <0x41>", "lower▁block", "nbsp  x  y",
        "don't we'll 's  't", "null\x00byte \x1c y\x1f z", "word " * 3000, "a" * 30_000, " " * 5000 + "x", "The quick brown fox", "1234567 89.00, (x)!=y",
        "tail\n ", "tail \n", "　wide  line",
    ]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_a string")
    rows = align_tokenizers(frame.repartition(3), *paths).select(COLUMNS).collect()
    assert sorted(map(tuple, rows)) == _expected(docs, paths)
    assert align_tokenizers(frame.limit(0), *paths).count() == 0


def test_alignment_of_a_folder(spark, odd, paths):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_alignment(spark, odd).select(COLUMNS).collect())) == _expected(docs, paths)
