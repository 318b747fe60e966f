import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from closebooks.llm import resample


def features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1)
                   for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (2, 50)])
def test_draw_equals_a_full_ranking(spark, documents, longest, buckets):
    docs = documents.union(documents.filter("doc_id in (1, 4)"))
    target = ["the river and the stone", "Winter music, winter letter", None, ""]
    rows = [(r.doc_id, *features(r.text, longest)) for r in docs.collect()]
    wanted = [f for t in target for f in features(t, longest)[1]]

    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s, t = Counter(bucket(f) for *_, fs in rows for f in fs), Counter(map(bucket, wanted))
    total, aim = sum(s.values()) + buckets, len(wanted) + buckets
    expected, eligible = [], []
    for doc_id, words, found in rows:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * aim)))
                     for b in map(bucket, found))
        if doc_id is None:
            expected.append((None, len(found), weight, None))
            continue
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        expected.append((doc_id, len(found), weight, score))
        if len(words) >= 20:
            eligible.append((-score, doc_id))
    drawn = resample.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"),
                              percent=40, longest=longest, buckets=buckets).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in drawn) == Counter(expected)
    ranks = sorted((r["rank"], r.doc_id) for r in drawn if r["rank"])
    assert ranks == [(i + 1, doc_id) for i, (_, doc_id) in enumerate(
        sorted(eligible)[:40 * len(eligible) // 100])]


def test_nth_key_for_every_n(spark):
    rng = random.Random(3)
    keys = [(rng.randint(-3, 3), rng.randint(0, 5)) for _ in range(60)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(7)
    for n in (1, 2, 17, 30, 31, 59, 60):
        assert resample.nth_key(table, n) == sorted(keys)[n - 1]


def test_nothing_to_draw(spark, documents, no_documents):
    target = spark.createDataFrame([], "text string")
    assert resample.resample(no_documents, target).count() == 0
    few = resample.resample(documents.filter("doc_id < 4"), target)
    assert few.filter("rank is not null").count() == 0 and few.count() == 3
