import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebooks.llm import boosting, neighbours, personal_data, secret_scan

# Made-up addresses, numbers and keys for these tests; none belongs to anyone.
PRIVATE = ["write to ann.b+c@mail.example.com. or x@y", "a@b.c@d.e.f", "host 10.0.0.1.2.3.4.5 x",
           "1.2.3.999 and 001.2.3.4", "pay 4111 1111 1111 1111 now", "4111-1111-1111-1112",
           "call +1 (437) 555-0689, or +12 3", "+1+49 (0) 30 555 123", "@@a@b-c.d", "９1.2.3.4"]
KEYS = ['Token = "abc123def4567890abcdef1234567890"', "API_KEY: x", "apikey='Zq9/+8=.-_a'",
        "AKIA" + "A1" * 8 + " AKIAB", "paſſword=abcdefg", "secret  :   hunter22", "f" * 30,
        'auth "q7Zk2Lw9Xv4Tn8Rb1Yc6"']


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
               for i, d in enumerate(digits[::-1])]
    return sum(doubled) % 10 == 0


def plain(text, patterns):
    return sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, fine) in enumerate(patterns)
                  for m in re.finditer(pattern, text) if fine(m))


@pytest.mark.parametrize("text", [*PRIVATE, " ".join(PRIVATE)])
def test_personal_data_equals_plain_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    expected = plain(text, [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)])
    found = personal_data.in_order(personal_data.fixed_spans(text), personal_data.KINDS)
    assert [(s["start"], s["kind"], s["end"]) for s in found] == [(a, k, b) for a, _, b, k in expected]


@pytest.mark.parametrize("text", [*KEYS, " ".join(KEYS)])
def test_secrets_equal_plain_patterns(text):
    expected = plain(text, [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)])
    found = [s for s in secret_scan.secrets_in(text) if not s["added"]]
    assert [(s["start"], s["kind"], s["end"]) for s in found] == [(a, k, b) for a, _, b, k in expected]


def test_novel_strings_are_reported_and_names_are_not():
    assert [s["kind"] for s in secret_scan.secrets_in(KEYS[-1])] == ["novel"]
    name = "release_notes_2024"
    assert secret_scan.secrets_in(f"see {name} first; the key is {name}") == []


@pytest.mark.parametrize("alphabet, size", [
    (string.ascii_letters, 24), (string.digits, 20), ("0123456789ABCDEF", 64),
    ("0123456789ABCDEF", 128), (string.ascii_uppercase + "234567", 128),
    (string.ascii_letters + string.digits + "+/", 512)])
def test_random_keys_of_any_alphabet_and_length_are_novel(alphabet, size):
    rng = random.Random(size)
    for before in ("Authorization: Bearer ", "signing_key="):
        for _ in range(20):
            # A made-up key.
            key = "".join(rng.choices(alphabet, k=size))
            found = secret_scan.secrets_in(f"{before}{key} end")
            assert [(s["kind"], s["start"], s["end"]) for s in found] == [
                ("novel", len(before), len(before) + size)]


@pytest.mark.parametrize("key", ['aB3$kL9!xQ2#mN7&vR', "x7#Kp2Qz", "Zq9!wE4t", "q7Zk2Lw9Xv4Tn8Rb1Yc6"])
def test_short_keys_symbols_and_copies_are_found(key):
    # Made-up keys.
    text = f'pwd: "{key}" and once more the pwd "{key}".'
    first, second = text.index(key), text.rindex(key)
    assert [(s["kind"], s["start"], s["end"]) for s in secret_scan.secrets_in(text)] == [
        ("novel", at, at + len(key)) for at in (first, second)]


def test_words_in_a_sensitive_context_are_not_novel():
    for word in ("authentication", "responsibilities", "client_credentials", "//stackoverflow"):
        assert secret_scan.secrets_in(f"the private key: {word} and more") == []


def test_redaction(spark, documents, no_documents):
    rows = [(i, f"text {i}: {t}") for i, t in enumerate(PRIVATE * 3)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.learn(docs)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, model).collect()}
    assert len(clean) == len(rows) and clean[90] is None
    assert "[EMAIL]" in clean[0] and "[CARD]" in clean[4] and "[PHONE]" in clean[6]
    assert all(not personal_data.fixed_spans(t) for t in clean.values() if t)
    assert personal_data.redact(documents, model).columns == documents.columns
    assert personal_data.find_personal_data(documents, model).count() == documents.count()
    assert personal_data.find_personal_data(docs, personal_data.learn(no_documents)).count() == len(rows)
    assert secret_scan.find_secrets(documents).count() == documents.count()


@pytest.fixture(scope="module")
def contact_model(spark):
    """Learned from made-up contact data in ordinary sentences."""
    rng = random.Random(6)

    def sentence():
        number = "".join(rng.choices(string.digits[1:], k=10))
        return rng.choice([
            f"please call me at +1 ({number[:3]}) {number[3:6]}-{number[6:]} before noon",
            f"my phone is +49 {number[:3]} {number[3:]} as always", f"write to user{number[:3]}@mail.example.com soon",
            f"the river was {number[:2]} metres wide in {rng.randint(1900, 2020)}-0{rng.randint(1, 9)}-1{number[0]}"])

    docs = spark.createDataFrame([(i, f"We met. {sentence()}. Then {sentence()}.") for i in range(600)],
                                 "doc_id long, text string")
    return personal_data.learn(docs)


@pytest.mark.parametrize("text", [
    "2024-01-10 12:30", "the constant 3.14159265 is old", "order 4711123456 has left", "release 10.2.34567 is out",
    "from 1998-2004 in the north", "it cost 1 250 000 in all", "on 10.01.2024 we met"])
def test_ordinary_numbers_stay(contact_model, text):
    assert personal_data.personal_data_in(text, contact_model) == []


@pytest.mark.parametrize("text, some", [
    ("you can call (555) 123-4567 today", "(555) 123-4567"), ("write to ann(at)example.org today", "ann(at)example.org"),
    ("my phone: 555-123-4567.", "555-123-4567")])
def test_other_formats_are_found(contact_model, text, some):
    found = personal_data.personal_data_in(text, contact_model)
    assert [text[s["start"]:s["end"]] for s in found] == [some]


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "+1" * 100_000, "token " * 50_000):
        personal_data.fixed_spans(text)
        secret_scan.secrets_in(text)


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((600, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.5)).astype(float)
    model = boosting.fit(x[:400], y[:400], trees=60)
    assert ((model.chance(x[400:]) > 0.5) == y[400:]).mean() > 0.9


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 8))
    vectors = [(centres[i % 20] + rng.normal(size=8) / 3).tolist() for i in range(1500)]
    vectors[100:160] = [vectors[100]] * 60
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, leaf_rows=50, block_rows=40).collect()
    matrix = np.array(vectors)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    right = 0
    for q in range(0, 1500, 20):
        cosines = np.round(matrix @ matrix[q], 12)
        cosines[q] = -9
        best = np.lexsort((np.arange(1500), -cosines))[:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], [matrix[r.vec_id] @ matrix[q] for r in mine])
        right += len({r.vec_id for r in mine} & set(best.tolist()))
    assert right >= 0.9 * 5 * 75
    assert {r.query_id for r in found} == set(range(0, 1500, 20))
    few = neighbours.nearest(table.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]
    assert neighbours.nearest(table.filter("vec_id > 1499"), F.lit(True)).count() == 0


def test_copies_of_a_vector_answer_by_smallest_id(spark):
    vectors = [[1.0, 0.0, 0.0]] * 300 + [[0.9, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 1.0, 0.1]]
    table = spark.createDataFrame([*enumerate(vectors), (2, vectors[2])], "vec_id long, embedding array<double>")
    assert neighbours.first_copies(neighbours.usable(table), 6).count() == 7 + 3
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id").isin(0, 3, 299, 300)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {0: [1, 2, 2, 3, 4], 3: [0, 1, 2, 2, 4], 299: [0, 1, 2, 2, 3], 300: [0, 1, 2, 2, 3]}


def test_queries_in_small_leaves_find_all_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([np.repeat(rng.normal(size=(24, 8)), 100, axis=0),
                              rng.normal(size=(30, 8))]).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.lit(True), leaf_rows=20).groupBy("query_id").count()
    assert found.filter("count = 5").count() == len(vectors)
