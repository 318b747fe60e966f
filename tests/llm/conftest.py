import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from invented import prose


@pytest.fixture(scope="session")
def documents(spark):
    """Invented texts with copies, near copies and odd rows.

    Extra columns carry the names that operators give their results.
    """
    long = prose(1, 300)
    edited = long.replace("river", "lake", 1)
    texts = {1: long, 2: long, 3: edited, 4: prose(2, 40), 5: None, 6: "", 7: "  \n\t", 8: "a",
             9: prose(3, 6000), 10: prose(4, 80) + " " + long[200:900], 11: "é" * 400,
             12: "x" * 150, 13: "Grüße, ça va? 中文 текст 😀", 14: "a b\u0085c \x00 d"}
    rows = [(i, t, "en", "s", len(t or ""), 0.5, [i], "w") for i, t in texts.items()]
    rows += [rows[3], (20, prose(5, 60), None, None, None, None, None, None),
             (None, prose(6, 70), "en", "s", None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, "
              "score double, spans array<long>, words string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
