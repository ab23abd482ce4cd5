"""Documents that the corpus tests share."""

from __future__ import annotations

import pytest
from corpus_texts import ODD_TEXTS, near_copy, prose


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Odd texts, prose of many lengths, one very long text, exact copies and near copies."""
    out = ODD_TEXTS + [prose(i, 5 + i * 3) for i in range(60)] + [prose(99, 60_000)]
    out += [prose(7, 26)] * 40 + [near_copy(prose(200, 150), i, i % 4) for i in range(120)]
    return out + ODD_TEXTS


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with a further column whose name operators also use."""
    rows = [(i, t, [None, "b", "a", "ü", "c"][i % 5] if i % 3 else "big", "kept as it is") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, quality string").repartition(5)
