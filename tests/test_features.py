"""Feature helpers: vectors from arrays, prediction columns, GloVe-format dictionaries."""

from __future__ import annotations

import pytest
from tactful.operators import vectors
from tactful.sources.tables import read_word_vectors_text


def test_glove_text_dictionary(spark, tmp_path):
    f = tmp_path / "vectors.txt"
    # Made-up three-dimensional vectors; "a" is listed twice.
    f.write_text("a 1 2 3\nb 3 4 6\n, 0.5 0.5 0.5\na 3 2 1\n\n", encoding="utf-8")
    wv = read_word_vectors_text(spark, str(f))
    assert wv.count() == 4
    d = {r.token: r.vector for r in vectors.dictionary(wv, 3).collect()}
    assert d["a"] == pytest.approx([2.0, 2.0, 2.0])
    assert d[","] == pytest.approx([0.5, 0.5, 0.5])
