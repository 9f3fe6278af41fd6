"""Fill-in-the-middle against cuts made by a regular expression, and the offset containers against sorted lists."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from exposcope.llm import middle_fill

# Made up for the test: markers, parts of markers, invalid input, long and empty texts.
TEXTS = [None, "", "a", "word", "two words", "<P>", "x<S>y", "<", "<S", "<<S", "P>a<", ">>", "é🙂é", "日本語 text", "\n\t ", "a\x00b"]
TEXTS += ["<S " * 30, "word, " * 40_000, "1234 " * 30_000 + "letters" * 20_000, "ab " * 50_000] + ["Plain text no. %d!" % i for i in range(200)]


def expected(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_equals_cuts_by_regular_expression(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 3)] + [(7, "a b", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    got = middle_fill.fill_in_middle(docs).withColumn("restored", middle_fill.restored()).collect()
    assert sorted(tuple(r)[:6] for r in got) == sorted(expected(r[0], r[1] or "") for r in rows)
    originals = {(r[0], r[1] or "") for r in rows}
    assert {(r.doc_id, r.restored) for r in got} == originals
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_bytes_that_are_no_text_and_null_ids(spark):
    docs = spark.range(40).select(
        F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.expr("cast(X'61FF2062C320' as string)").alias("text")
    )
    got = middle_fill.fill_in_middle(docs).select(F.hex(middle_fill.restored()).alias("text")).distinct().collect()
    assert [r.text for r in got] == ["61FF2062C320"]
    assert middle_fill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("share", "kind"),
    [(0.01, middle_fill.ArrayContainer), (0.5, middle_fill.BitmapContainer), (0.9999, middle_fill.RunContainer)],
)
def test_containers_select(share, kind):
    member = np.random.default_rng(1).random(200_000) < share
    offsets = np.flatnonzero(member)
    units = middle_fill.BoundarySet(member)
    assert len(units) == len(offsets) and isinstance(units.containers[0], kind)
    ranks = [0, 1, 2, len(offsets) // 3, len(offsets) // 2, len(offsets) - 1, len(offsets)]
    assert [units.after(k) for k in ranks] == [0, *(int(offsets[k - 1]) + 1 for k in ranks[1:])]
