"""Removal of repeated bytes against a plain loop over small made-up documents."""

import numpy as np
import pytest

from sluice.llm.byte_repeats import REPEAT_BYTES, remove_byte_repeats


def expected(rows):
    """Per row: bytes, removed bytes, spans and what is left."""
    earliest = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - REPEAT_BYTES + 1):
            part = data[i:i + REPEAT_BYTES]
            earliest[part] = min(earliest.get(part, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - REPEAT_BYTES + 1):
            if earliest[data[i:i + REPEAT_BYTES]] < doc_id:
                gone[i:i + REPEAT_BYTES] = True
        spans = int((np.diff(gone.astype(int)) == 1).sum() + gone[0])
        found.append((doc_id, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(found)


def made_up_rows():
    """Invented prose with shared passages of many lengths, copies and odd rows."""
    rng = np.random.default_rng(5)
    words = ["ra", "Mosil", "téka.", "луна", "x9", "o!\n", "solen", "vi"]
    prose = [" ".join(rng.choice(words, int(n))) for n in rng.integers(1, 60, 50)]
    passage = " ".join(rng.choice(words, 30))
    rows = prose + [p[:20] + passage[k:k + 45 + k] + p[20:] for k, p in enumerate(prose[:20])]
    rows += [prose[3], prose[3], "x" * 3000, "x" * 400, "ab" * 200, None, "", passage[:50], passage[:49]]
    return [(int(i), t) for i, t in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("block, stretches", [(1 << 21, 20_000), (150, 20_000), (1 << 21, 2), (150, 0)])
def test_bytes_go_that_an_earlier_document_has(spark, block, stretches):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_bytes string")
    found = remove_byte_repeats(docs.repartition(5), stretches, block).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == expected(rows)


def test_repeated_rows_and_unknown_ids(spark):
    text = "a sentence of made-up text that is longer than fifty bytes"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (8, "an own start; " + text)], "doc_id long, text string")
    found = {(r["doc_id"], r["n_removed"]) for r in remove_byte_repeats(docs).collect()}
    assert found == {(None, 0), (7, len(text)), (8, len(text))}
    assert remove_byte_repeats(docs.limit(0)).collect() == []
