"""Packed sequences against the tokenizer, and the curve against its laws."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_each_cell_and_moves_one_step_at_a_time(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = packing.hilbert_key(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_every_id_lies_in_one_piece(spark):
    texts = [None, "", "One short text.", "word " * 700, "Ünï " * 40] + [f"{'red blue' if k % 2 else 'eins zwei'} {k} " * 9 for k in range(60)]
    rows = [(k if k != 2 else None, x, "-") for k, x in enumerate(texts)] + [(7, texts[7], "-")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5)
    pieces = packing.pack_documents(docs, tokenizer(), length=64)
    found, parts, full = pieces.collect(), defaultdict(list), defaultdict(dict)
    plain = Tokenizer.from_file(tokenizer())
    for x in found:
        ids = np.frombuffer(x.ids, "<u4").tolist()
        parts[x.doc_id].append((x.start, ids))
        full[x.sequence_id] |= {x.offset + k: y for k, y in enumerate(ids)}
    for doc, text, _ in rows[:-1]:
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        together = sorted(parts[doc])
        assert sum(len(x) for _, x in together) == len(expected) * (2 if doc == 7 else 1)
        assert all(ids == expected[start : start + len(ids)] for start, ids in together)
    assert sorted(full) == list(range(len(full)))
    assert all(sorted(x) == list(range(64)) for k, x in full.items() if k < len(full) - 1)
    for row in packing.sequences(pieces).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == [x for _, x in sorted(full[row.sequence_id].items())]


def test_alike_documents_lie_together(spark):
    words = [["red", "blue", "green", "grey"], ["eins", "zwei", "drei", "vier"], ["uno", "dos", "tres", "seis"]]
    random = np.random.default_rng(1)
    docs = spark.createDataFrame([(k, " ".join(random.choice(words[k % 3], 80))) for k in range(300)], "doc_id bigint, text string")
    order = [x.doc_id % 3 for x in packing.pack_documents(docs, tokenizer()).orderBy("sequence_id", "offset").collect()]
    assert sum(a != b for a, b in zip(order[:-1], order[1:], strict=True)) < 20


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(docs, tokenizer()).count() == 0
