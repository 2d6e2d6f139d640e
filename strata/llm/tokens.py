"""Texts as token ids in a compact binary form, written in order and read back by table lookup.

Each block of a file stores the ids of its documents as ranks: 0 for the most frequent id of the block,
1 for the next. A rank takes one to four bytes. The lengths stand apart in control bytes, each of which
has them for four ranks, so a reader looks up all lengths at once and never tests single bytes. The
files are Parquet; a row is a block, which can be decoded by itself.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from strata.session import new_run_dir

#: Follows the ids of each document.
END = 1
#: Ids of a block, as long as a document does not have more.
BLOCK = 2_000_000
#: A worker forgets the ids of words once it has more of them than this.
REMEMBERED = 700_000
_MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
#: Python and Arrow take these for white space, the tokenizer does not.
_NO_SPACE = "[\x1c-\x1f]"

FORMAT = ("part int, block int, start_in_part bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "ranked binary, control binary, data binary")
#: For each control byte, the lengths in bytes of its four ranks.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids by falling frequency, the control bytes and the data bytes of ids below 2**32."""
    if ids.max(initial=0) < 1 << 20:
        count, at = np.bincount(ids), ids
        found = np.arange(len(count), dtype=np.uint32)
    else:
        found, at, count = np.unique(ids.astype(np.uint32), return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    order = order[: np.count_nonzero(count)]
    ranks = np.empty(len(found), np.uint32)
    ranks[order] = np.arange(len(order), dtype=np.uint32)
    rank = ranks[at]
    extra = sum((rank >= np.uint32(1 << bits)).astype(np.uint8) for bits in (8, 16, 24))
    control = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    control[: len(ids)] = extra
    control = control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    ends = np.cumsum(extra + np.int64(1))
    data = np.empty(int(ends[-1]) if len(ids) else 0, np.uint8)
    starts = ends - extra - 1
    for k in range(4):
        long = extra >= k
        data[starts[long] + k] = rank[long] >> np.uint32(8 * k) & np.uint32(255)
    return found[order], control.sum(1, dtype=np.uint8), data


def unpack(ranked: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    length = _LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(length, dtype=np.int64) - length
    rank = data[starts].astype(np.uint32)
    for k in range(1, 4):
        if len(long := np.flatnonzero(length > k)):
            rank[long] |= data[starts[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranked[rank]


def _parts(word: str) -> tuple[str, str]:
    """A word without the marks at its end, and these marks; the tokenizer never joins them to a letter or digit."""
    stem = word.rstrip(_MARKS)
    last = stem[-1:]
    if not last.isalnum() or not (last.isascii() or last.lower().isalpha() and is_normalized("NFC", last)):
        return word, ""
    plain = stem.isalpha() and "Σ" not in stem  # its lower case depends on its place in Python, not in the tokenizer
    return stem.lower() if plain else stem, word[len(stem) :]


def _is_settled(word: str) -> bool:
    """Whether a word is one run of letters that the tokenizer takes as it is, without changing any."""
    return word.isalpha() and word == word.lower() and (word.isascii() or is_normalized("NFC", word))


class WordEncoder:
    """Encodes texts word by word, for a BPE tokenizer that ignores case, cuts texts at white space and around runs of
    letters, and marks the ends of words.

    Texts repeat most of their words, so a worker remembers the ids of words, and those of words without
    the marks at their end. Either memory starts anew when it is full.
    """

    _loaded: dict[str, WordEncoder] = {}

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.words, self.stems = Tokenizer.from_file(path), {}, {"": b""}
        mark, size = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab_size()
        self.is_last = np.array([self.tokenizer.id_to_token(x).endswith(mark) for x in range(size)])
        self.merges = Tokenizer(self.tokenizer.model)  # spares settled words the steps that prepare a text
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    @classmethod
    def load(cls, path: str) -> WordEncoder:
        """The encoder of a file, shared by all tasks of a worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _ids(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word's ids, packed. Settled words are encoded many at a time."""
        words = list(words)
        settled = list(filter(_is_settled, words))
        for start in range(0, len(settled), 1000):
            some = settled[start : start + 1000]
            (found,) = self.merges.encode_batch_fast([" ".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist()
            yield from zip(some, (packed[a:b] for a, b in zip([0, *ends], ends)), strict=True)
        others = list(set(words).difference(settled))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            yield word, np.array(found.ids, np.uint32).tobytes()

    def encode(self, texts: pa.Array, at_once: int = 1 << 22) -> Iterator[np.ndarray]:
        """The ids of each text; none for a missing one."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // at_once
        cuts = [*np.flatnonzero(np.diff(group, prepend=-1)), len(texts)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield from self._encode(texts.slice(start, end - start))

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        alone = pc.match_substring_regex(texts, _NO_SPACE)
        words = pc.utf8_split_whitespace(pc.if_else(alone, "", texts))
        coded = words.flatten().dictionary_encode()
        found = self._word_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        at, size = coded.indices.to_numpy(), np.fromiter(map(len, found), np.int64, len(found)) // 4
        long = size[at]
        ends = np.cumsum(np.append(0, long))
        moved = (np.cumsum(size) - size)[at] - ends[:-1]
        ids = np.frombuffer(b"".join(found), np.uint32)[np.arange(ends[-1]) + np.repeat(moved, long)]
        encoded = np.split(ids, ends[words.offsets.to_numpy()[1:-1] - words.offsets[0].as_py()])
        for k in np.flatnonzero(alone):
            encoded[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
        return encoded

    def _word_ids(self, found: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.stems) > REMEMBERED:
            self.stems = {"": b""}
        words, stems = self.words, self.stems
        new = {x: _parts(x) for x in found if x not in words}
        stems.update(self._ids({x for pair in new.values() for x in pair}.difference(stems)))
        words.update((x, stems[stem] + stems[marks] if marks else stems[stem]) for x, (stem, marks) in new.items())
        return [words[x] for x in found]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end: int = END) -> None:
    """Write the token ids of all texts to ``path``, in ascending order of the id.

    ``tokenizer`` is a tokenizers file whose tokens never reach across white space. Missing texts count
    as empty. Rows without an id come first and are written with the id -1; equal ids follow one another.
    """
    rows = docs.select(F.coalesce(F.col(id_column), F.lit(-1)).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, docs, held, before, block = WordEncoder.load(tokenizer), [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            lengths = [len(x) for x in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), *(pa.array([x.tobytes()], pa.binary()) for x in pack(np.concatenate(ids)))],
                [x.split()[0] for x in FORMAT.split(", ")],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column(2)[0].as_py()
            for doc, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                docs.append(doc)
                ids.append(np.append(found, np.uint32(end)))
                held += len(ids[-1])
                if held >= BLOCK:
                    yield packed()
                    before, block, held, ids, docs = before + held, block + 1, 0, [], []
        if docs:
            yield packed()

    ordered.mapInArrow(encode, FORMAT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (packed, 32 bits each)."""
    return _decoded(spark, path, "ids binary", lambda ids: pa.array([x.tobytes() for x in ids], pa.binary()))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_tokens``, with ``n_tokens`` and the CRC-32 of the ids in place of the ids."""
    return _decoded(spark, path, "ids_crc32 bigint", lambda ids: pa.array([zlib.crc32(x.astype("<u4", copy=False)) for x in ids], pa.int64()))


def _decoded(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    blocks = spark.read.schema(FORMAT).parquet(path)
    totals = blocks.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, lengths, ranked, control, data = (x[row] for x in batch.columns)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack(np.frombuffer(ranked.as_py(), np.uint32), *(np.frombuffer(x.as_py(), np.uint8) for x in (control, data)), int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), make(np.split(ids, ends[:-1]))],
                    ["doc_id", "start", "n_tokens", column.split()[0]],
                )

    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("start_in_part")).alias("start"), "doc_ids", "lengths", "ranked", "control", "data"
    )
    return placed.mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {column}")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of the folder's ``documents`` to a new file set and describe what it holds.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment names in TOKENIZER_DIR.
    """
    path = new_run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_checksums(spark, path)
