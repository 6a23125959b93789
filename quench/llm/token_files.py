"""Token ids in files that give any token without decoding what lies before it.

Ids are written as directly addressable codes.  The first level holds the lowest
8 bits of every id; a bitmap marks the ids that go on, whose next 8 bits are on
the next level, and so forth.  A directory counts the marks before every 512
places, so that a token's place on the next level is found in constant time.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quench.llm.frames import slices, stored

#: Tokens after which a file ends with the document.
FILE_TOKENS = 1 << 20
#: Bytes that the words remembered by a worker take; with more, it forgets the quarter that came last.
REMEMBERED = 100 << 20
#: Latin letters that stay one in lower case, and the ASCII marks that may follow them.
MARKED, LATIN_END = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\\[-`{-~]*)"), "\u0250"
#: Latin words that go to the tokenizer together.
TOGETHER = 200
RANK_BITS = 512
#: Control characters that str.split takes for white space and Unicode doesn't.
SEPARATORS, WORDS = re.compile("[\x1c-\x1f]"), regex.compile(r"\S+")
MAGIC = b"ids1"
END = b"\n"


class WordCodec:
    """A tokenizer that ignores case and whose tokens never cross white space, with the ids of words seen before.

    The tokenizer itself isn't changed: a special token written in a text gets its own id, as the library does it.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        suffix = parts["model"].get("end_of_word_suffix")
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[k for name, k in names.items() if suffix and name.endswith(suffix)]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # The same model without the steps that leave lower-case Latin words as they are but for their bytes' letters.
        parts |= {"normalizer": None, "added_tokens": [], "post_processor": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.model = Tokenizer.from_str(json.dumps(parts))
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        latin = map(chr, range(0x80, ord(LATIN_END)))
        self.letters = {ord(c): letters.pre_tokenize_str(c)[0][0] for c in latin if c.isalpha()}
        self._forget(0)

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _forget(self, kept: int) -> None:
        """Remember only the first ``kept`` words, among which the frequent ones are."""
        self.known: dict[str, bytes] = dict(islice(self.known.items(), kept)) if kept else {}
        self.held = self._size(self.known)

    @staticmethod
    def _size(words: dict[str, bytes]) -> int:
        """Bytes of memory that remembered words take, at most four for a letter."""
        return 200 * len(words) + 4 * sum(map(len, words)) + sum(map(len, words.values()))

    def _learn(self, plain: list[str], others: list[str]) -> dict[str, bytes]:
        """Ids of lower-case Latin words, which go to the model together as only their last tokens end a word, and others."""
        found: dict[str, bytes] = {}
        plain.sort(key=str.isascii)  # others are respelled
        for at in range(0, len(plain), TOGETHER):
            own = plain[at : at + TOGETHER]
            text = " ".join(own)
            text = text if text.isascii() else text.translate(self.letters)
            ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            stops = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(stops) == len(own):
                ids = ids.tobytes()
                found.update((p, ids[a:b]) for p, a, b in zip(own, [0, *stops], stops, strict=False))
        rest = others if len(found) == len(plain) else [*others, *(p for p in plain if p not in found)]
        for part, made in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            found[part] = np.array(made.ids, np.uint32).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as the tokenizer gives them for the whole text without adding special tokens."""
        whole = {k: t for k, t in enumerate(texts) if any(map(t.__contains__, self.special))}
        words = [[] if k in whole else WORDS.findall(t) if SEPARATORS.search(t) else t.split() for k, t in enumerate(texts)]
        marked, plain, others = {}, set(), set()  # the tokenizer always parts a Latin word from the marks after it
        for word in set().union(*words).difference(self.known):
            if found := MARKED.fullmatch(word):
                low, marks = found[1].lower(), found[2]
                plain.add(low)
                if marks:
                    others.add(marks)
                if low != word:
                    marked[word] = low, marks
            else:
                others.add(word)
        new = self._learn(*([p for p in parts if p not in self.known] for parts in (plain, others)))
        self.known.update(new)
        made = {w: self.known[low] + self.known[marks] if marks else self.known[low] for w, (low, marks) in marked.items()}
        self.known.update(made)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.uint32) for w in words]
        for k, text in whole.items():
            ids[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        self.held += self._size(new) + self._size(made)
        if self.held > REMEMBERED:
            self._forget(len(self.known) * 3 // 4)
        if self.held > REMEMBERED:  # very long words
            self._forget(0)
        return ids


def pack(ids: np.ndarray) -> bytes:
    """``ids`` as directly addressable codes: the number of levels, then their sizes and parts."""
    sizes, parts = [], []
    while True:
        rest = ids >> 8
        more = rest > 0
        marks = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more)])[: len(ids) : RANK_BITS].astype(np.uint32)
        sizes.append(len(ids))
        parts += [before.tobytes(), marks.tobytes(), ids.astype(np.uint8).tobytes()]
        ids = rest[more]
        if not len(ids):
            return np.array([len(sizes), *sizes], np.int64).tobytes() + b"".join(parts)


class Codes:
    """Random access to what ``pack`` wrote at ``offset`` of ``data``."""

    def __init__(self, data: bytes, offset: int = 0):
        n = int(np.frombuffer(data, np.int64, 1, offset)[0])
        sizes = np.frombuffer(data, np.int64, n, offset + 8).tolist()
        offset += 8 + 8 * n
        self.levels = []
        for size in sizes:
            level = []
            for kind, count in ((np.uint32, -(-size // RANK_BITS)), (np.uint8, -(-size // 8)), (np.uint8, size)):
                level.append(np.frombuffer(data, kind, count, offset))
                offset += level[-1].nbytes
            self.levels.append(level)

    def _rank(self, level: int, at: int) -> int:
        """Marks before place ``at``."""
        before, marks, _ = self.levels[level]
        if at // RANK_BITS >= len(before):
            return len(self.levels[level + 1][2]) if level + 1 < len(self.levels) else 0
        first = at // RANK_BITS * RANK_BITS
        bits = np.unpackbits(marks[first // 8 : at // 8 + 1], bitorder="little")[: at - first]
        return int(before[at // RANK_BITS]) + int(bits.sum())

    def __getitem__(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for level, (_, marks, chunks) in enumerate(self.levels):
            value |= int(chunks[at]) << 8 * level
            if not marks[at // 8] >> at % 8 & 1:
                break
            at = self._rank(level, at)
        return value

    def range(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to ``last``, itself not included."""
        out = np.zeros(last - first, np.uint32)
        places = np.arange(last - first)
        for level, (_, marks, chunks) in enumerate(self.levels):
            if first == last:
                break
            out[places] |= chunks[first:last].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(marks[first // 8 : -(-last // 8)], bitorder="little")
            more = bits[first % 8 : first % 8 + last - first].astype(bool)
            places = places[more]
            first = self._rank(level, first)
            last = first + len(places)
        return out


def write_tokens(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write its ids, then ``end_id``, in ascending order of ``doc_id``.

    A file holds whole documents, with their ids and lengths, and says which
    partition wrote it and how many tokens this had written before; partitions are
    in the order of ``doc_id``, an integer, unique and not null.  A null text has
    no ids but ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        codec = documents.sparkSession.sparkContext.broadcast(WordCodec(file.read()))
    rows = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))

    def run(batches):
        part, before, held, docs, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def file():
            tokens = np.concatenate(ids)
            head = np.array([part, before, len(docs), *docs, *map(len, ids)], np.int64)
            row = MAGIC + b"\0" * 4 + head.tobytes() + pack(tokens)
            return pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], ["file"])

        for batch in batches:
            for rows in slices(batch, "text"):
                docs += rows.column("id").to_pylist()
                for found in codec.value.encode(rows.column("text").fill_null("").to_pylist()):
                    ids.append(np.append(found, np.uint32(end_id)))
                    held += len(ids[-1])
                if held >= FILE_TOKENS:
                    yield file()
                    before, held, docs, ids = before + held, 0, [], []
        if docs:
            yield file()

    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, "file binary")
    files = files.select(F.col("file").cast("string").alias("file"))
    files.write.option("lineSep", END.decode()).option("maxRecordsPerFile", 1).text(path)


def _decoded(data: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some documents of a token file at a time: its partition, their places in it, doc_ids, stops and ids in a row."""
    if not data.startswith(MAGIC) or not data.endswith(END):
        raise ValueError("not a whole token file")
    part, before, n = np.frombuffer(data, np.int64, 3, 8).tolist()
    docs, lengths = np.frombuffer(data, np.int64, 2 * n, 32).reshape(2, n)
    codes, stops = Codes(data, 32 + 16 * n), np.cumsum([0, *lengths.tolist()])
    for at in range(0, n, 200):
        end = min(n, at + 200)
        yield part, before + stops[at:end], docs[at:end], stops[at : end + 1] - stops[at], codes.range(stops[at], stops[end])


def _read(spark: SparkSession, path: str, made: Callable, fields: str) -> DataFrame:
    """Columns part, start and doc_id of the documents under ``path``, and what ``made`` returns for their stops and ids."""
    names = [field.split()[0] for field in fields.split(", ")]

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                for part, start, docs, stops, ids in _decoded(content.as_py()):
                    columns = [pa.array([part] * len(docs)), pa.array(start), pa.array(docs), *made(stops, ids)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, fields)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files under ``path``: part, start (tokens of the part's documents before it), doc_id and ids."""
    lists = lambda stops, ids: [pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(ids.astype(np.int64)))]
    return _read(spark, path, lists, "part long, start long, doc_id long, ids array<long>")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Of each document under ``path``: start over all files, number of tokens and CRC-32 of its ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def sums(stops: np.ndarray, ids: np.ndarray) -> list:
        raw = ids.astype("<u4")
        found = [zlib.crc32(raw[a:b]) for a, b in zip(stops, stops[1:], strict=False)]
        return [pa.array(np.diff(stops), pa.int64()), pa.array(found, pa.int64())]

    rows = stored(_read(spark, path, sums, "part long, start long, doc_id long, n_tokens long, ids_crc32 long"), "tokens")
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each partition written
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(totals.select("part", before.alias("before")), "part")
    return rows.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
