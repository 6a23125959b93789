"""How the tokens of two tokenizers cover each other in every text, and how often across all texts.

The tokens of each side end at certain bytes of the text.  Bytes where tokens of
both sides end are found as the common keys of two dictionaries from ends to
token indices; in order, they cut both id lists into groups that cover the same
bytes.  Every token of a group is linked with every token of the other side in it.

Both tokenizers cut texts where a word ends and white space begins, so a text
is aligned word by word, and words seen before are looked up.
"""

from __future__ import annotations

import base64
import hashlib
import re
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quench.llm.bpe import PATTERN
from quench.llm.frames import add_columns, stored

#: Words that a worker remembers; with more, it keeps the half that came first, which holds the frequent ones.
REMEMBERED = 300_000
#: Longest word remembered.
LONGEST = 100
#: Words aligned together.
TOGETHER = 20_000
#: Id pairs whose counts a worker holds at a time, 16 bytes each.
HELD_PAIRS = 3 << 20
#: Where both tokenizers cut: after a visible character, before a space, line end or tab.
CUTS = re.compile(r"(?<=\S)(?=[ \n\t])")
#: Letters at the start of a word, after a space that isn't written, and what follows them.
STEM = regex.compile(r"(\p{L}+)([^\p{L}].*)", regex.DOTALL)


def common_groups(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """How many tokens of each side precede every place where tokens of both end, the start left out."""
    at_a, at_b = ({end: k for k, end in enumerate(ends, 1)} for ends in (ends_a, ends_b))
    return [(at_a[end], at_b[end]) for end in sorted(at_a.keys() & at_b.keys())]


#: What is remembered of a word: numbers of tokens of A and B and of groups, the groups as text, and a code for each link.
Aligned = tuple[int, int, int, str, bytes]


class Aligner:
    """Tokenizer A, byte-level BPE given by a rank file, against tokenizer B, a sentencepiece model.

    B puts a space before each text, so A gets the text with one.
    """

    def __init__(self, ranks: bytes, model: bytes, pattern: str = PATTERN):
        self.ranks, self.model, self.pattern = ranks, model, pattern
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.bytes_a = {rank: token for token, rank in ranks.items()}
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)
        ]
        own = [p for k, p in enumerate(pieces) if not (self.b.is_byte(k) or self.b.is_control(k) or self.b.is_unknown(k))]
        if any(regex.search("[^\\s▁][ \n\t▁]|\\p{L}[^\\p{L}]", p) for p in own):
            raise ValueError("the model has tokens that reach beyond the end of a word")
        self.size_b = len(pieces)
        self.known: dict[str, Aligned | None] = {}

    @classmethod
    def load(cls, ranks_path: str, model_path: str) -> Aligner:
        with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
            return cls(ranks.read(), model.read())

    def __getstate__(self) -> tuple:
        return self.ranks, self.model, self.pattern

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def words(self, text: str) -> list[str]:
        """``text`` after a space, cut before white space that follows a word.

        A space before a word is left out; words without one start with a line
        end or with a space that isn't part of them.
        """
        if " ".join(text.split()) == text.replace("\n", " "):  # single spaces and line ends only
            return text.replace("\n", " \n").split(" ")
        return [w[1:] if w[0] == " " and w[1:2].strip() else f" {w}" for w in CUTS.split(f" {text}")]

    def learn(self, words: set[str]) -> None:
        """Align the words that aren't known: letters at the start apart from what follows, as both tokenizers do."""
        parts = {w: (m[1], f" {m[2]}") if (m := STEM.fullmatch(w)) else (w,) for w in words.difference(self.known)}
        new = list(set().union(*parts.values()).difference(self.known))
        for at in range(0, len(new), TOGETHER):
            self.known.update(zip(new[at : at + TOGETHER], self._align(new[at : at + TOGETHER]), strict=True))
        for word, own in parts.items():
            if len(own) == 2:
                first, rest = map(self.known.__getitem__, own)
                if first and rest:
                    (a, b, n, groups, links), (c, d, m, more_groups, more_links) = first, rest
                    self.known[word] = a + c, b + d, n + m, f"{groups};{more_groups}", links + more_links
                else:
                    self.known[word] = None

    def _align(self, words: list[str]) -> list[Aligned | None]:
        """The alignment of each word; None if the tokens of a side don't spell it."""
        bare = [w[0] in " \n" for w in words]
        texts = [w.removeprefix(" ") if own else f" {w}" for w, own in zip(words, bare, strict=True)]
        # The model puts a space first.  A line end keeps it apart from words without one; each makes a token.
        ids_a = [self.a.encode_ordinary(t) for t in texts]
        ids_b = self.b.encode([f"\n{t}" if own else w for w, t, own in zip(words, texts, bare, strict=True)], num_threads=1)
        ids_b = [ids[2:] if own else ids for ids, own in zip(ids_b, bare, strict=True)]
        spell = lambda table, ids: b"".join(map(table.__getitem__, ids))
        right = [
            spell(self.bytes_a, a) == spell(self.bytes_b, b) == t.encode()
            for a, b, t in zip(ids_a, ids_b, texts, strict=True)
        ]
        ids_a, ids_b = ([ids for ids, ok in zip(side, right, strict=True) if ok] for side in (ids_a, ids_b))
        a, b = [*chain(*ids_a)], [*chain(*ids_b)]
        ends_a = accumulate(map(len, map(self.bytes_a.__getitem__, a)))
        ends_b = accumulate(map(len, map(self.bytes_b.__getitem__, b)))
        cuts = common_groups(list(ends_a), list(ends_b))  # the end of every word is among them
        text_a, text_b, groups, i, j = [*map(str, a)], [*map(str, b)], [], 0, 0
        for next_i, next_j in cuts:
            groups.append(f"{','.join(text_a[i:next_i])}|{','.join(text_b[j:next_j])}")
            i, j = next_i, next_j
        # Each token of A in a group meets all tokens of B in it.
        stops = np.array([(0, 0), *cuts])
        n_a, n_b = np.diff(stops, axis=0).T
        times = np.repeat(n_b, n_a)
        first = np.repeat(stops[:-1, 1], n_a)
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
        links = (np.repeat(np.array(a, np.int64), times) * self.size_b + np.array(b, np.int64)[place]).tobytes()
        size_a, size_b = [*map(len, ids_a)], [*map(len, ids_b)]
        last = np.searchsorted(stops[:, 0], np.cumsum([0, *size_a]))
        ends = (8 * np.concatenate([[0], np.cumsum(n_a * n_b)])[last]).tolist()
        last = last.tolist()
        found = (
            (x, y, n - m, ";".join(groups[m:n]), links[p:q])
            for x, y, m, n, p, q in zip(size_a, size_b, last, last[1:], ends, ends[1:], strict=False)
        )
        return [next(found) if ok else None for ok in right]

    def align(self, texts: list[str | None]) -> list[tuple]:
        """Of each text: numbers of tokens of A and B, groups and links, digest of the groups, and links per code."""
        texts = [self.words(t) if t else [] for t in texts]
        self.learn(set().union(*texts))
        made = [self._text([*map(self.known.__getitem__, words)]) for words in texts]
        for word in [w for w in self.known if len(w) > LONGEST]:
            del self.known[word]
        if len(self.known) > REMEMBERED:
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        return made

    def _text(self, words: list[Aligned | None]) -> tuple:
        if not words or None in words:
            return 0, 0, 0, 0, "", b"", b""
        n_a, n_b, n_groups, groups, links = zip(*words, strict=True)
        codes, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest, codes.tobytes(), times.astype(np.int64).tobytes()


def _codes(column: pa.Array) -> np.ndarray:
    """All 64-bit numbers of a column of binaries in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many rows of ``aligned`` hold each pair: ``a`` (id of A), ``code``, ``n``, and ``best``, the highest n of that id."""

    def run(batches):
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            own, n = np.unique(_codes(batch.column("codes")), return_counts=True)
            both, place = np.unique(np.concatenate([codes, own]), return_inverse=True)
            codes, counts = both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)
            if len(codes) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])
                codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    counts = aligned.select("codes").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("a", F.expr(f"code div {size_b}"))
    return counts.withColumn("best", F.max("n").over(Window.partitionBy("a")))


def _with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with the links among ``counts`` added to n_best and count_sum."""
    table = counts.select("code", "n", (F.col("n") == F.col("best")).alias("top")).toArrow().sort_by("code")
    arrays = tuple(table.column(k).to_numpy() for k in range(3))
    shared = aligned.sparkSession.sparkContext.broadcast(arrays)
    names = aligned.columns

    def run(batches):
        codes, n, top = shared.value
        for batch in batches:
            column = batch.column("codes")
            own, times = _codes(column), _codes(batch.column("times"))
            at = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
            times = np.where(codes[at] == own, times, 0) if len(codes) else times[:0]
            stops = np.cumsum([0, *(len(x) // 8 for x in column.to_pylist())])
            add = lambda name, values: pa.array(
                batch.column(name).to_numpy() + np.diff(np.concatenate([[0], np.cumsum(values)])[stops])
            )
            made = {"n_best": add("n_best", times * top[at]), "count_sum": add("count_sum", times * n[at])} if len(codes) else {}
            yield pa.RecordBatch.from_arrays([made.get(name, batch.column(name)) for name in names], names)

    return aligned.mapInArrow(run, aligned.schema)


def align(documents: DataFrame, ranks_path: str, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of the two tokenizers over every whole text, with corpus-wide counts of the id pairs that they link.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair no other pair of the same id of A exceeds),
    ``count_sum`` (over links, the number of documents that hold their pair) and
    ``groups_sha256``.  A text that is null or empty, or that a tokenizer changes
    (say, one that holds the model's mark for spaces), has zeros and ''.

    Counts are looked up in slices of ``HELD_PAIRS`` pairs, each sent to all
    workers; there are at most as many pairs as both vocabularies allow,
    whatever the number of documents.  Another slice costs another pass over the
    pairs of each document, not over its text.
    """
    aligner = Aligner.load(ranks_path, model_path)
    shared = documents.sparkSession.sparkContext.broadcast(aligner)
    fields = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, codes binary, times binary"
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2

    def run(texts: pa.Array) -> list:
        rows = zip(*shared.value.align(texts.to_pylist()), strict=True)
        return [pa.array(column, kind) for column, kind in zip(rows, kinds, strict=True)]

    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    aligned = add_columns(rows, "text", fields, run, keep=["doc_id"])
    aligned = stored(aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}), "aligned")
    counts = stored(pair_counts(aligned, aligner.size_b), "pair-counts")
    sizes = counts.groupBy("a").agg(F.count("*").alias("n")).orderBy("a").toArrow()  # a row for each id of A at most
    ids, slices = sizes.column("a").to_numpy(), np.cumsum(sizes.column("n").to_numpy()) // HELD_PAIRS
    for k, which in enumerate(np.unique(slices)):
        own = ids[slices == which]
        aligned = stored(aligned, "aligned") if k else aligned
        aligned = _with_counts(aligned, counts.where(F.col("a").between(int(own[0]), int(own[-1]))))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
