"""Token-id files: whole texts as ids in a compressed binary format.

Documents are put in order, encoded and packed into chunks of whole documents.
A chunk is one row of a Parquet table: the documents' ids and lengths beside
the ids coded by :mod:`shelfcast.llm.idcoder`.  ``part`` and ``chunk`` give
the order of the chunks, so any range of documents can be read alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from shelfcast.llm import idcoder
from shelfcast.llm.storage import shuffle_width

CHUNK_IDS = 8_000_000
KNOWN_WORDS = 3_000_000
CHUNK_SCHEMA = ("part int, chunk int, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, data binary")


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words already seen.

    The tokenizer must treat the parts of a text between spaces and line
    breaks independently, as word-level BPE does.
    """

    #: A control character that stands between words encoded together.
    MARK = "\x01"
    #: Signs at a word's end that never join the letters or digits before them.
    SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        if self.tokenizer.get_vocab_size() > idcoder.ONE:
            raise ValueError("the file format holds ids of 16 bits")
        self.known: dict[str, bytes] = {"": b""}
        #: The words known before; those that turn up again are taken over.
        self.older: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        #: Whether an id ends a word; all false for tokenizers without word ends.
        self.ends = np.zeros(idcoder.ONE, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        normalizer = self.tokenizer.normalizer
        #: Whether case makes no difference to the ids.
        self.caseless = normalizer is not None and normalizer.normalize_str("AÀ") == "aà"

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def _split(self, word: str) -> tuple[str, str]:
        """A word's stem and the signs at its end, each encoded by itself."""
        stem = word.rstrip(self.SIGNS)
        if not stem or not stem[-1].isalnum() or "<|" in word:
            return word, ""
        return stem, word[len(stem):]

    def _lowered(self, text: str) -> str:
        """The text in lower case where that leaves its ids alone and spares learning words in two cases.

        Letters beyond Latin-1 may join with marks or change with their place, and special tokens keep their case.
        """
        if not self.caseless or "<|" in text:
            return text
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        return text.lower()

    def learn(self, words: list[str]) -> None:
        """Adds words to the known ones, encoding each new stem once."""
        made, new, known = [], set(), self.known
        for word in words:
            if word.isalpha():
                new.add(word)
                continue
            stem, signs = self._split(word)
            if stem not in known:
                new.add(stem)
            if signs:
                if signs not in known:
                    new.add(signs)
                made.append((word, stem, signs))
        self._learn_stems([stem for stem in new if stem.isalpha()], self._between_ends)
        self._learn_stems([stem for stem in new if not stem.isalpha()], self._between_marks)
        for word, stem, signs in made:
            known[word] = known[stem] + known[signs]

    def _learn_stems(self, stems: list[str], encode) -> None:
        for at in range(0, len(stems), 20_000):
            some = stems[at:at + 20_000]
            self.known.update(zip(some, encode(some), strict=True))

    def _between_ends(self, stems: list[str]) -> list[bytes]:
        """Encodes stems of letters together: each ends with the one id that ends a word."""
        ids = self._ids(" ".join(stems))
        ends = (np.flatnonzero(self.ends[ids]) * 2 + 2).tolist()
        if len(ends) != len(stems):
            return self._between_marks(stems)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _between_marks(self, stems: list[str]) -> list[bytes]:
        """Encodes stems together with a mark between them, or one by one where that can't be told apart."""
        if len(self.mark) != 1 or any(self.MARK in stem for stem in stems):
            return [self._ids(stem).tobytes() for stem in stems]
        ids = self._ids(f" {self.MARK} ".join(stems))
        raw, marks = ids.tobytes(), (np.flatnonzero(ids == self.mark[0]) * 2).tolist()
        return [raw[a:b] for a, b in zip([0, *(m + 2 for m in marks)], [*marks, len(raw)], strict=True)]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as 16-bit little-endian bytes."""
        split = [self._lowered(text).replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN_WORDS // 2:
            self.known, self.older = {"": b""}, self.known
        missing = set().union(*split).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update((word, self.older[word]) for word in again)
        self.learn(list(missing - again))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}


def _encoder(spec: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = WordEncoder(spec)
    return _encoders[spec]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      order: Sequence[str | Column] = ("doc_id",)) -> None:
    """Writes the ids of every whole text to ``path``, ``end_id`` after each document.

    Documents are laid out by ``order``.  Null and empty texts have just the
    end id; an empty table gives an empty set of files.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    end = np.uint16(end_id).tobytes()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ids, texts, size, chunk = _encoder(spec), [], [], 0, 0

        def row() -> pd.DataFrame:
            lengths = [len(t) // 2 for t in texts]
            data = idcoder.encode(np.frombuffer(b"".join(texts), "<u2"))
            return pd.DataFrame({"part": [part], "chunk": [chunk], "n_ids": [sum(lengths)],
                                 "doc_ids": [ids], "lengths": [lengths], "data": [data]})

        for frame in frames:
            part = int(frame["part"].iloc[0]) if len(frame) else 0
            for at in range(0, len(frame), 500):
                some = frame.iloc[at:at + 500]
                for doc_id, text in zip(some["doc_id"], encoder.encode([t or "" for t in some["text"]])):
                    ids.append(doc_id)
                    texts.append(text + end)
                    size += len(text) // 2 + 1
                    if size >= CHUNK_IDS:
                        yield row()
                        ids, texts, size, chunk = [], [], 0, chunk + 1
        if ids:
            yield row()

    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    laid = docs.select("doc_id", "text", *[k.alias(f"_key{i}") for i, k in enumerate(keys)])
    names = [f"_key{i}" for i in range(len(keys))]
    laid = laid.repartitionByRange(shuffle_width(docs), *names).sortWithinPartitions(*names)
    (laid.select("doc_id", "text", F.spark_partition_id().alias("part"))
     .mapInPandas(pack, CHUNK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files.

    start counts the ids of all documents before it; the checksum is over the
    ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "chunk", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for chunk in frame.itertuples():
                ids = idcoder.decode(chunk.data).astype("<u4")
                lengths = np.array(chunk.lengths, np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends, lengths)]
                yield pd.DataFrame({"part": chunk.part, "chunk": chunk.chunk, "doc_id": chunk.doc_ids,
                                    "within": ends - lengths, "n_tokens": lengths, "ids_crc32": sums})

    docs = files.select("part", "chunk", "doc_ids", "lengths", "data").mapInPandas(
        unpack, "part int, chunk int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(F.broadcast(starts), ["part", "chunk"]).select(
        "doc_id", (F.col("start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
