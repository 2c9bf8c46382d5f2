"""Token ids of a corpus, written as packed binary segments in document order.

The corpus is one long sequence of ids: each document's, then an end id, in
ascending ``doc_id`` order. It is stored as Parquet files of segments. A segment
holds whole documents: their ids, their token counts, its place in the sequence
of its shard, and the packed blocks with the byte where each begins, so a reader
can open any block alone. Shards are ranges of ``doc_id``.
"""

import functools
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table
from pricefold.llm.token_blocks import pack_blocks, unpack_blocks
from pricefold.workspace import run_dir

END_ID = 2
SEGMENT_TOKENS = 1 << 17
SEGMENT_DOCUMENTS = 1 << 12
KNOWN_WORDS = 600_000
SEGMENTS = (
    "shard int, segment int, first_token long, doc_ids array<long>, n_tokens array<long>, "
    "block_starts array<long>, blocks binary"
)


# Lower-case letters that neither join with a neighbour nor change with it, and words made of them,
# their capitals, digits and signs. An apostrophe can split letters, and "<" can begin a special token.
LETTERS = "a-zß-öø-ÿ"
LETTER_WORD = re.compile(f"[{LETTERS}]+")
PLAIN_WORD = re.compile(f"[!-&(-;=-~À-ÖØ-Þ{LETTERS}]+")
PLAIN_PARTS = re.compile(f"[{LETTERS}]+|[^{LETTERS}]+")


class WordIds(dict):
    """Ids of words as little-endian bytes, encoded when first met.

    Right for tokenizers that lower-case, drop white space, never join
    letters with punctuation or digits and hand letters that follow each other to their
    model together: a word's ids then don't depend on its neighbours, and those of a
    plain word are those of its parts. Runs of plain letters go straight to the model,
    written as the tokenizer writes them. (In lower case some capitals end in a mark, which
    joins with a full stop.) Remembers up to KNOWN_WORDS words; forms that follow from
    known words take at most half of the room.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = filter(LETTER_WORD.match, map(chr, range(128, 256)))
        self.written = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        room = KNOWN_WORDS // 2
        if LETTER_WORD.fullmatch(word):
            written = word if word.isascii() else word.translate(self.written)
            tokens = self.model.tokenize(written)
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            room = KNOWN_WORDS
        elif PLAIN_WORD.fullmatch(word) and len(parts := PLAIN_PARTS.findall(lower := word.lower())) + (lower != word) > 1:
            ids = b"".join([self[part] for part in parts])
        elif word[-1:] in (".", ",") and word[-2:-1].lower()[-1:].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isascii() and not word.islower() and "<" not in word and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            room = KNOWN_WORDS
        if len(self) < room:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "<" not in text:
            try:  # without marks that join with letters, and so in lower case for A-Z at once
                text = text.encode("latin-1").lower().decode("latin-1")
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, by_word: bool) -> Callable[[str], bytes]:
    """Text to little-endian 32-bit ids. Kept by the Python worker from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if by_word:
        return WordIds(tokenizer).encode
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, by_word: bool = False) -> None:
    """Write the ids of ``docs(doc_id, text)`` to ``path`` (see the module's text).

    ``tokenizer_json`` is the content of a tokenizer file. ``by_word`` encodes
    each distinct word once, for tokenizers that allow it (see WordIds). A null
    text counts as empty; rows that repeat a ``doc_id`` follow each other,
    ordered by text; a null ``doc_id`` comes first. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(shared.value, by_word)
        shard, segment, done = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            blocks, starts = pack_blocks(np.frombuffer(b"".join(texts), "<u4"))
            row = {"shard": shard, "segment": segment, "first_token": done, "doc_ids": doc_ids,
                   "n_tokens": [len(t) // 4 for t in texts], "block_starts": starts.tolist(), "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], _SEGMENT_TYPE)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = ids_of(text.as_py() or "") + end
                doc_ids.append(doc_id.as_py())
                texts.append(ids)
                size += len(ids) // 4
                if size >= SEGMENT_TOKENS or len(texts) >= SEGMENT_DOCUMENTS:
                    yield packed()
                    segment, done = segment + 1, done + size
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


_SEGMENT_TYPE = pa.schema(
    [("shard", pa.int32()), ("segment", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("n_tokens", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("blocks", pa.binary())]
)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files alone.

    ``start`` counts the ids before it in the whole corpus, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` covers them as little-endian 32-bit values.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    # One row for each shard, of which there are as many as tasks wrote.
    totals = sorted(sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect())
    before = dict(zip([t.shard for t in totals], np.cumsum([0, *[t.n for t in totals]]).tolist(), strict=False))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids = unpack_blocks(row["blocks"], row["block_starts"]).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                crcs = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [row["doc_ids"], starts + row["first_token"] + before[row["shard"]], row["n_tokens"], crcs]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_and_check(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` to a new folder with the word-wise tokenizer at ``tokenizer_path``; digests read back from it."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = run_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_json, by_word=True)
    return read_token_digests(docs.sparkSession, path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents; each document's place, length and checksum read back from them."""
    return write_and_check(read_table(spark, data_dir, "documents"), default_tokenizer())
