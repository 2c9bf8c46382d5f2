"""Find benchmark passages in documents by Wu-Manber search over words.

Every run of ten words of a benchmark item is a test passage; an item of fewer
words is one passage. A text is read through a window as long as the shortest
passage. Its last two words tell how far the window may move on without missing
a passage, which is nearly always its whole length. Where they end a passage,
all passages with that ending are compared with the text.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table
from pricefold.workspace import stored

PASSAGE_WORDS = 10
#: Characters of benchmark text that one search holds; a larger benchmark takes several.
SEARCH_CHARS = 8_000_000

# Words are digits, ASCII letters in lower case and all other characters beyond ASCII; the rest parts them.
_WORD_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, ASCII letters in lower case."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def passages_of(words: list[bytes]) -> set[tuple[bytes, ...]]:
    if not words:
        return set()
    return {tuple(words[i : i + PASSAGE_WORDS]) for i in range(max(1, len(words) - PASSAGE_WORDS + 1))}


class PassageSearch:
    """Wu-Manber tables for passages of ``length`` words or more, each with the items that hold it."""

    def __init__(self, passages: dict[tuple[bytes, ...], set[str]]):
        self.passages = passages
        self.length = min(map(len, passages))
        self.block = min(2, self.length)
        self.furthest = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending = defaultdict(list)
        for passage in passages:
            for end in range(self.block, self.length + 1):
                pair = passage[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.furthest), self.length - end)
            self.ending[passage[self.length - self.block : self.length]].append(passage)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(place, passage) of every occurrence."""
        shift, furthest, block, n = self.shift.get, self.furthest, self.block, len(words)
        end = self.length
        while end <= n:
            pair = tuple(words[end - block : end])
            move = shift(pair, furthest)
            if move:
                end += move
                continue
            start = end - self.length
            for passage in self.ending[pair]:
                if words[start] == passage[0] and tuple(words[start : start + len(passage)]) == passage:
                    yield start, passage
            end += 1


def searches_for(items: list[tuple[str, str | None]]) -> list[PassageSearch]:
    """One search for full passages and one for each length of short items, so that these don't shorten its steps."""
    by_length = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        for passage in passages_of(words_of(text)):
            by_length[len(passage)][passage].add(item_id)
    return [PassageSearch(passages) for passages in by_length.values()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, search_chars: int = SEARCH_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``.

    ``hits`` are the stretches of words, as (start, end) with the end excluded,
    that passages of ``benchmark(item_id, text)`` cover; ``items`` are the items
    found, as sorted strings. Both are empty for clean documents. A null text has
    no words, and an item without words or without an id is skipped. The result
    has the columns of ``docs``; any of these three names among them is replaced.
    The benchmark is searched in parts of ``search_chars`` characters, each
    held in memory by the tasks of one pass over the documents.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // search_chars))
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    found = docs.select(*kept).withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.expr("CAST(array() AS array<struct<start:int,end:int>>)"), "items": F.expr("CAST(array() AS array<string>)")}
    )
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _searched(found, [tuple(r) for r in chosen])
        if part + 1 < parts:
            found = stored(found, "hits")
    return found


def _searched(docs: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """``docs`` with the hits of ``items`` added to those it has."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = searches_for(shared.value)
        for batch in batches:
            counts, hits, names = [], [], []
            columns = [batch.column(c) for c in ("text", "hits", "items")]
            for text, old_hits, old_items in zip(*columns, strict=True):
                words = words_of(text.as_py())
                places = [(start, passage, s) for s in searches for start, passage in s.find(words)]
                stretches = [(h["start"], h["end"]) for h in old_hits.as_py()] + [(p, p + len(w)) for p, w, _ in places]
                counts.append(len(words))
                hits.append(_merged(stretches))
                names.append(sorted(set(old_items.as_py()).union(*(s.passages[w] for _, w, s in places))))
            new = {name: pa.array(values, batch.schema.field(name).type) for name, values in (("n_words", counts), ("hits", hits), ("items", names))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], schema=batch.schema)

    return docs.mapInArrow(search, docs.schema)


def _merged(stretches: list[tuple[int, int]]) -> list[dict]:
    merged: list[dict] = []
    for start, end in sorted(stretches):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
