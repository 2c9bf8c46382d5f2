"""Find secrets such as passwords and access keys in texts.

Each rule is a regular expression. From it follow the trigrams that any match
must hold, as a choice of sets: ``(secret|token)=`` needs ``sec ecr cre ret`` or
``tok oke ken``. An inverted index lists for each of those trigrams the texts that
hold it, by a hash of the text. The posting lists of a set are intersected, and the
texts found go into a filter of bounded size, one for each rule. It is sent to where
the texts are, so that no text moves, and the rule runs only on texts that may be
in it. A rule whose matches share no trigram, such as a run of hexadecimal digits,
runs on all texts.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table

#: Ways to match one rule that are told apart; with more, a part of the rule counts as unknown text.
MOST_WAYS = 64
#: Trigrams whose posting lists are intersected in one number.
MASK_BITS = 60
#: Words of 64 bits in a rule's filter of texts. All filters together are sent to every executor,
#: about 4 MB at most. A text that falls on another's bit is searched in vain, never missed.
FILTER_WORDS = 1 << 16


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern``, left to right without overlap, whose ``group`` has ``length`` characters or more."""

    kind: str
    pattern: str
    group: int
    length: int


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run of 32 or more digits is the same whether short runs are matched and dropped or never matched.
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
)


def _ways(parsed) -> list[str]:
    """Texts that every match spells out in one of several ways; a null character stands for unknown text."""
    ways = [""]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            part = [chr(value)]
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            part = [chr(code) for _, code in value]
        elif name == "SUBPATTERN":
            part = _ways(value[-1])
        elif name == "BRANCH":
            part = [way for branch in value[1] for way in _ways(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            part = ["", *_ways(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            part = [way + "\0" for way in _ways(value[2])]
        else:
            part = ["\0"]
        ways = [a + b for a, b in product(ways, part)] if len(ways) * len(part) <= MOST_WAYS else [way + "\0" for way in ways]
    return ways


def trigram_query(pattern: str) -> list[set[str]]:
    """Sets of lower-case trigrams, one of which is whole in any text with a match; empty if there are none."""
    sets = [
        {run[i : i + 3].lower() for run in way.split("\0") for i in range(len(run) - 2)} for way in _ways(re._parser.parse(pattern))
    ]
    least = [s for s in sets if not any(other < s for other in sets)]
    return [] if set() in least else [s for i, s in enumerate(least) if s not in least[:i]]


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``trigram, text_hash`` for each of ``trigrams`` that a text holds, in any case."""
    known = F.array(*map(F.lit, trigrams))
    # As the element of an array, the lower-case text is made once, not once for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda folded: F.filter(known, lambda trigram: F.contains(folded, trigram)))[0]
    return texts.select(F.xxhash64("text").alias("text_hash"), F.explode(held).alias("trigram"))


def listed_texts(postings: DataFrame, trigrams: list[str], queries: list[list[set[str]]]) -> DataFrame:
    """``text_hash`` and for each query a boolean column ``rule<i>``: the text is in all posting lists of one of its sets."""
    place = (F.array_position(F.array(*map(F.lit, trigrams)), F.col("trigram")) - 1).cast("int")
    # Bit j of mask n says that the text is in the posting list of trigram n * MASK_BITS + j.
    masks = [
        F.expr(f"bit_or(IF(place DIV {MASK_BITS} = {n}, shiftleft(1L, place % {MASK_BITS}), 0L))").alias(f"mask{n}")
        for n in range(-(-len(trigrams) // MASK_BITS))
    ]
    found = postings.select("text_hash", place.alias("place")).groupBy("text_hash").agg(*masks)

    def in_all(needed: set[str]) -> Column:
        held = F.lit(True)
        for n in range(len(masks)):
            bits = sum(1 << j for j, t in enumerate(trigrams[n * MASK_BITS : (n + 1) * MASK_BITS]) if t in needed)
            held = held & (F.col(f"mask{n}").bitwiseAND(F.lit(bits)) == bits)
        return held

    rules = [reduce(Column.__or__, map(in_all, query), F.lit(False)).alias(f"rule{i}") for i, query in enumerate(queries)]
    return found.select("text_hash", *rules)


def text_filter(listed: DataFrame, rules: int) -> DataFrame:
    """``word, rule0, rule1, ...``: at most FILTER_WORDS rows, whose bits stand for the texts listed for each rule."""
    bits = [F.expr(f"bit_or(IF(rule{i}, shiftleft(1L, CAST(text_hash & 63 AS INT)), 0L))").alias(f"rule{i}") for i in range(rules)]
    any_rule = reduce(Column.__or__, (F.col(f"rule{i}") for i in range(rules)))
    return listed.where(any_rule).groupBy(_filter_word(F.col("text_hash")).alias("word")).agg(*bits)


def _filter_word(text_hash: Column) -> Column:
    return F.shiftrightunsigned(text_hash, 6) % FILTER_WORDS


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """(start, order, kind, end) of each match, in characters; the end is excluded."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("gap"), F.transform(matches, F.length).alias("size"), lengths.alias("length")
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,order:int,kind:string,end:int>>)").alias("spans"))

    def step(done, s):
        begin, end = done["at"] + s["gap"], done["at"] + s["gap"] + F.coalesce(s["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(s["length"] >= rule.length, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.aggregate(steps, start, step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, order, kind, end), sorted.

    ``order`` is the rule's place among ``rules``. Positions count characters of
    ``text``; a null text has none. Rules find their matches independently, so
    spans of different kinds may overlap. A column of ``docs`` named ``secrets``
    is replaced; repeated rows are searched alike.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for needed in query for t in needed})
    text, nothing = F.col("text"), F.expr("CAST(array() AS array<struct<start:int,order:int,kind:string,end:int>>)")
    listed = "listed"
    while listed in map(str.lower, docs.columns):
        listed += "_"
    if trigrams:
        index = text_filter(listed_texts(trigram_postings(docs, trigrams), trigrams, queries), len(rules))
        # Its size is bounded by FILTER_WORDS, however many texts there are.
        index = F.broadcast(index.select(F.struct("*").alias(listed)))
        docs = docs.withColumn("secrets", F.xxhash64("text"))
        docs = docs.join(index, _filter_word(F.col("secrets")) == F.col(listed)["word"], "left")

    def searched(i: int) -> Column:
        return F.getbit(F.col(listed)[f"rule{i}"], F.col("secrets").bitwiseAND(F.lit(63)).cast("int")) == 1 if queries[i] else F.lit(True)

    found = [F.when(searched(i) & text.rlike(rule.pattern), _spans(text, rule, i)).otherwise(nothing) for i, rule in enumerate(rules)]
    return docs.withColumn("secrets", F.array_sort(F.concat(*found))).drop(listed)


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
