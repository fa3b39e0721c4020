"""A trigram inverted index, and Boolean queries that prefilter candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three bytes of the
lowercased text. Posting lists are stored as bitmaps over blocks of 64 ids, so intersections and unions are
bitwise operations per block, and a frequent trigram does not cause task skew.
"""

import operator
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    zeroifnull,
)

BLOCK_BITS = 6
CHUNK_BYTES = 1024
# If a pattern expands to more strings than this, its trigrams are not selective enough to be worth looking up.
MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and nested queries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of matching documents in a block, given the block's trigram-to-bitmap map."""
        bitmaps = [
            zeroifnull(postings[p]) if isinstance(p, str) else p.bitmap(postings)
            for p in self.parts
        ]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build a query that every text matching `pattern` satisfies, or `MATCH_ALL` if no trigram is required."""
    return _all_of([_required_trigram_query(regex_parser.parse(pattern))])


def build_posting_lists(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Index `doc_id` and `text` into `trigram`, `block` and `bitmap` rows, optionally limited to `trigrams`."""
    texts = docs.select(
        "doc_id", explode(array(lower("text").cast("binary"))).alias("bytes")
    )
    last_start = greatest(octet_length("bytes") - 2, lit(1))
    # Split texts into chunks first to keep the position array small regardless of text length.
    chunks = texts.withColumn(
        "start", explode(sequence(lit(1), last_start, lit(CHUNK_BYTES)))
    )
    chunks = chunks.select(
        "doc_id", substring("bytes", "start", CHUNK_BYTES + 2).alias("bytes")
    )
    terms = chunks.withColumn("start", explode(sequence(lit(1), last_start)))
    terms = terms.select(
        "doc_id", substring("bytes", "start", 3).cast("string").alias("trigram")
    )
    terms = terms.where(
        octet_length("trigram") == 3
        if trigrams is None
        else col("trigram").isin(sorted(trigrams))
    )
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod("doc_id", lit(2**BLOCK_BITS)).cast("int"),
    )
    block = shiftright("doc_id", BLOCK_BITS).alias("block")
    return terms.groupBy("trigram", block).agg(bit_or(bit).alias("bitmap"))


def find_matching_documents(
    postings: DataFrame, queries: dict[int, Query]
) -> DataFrame:
    """Return `doc_id` and the keys of the matched `queries` for each document that matches at least one."""
    posting_map = map_from_entries(collect_list(struct("trigram", "bitmap")))
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    blocks = (
        postings.where(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(posting_map.alias("lists"))
    )
    bitmaps = {
        f"query_{key}": query.bitmap(col("lists")) for key, query in queries.items()
    }
    blocks = blocks.withColumns(bitmaps).where(
        reduce(operator.or_, [col(name) != 0 for name in bitmaps])
    )
    bits = blocks.withColumn("bit", explode(sequence(lit(0), lit(2**BLOCK_BITS - 1))))
    matched_keys = [when(getbit(f"query_{key}", "bit") == 1, key) for key in queries]
    return bits.where(isnotnull(coalesce(*matched_keys))).select(
        (shiftleft("block", BLOCK_BITS) + col("bit")).alias("doc_id"),
        array_compact(array(*matched_keys)).alias("queries"),
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    flat = (
        inner
        for part in parts
        for inner in (
            part.parts if isinstance(part, Query) and part.needs_all else [part]
        )
    )
    return Query(True, tuple(dict.fromkeys(flat)))


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return (
        MATCH_ALL
        if MATCH_ALL in parts
        else parts[0] if len(parts) == 1 else Query(False, parts)
    )


def _contains_any_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(literals)
    )


def _required_trigram_query(nodes: Sequence) -> Query:
    """Concatenate adjacent nodes into runs of up to `MAX_EXPANSIONS` expansions, and require each run's trigrams."""
    conditions, run = [], {""}
    for opcode, value in nodes:
        expansions = _expand_literals([(opcode, value)])
        if extended_run := _concat_expansions(run, expansions):
            run = extended_run
            continue
        conditions.append(_contains_any_query(run))
        run = expansions or {""}
        if expansions:
            continue
        if opcode is syntax.SUBPATTERN:
            conditions.append(_required_trigram_query(value[-1]))
        elif opcode is syntax.BRANCH:
            conditions.append(_any_of(map(_required_trigram_query, value[1])))
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
            and value[0] > 0
        ):
            conditions.append(_required_trigram_query(value[2]))
    return _all_of([*conditions, _contains_any_query(run)])


def _expand_literals(nodes: Sequence) -> set[str] | None:
    """Return all strings the nodes can match, lowercased, or None unless they form a small set of ASCII strings."""
    result = {""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL:
            alternatives = [{chr(value).lower()} if value < 128 else None]
        elif opcode is syntax.RANGE and value[1] - value[0] < MAX_EXPANSIONS:
            alternatives = [
                _expand_literals([(syntax.LITERAL, code)])
                for code in range(value[0], value[1] + 1)
            ]
        elif opcode is syntax.IN:
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(value[-1])]
        elif (
            opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
            and value[1] <= MAX_EXPANSIONS
        ):
            alternatives = [
                _expand_literals(list(value[2]) * repeats)
                for repeats in range(value[0], value[1] + 1)
            ]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            alternatives = [{""}]
        else:
            return None
        result = _concat_expansions(
            result, None if None in alternatives else set().union(*alternatives)
        )
    return result


def _concat_expansions(
    left: set[str] | None, right: set[str] | None
) -> set[str] | None:
    if left is None or right is None or len(left) * len(right) > MAX_EXPANSIONS:
        return None
    return {prefix + suffix for prefix, suffix in product(left, right)}
