"""Detect benchmark contamination in documents, including paraphrased items.

1. Items and documents are split into passages, which are embedded in a latent semantic space (`latent`).
2. A *window* is two consecutive document passages, so any item passage in a document fits entirely within one.
   An inverted index retrieves the item passages that share rare terms with each window, and those with high enough
   cosine similarity become candidates.
3. A window where a verbatim quotation starts is a candidate regardless of similarity. These are found with an
   exact-match index (`quotations`).
4. The words around each candidate window are verified against the full item, checking in-order overlap (longest
   common subsequence) and whether the answer is present. A lossless bag-of-words prefilter eliminates most
   candidates before this step.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.arguments import require_positive_int
from wakeline.llm.batches import (
    map_texts,
    positions_within_segments,
    find_run_starts,
    chunk_by_text_size,
)
from wakeline.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Vocabulary,
    extract_corpus_passages,
    inverse_frequencies,
    compute_top_singular_vectors,
    pack_passages,
)
from wakeline.llm.quotations import RunIndex
from wakeline.llm.words import (
    HASH_MULTIPLIER,
    WordHashes,
    common_subsequence_length,
    hash_normalized_words,
)
from wakeline.operators.skew import lookup_join
from wakeline.session import materialize_table, share

# Number of trailing words used as the answer when an item has no explicit answer.
CLOSING_WORDS = 4
# Shorter items are too generic for paraphrase detection and must match verbatim.
MIN_PARAPHRASE_WORDS = 8
# Maximum length of a paraphrase relative to the original item.
SPAN_LENGTH_FACTOR = 1.5
# Bits used to quantize an indexed term's share of its passage's weight, relative to the `least_share` threshold.
SHARE_BITS = 7
POSTINGS_AT_ONCE, PAIRS_AT_ONCE = 2**20, 2**12
PASSAGES_PER_ROW = 4096

LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "overlap": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
    }
)


@dataclass(frozen=True)
class RetrievalSettings:
    """Settings for candidate retrieval and leak verification.

    The latent space has `rank` dimensions and is fitted on all item and document passages. The total weight of the
    document passages is `corpus_weight` times that of the item passages. Term weights are computed over all
    documents, and every document passage is searched.

    A window is a candidate if it covers `least_share` of the weight of the rarer half of an item passage's terms and
    their cosine similarity is at least `least_cosine`. A candidate is a leak if the fraction of item words matched in
    order reaches `least_overlap` (`least_overlap_with_answer` when the answer is present), or if it contains a
    verbatim excerpt of `least_run` words. Benchmarks larger than `block_bytes` are processed in blocks of roughly
    that size, which bounds the size of the index held by each task.

    Verbatim copies of full items and of `least_run`-word excerpts are always detected. Only paraphrase detection
    depends on the latent space, and it can produce false negatives.
    """

    rank: int = 128
    corpus_weight: float = 0.1
    least_cosine: float = 0.2
    least_share: float = 0.25
    least_overlap: float = 0.6
    least_overlap_with_answer: float = 0.4
    least_run: int = 13
    block_bytes: int = 2**22

    def __post_init__(self) -> None:
        require_positive_int("least_run", self.least_run)


class BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]


class LeakEvidence(NamedTuple):
    first_word: int
    last_word: int
    overlap: float
    longest_run: int
    answer_found: bool


class RaggedArray(NamedTuple):
    """Variable-length lists stored contiguously in a flat `values` array."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.cumsum(lengths) - lengths, lengths)

    def expand(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten the selected lists into parallel arrays of (position of the list in `indices`, value)."""
        lengths = self.lengths[indices]
        segment_ids = np.repeat(np.arange(len(indices)), lengths)
        return (
            segment_ids,
            self.values[
                self.starts[indices][segment_ids] + positions_within_segments(lengths)
            ],
        )


class PassageWindows(NamedTuple):
    """Passages from a batch of texts, with their text index and position in that text. Each starts a window."""

    rows: np.ndarray
    texts: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, words: WordHashes, vocabulary: Vocabulary) -> Self:
        rows, counts = vocabulary.passages(words)
        return cls(
            rows,
            np.repeat(np.arange(len(counts)), counts),
            positions_within_segments(counts),
        )

    def unit_vectors(self, window_ids: np.ndarray, space: LatentSpace) -> np.ndarray:
        next_ids = np.minimum(window_ids + 1, len(self.rows) - 1)
        passage_ids, inverse = np.unique([window_ids, next_ids], return_inverse=True)
        first, second = space.fold_in(self.rows[passage_ids])[inverse]
        return _l2_normalize(
            first
            + second * (self.numbers[next_ids] > self.numbers[window_ids])[:, None]
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items, their passage embeddings, and an inverted index (`filed`) from terms to passages."""

    settings: RetrievalSettings
    item_ids: list[int | None]
    words: RaggedArray
    answers: RaggedArray
    word_keys: RaggedArray
    answer_keys: RaggedArray
    vocabulary: Vocabulary
    space: LatentSpace
    passages: RaggedArray
    passage_vectors: np.ndarray
    filed: RaggedArray
    runs: RunIndex

    @classmethod
    def of(
        cls,
        items: pa.Table,
        vocabulary: Vocabulary,
        space: LatentSpace,
        settings: RetrievalSettings,
    ) -> Self:
        """Index each passage by the rarer half of its terms. Weights are capped so no term can retrieve it alone."""
        words, answers = (
            hash_normalized_words(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        answers = [
            answer if len(answer) else text[-CLOSING_WORDS:]
            for answer, text in zip(answers.by_text(), words.by_text())
        ]
        rows, counts = vocabulary.passages(words, evenly=True)
        rarest_first = np.take_along_axis(
            rows, np.argsort(-space.weights[rows], axis=1, kind="stable"), axis=1
        )
        weights = space.weights[rarest_first] ** 2
        weights *= (
            np.arange(PASSAGE_WORDS)
            <= np.count_nonzero(weights, axis=1, keepdims=True) // 2
        )
        passage_ids, ranks = np.nonzero(weights)
        terms = rarest_first[passage_ids, ranks]
        shares = weights[passage_ids, ranks] / weights.sum(axis=1)[passage_ids]
        quantized = (
            np.ceil(2**SHARE_BITS * shares / settings.least_share)
            .astype(int)
            .clip(max=2**SHARE_BITS - 1)
        )
        postings = (passage_ids << SHARE_BITS | quantized)[
            np.argsort(terms, kind="stable")
        ]
        return cls(
            settings,
            items["item_id"].to_pylist(),
            RaggedArray.of(*words),
            RaggedArray.of(np.concatenate(answers), np.array(list(map(len, answers)))),
            _build_word_occurrence_keys(words.by_text()),
            _build_word_occurrence_keys(list(map(_bigram_hashes, answers))),
            vocabulary,
            space,
            RaggedArray.of(np.arange(len(rows)), counts),
            _l2_normalize(space.fold_in(rows)),
            RaggedArray.of(postings, np.bincount(terms, minlength=len(vocabulary))),
            RunIndex.of(words, settings.least_run),
        )

    def item(self, index: int) -> BenchmarkItem:
        parts = (
            values[starts[index] :][: lengths[index]]
            for values, starts, lengths in (self.words, self.answers)
        )
        return BenchmarkItem(self.item_ids[index], *(part.tolist() for part in parts))

    def latent_candidates(
        self, words: WordHashes, windows: PassageWindows
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (window, item, cosine) for pairs that pass the similarity threshold and the overlap prefilter."""
        position_indexes = [
            _build_word_position_index(hashes)
            for hashes in (words.hashes, _bigram_hashes(words.hashes))
        ]
        for window_ids, passage_ids in self._probe(windows):
            cosines = self._cosines(windows, window_ids, passage_ids)
            similar = np.flatnonzero(cosines >= self.settings.least_cosine)
            item_indices = (
                np.searchsorted(self.passages.starts, passage_ids[similar], "right") - 1
            )
            may_leak = self._may_leak(
                words, position_indexes, windows, window_ids[similar], item_indices
            )
            yield from zip(
                *(
                    values[may_leak].tolist()
                    for values in (window_ids[similar], item_indices, cosines[similar])
                )
            )

    def quoted_candidates(
        self, words: WordHashes, windows: PassageWindows
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (window, item, cosine) wherever a quotation starts, scored against the item's nearest passage."""
        first_windows = np.searchsorted(
            windows.texts, np.arange(len(words.counts))
        ).tolist()
        candidates = set()
        for text_idx, position, item_indices in self.runs.find(words):
            candidates.update(
                (first_windows[text_idx] + position // PASSAGE_WORDS, item_idx)
                for item_idx in item_indices
            )
        for window_id, item_idx in candidates:
            _, passage_ids = self.passages.expand(np.array([item_idx]))
            yield window_id, item_idx, float(
                self._cosines(
                    windows, np.full(len(passage_ids), window_id), passage_ids
                ).max()
            )

    def leaks(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the best verified match for each (text, item) pair. `doc_id` is the index into `texts`."""
        words = hash_normalized_words(texts)
        cosines = {}
        best_matches = {}
        windows = PassageWindows.of(words, self.vocabulary)
        words_by_text = words.by_text()
        for window_id, item_idx, cosine in (
            *self.latent_candidates(words, windows),
            *self.quoted_candidates(words, windows),
        ):
            cosines[window_id, item_idx] = max(
                cosine, cosines.get((window_id, item_idx), cosine)
            )
        for (window_id, item_idx), cosine in cosines.items():
            text_idx, start = (
                int(windows.texts[window_id]),
                int(windows.numbers[window_id]) * PASSAGE_WORDS,
            )
            item = self.item(item_idx)
            evidence = compute_leak_evidence(
                item, words_by_text[text_idx], start, start + 2 * PASSAGE_WORDS
            )
            if is_leak(item, evidence, self.settings):
                match = (evidence.overlap, evidence, round(min(cosine, 1.0), 4))
                best_matches[text_idx, item_idx] = max(
                    match, best_matches.get((text_idx, item_idx), match)
                )
        rows = [
            (text_idx, self.item_ids[item_idx], *evidence, cosine)
            for (text_idx, item_idx), (_, evidence, cosine) in best_matches.items()
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(LEAK_SCHEMA)))

    def _probe(
        self, windows: PassageWindows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (window, passage) pairs whose shared indexed terms reach `least_share`."""
        posting_counts = self.filed.lengths[windows.rows]
        num_passages = len(self.passage_vectors)
        bounds = np.append(
            find_run_starts(np.cumsum(posting_counts.sum(axis=1)) // POSTINGS_AT_ONCE),
            len(posting_counts),
        ).tolist()
        for start, end in zip(bounds, bounds[1:]):
            rows, cols = np.nonzero(posting_counts[start : end + 1])
            segment_ids, hits = self.filed.expand(windows.rows[start + rows, cols])
            rows = start + rows[segment_ids]
            hits += rows * (num_passages << SHARE_BITS)
            # Each passage is also the second half of the previous window.
            previous_hits = hits[(windows.numbers[rows] > 0) & (rows > start)] - (
                num_passages << SHARE_BITS
            )
            hits = np.sort(np.append(hits[rows < end], previous_hits))
            run_starts = find_run_starts(hits >> SHARE_BITS)
            pairs = (
                hits[
                    run_starts[
                        np.add.reduceat(hits & (2**SHARE_BITS - 1), run_starts)
                        >= 2**SHARE_BITS
                    ]
                ]
                >> SHARE_BITS
            )
            for offset in range(0, len(pairs), PAIRS_AT_ONCE):
                yield np.divmod(pairs[offset : offset + PAIRS_AT_ONCE], num_passages)

    def _cosines(
        self, windows: PassageWindows, window_ids: np.ndarray, passage_ids: np.ndarray
    ) -> np.ndarray:
        unique_ids, inverse = np.unique(window_ids, return_inverse=True)
        return np.vecdot(
            windows.unit_vectors(unique_ids, self.space)[inverse],
            self.passage_vectors[passage_ids],
        )

    def _may_leak(
        self,
        words: WordHashes,
        position_indexes: list[np.ndarray],
        windows: PassageWindows,
        window_ids: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidates with enough bag-of-words overlap in the span `compute_leak_evidence` reads.

        The span can contain the answer only if it contains all of the answer's bigrams.
        """
        lengths = self.words.lengths[item_indices]
        text_indices = windows.texts[window_ids]
        text_ends = np.cumsum(words.counts)
        margin = np.ceil(SPAN_LENGTH_FACTOR * lengths).astype(int)
        text_start = (text_ends - words.counts)[text_indices]
        start = text_start + PASSAGE_WORDS * windows.numbers[window_ids]
        low = np.maximum(start - margin, text_start).view(np.uint64)
        high = np.minimum(
            start + 2 * PASSAGE_WORDS + margin + self.answers.lengths[item_indices],
            text_ends[text_indices],
        ).view(np.uint64)

        def compute_coverage(
            keys: RaggedArray, position_index: np.ndarray
        ) -> np.ndarray:
            segment_ids, query_keys = keys.expand(item_indices)
            prefix = query_keys >> 32 << 32
            occurrence = (query_keys & 0xFFFFFFFF).view(np.int64)
            is_present = (
                position_index.take(
                    np.searchsorted(position_index, prefix | low[segment_ids])
                    + occurrence,
                    mode="clip",
                )
                < prefix | high[segment_ids]
            )
            return 1 - np.bincount(
                segment_ids, ~is_present, len(item_indices)
            ) / keys.lengths[item_indices].clip(1)

        overlap, answer_coverage = map(
            compute_coverage, (self.word_keys, self.answer_keys), position_indexes
        )
        min_overlap = np.where(
            answer_coverage == 1,
            self.settings.least_overlap_with_answer,
            self.settings.least_overlap,
        )
        return (overlap >= min_overlap - 1e-9) & (lengths >= MIN_PARAPHRASE_WORDS)


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * HASH_MULTIPLIER + hashes[1:]


def _build_word_position_index(hashes: np.ndarray) -> np.ndarray:
    """Build sorted (upper 32 hash bits, position) keys, so one binary search can locate a word within a span."""
    return np.append(
        np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)),
        ~np.uint64(0),
    )


def _build_word_occurrence_keys(hash_arrays: list[np.ndarray]) -> RaggedArray:
    """Pack each hash's upper 32 bits with the number of its previous occurrences in the same array."""
    lengths = np.array(list(map(len, hash_arrays)))
    keys = np.sort(
        np.repeat(np.arange(len(hash_arrays), dtype=np.uint64), lengths) << 32
        | np.concatenate(hash_arrays) >> 32
    )
    return RaggedArray.of(
        keys << 32
        | positions_within_segments(
            np.diff(find_run_starts(keys), append=len(keys))
        ).view(np.uint64),
        lengths,
    )


def compute_leak_evidence(
    item: BenchmarkItem, doc_words: np.ndarray, start: int, end: int
) -> LeakEvidence:
    """Compare the item with the span in or near `doc_words[start:end]` that contains the most item words."""
    length = len(item.words)
    width = (
        math.ceil(SPAN_LENGTH_FACTOR * length)
        if length >= MIN_PARAPHRASE_WORDS
        else length
    )
    offset = max(start - width, 0)
    context = doc_words[offset : end + width + len(item.answer)].tolist()
    item_words = set(item.words)
    answer_found = _find_run(item.answer, context) is not None
    if (position := _find_run(item.words, context)) is not None:
        return LeakEvidence(
            offset + position, offset + position + length - 1, 1.0, length, answer_found
        )
    hits = np.flatnonzero([word in item_words for word in context])
    if not len(hits):
        return LeakEvidence(start, start, 0.0, 0, answer_found)
    span_ends = np.searchsorted(hits, hits + width)
    densest = np.argmax(span_ends - np.arange(len(hits)))
    first = int(hits[densest])
    last = int(hits[span_ends[densest] - 1])
    overlap = common_subsequence_length(item.words, context[first : last + 1]) / length
    return LeakEvidence(
        offset + first,
        offset + last,
        overlap,
        _longest_run(item.words, context),
        answer_found,
    )


def is_leak(
    item: BenchmarkItem, evidence: LeakEvidence, settings: RetrievalSettings
) -> bool:
    if len(item.words) < MIN_PARAPHRASE_WORDS:
        return evidence.overlap == 1
    min_overlap = (
        settings.least_overlap_with_answer
        if evidence.answer_found
        else settings.least_overlap
    )
    return evidence.overlap >= min_overlap or evidence.longest_run >= settings.least_run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return one row for each `benchmark` item (`item_id`, `text`, optional `answer`) found in a document.

    The output has `doc_id`, `item_id`, the matched span (`first_word`, `last_word`), the fraction of item words
    matched in order (`overlap`), the longest contiguous match (`longest_run`), `answer_found` and the latent `cosine`
    similarity. Matching ignores case and punctuation.

    In both inputs, null texts and texts without words never match, and long texts are not truncated. Items are
    deduplicated; duplicate documents and null IDs are passed through. Ties between spans go to the last one.
    The result is empty if either input is empty. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    leak_dfs = [docs.sparkSession.createDataFrame(LEAK_SCHEMA.empty_table())]
    for index in _broadcast_indexes(docs, benchmark, settings):
        leak_dfs.append(materialize_table(_search_documents(docs, index)))
        index.destroy()
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the leaked `item_ids`, and the maximum `overlap` and `cosine` for each row.

    See `find_leaks`. Rows with the same ID get the same result, and null IDs are treated as equal.
    """
    leaks = find_leaks(docs, benchmark, settings).groupBy(_null_safe_id())
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in ("overlap", "cosine")),
    )
    return lookup_join(docs.select("doc_id", _null_safe_id()), leaks, ["key"]).select(
        "doc_id",
        isnotnull("overlap").alias("contaminated"),
        coalesce("item_ids", array().cast("array<bigint>")).alias("item_ids"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("overlap", "cosine")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: RetrievalSettings = RetrievalSettings(),
) -> DataFrame:
    """Return the rows with no `find_leaks` match, unchanged. Document text is never shuffled."""
    clean_docs = docs
    for index in _broadcast_indexes(docs, benchmark, settings):
        # Materialize between blocks so that each task holds only one index at a time.
        clean_docs = (
            clean_docs if clean_docs is docs else materialize_table(clean_docs)
        ).where(_is_uncontaminated(index))
    return clean_docs


def _broadcast_indexes(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalSettings
) -> Iterator[Broadcast]:
    """Build and broadcast a `BenchmarkIndex` for each block of items."""
    answer = (
        (col("answer") if "answer" in benchmark.columns else lit(None))
        .cast("string")
        .alias("answer")
    )
    items = benchmark.select(col("item_id").cast("bigint"), "text", answer).where(
        isnotnull("text")
    )
    total_bytes = items.agg(
        F.sum(PASSAGE_WORDS + octet_length(concat_ws(" ", "text", "answer")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / settings.block_bytes)
    global_vocab = _build_vocabulary(items)
    if not len(global_vocab.buckets):
        return
    corpus = materialize_table(extract_corpus_passages(docs, global_vocab))
    weights = inverse_frequencies(corpus, global_vocab)
    for block in range(num_blocks):
        rows = (
            items.where(pmod(xxhash64(*items.columns), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        rows = rows.sort_by([(name, "ascending") for name in items.columns])
        if len((words := hash_normalized_words(rows["text"].combine_chunks())).hashes):
            block_vocab = Vocabulary.of(words)
            space = _fit_latent_space(
                words, corpus, block_vocab, global_vocab, weights, settings
            )
            yield share(
                docs.sparkSession, BenchmarkIndex.of(rows, block_vocab, space, settings)
            )


def _build_vocabulary(items: DataFrame) -> Vocabulary:
    """Build one vocabulary for all blocks so corpus terms are counted once. The bucket count bounds its size."""

    def extract_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            yield pa.record_batch(
                {
                    "bucket": Vocabulary.of(
                        hash_normalized_words(chunk["text"])
                    ).buckets.view(np.int64)
                }
            )

    buckets = (
        items.select("text")
        .mapInArrow(extract_buckets, "bucket bigint")
        .distinct()
        .toArrow()
    )
    return Vocabulary(np.sort(buckets["bucket"].to_numpy()).view(np.uint64))


def _fit_latent_space(
    item_words: WordHashes,
    corpus: DataFrame,
    block_vocab: Vocabulary,
    global_vocab: Vocabulary,
    weights: np.ndarray,
    settings: RetrievalSettings,
) -> LatentSpace:
    """Fit a space over `block_vocab` from the block's passages and all corpus passages, encoded by `global_vocab`."""
    num_passages = corpus.agg(F.sum("passages")).first()[0] or 1
    rows, _ = global_vocab.passages(item_words, evenly=True)
    batches = list(
        map(
            pack_passages, np.array_split(rows, math.ceil(len(rows) / PASSAGES_PER_ROW))
        )
    )
    packed = corpus.sparkSession.createDataFrame(pa.Table.from_batches(batches))
    packed = packed.withColumn("length", lit(len(rows) ** -0.5))
    packed = packed.union(
        corpus.withColumn("length", lit((settings.corpus_weight / num_passages) ** 0.5))
    )
    terms = block_vocab.within(global_vocab)
    return LatentSpace.of(
        weights[terms],
        compute_top_singular_vectors(
            packed, weights[terms], settings.rank, terms=terms
        ),
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)


def _null_safe_id() -> Column:
    """Return a join key that treats null IDs as equal."""
    return array(col("doc_id").cast("bigint")).alias("key")


def _find_run(run: list[int], words: list[int]) -> int | None:
    starts = (position for position, word in enumerate(words) if word == run[0])
    return next(
        (
            position
            for position in starts
            if words[position : position + len(run)] == run
        ),
        None,
    )


def _longest_run(item_words: list[int], words: list[int]) -> int:
    positions, run_lengths, longest = defaultdict(list), {}, 0
    for position, word in enumerate(item_words):
        positions[word].append(position)
    for word in words:
        run_lengths = (
            {
                position: run_lengths.get(position - 1, 0) + 1
                for position in positions[word]
            }
            if word in positions
            else {}
        )
        if run_lengths:
            longest = max(longest, *run_lengths.values())
    return longest


def _search_documents(docs: DataFrame, index: Broadcast) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            leaks = index.value.leaks(chunk["text"])
            yield leaks.set_column(0, "doc_id", chunk["doc_id"].take(leaks["doc_id"]))

    return docs.mapInArrow(search, from_arrow_schema(LEAK_SCHEMA))


def _is_uncontaminated(index: Broadcast) -> Column:
    def is_clean(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(
                np.arange(len(texts)), index.value.leaks(texts)["doc_id"], invert=True
            )
        )

    return map_texts(is_clean, "boolean", "text")
