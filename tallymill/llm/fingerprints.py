"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The most frequent terms are uninformative and the rarest are mostly noise, so the lexicon keeps only the
terms in between. A signature is a hash of a document's sorted, distinct lexicon terms. It ignores order,
repetition, case and punctuation, but changes if a single lexicon term does. Additional signatures over
random subsets of the lexicon are unaffected by edits to terms outside their subset.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    size,
    split,
    unhex,
    when,
    zip_with,
)

from tallymill.llm.corpus import (
    limit_arrow_batch_size,
    read_corpus,
    get_unique_column_name,
)
from tallymill.llm.lexicons import BLOCK_WORD_FIELDS, Lexicon, pack_words, unpack_words
from tallymill.llm.texts import (
    GOLDEN_RATIO_64,
    CHUNK_ROWS,
    TextBuffer,
    hash_spans,
    odd_multipliers,
    lengths_to_offsets,
    offsets_to_group_ids,
    iter_text_chunks,
    flag_run_starts,
    mix64,
    split_words,
    segment_sums,
)
from tallymill.operators.joins import join_lookup
from tallymill.plans.lineage import store, working_space

# Natural-log IDF bounds: a lexicon term occurs in at most 1 in 5 documents and at least 1 in 10,000.
IDF_BAND = (math.log(5), math.log(10_000))

# Fraction of the lexicon in each subset. Large subsets identify near-duplicates; small ones tolerate heavy edits.
SUBSET_FRACTIONS = (*[2 / 3] * 4, *[1 / 8] * 4, *[1 / 32] * 8, *[1 / 128] * 16)

MIN_TERMS = 5

# Term hashes are truncated to leave room for the text's index in its chunk, so a single sort orders by both.
_TERM_BITS = 64 - (CHUNK_ROWS - 1).bit_length()
_SEPARATOR = "-"

_BLOCK_SCHEMA = f"digests array<binary>, n_terms array<bigint>, {BLOCK_WORD_FIELDS}"
_FINGERPRINT_SCHEMA = "digest binary, fingerprints array<string>"


class IMatch:
    """Build a lexicon from a corpus and use it to compute I-Match fingerprints.

    A term is in the lexicon if it occurs in at least two documents and its IDF, ln(document count / document
    frequency), is within ``idf_band``. Frequencies are counted over all rows, including duplicates. The lexicon
    is materialised with its size recorded, and has no size limit.
    """

    def __init__(
        self,
        documents: DataFrame,
        idf_band: tuple[float, float] = IDF_BAND,
        subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
        seed: int = 0,
    ):
        spark = documents.sparkSession
        limit_arrow_batch_size(spark)
        n_documents = documents.count()
        texts_df = documents.select(make_valid_utf8("text").alias("text"))
        with working_space(spark) as store_result:
            doc_freqs_df = (
                texts_df.mapInArrow(_count_terms, "term bigint, n bigint")
                .groupBy("term")
                .agg(F.sum("n").alias("n"))
            )
            max_freq, min_freq = (n_documents * math.exp(-idf) for idf in idf_band)
            lexicon_df = doc_freqs_df.where("n > 1").where(
                col("n").between(round(min_freq, 6), round(max_freq, 6))
            )
            self._terms = store_result(lexicon_df.select("term"))
        self.n_terms = self._terms.n_rows
        self._subsets = list(
            zip(odd_multipliers(len(subset_fractions), seed), subset_fractions)
        )

    def sign(self, rows: DataFrame, /, **text_columns: Column | str) -> DataFrame:
        """Add a fingerprint column for each of ``text_columns``, named by its keyword. Supports any lexicon size.

        If the lexicon fits the broadcast threshold, ``rows`` is not shuffled. Otherwise, terms are joined to
        the stored lexicon and the fingerprints are joined back using a digest of the texts as the join key,
        so the text expressions must be deterministic.
        """
        if self._terms.fits_broadcast or not text_columns:
            return rows.withColumns(
                {name: self.fingerprint(text) for name, text in text_columns.items()}
            )
        clean_texts = [
            coalesce(make_valid_utf8(text), lit("")) for text in text_columns.values()
        ]
        digest = unhex(sha2(concat(*(sha2(text, 256) for text in clean_texts)), 256))
        with_texts_df = rows.withColumns(dict(zip(text_columns, clean_texts)))
        join_key = get_unique_column_name(with_texts_df, "digest")
        result_col = get_unique_column_name(with_texts_df, "fingerprints")
        with working_space(rows.sparkSession) as store_result:
            blocks_df = rows.select(
                digest.alias("digest"), array(*clean_texts).alias("texts")
            ).mapInArrow(_build_blocks, _BLOCK_SCHEMA)
            blocks = store(blocks_df.withColumn("block", monotonically_increasing_id()))
            fingerprints_df = Lexicon(self._terms.frame).look_up(
                blocks, partial(_fingerprint_block, self._subsets), _FINGERPRINT_SCHEMA
            )
            fingerprint_lookup = store_result(
                fingerprints_df.distinct().toDF(join_key, result_col)
            )
        joined_df = join_lookup(
            rows.withColumn(join_key, digest), fingerprint_lookup, [join_key], "left"
        )
        return joined_df.withColumns(
            {name: col(result_col)[i] for i, name in enumerate(text_columns)}
        ).drop(join_key, result_col)

    def fingerprint(self, text: Column | str) -> Column:
        """Return the full text's dash-separated hex signatures: one for the lexicon, then one per subset.

        A subset's signature is empty if the text has no terms in it. A text with fewer than MIN_TERMS lexicon
        terms is hashed using all its terms, so that short texts do not all collide. Null and empty texts get
        the fingerprint of the empty term set.

        A column expression cannot join, so this broadcasts the whole lexicon. Use ``sign`` if it may be large.
        """
        lexicon, subsets = self._broadcast, self._subsets

        @arrow_udf("string")
        def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon_index = pd.Index(lexicon.value)
            for column in columns:
                for texts in iter_text_chunks(pc.utf8_lower(column)):
                    terms, text_indices = _extract_distinct_terms(texts)
                    in_lexicon = lexicon_index.get_indexer(terms) >= 0
                    yield pa.array(
                        _compute_fingerprints(
                            terms,
                            text_indices,
                            in_lexicon,
                            len(texts.offsets) - 1,
                            subsets,
                        ),
                        pa.string(),
                    )

        return fingerprints(make_valid_utf8(text))

    @cached_property
    def _broadcast(self) -> Broadcast:
        terms_df = self._terms.frame
        return terms_df.sparkSession.sparkContext.broadcast(
            terms_df.toArrow()["term"].to_numpy().astype(np.uint64)
        )


def with_fingerprints(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Add a ``fingerprint`` column using a lexicon built from ``documents``. Identical texts get the same value."""
    return IMatch(documents, idf_band).sign(documents, fingerprint="text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document that fully or partially matches those of its near-duplicates."""
    return with_fingerprints(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides. Equal fingerprints score 1."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda left_sig, right_sig: when(
            (left_sig != "") | (right_sig != ""), left_sig == right_sig
        ),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _extract_distinct_terms(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct term hashes and the text index of each term."""
    words = split_words(texts, string.whitespace + string.punctuation)
    terms = hash_spans(texts.data, words.starts, words.ends) >> (64 - _TERM_BITS)
    text_indices = np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.uint64), np.diff(words.offsets)
    )
    sorted_keys = np.sort(text_indices << _TERM_BITS | terms)
    unique_keys = sorted_keys[flag_run_starts(sorted_keys)]
    return unique_keys & (2**_TERM_BITS - 1), (unique_keys >> _TERM_BITS).view(np.int64)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_chunks = [
            _extract_distinct_terms(texts)[0]
            for texts in iter_text_chunks(pc.utf8_lower(batch["text"]))
        ]
        terms, counts = np.unique(np.concatenate(term_chunks), return_counts=True)
        yield pa.record_batch({"term": terms.view(np.int64), "n": counts})


def _build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into a single block row holding the row digests and each text's distinct terms."""
    for batch in batches:
        term_chunks, n_terms = [], []
        for texts in iter_text_chunks(pc.utf8_lower(batch["texts"].flatten())):
            terms, text_indices = _extract_distinct_terms(texts)
            term_chunks.append(terms.view(np.int64))
            n_terms.append(np.bincount(text_indices, minlength=len(texts.offsets) - 1))
        block = {
            "digests": [batch["digest"].to_pylist()],
            "n_terms": [np.concatenate(n_terms)],
        }
        yield pa.record_batch({**block, **pack_words(np.concatenate(term_chunks))})


def _fingerprint_block(
    subsets: list[tuple[np.uint64, float]], block: pa.Table, numbers: np.ndarray
) -> pa.Table:
    """Compute fingerprints for each digest in a block. ``numbers`` holds each term's lexicon ID, or 0 if unknown."""
    digests = block["digests"][0].values
    n_terms = block["n_terms"][0].values.to_numpy()
    terms = unpack_words(block).view(np.uint64)
    text_indices = offsets_to_group_ids(lengths_to_offsets(n_terms))
    fingerprints = pa.array(
        _compute_fingerprints(terms, text_indices, numbers > 0, len(n_terms), subsets)
    )
    offsets = np.arange(0, len(fingerprints) + 1, len(fingerprints) // len(digests))
    return pa.table(
        {
            "digest": digests,
            "fingerprints": pa.ListArray.from_arrays(offsets, fingerprints),
        }
    )


def _compute_fingerprints(
    terms: np.ndarray,
    text_indices: np.ndarray,
    in_lexicon: np.ndarray,
    n_texts: int,
    subsets: list[tuple[np.uint64, float]],
) -> list[str]:
    term_mask = (
        in_lexicon
        | (np.bincount(text_indices[in_lexicon], minlength=n_texts) < MIN_TERMS)[
            text_indices
        ]
    )
    terms, text_indices = mix64(terms[term_mask]), text_indices[term_mask]

    def compute_signatures(term_indices: np.ndarray) -> list[int]:
        """Hash each text's selected terms together with their sorted positions. Texts with none get 0."""
        offsets = lengths_to_offsets(
            np.bincount(text_indices[term_indices], minlength=n_texts)
        )
        positions = np.arange(len(term_indices)) - offsets[text_indices[term_indices]]
        return (
            segment_sums(
                mix64(
                    terms[term_indices] + positions.view(np.uint64) * GOLDEN_RATIO_64
                ),
                offsets,
            )
            .view(np.uint64)
            .tolist()
        )

    columns = [[f"{value:016x}" for value in compute_signatures(np.arange(len(terms)))]]
    for multiplier, fraction in subsets:
        subset_indices = np.flatnonzero(terms * multiplier < int(fraction * 2**64))
        columns.append(
            [
                f"{value >> 32:08x}" if value else ""
                for value in compute_signatures(subset_indices)
            ]
        )
    return [_SEPARATOR.join(row) for row in zip(*columns)]
