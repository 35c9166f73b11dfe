"""Encode documents to byte-level BPE token ids and decode them, without a shuffle.

The ids match those produced by the ``tokenizers`` library for the same vocabulary file.
"""

import json
import os
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, make_valid_utf8, sha2, size
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallymill.llm.byte_pairs import LETTER, NUMBER, OTHER, SPACE, ByteCodec
from tallymill.llm.corpus import limit_arrow_batch_size, read_corpus
from tallymill.llm.texts import iter_text_chunks
from tallymill.plans.barriers import with_column_once
from tallymill.sources.tables import repartition_if_few_row_groups

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point in a vocabulary file; the rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_SURROGATES = range(0xD800, 0xE000)
_PLANE = 2**16
_ENCODE_CHUNK_BYTES = 2**21


class BytePairTokenizer:
    """A byte-level BPE tokenizer that loads a ``tokenizers`` JSON vocabulary and broadcasts it once.

    ``path`` defaults to byte_bpe_50k.json in the TOKENIZER_DIR folder. The file's
    truncation, padding and post-processing settings are not applied.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"Name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_VOCABULARY_FILE}."
            )
        limit_arrow_batch_size(spark)
        tables = load_codec_tables(
            path
            or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY_FILE)
        )
        self._tables = spark.sparkContext.broadcast(tables)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode each full ``text``, adding ``token_ids`` and the token count ``n_tokens``.

        A null or empty text has no tokens. Special token strings map to their ids, and invalid UTF-8
        is replaced with U+FFFD. Each row is encoded independently, regardless of its id.
        """
        tables = self._tables

        @arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = ByteCodec(**tables.value)
            for batch in batches:
                yield from map(
                    codec.encode, iter_text_chunks(batch, _ENCODE_CHUNK_BYTES)
                )

        encoded_df = with_column_once(
            documents, "token_ids", encode_udf(make_valid_utf8("text"))
        )
        return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` into a ``text`` column, including special tokens.

        A null array decodes to an empty string, null and unknown ids are skipped, and incomplete
        UTF-8 sequences become U+FFFD.
        """
        tables = self._tables

        @arrow_udf("string")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(ByteCodec(**tables.value).decode, batches)

        return encoded_df.withColumn("text", decode_udf("token_ids"))


def token_report(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Report each document's token count, with SHA-256 digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark, vocabulary)
    documents = repartition_if_few_row_groups(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return tokenizer.decode(tokenizer.encode(documents).drop("text")).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def load_codec_tables(path: str) -> dict:
    """Load the vocabulary file at ``path`` and return the keyword arguments for ``ByteCodec``."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_byte_level_bpe(config, path)
    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 0x100)
    )
    vocab = config["model"]["vocab"]
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    special_ids = {
        token["content"].encode(): token["id"]
        for token in config.get("added_tokens", [])
    }

    tokens = {token_id: content for content, token_id in special_ids.items()}
    for token, token_id in vocab.items():
        if token_id not in tokens:
            tokens[token_id] = token.translate(byte_decoder).encode("latin-1")
    return {
        "token_bytes": pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        "byte_ids": np.array(
            [vocab[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        ),
        "merge_pairs": np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        ),
        "merge_results": np.array(
            [vocab[left + right] for left, right in merges], np.int32
        ),
        "special_ids": special_ids,
        "character_classes": _character_classes(),
    }


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config.get("added_tokens", [])
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers``, which may differ from Python's."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane_start in range(0, len(classes), _PLANE):
        characters = "".join(
            chr(code)
            for code in range(plane_start, plane_start + _PLANE)
            if code not in _SURROGATES
        )
        for char_class, pattern in _CLASS_PATTERNS.items():
            matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                characters
            )
            classes[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = (
                char_class
            )
    return classes
