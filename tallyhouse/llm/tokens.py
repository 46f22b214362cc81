"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import zlib
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    segment_ids,
    positions_in_segment,
)
from tallyhouse.llm.corpus import broadcast, deduplicate_by_id, map_texts, text_or_empty

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")

# The regex the byte-level pre-tokenizer uses to split text into words.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Larger slices have a higher share of duplicate words, which are encoded only once.
_SLICE_BYTES = 4 * 1024**2


class TokenEncoder:
    """Produces the same token ids as a ``tokenizers`` tokenizer, several times faster for plain byte-level BPE.

    Such a tokenizer never merges across the space before a word, so texts are split there and each distinct segment
    is encoded once. Ordinary words take a fast path through ``tiktoken`` with the same vocabulary. All other segments
    fall back to the original tokenizer, as do entire texts for any other tokenizer type.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _merge_ranks(config["model"], tokenizer_json)
            if _is_plain_byte_level(config)
            else None
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. No special tokens are added."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.pad(
            _is_word_start(data[:-1], data[1:]) & bool(self._ranks), (0, 2)
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        is_ordinary = self._is_ordinary(segments.dictionary)
        ordinary, fallback = (
            segments.dictionary.filter(mask) for mask in (is_ordinary, ~is_ordinary)
        )
        encoded = pa.concat_arrays(
            [self._encode_others(fallback), self._encode_ordinary(ordinary)]
        )
        encoded_indices = (
            np.where(
                is_ordinary,
                len(fallback) + np.cumsum(is_ordinary),
                np.cumsum(~is_ordinary),
            )
            - 1
        )
        ids, offsets = to_byte_buffer(
            encoded.take(encoded_indices).take(segments.indices)
        )
        return (
            ids.view(_TOKEN_ID_DTYPE),
            offsets[segment_offsets.searchsorted(text_offsets)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _is_ordinary(self, segments: pa.Array) -> np.ndarray:
        """Flag words with no added tokens and only code points below U+0800, where the libraries' Unicode versions agree."""
        data, offsets = to_byte_buffer(segments)
        is_ordinary = _is_word_start(
            data[offsets[:-1]], data.take(offsets[:-1] + 1, mode="clip")
        ) & (np.diff(offsets) > 1)
        for token in self._added_tokens:
            is_ordinary &= ~pc.match_substring(segments, token).to_numpy(
                zero_copy_only=False
            )
        return (
            is_ordinary
            & (np.maximum.reduceat(data, offsets[:-1]) < 0xE0)
            & bool(self._ranks)
        )

    def _encode_ordinary(self, segments: pa.Array) -> pa.Array:
        if not len(segments):
            return segments
        data, offsets = to_byte_buffer(segments)
        ids = self._word_encoder.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return to_binary_array(
            ids, counts_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _encode_others(self, segments: pa.Array) -> pa.Array:
        encoded = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in segments.to_pylist()
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(encoded), _TOKEN_ID_DTYPE),
            counts_to_offsets(np.fromiter(map(len, encoded), int)),
        )


def _is_word_start(first_byte: np.ndarray, second_byte: np.ndarray) -> np.ndarray:
    """Check whether each byte pair is a space followed by the leading byte of a character that cannot be whitespace."""
    return (first_byte == ord(" ")) & (
        (second_byte - 0x21 < 0x5E) | ((second_byte > 0xC2) & (second_byte - 0xE1 > 2))
    )


def _merge_ranks(model: dict, tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless merging by lowest id is equivalent to following the merge list.

    The two are equivalent if ids increase in merge order and every token, encoded alone, yields itself.
    """
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    bpe = Tokenizer.from_str(tokenizer_json).model
    base_tokens = [token for token in vocab if len(token) == 1]
    is_equivalent = all(
        vocab[a] < vocab[b] for a, b in pairwise(merged_tokens)
    ) and all(len(bpe.tokenize(t)) == 1 for t in merged_tokens)
    if not is_equivalent or len(base_tokens) != 256:
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in (*base_tokens, *merged_tokens)
    }


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and all(map(_is_split_safe, config["added_tokens"]))
    )


def _is_split_safe(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return " " not in added_token["content"] and not is_context_sensitive


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the result into pieces of at most ``max_length`` tokens.

    Each row has ``doc_id``, the zero-based ``piece`` index, the ``start`` token offset in the document, ``length``, the
    ``ids_crc32`` checksum and, if ``with_ids`` is set, the token ``ids``. Ids are encoded as little-endian 32-bit
    integers. Only documents over the limit are split, and only the first piece may be shorter than ``max_length``.

    Null or empty text yields one piece containing only ``eos_token_id``. Input rows follow the rules of
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows. The tokenizer file is read
    on the machine that submits the job.
    """
    encoder = broadcast(
        docs.sparkSession, TokenEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def tokenize_batch(doc_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        ids, offsets = encoder.value.encode(texts)
        full_piece_counts, remainders = np.divmod(np.diff(offsets), max_length)
        doc_indices = segment_ids(full_piece_counts + 1)
        piece_indices = positions_in_segment(full_piece_counts + 1)
        ends = remainders[doc_indices] + 1 + piece_indices * max_length
        ids, lengths = np.insert(ids, offsets[1:], eos_token_id), np.minimum(
            ends, max_length
        )
        checksums = [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(counts_to_offsets(lengths))
        ]
        columns = [
            doc_ids[doc_indices],
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            checksums,
        ]
        pieces = pa.record_batch(
            columns, ["doc_id", "piece", "start", "length", "ids_crc32"]
        )
        return (
            pieces.append_column(
                "ids", to_binary_array(ids, counts_to_offsets(lengths))
            )
            if with_ids
            else pieces
        )

    sanitized_docs = deduplicate_by_id(docs).withColumn(
        "text", F.make_valid_utf8(text_or_empty())
    )
    return map_texts(
        sanitized_docs,
        tokenize_batch,
        f"{_PIECES_SCHEMA}, ids binary" if with_ids else _PIECES_SCHEMA,
        _SLICE_BYTES,
    )
