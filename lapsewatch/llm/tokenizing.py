"""Tokenize documents and split them into pieces that fit a model's context window."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import Ragged, concat_ranges, iter_text_chunks

TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 8 << 20
_WORD_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "^"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_tokens: int,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text, append ``eos_token_id``, and split it every ``max_tokens`` tokens.

    Returns one row per piece with the id column, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian uint32 values). No other input column is
    read. Null or empty text yields only ``eos_token_id``, and duplicate rows each yield their own
    pieces.

    ``tokenizer_file`` is the path to a ``tokenizers`` file on the driver. Set ``word_by_word`` if
    the tokenizer is case-insensitive, drops whitespace, and never merges across whitespace or from
    a letter to a period or comma. Each distinct word is then encoded once per worker, which
    produces the same ids several times faster.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    encoder_cls = _CachedWordEncoder if word_by_word else _TextEncoder
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache persist.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            encoded = broadcast_state.value["encoder"].encode(
                chunk["text"].fill_null("")
            )
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_token_id)
            yield _split_into_pieces(
                chunk["id"], Ragged(ids, encoded.lengths + 1), max_tokens
            )

    texts = docs.select(
        F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(
        tokenize_batches,
        f"id {id_type}, piece int, start long, length long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_column)


def _split_into_pieces(
    doc_ids: pa.Array, doc_tokens: Ragged, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_tokens.lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_indices * max_tokens
    pieces = Ragged(
        doc_tokens.values,
        np.minimum(doc_tokens.lengths[doc_indices] - starts, max_tokens),
    )
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )


class _TextEncoder:
    """Encodes each full text directly with the tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Ragged:
        return _to_ragged([self._ids(text.as_py()) for text in texts])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)


class _CachedWordEncoder(_TextEncoder):
    """Encodes each distinct word once and stores the results in a size-bounded cache."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._divider = self._ids(_WORD_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._codes = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        word_lists = _split_words(texts)
        words = word_lists.flatten().dictionary_encode()
        encodings = self._look_up(words.dictionary).take(words.indices)
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encodings), b""
        )
        return _to_ragged(
            [
                np.frombuffer(encoded.as_buffer(), TOKEN_DTYPE)
                for encoded in encoded_texts
            ]
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding any cache misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encodings = pa.concat_arrays([self._codes, *map(self._encode_words, batches)])
        if self._words.nbytes + self._codes.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._codes = (
                pa.concat_arrays([self._words, new_words]),
                encodings,
            )
        return encodings.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one string, which halves the cost, then split on the separator's id.

        Falls back to encoding words individually if that id does not occur exactly once per word.
        """
        ids = self._ids(f" {_WORD_SEPARATOR} ".join([*words.to_pylist(), ""]))
        word_ends = (
            np.flatnonzero(ids == self._divider) if len(self._divider) == 1 else ()
        )
        if len(word_ends) == len(words):
            encoded = Ragged(
                np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
            )
        else:
            encoded = super().encode(words)
        offsets = (encoded.offsets * TOKEN_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(encoded.values)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space or newline, and before a period or comma following a letter.

    To reduce the number of distinct words, a leading ASCII capital is also lowercased, unless a
    combining accent may follow it.
    """
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]).copy()
    data[data == ord("\n")] = ord(" ")
    is_space = data == ord(" ")
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_capital = is_space[:-2] & (data[1:-1] - ord("A") < 26) & (data[2:] < 128)
    data[1:-1][is_capital] += ord("a") - ord("A")
    is_boundary = np.append(is_space, True)
    is_boundary[1:-1] |= is_punctuation[1:] & (data[:-1] - ord("a") < 26)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
    )


def _to_ragged(rows: list[np.ndarray]) -> Ragged:
    return Ragged(np.concatenate(rows), np.array([len(row) for row in rows]))
