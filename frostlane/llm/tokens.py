"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from frostlane.llm.batches import (
    limit_batch_bytes,
    expand_runs,
    sizes_to_offsets,
    to_bytes_and_offsets,
)
from frostlane.llm.corpus import sanitised_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 << 20

_ENCODE_BATCH_SIZE = 64
_SPACING_PROBE = " It's  two\twords,\n\n42 . Ünd\r\nmore "


def tokenize_documents(
    docs_df: DataFrame,
    capacity: int,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into chunks of at most `capacity` token ids.

    Returns one row per chunk, with `doc_id`, `piece`, `start`, `length` and `ids`.

    Each document is encoded without special tokens and terminated with `end_id`; a null or empty
    text produces only `end_id`. Only documents longer than `capacity` are split. `ids` holds
    little-endian uint32 values. The tokenizer file, by default in `$TOKENIZER_DIR`, is read on the
    driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"file": path.read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingTokenizer(broadcast.value["file"])
        for batch in batches:
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            row_idx, chunk_idx = expand_runs(-(-sizes // capacity))
            lengths = np.minimum(sizes[row_idx] - chunk_idx * capacity, capacity)
            byte_offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )

    limit_batch_bytes(docs_df.sparkSession)
    texts_df = docs_df.select("doc_id", sanitised_text().alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(tokenize_batches, schema)


class CachingTokenizer:
    """A wrapper that caches token ids per word if the tokenizer is whitespace-insensitive.

    Most words in a corpus are repeats, so this is several times faster than encoding whole texts.
    Whitespace-sensitive tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()
        encoded_text, *encoded_words = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._by_word = encoded_text == b"".join(encoded_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            content, offsets = to_bytes_and_offsets(self._encode_words(words.values))
            offsets = offsets[words.offsets.to_numpy()]
        else:
            encoded = self._encode_each(texts.to_pylist())
            content, offsets = to_bytes_and_offsets(pa.array(encoded, pa.binary()))
        return content.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        dict_array = words.cast(pa.string()).dictionary_encode()
        cache_idx = np.array(
            pc.index_in(dict_array.dictionary, self._words).fill_null(-1)
        )
        uncached_words = dict_array.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        encoded = pa.array(self._encode_each(uncached_words.to_pylist()), pa.binary())
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_idx).take(dict_array.indices)

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield struct.pack(f"<{len(encoding)}I", *encoding.ids)
