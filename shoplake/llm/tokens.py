"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from array import array
from functools import cached_property
from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from shoplake.llm.arrays import split_by_weight
from shoplake.llm.batches import BatchIterator, map_batches

TOKEN_ID_BYTES = 4

_CHUNK_BYTES = 2**21
_WORD_CACHE_SIZE = 800_000
_PROBE_TEXT = " It's a  Probe,\tof 1234\r\nwords - naïve\x0bones\x0ctoo.\n\n"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of at most ``max_tokens``.

    The output columns are doc_id, piece (zero-based), start (token offset in the document), length
    and ids (packed little-endian uint32). A null or empty text produces one piece containing only
    ``eos_token_id``. The tokenizer file is read on the driver and broadcast to the executors.
    """
    texts = docs.select(id_column, col(text_column).cast("string")).toDF(
        "doc_id", "text"
    )
    encoder = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    eos_suffix = eos_token_id.to_bytes(TOKEN_ID_BYTES, "little")
    piece_bytes = max_tokens * TOKEN_ID_BYTES

    def tokenize_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            batch_texts = batch["text"].fill_null("")
            for chunk in split_by_weight(
                pc.binary_length(batch_texts).to_numpy(), _CHUNK_BYTES
            ):
                encoded = (
                    ids + eos_suffix for ids in encoder.value.encode(batch_texts[chunk])
                )
                pieces = [
                    (row_index, start // piece_bytes, ids[start : start + piece_bytes])
                    for row_index, ids in enumerate(encoded, chunk.start)
                    for start in range(0, len(ids), piece_bytes)
                ]
                row_indices, piece_indices, ids = map(
                    pa.array, zip(*pieces, strict=True)
                )
                columns = [
                    batch["doc_id"].take(row_indices),
                    piece_indices.cast(pa.int32()),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "piece", "ids"])

    schema = f"doc_id {texts.dtypes[0][1]}, piece int, ids binary"
    return map_batches(texts, tokenize_batches, schema).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        expr(f"length(ids) DIV {TOKEN_ID_BYTES}").alias("length"),
        "ids",
    )


class _CachingEncoder:
    """A tokenizer that caches the token ids of common words for the lifetime of its worker."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._ignores_spacing:
            return self._tokenize(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: list[str]) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            for word in list(islice(self._known, _WORD_CACHE_SIZE * 3 // 4, None)):
                del self._known[word]
        cache_misses = [word for word in words if word not in self._known]
        self._known.update(zip(cache_misses, self._tokenize(cache_misses), strict=True))
        return pa.array(map(self._known.get, words), pa.binary(), size=len(words))

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        """Whether whitespace is only a delimiter, so that words can be tokenized independently."""
        return self._tokenize([_PROBE_TEXT])[0] == b"".join(
            self._tokenize(_PROBE_TEXT.split())
        )
