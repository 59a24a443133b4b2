"""Subword tokenization using a ``tokenizers`` file that is read once and broadcast to the executors."""

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from corate.kernels.arrays import chunk_slices
from corate.llm.kernels import ragged

# Limits of each Python worker's word cache (number of entries, characters per word); about 40 MB.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_LENGTH = 40

_LATIN_LETTERS = "".join(
    character for character in map(chr, range(256)) if character.isalpha()
)
_MARKS = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LATIN_LETTERS}]+[{_MARKS}]*$"
# Chunk sizes that keep worker memory usage low.
_TEXTS_PER_CALL, _WORDS_PER_SPELLING = 256, 8192
_PROBE_TEXT = (
    f" It's 12.5  o'clock,\tsaid\r\n\nthe é (x) 中文 {_LATIN_LETTERS}!? CamelCase. "
    + "; ".join(_LATIN_LETTERS)
)


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SubwordTokenizer:
    """A tokenizer for use inside Spark tasks. Each Python worker builds it once and reuses it across tasks."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = Tokenizer.from_str(definition).get_vocab_size()
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def encoder(self) -> "Encoder":
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        return worker_cache["encoder"]


class Encoder:
    """Batch encoder that returns the same token ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    Many tokenizers drop whitespace and tokenize each word independently. If a probe text confirms this, each distinct
    word is tokenized only once, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Cache words in Arrow arrays, which use a quarter of the memory of a dict and release all of it when freed.
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._spelling = pa.array(
            [self._as_the_model_sees(chr(code)) for code in range(256)]
        )
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token ids and per-text offsets. Texts must not be null."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return ragged.unpack(self._in_full(texts), np.uint32)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = ragged.unpack(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        pa.default_memory_pool().release_unused()
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as binary values. New words are cached until the cache is full."""
        word_indices = pc.index_in(self._known["word"], words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(uncached_words)
        )
        new_entries = pa.record_batch(
            {"word": uncached_words, "ids": self._tokenize_each(uncached_words)}
        )
        ids = pa.concat_arrays([self._known["ids"], new_entries["ids"]]).take(
            cache_indices
        )
        if remaining_capacity := MAX_CACHED_WORDS - len(self._known):
            cacheable_entries = new_entries.filter(
                pc.less_equal(pc.utf8_length(uncached_words), MAX_CACHED_LENGTH)
            )
            self._known = pa.concat_batches(
                [self._known, cacheable_entries[:remaining_capacity]]
            )
        return ids

    def _tokenize_each(self, words: pa.Array) -> pa.Array:
        """Tokenize each word. Latin-1 alphabetic words go directly to the model, which is several times faster."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        letter_ids = _tokenize_distinct(
            self._by_the_model, pc.ascii_rtrim(plain_words, _MARKS)
        )
        punctuation_ids = _tokenize_distinct(
            self._in_full, pc.utf8_ltrim(plain_words, _LATIN_LETTERS)
        )
        ids = [
            pc.binary_join_element_wise(letter_ids, punctuation_ids, b""),
            self._in_full(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )

    def _in_full(self, texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice].to_pylist()
            for chunk_slice in chunk_slices(len(texts), _TEXTS_PER_CALL)
        )
        encode = self.tokenizer.encode_batch_fast
        return _pack_token_ids(
            encoding.ids
            for chunk in chunks
            for encoding in encode(chunk, add_special_tokens=False)
        )

    def _by_the_model(self, words: pa.Array) -> pa.Array:
        chunks = (
            self._spelled(words[chunk_slice])
            for chunk_slice in chunk_slices(len(words), _WORDS_PER_SPELLING)
        )
        normalized_words = (
            word for chunk in chunks for word in chunk.to_numpy(zero_copy_only=False)
        )
        return _pack_token_ids(
            [token.id for token in tokens]
            for tokens in map(self.tokenizer.model.tokenize, normalized_words)
        )

    def _spelled(self, words: pa.Array) -> pa.Array:
        """Normalize and pre-tokenize Latin-1 alphabetic words using the per-character lookup table."""
        codes = np.frombuffer(
            ragged.unpack(words)[0].tobytes().decode().encode("latin-1"), np.uint8
        )
        normalized_bytes, letter_offsets = ragged.unpack(self._spelling.take(codes))
        return ragged.pack(
            normalized_bytes,
            letter_offsets[ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy())],
        ).view(pa.utf8())

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _tokenize_distinct(
    tokenize: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    distinct = texts.dictionary_encode()
    return tokenize(distinct.dictionary).take(distinct.indices)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return ragged.pack(np.asarray(ids), np.array(offsets))
