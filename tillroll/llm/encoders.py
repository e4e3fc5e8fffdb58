"""Encode blocks of texts as token ids using the ``tokenizers`` library."""

import ctypes
import json
import os
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.words import Words, mix64, counts_to_offsets, concat_ranges

# The word cache has a fixed size of about 43 MB: hash slots point into a ring buffer with FIFO eviction.
# Words too large for a cache entry are tokenized once per block.
CACHE_BITS = 21
SLOTS_PER_ENTRY = 3
ENTRY_BYTES, ENTRY_IDS = 23, 12

# Idle timeout, long enough for a worker to receive its next task in the same stage.
IDLE_SECONDS = 2.0

# The published split pattern for word-level BPE vocabularies. Matches never contain or depend on whitespace.
PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer steps that drop whitespace between words, and steps that process each word independently.
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    *(
        {"type": step_type}
        for step_type in ("BertPreTokenizer", "Whitespace", "WhitespaceSplit")
    ),
]
_WORD_INDEPENDENT_STEPS = [
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
    *(
        {"type": step_type}
        for step_type in ("Lowercase", "NFC", "NFD", "NFKC", "NFKD", "StripAccents")
    ),
    *_WORD_SPLITTERS,
]
_PLAIN_WORD = re.compile("[a-z]+")
_BRACKETED_TOKEN = re.compile(r"[<\[]\S+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encode texts exactly as the tokenizer would, without added special tokens, truncation or padding.

    If the tokenizer definition guarantees that words are encoded independently, only cache misses are tokenized
    and each text is assembled from per-word ids, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = encodes_words_independently(json.loads(definition))
        id_dtype = np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        n_entries = (1 << CACHE_BITS) // SLOTS_PER_ENTRY
        self._entries = np.zeros(1 << CACHE_BITS, np.int32)
        self._keys = np.zeros((n_entries, 3), np.uint64)
        self._ids = np.zeros((n_entries, ENTRY_IDS), id_dtype)
        self._counts = np.zeros(n_entries, np.uint8)
        self._n_remembered = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        if not self.by_word:
            return self._tokenize(texts.fill_null("").to_pylist())
        words = Words.of(texts)
        keys, slots, entries, misses = self._look_up(words)
        dict_encoded = words.strings_at(misses).dictionary_encode()
        new_ids, new_offsets = self._tokenize(
            dict_encoded.dictionary.cast(pa.large_string()).to_pylist()
        )
        new_starts, new_counts = (
            values[dict_encoded.indices]
            for values in (new_offsets, np.diff(new_offsets))
        )

        counts = self._counts.take(entries).astype(np.int64)
        counts[misses] = new_counts
        offsets = counts_to_offsets(counts)
        ids = self._ids.take(concat_ranges(entries * ENTRY_IDS, counts), mode="clip")
        ids[concat_ranges(offsets[misses], new_counts)] = new_ids.take(
            concat_ranges(new_starts, new_counts)
        )

        cacheable = (
            ((words.ends - words.starts)[misses] <= ENTRY_BYTES)
            & (new_counts > 0)
            & (new_counts <= ENTRY_IDS)
        )
        self._remember(misses[cacheable], keys, slots, ids, offsets)
        return ids, offsets[words.offsets]

    def _look_up(
        self, words: Words
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cache key (its bytes and length), slot and entry, plus the indices of cache misses."""
        keys = [words.eight_bytes(byte_offset) for byte_offset in (0, 8, 16)]
        keys[2] |= np.minimum(words.ends - words.starts, 255).view(np.uint64) << 56
        slots = (
            mix64(mix64(keys[0] + keys[2]) + keys[1]) & (len(self._entries) - 1)
        ).view(np.int64)
        entries = self._entries.take(slots).astype(np.int64)
        cached = self._keys.take(entries, axis=0).T
        return (
            keys,
            slots,
            entries,
            np.flatnonzero(
                (cached[0] != keys[0]) | (cached[1] != keys[1]) | (cached[2] != keys[2])
            ),
        )

    def _remember(
        self,
        word_indices: np.ndarray,
        keys: list[np.ndarray],
        slots: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Cache the words at ``word_indices``, overwriting their slots and evicting the oldest entries."""
        _, first_indices = np.unique(slots[word_indices], return_index=True)
        to_insert = word_indices[first_indices][: len(self._keys)]
        entries = (self._n_remembered + np.arange(len(to_insert))) % len(self._keys)
        self._n_remembered += len(to_insert)
        self._entries[slots[to_insert]] = entries
        self._keys[entries] = np.stack([key[to_insert] for key in keys], axis=1)
        self._counts[entries] = offsets[to_insert + 1] - offsets[to_insert]
        self._ids[entries] = ids.take(
            offsets[to_insert, None] + np.arange(ENTRY_IDS), mode="clip"
        )

    def _tokenize(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts. Word-independent steps leave plain a-z words unchanged, so those go directly to the model."""
        ids = [np.zeros(0, np.uint32)]
        counts = []
        model = self.tokenizer.model
        for batch in batched(texts, 256):
            plain_mask = [
                self.by_word and _PLAIN_WORD.fullmatch(text) for text in batch
            ]
            non_plain_texts = [
                text for text, is_plain in zip(batch, plain_mask) if not is_plain
            ]
            encodings = iter(
                self.tokenizer.encode_batch_fast(
                    non_plain_texts, add_special_tokens=False
                )
            )
            encoded = [
                (
                    [token.id for token in model.tokenize(text)]
                    if is_plain
                    else next(encodings).ids
                )
                for text, is_plain in zip(batch, plain_mask)
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            counts.extend(map(len, encoded))
        return np.concatenate(ids), counts_to_offsets(np.array(counts, np.int64))


_idle_encoders: dict[str, tuple[Encoder, Timer]] = {}


@contextmanager
def borrowed_encoder(definition: str) -> Iterator[Encoder]:
    """Yield a pooled encoder whose word cache is reused across a worker's consecutive tasks and freed when idle.

    Python workers outlive a job, so any memory they retain counts against the executor in all later jobs.
    """
    if idle_entry := _idle_encoders.pop(definition, None):
        encoder, timer = idle_entry
        timer.cancel()
    else:
        encoder = Encoder(definition)
        _release_unused_memory()
    yield encoder
    timer = Timer(IDLE_SECONDS, _evict_encoder, [definition])
    timer.daemon = True
    _idle_encoders[definition] = encoder, timer
    timer.start()


def _evict_encoder(definition: str) -> None:
    _idle_encoders.pop(definition, None)
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release freed pages to the OS, since the Arrow and glibc allocators otherwise retain them."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def encodes_words_independently(definition: dict) -> bool:
    """Return whether a text's token ids are guaranteed to equal the concatenated ids of its words."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = definition.get(stage)
        return step.get(sequence_key, [step]) if step else []

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(
            step in _WORD_INDEPENDENT_STEPS for step in normalizers + pre_tokenizers
        )
        and all(
            _BRACKETED_TOKEN.fullmatch(token["content"])
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )
