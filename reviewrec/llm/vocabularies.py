"""Wrappers for public tokenizers that encode each distinct word only once.

Vocabulary files are read on the driver and serialised with the job, so executors need the
tokenizer libraries but not the files.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from reviewrec.llm import ragged
from reviewrec.llm.texts import Tokens

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
CACHE_BYTES = 40 << 20

# The standard byte-level BPE pre-tokenization regex; rank files do not include one.
RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDS_PER_CALL = 256
# BPE merging is quadratic in the length of a run of letters, so longer words are chunked.
_RANK_FILE_RUN = 4096

# Flattened token ids, and the offsets that delimit each text or word.
Encoded = tuple[np.ndarray, np.ndarray]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


def _flatten_token_ids(id_lists: Sequence[Sequence[int]]) -> Encoded:
    offsets = ragged.lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return (
        np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32, offsets[-1]),
        offsets,
    )


class Vocabulary:
    """A lazily loaded tokenizer that caches the token ids of each word."""

    def __init__(self, path: str | os.PathLike):
        self.name = Path(path).stem
        self._content = Path(path).read_bytes()
        self._loaded = None
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def __getstate__(self) -> dict:
        return {
            **vars(self),
            "_loaded": None,
            "_known": self._known.schema.empty_table(),
        }

    @property
    def _tokenizer(self):
        if self._loaded is None:
            self._loaded = self._load()
        return self._loaded

    def _load(self):
        raise NotImplementedError

    def _encode_each(self, words: list[str]) -> Encoded:
        raise NotImplementedError

    def encode_words(self, words: Tokens) -> Encoded:
        """Return the token ids of each text, encoding every word independently."""
        vocab_indices = pc.index_in(self._known["word"], words.vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words.vocabulary)), cache_hits)
        new_words = words.vocabulary.take(cache_misses)
        ids, offsets = self._encode_each(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = ragged.to_binary(ids, 4 * offsets)
        packed = pa.concat_arrays(
            [*self._known["ids"].filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        if self._known.get_total_buffer_size() < CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])

        packed_indices = np.argsort(np.append(cache_hits, cache_misses))[words.codes]
        data, offsets = ragged.from_binary(
            packed.cast(pa.large_binary()).take(packed_indices)
        )
        return data.view(np.uint32), offsets[words.bounds] // 4


class JsonVocabulary(Vocabulary):
    """A Hugging Face ``.json`` tokenizer that never pads, truncates or adds special tokens."""

    def __init__(self, path: str | os.PathLike):
        super().__init__(path)
        self._plain = None

    def __getstate__(self) -> dict:
        return {**super().__getstate__(), "_plain": None}

    def _parsed(self) -> tokenizers.Tokenizer:
        # Each task has one core, so the library's thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _load(self) -> tokenizers.Tokenizer:
        tokenizer = self._parsed()
        tokenizer.add_tokens([tokenizers.AddedToken("\n", normalized=False)])
        return tokenizer

    @property
    def size(self) -> int:
        return self._parsed().get_vocab_size()

    def encode_texts(self, texts: pa.Array) -> Encoded:
        self._plain = self._plain or self._parsed()
        encode = self._plain.encode
        return _flatten_token_ids(
            [encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
        )

    def _encode_each(self, words: list[str]) -> Encoded:
        """Encode many words per call, terminating each with an added newline token."""
        tokenizer = self._tokenizer
        ids, _ = _flatten_token_ids(
            [
                tokenizer.encode_batch_fast(
                    ["\n".join(batch) + "\n"], add_special_tokens=False
                )[0].ids
                for batch in itertools.batched(words, _WORDS_PER_CALL)
            ]
        )
        is_newline = ids == tokenizer.token_to_id("\n")
        return ids[~is_newline], np.append(
            0, np.flatnonzero(is_newline) - np.arange(len(words))
        )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model."""

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _encode_each(self, words: list[str]) -> Encoded:
        return _flatten_token_ids(self._tokenizer.encode(words, num_threads=1))

    def fallback_flags(self) -> np.ndarray:
        """Return a mask, indexed by token id, of the byte-fallback tokens."""
        return np.array(
            self._tokenizer.is_byte(list(range(self._tokenizer.vocab_size())))
        )


class TiktokenVocabulary(Vocabulary):
    """A tiktoken rank file. Words are encoded with a leading space, as in running text."""

    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self._content.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def _load(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            self.name,
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )

    def _encode_each(self, words: list[str]) -> Encoded:
        encode = self._tokenizer.encode_ordinary

        def encode_in_chunks(word: str) -> list[int]:
            chunks = (
                word[i : i + _RANK_FILE_RUN]
                for i in range(0, len(word), _RANK_FILE_RUN)
            )
            return [token for chunk in chunks for token in encode(chunk)]

        prefixed = (" " + word for word in words)
        return _flatten_token_ids(
            [
                encode_in_chunks(w) if len(w) > _RANK_FILE_RUN else encode(w)
                for w in prefixed
            ]
        )

    def fallback_flags(self) -> np.ndarray:
        """Return a mask, indexed by token id, of the tokens containing a partial UTF-8 character."""
        ranks = self._ranks()
        flags = np.zeros(max(ranks.values()) + 1, bool)
        flags[
            [r for t, r in ranks.items() if t.decode(errors="ignore").encode() != t]
        ] = True
        return flags
