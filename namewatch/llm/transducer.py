"""Streaming byte-level BPE encoder and decoder, with state size independent of text length.

The encoder reads a UTF-8 stream in which `END_OF_TEXT` terminates each document. It emits a token once further
input can no longer change it, and buffers only the bytes within the merge list's lookahead.
"""

import codecs
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namewatch.llm.batches import concat_bytes, lengths_to_offsets, split_bytes
from namewatch.llm.merges import MergeList

# Document delimiter (a byte that never occurs in valid UTF-8) and the token id the encoder emits for it.
END_OF_TEXT, END_ID = b"\xff", -1

# Character classes. Merges stay within a run of one class and never cross a BARRIER.
OTHER, LETTER, NUMBER, SPACE, BARRIER = range(5)
# English contractions that pre-tokenization splits into separate pieces.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Maximum bytes of surrounding context needed to determine a piece boundary, excluding special tokens.
_CONTEXT_BYTES = 32
# Python's surrogateescape handler maps an undecodable byte to this code point plus the byte's value.
_SURROGATE_ESCAPE_BASE = 0xDC00


class Vocabulary:
    """Lookup tables shared by the encoder and decoder. `char_classes` maps each code point to its character class."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
        char_classes: np.ndarray,
    ):
        special_ids = {
            text.encode(): token_id for text, token_id in special_tokens.items()
        }
        id_to_bytes = {
            token_id: token_bytes
            for token_bytes, token_id in [*ids.items(), *special_ids.items()]
        }
        self.size = max(id_to_bytes) + 1
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.binary(),
        )
        # END_ID is -1, so it indexes the last element.
        self.lengths = np.append(pc.binary_length(self.spellings), len(END_OF_TEXT))
        self.merges = MergeList(ids, merges)
        self.context = _CONTEXT_BYTES + max(map(len, special_ids), default=0)

        self._whole_pieces = pa.array([END_OF_TEXT, *special_ids])
        self._whole_ids = pa.array(
            [[token_id] for token_id in (END_ID, *special_ids.values())],
            pa.list_(pa.int32()),
        )
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._kinds = char_classes.copy()
        self._kinds[_SURROGATE_ESCAPE_BASE + END_OF_TEXT[0]] = BARRIER
        self._widths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(len(char_classes)), "right"
        ).astype(np.uint8)
        self._widths[_SURROGATE_ESCAPE_BASE : _SURROGATE_ESCAPE_BASE + 256] = 1

    def piece_starts(self, data: bytes) -> np.ndarray:
        """Return the starting byte offset of each piece under the standard byte-level pre-tokenization pattern."""
        text = data.decode(errors="surrogateescape")
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        char_classes = self._kinds.take(code_points)
        special_spans = [match.span() for match in self._special.finditer(text)]
        for start, end in special_spans:
            char_classes[start:end] = BARRIER

        is_start = char_classes == BARRIER
        is_start[1:] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a plain space, it becomes the word's prefix.
        next_is_visible = char_classes[1:] < SPACE
        is_start[:-1] |= next_is_visible & (char_classes[:-1] == SPACE)
        is_start[1:] &= ~(next_is_visible & (code_points[:-1] == ord(" ")))
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        for match in _CONTRACTION.finditer(text):
            start, end = match.span()
            if (
                is_start[start]
                and char_classes[start] == OTHER
                and char_classes[end - 1] == LETTER
            ):
                is_start[start + 1], is_start[end : end + 1] = False, True
        byte_widths = self._widths.take(code_points)
        start_indices = np.flatnonzero(is_start)
        return (
            byte_widths.cumsum(dtype=np.int32)[start_indices]
            - byte_widths[start_indices]
        )

    def tokens_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the concatenated token ids of `pieces`, applying merges once per distinct piece."""
        encoded = pieces.dictionary_encode()
        merged_ids = self.merges.apply(encoded.dictionary)
        special_ids = self._whole_ids.take(
            pc.index_in(encoded.dictionary, self._whole_pieces)
        )
        return (
            pc.coalesce(special_ids, merged_ids)
            .take(encoded.indices)
            .flatten()
            .to_numpy()
        )


class Encoder:
    """Incremental encoder from bytes to token ids. The output is independent of chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._emitted = END_OF_TEXT
        self.pending = b""

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the newly finalized token ids. `END_OF_TEXT` flushes all preceding input."""
        vocabulary = self._vocabulary
        data = self.pending + chunk
        if not data:
            return np.empty(0, np.int32)
        starts = vocabulary.piece_starts(self._emitted + data) - len(self._emitted)
        piece_offsets = np.concatenate([[0], starts[starts > 0], [len(data)]])
        tokens = vocabulary.tokens_of(
            split_bytes(np.frombuffer(data, np.uint8), piece_offsets)
        )

        n_stable_bytes = max(
            len(data) - vocabulary.context - vocabulary.merges.lookahead,
            data.rfind(END_OF_TEXT) + 1,
        )
        token_offsets = lengths_to_offsets(vocabulary.lengths[tokens])
        n_stable_tokens = np.searchsorted(token_offsets, n_stable_bytes, "right") - 1
        self._emitted = (self._emitted + data[: token_offsets[n_stable_tokens]])[
            -vocabulary.context :
        ]
        self.pending = data[token_offsets[n_stable_tokens] :]
        return tokens[:n_stable_tokens]


class Decoder:
    """Incremental decoder from token ids to text. Buffers at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < self._vocabulary.size)]
        return self._characters.decode(
            concat_bytes(self._vocabulary.spellings.take(valid_ids))
        )

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._characters.decode(b"", final=True)
