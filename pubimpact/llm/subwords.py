"""BPE subword tokenization using a public rank file."""

from __future__ import annotations

from base64 import b64decode
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding

from pubimpact.llm.batches import binary_array, sizes_to_offsets, get_string_buffers

# Match a word and its leading space. BPE merging is quadratic, so very long words are chunked.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,100}"


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the dtype used to pack a sequence of token ids into a binary value."""
    return np.min_scalar_type(vocabulary_size).newbyteorder("<")


@dataclass(frozen=True)
class SubwordVocabulary:
    """A BPE vocabulary with ids in lexicographic order, so similar subwords get nearby ids.

    There are `size` ids; the last one is reserved for the end-of-text token.
    """

    merger: Encoding
    id_of_rank: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_ranks(cls, rank_file: bytes) -> SubwordVocabulary:
        """Parse a rank file with one Base64-encoded subword and its rank per line."""
        fields = rank_file.split()
        ranks = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2])))
        subwords = sorted(ranks)
        id_of_rank = np.zeros(max(ranks.values()) + 1, np.int64)
        id_of_rank[[ranks[subword] for subword in subwords]] = np.arange(len(ranks))
        encoding = Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(
            encoding, id_of_rank, np.array([len(subword) for subword in subwords])
        )

    @property
    def size(self) -> int:
        """The number of token ids, including the end-of-text token."""
        return len(self.lengths) + 1

    @property
    def packed_end(self) -> bytes:
        """The end-of-text token id, packed as bytes."""
        return np.array(self.size - 1, id_type(self.size)).tobytes()

    def cut(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `words` and return a flat array of token ids and each word's offset into it."""
        data, offsets = get_string_buffers(pc.binary_replace_slice(words, 0, 0, " "))
        ranks = self.merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        ids = self.id_of_rank[ranks]
        return ids, np.searchsorted(sizes_to_offsets(self.lengths[ids]), offsets)

    def packed(self, words: pa.Array) -> pa.Array:
        """Tokenize `words` and pack each word's token ids into one binary value."""
        ids, offsets = self.cut(words)
        return binary_array(ids.astype(id_type(self.size)), offsets)
