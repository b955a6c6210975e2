"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that BPE encodes the pair's concatenated text as that pair (van Antwerpen and Neubeck 2024).
The encoder therefore never applies merges. It tries the longest Aho-Corasick match at the current
position, falls back to shorter tokens until one is compatible, and backtracks if none is. No
position is entered twice, so encoding takes linear time even for text without spaces.

Token ids are packed into binary columns as little-endian uint32, readable with `np.frombuffer`.
Rows are processed independently. Null or empty text yields no ids, and null ids decode to "".
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from tallyline.llm.batches import flatten, map_values, unflatten
from tallyline.llm.bpe_tables import NO_TOKEN, PairTable, TokenAutomaton
from tallyline.llm.corpus import sanitized_text
from tallyline.llm.pretokens import pretoken_offsets
from tallyline.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")

# Below this many pretokens, a vectorized NumPy step is slower than a Python step per pretoken.
_FEW_PRETOKENS = 32


def encode(
    docs: DataFrame, vocabulary: Vocabulary, find_specials: bool = True
) -> DataFrame:
    """Tokenize each document and return its `doc_id` and packed token `ids`.

    Special token strings in the text are encoded as special tokens unless `find_specials` is False.
    """
    ids = map_values(
        sanitized_text(), Encoder(vocabulary, find_specials).encode, "binary"
    )
    return docs.select("doc_id", ids.alias("ids"))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
    decoded_bytes = map_values(
        coalesce(ids, lit(b"")), Decoder(vocabulary).decode, "binary"
    )
    return make_valid_utf8(decoded_bytes.cast("string"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one Python worker, returning `doc_id`, `ids` and the `decoded` text."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "spelled"]
        )

    result = map_values(
        sanitized_text(), encode_and_decode, "ids binary, spelled binary"
    )
    return docs.select("doc_id", result.alias("trip")).selectExpr(
        "doc_id", "trip.ids", "make_valid_utf8(string(trip.spelled)) AS decoded"
    )


def count_ids(ids: Column) -> Column:
    """Return the number of token ids in each packed value."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


class Decoder:
    """A BPE decoder that stores all token bytes in one buffer, indexed by an offset table."""

    def __init__(self, vocabulary: Vocabulary):
        self._table = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        data, offsets = flatten(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"ids must have {ID_TYPE.itemsize} bytes each")
        ids = np.minimum(data.view(ID_TYPE), len(self._table) - 1)
        decoded_bytes, token_offsets = flatten(self._table.take(ids))
        return unflatten(decoded_bytes, token_offsets[offsets // ID_TYPE.itemsize])


class Encoder:
    """A BPE encoder whose lookup tables are built once from a vocabulary and sent to tasks."""

    def __init__(self, vocabulary: Vocabulary, find_specials: bool = True):
        self._classes = vocabulary.classes
        self._specials = vocabulary.specials if find_specials else {}
        self.pairs = PairTable(vocabulary)
        ids = {vocabulary.tokens[token]: token for token in self.pairs.origins}
        self.automaton = TokenAutomaton(ids)
        self.lengths = np.array([len(token_bytes) for token_bytes in vocabulary.tokens])
        self.next_shorter = np.full(len(self.lengths), NO_TOKEN, np.int32)
        for token_bytes, token in ids.items():
            prefixes = (
                token_bytes[:length] for length in reversed(range(len(token_bytes)))
            )
            self.next_shorter[token] = next(
                (ids[p] for p in prefixes if p in ids), NO_TOKEN
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ids. Each distinct pretoken in the batch is encoded once."""
        data, offsets = flatten(texts)
        boundaries = pretoken_offsets(data, offsets, self._classes, self._specials)
        pretokens = unflatten(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten(
            self._encode_pretokens(pretokens.dictionary).take(pretokens.indices)
        )
        return unflatten(ids, id_offsets[boundaries.searchsorted(offsets)])

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        data, offsets = flatten(pretokens)
        tokens_by_offset = _BacktrackingSearch(self, data, offsets).run()
        for token_bytes, token in self._specials.items():
            if (row := pretokens.index(token_bytes).as_py()) >= 0:
                tokens_by_offset[offsets[row] : offsets[row + 1]] = NO_TOKEN
                tokens_by_offset[offsets[row]] = token
        starts = np.flatnonzero(tokens_by_offset != NO_TOKEN)
        return unflatten(
            tokens_by_offset[starts].astype(ID_TYPE), starts.searchsorted(offsets)
        )


class _BacktrackingSearch:
    """A vectorized backtracking search that tracks a position and candidate token per pretoken."""

    def __init__(self, encoder: Encoder, data: np.ndarray, offsets: np.ndarray):
        self._encoder = encoder
        self._pairs = encoder.pairs
        self._offsets = offsets
        self._longest = encoder.automaton.longest_tokens(data, offsets)
        # The tokens starting and ending at each position on the current search path.
        self._starting, self._ending = np.full((2, len(data)), NO_TOKEN, np.int32)
        self._dead_end = np.zeros(len(data) + 1, bool)

    def run(self) -> np.ndarray:
        """Return the selected token starting at each position, or `NO_TOKEN` if there is none."""
        lengths = self._encoder.lengths
        next_shorter = self._encoder.next_shorter
        pos, ends = self._offsets[:-1], self._offsets[1:]
        tokens = self._longest[pos]
        while len(pos) >= _FEW_PRETOKENS:
            next_pos = pos + lengths[tokens]
            valid = (
                self._pairs.allows_each(self._ending[pos], tokens)
                & ~self._dead_end[next_pos]
            )
            self._starting[pos] = tokens
            active = np.flatnonzero(~valid | (next_pos < ends))
            pos = pos[active]
            ends = ends[active]
            tokens = tokens[active]
            valid = valid[active]
            pos = np.where(valid, next_pos[active], pos)
            self._ending[pos[valid]] = tokens[valid]
            tokens = np.where(valid, self._longest[pos], next_shorter[tokens])
            while len(exhausted := np.flatnonzero(tokens == NO_TOKEN)):
                pos[exhausted], tokens[exhausted] = self._step_back(pos[exhausted])
        for search_state in zip(pos.tolist(), tokens.tolist(), ends.tolist()):
            self._finish(*search_state)
        return self._starting

    def _finish(self, pos: int, token: int, end: int) -> None:
        while True:
            next_pos = pos + self._encoder.lengths.item(token)
            if self._dead_end[next_pos] or not self._pairs.allows(
                self._ending.item(pos), token
            ):
                token = self._encoder.next_shorter.item(token)
                while token == NO_TOKEN:
                    pos, token = map(int, self._step_back(pos))
                continue
            self._starting[pos] = token
            if next_pos == end:
                return
            self._ending[next_pos] = token
            pos = next_pos
            token = self._longest.item(next_pos)

    def _step_back(self, pos):
        """Mark positions as dead ends; return the previous token starts and the next candidates."""
        self._dead_end[pos], self._starting[pos] = True, NO_TOKEN
        prev_token = self._ending[pos]
        return (
            pos - self._encoder.lengths[prev_token],
            self._encoder.next_shorter[prev_token],
        )
