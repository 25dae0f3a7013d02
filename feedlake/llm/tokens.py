"""Token ids of whole Arrow text columns, by a tokenizer file.

BPE costs microseconds a word, and a corpus repeats most of its words, so each worker encodes a distinct
piece of text once. A text may be cut before a single space between two visible characters: no token
holds a space after another character, so the ids of the pieces put together are the ids of the text.
Byte-level tokenizers that split words from marks also allow cuts between a letter and a mark, so that a word
at the end of a sentence is the same piece as elsewhere.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from feedlake.llm.words import CHUNK_BYTES, text_buffers

VISIBLE = np.zeros(256, dtype=bool)
VISIBLE[33:127] = True
#: First bytes of two-byte characters, without those that also begin a space character.
LETTER = np.zeros(256, dtype=bool)
LETTER[0xC3:0xE0] = True
PLAIN_LETTER = np.zeros(256, dtype=bool)
PLAIN_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
#: Marks that never share a token with a letter. An apostrophe may, as in "it's".
MARKS = b'.,;:!?"()\n'

#: Pieces that are looked up and encoded at a time.
BLOCK_PIECES = 8192


def _among(part: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """``kind[part]``, several times as fast."""
    return np.frombuffer(bytearray(part.tobytes().translate(kind.tobytes())), dtype=bool)


class Encoder:
    """Ids of texts by the byte-level tokenizer file at ``path``.

    The names of special tokens in a text become these tokens, as the tokenizers library does it, or are plain text
    with ``plain_specials``.
    """

    #: Pieces in each half of the cache, about 200 bytes each.
    cache_pieces = 450_000
    #: Bytes of text that are cut into pieces at a time.
    run_bytes = 4 * CHUNK_BYTES

    def __init__(self, path: str, plain_specials: bool = False) -> None:
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.marks = np.zeros(256, dtype=bool)
        if getattr(self.tokenizer.pre_tokenizer, "use_regex", False):
            named = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
            self.marks[[mark for mark in MARKS if chr(mark) not in named]] = True

    def forget(self) -> None:
        """Empty the cache."""
        self.young, self.old = {}, {}

    def token_ids(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """The ids of each piece."""
        texts = [str(piece, "utf-8", "replace") for piece in pieces]
        return (encoded.ids for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _known_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece of a block, as bytes. Pieces not met for long leave the cache."""
        found = list(map(self.young.get, pieces))
        absent = [i for i, ids in enumerate(found) if ids is None]
        fresh = []
        for i in absent:
            found[i] = self.old.get(pieces[i])
            if found[i] is None:
                fresh.append(i)
        for i, ids in zip(fresh, self.token_ids([pieces[i] for i in fresh])):
            found[i] = array("I", ids).tobytes()
        if len(self.young) > self.cache_pieces:
            self.young, self.old = {}, self.young
        self.young.update((pieces[i], found[i]) for i in absent)
        return found

    def encode(self, column: pa.Array, size: int = 4 * CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids of some rows one after another, number of ids of each), for all rows in order, about ``size`` bytes at a time."""
        data, offsets = text_buffers(column)
        for row, stop in slices(offsets, size):
            own = offsets[row : stop + 1]
            parts = [self._encode_run(data[own[i] : own[j]], own[i : j + 1] - own[i]) for i, j in slices(own, self.run_bytes)]
            yield tuple(map(np.concatenate, zip(*parts)))

    def _beside_marks(self, part: np.ndarray) -> np.ndarray:
        """Where a mark follows a letter or a letter follows a mark. A line feed after other white space may form a token with it."""
        letter, mark = _among(part, PLAIN_LETTER), _among(part, self.marks)
        begins = np.zeros(len(part), dtype=bool)
        begins[1:] = letter[:-1] & mark[1:]
        mark[1:] &= (part[1:] != 10) | _among(part[:-1], VISIBLE)
        begins[1:] |= mark[:-1] & letter[1:]
        return begins

    def _encode_run(self, part: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the rows between the ``edges`` of ``part``. Only the result outlives the call, not its large helper arrays."""
        if not len(part):
            return np.zeros(0, np.uint32), np.zeros(len(edges) - 1, np.int64)
        seen, leads = _among(part, VISIBLE), _among(part, LETTER)
        before, after = seen.copy(), seen | leads
        before[1:] |= leads[:-1]
        begins = np.zeros(len(part), dtype=bool)
        begins[1:-1] = (part[1:-1] == 32) & before[:-2] & after[2:]
        if self.marks.any():
            begins |= self._beside_marks(part)
        begins[edges[:-1][np.diff(edges) > 0]] = True
        starts = np.flatnonzero(begins)
        bounds = pa.py_buffer(np.append(starts, len(part)))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(part)]).dictionary_encode()
        body, ends = text_buffers(pieces.dictionary)
        known, sizes = [], []
        for i in range(0, len(ends) - 1, BLOCK_PIECES):
            own = ends[i : i + BLOCK_PIECES + 1].tolist()
            text = body[own[0] : own[-1]].tobytes()
            found = self._known_ids([text[i - own[0] : j - own[0]] for i, j in zip(own, own[1:])])
            known.append(b"".join(found))
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)) // 4)
        known, sizes = np.frombuffer(b"".join(known), dtype=np.uint32), np.concatenate(sizes)
        piece = pieces.indices.to_numpy()
        counts = sizes[piece]
        at = np.cumsum(counts) - counts
        ids = known[np.arange(int(counts.sum())) + np.repeat((np.cumsum(sizes) - sizes)[piece] - at, counts)]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.searchsorted(starts, edges)])


class PieceEncoder(Encoder):
    """Ids of texts by the SentencePiece model at ``path``, which puts a space before each text.

    ``encode`` takes texts that already begin with this space.
    """

    def __init__(self, path: str) -> None:
        self.young, self.old = {}, {}
        self.marks = np.zeros(256, dtype=bool)  # its tokens may hold letters and marks
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        if any("\u2581" in self.model.id_to_piece(i).lstrip("\u2581") for i in range(self.model.get_piece_size())):
            raise ValueError(f"{path} has tokens that span words")

    def token_ids(self, pieces: list[bytes]) -> Iterator[list[int]]:
        return iter(self.model.encode([str(piece[1:], "utf-8", "replace") for piece in pieces], num_threads=1))


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(first row, row after the last) of runs of whole rows of about ``size`` bytes, given the rows' byte positions."""
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, stop
        row = stop


@lru_cache(maxsize=4)
def encoder(path: str, plain_specials: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return PieceEncoder(path) if path.endswith(".model") else Encoder(path, plain_specials)
