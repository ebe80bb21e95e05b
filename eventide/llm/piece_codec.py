"""Encoding texts to SentencePiece ids, and decoding them again.

In the models this supports no piece continues past a white-space marker, so a
text falls into *chunks*: a run of markers with the characters up to the next
marker.  A chunk gets the same ids wherever it stands.  Each task therefore
keeps a table of chunks that it has met, lets the library segment the others, and
joins the ids back by position.  Decoding joins what the library makes of each id.
Models with pieces that cross a marker, or that change or trim the text first,
are encoded and decoded whole, text by text.

A null or empty text has no ids and decodes to the empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import Texts, rolling_sums, span_hashes, text_slices

MARKER = "▁"
#: Places for the chunks that a task remembers, and how many ids one may have.
TABLE_PLACES = 1 << 19
_CHUNK_IDS = 8
#: Texts encoded, and ids decoded, at once.
_TEXTS = 256
_IDS = 1 << 17
#: Tells the first chunk of a text, whose marker the library adds, from others.
_FIRST = np.uint64(0x5851F42D4C957F2D)


class ChunkTable:
    """Ids of the chunks met lately, of a few ids each.

    Chunks are known by a 64-bit hash of their bytes, and each has one place in the
    table, so that all chunks of a slice are looked up at once.  A new chunk takes the
    place of the one before it."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, places: int = TABLE_PLACES):
        self.model, self.places = model, places
        self.keys = np.zeros(places, dtype=np.uint64)
        self.keys[0] = 1  # no chunk has the key that stands in its free place
        self.sizes = np.zeros(places, dtype=np.int64)
        #: The ids of place ``k`` start at ``k * _CHUNK_IDS``; behind all places, those of new chunks.
        self.ids = np.zeros(places * _CHUNK_IDS + (1 << 16), dtype=np.int32)

    def _segment(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each new chunk starts, and its number of ids.  ``chunks``:
        their text after the first marker."""
        found = self.model.encode(chunks, num_threads=1)
        for k in [k for k, c in enumerate(chunks) if not c]:
            found[k] = [self.model.piece_to_id(MARKER)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total, behind = int(sizes.sum()), self.places * _CHUNK_IDS
        if behind + total + _CHUNK_IDS > len(self.ids):
            self.ids = np.concatenate([self.ids[:behind], np.zeros(total + _CHUNK_IDS, np.int32)])
        self.ids[behind : behind + total] = np.fromiter(chain.from_iterable(found), np.int32, total)
        return behind + np.cumsum(sizes) - sizes, sizes

    def _remember(self, hashes: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> None:
        short = np.flatnonzero(sizes <= _CHUNK_IDS)
        place, one = np.unique((hashes[short] % np.uint64(self.places)).astype(np.int64), return_index=True)
        one = short[one]
        self.keys[place], self.sizes[place] = hashes[one], sizes[one]
        each = np.arange(_CHUNK_IDS)
        self.ids[place[:, None] * _CHUNK_IDS + each] = self.ids[begin[one][:, None] + each]

    def encode(self, texts: Texts) -> pa.Array:
        """The ids of each text; none of them holds a literal marker."""
        data, some = texts.data, texts.starts[texts.starts < texts.ends]
        if not len(data):
            return pa.array([[]] * len(texts.starts), pa.list_(pa.int32()))
        begins = data == 0x20
        begins[1:] &= ~begins[:-1]
        begins[some] = True
        # A text that starts with spaces: they belong to its first chunk.
        starts = np.flatnonzero(begins)
        first = np.zeros(len(data), dtype=bool)
        first[some] = True
        first = first[starts]
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(rolling_sums(data), starts, ends)
        hashes[first] ^= _FIRST
        place = (hashes % np.uint64(self.places)).astype(np.int64)
        begin, sizes = place * _CHUNK_IDS, self.sizes[place]
        new = np.flatnonzero(self.keys[place] != hashes)
        if len(new):
            distinct, sample, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at, raw = new[sample], data.tobytes()
            found, lengths = self._segment([raw[a:b].decode() for a, b in zip((starts[at] + ~first[at]).tolist(), ends[at].tolist())])
            begin[new], sizes[new] = found[which], lengths[which]
        to = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(to[-1]) + np.repeat(begin - to[:-1], sizes)]
        if len(new):
            self._remember(distinct, found, lengths)
        bounds = to[np.searchsorted(starts, np.append(texts.starts, len(data)))]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def encode_texts(table: ChunkTable, column: pa.Array, chunked: bool) -> pa.Array:
    """The ids of each text of a column, in order."""
    kind = pa.list_(pa.int32())
    marked = pc.fill_null(pc.match_substring(column, MARKER), False)
    if not chunked or pc.any(marked).as_py():
        whole = column if not chunked else pc.if_else(marked, column, None)
        rest = None if not chunked else encode_texts(table, pc.if_else(marked, None, column), True).to_pylist()
        out = table.model.encode([t or "" for t in whole.to_pylist()], num_threads=1)
        return pa.array(out if rest is None else [a or b for a, b in zip(out, rest)], kind)
    out = [table.encode(texts) for texts in text_slices(column)]
    return pa.concat_arrays(out) if out else pa.array([], kind)


def splits_at_markers(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether chunks can be encoded on their own: no piece goes on past a
    marker, and the model neither trims nor rewrites white space."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces) and model.normalize(" a  b ") == f"{MARKER * 2}a{MARKER * 2}b{MARKER}"


def _list_slices(lists: pa.Array) -> Iterator[pa.Array]:
    """The lists in order, as many at once as have about ``_IDS`` ids."""
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
    at = 0
    while at < len(lists):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _IDS, side="right")) - 1)
        yield lists.slice(at, to - at)
        at = to


class PieceTexts:
    """What the library decodes each id to, behind another one.

    Pieces for single bytes stand for these bytes.  Texts with unknown or control pieces,
    or in which the bytes form no character, are left to the library."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model
        ids = range(model.get_piece_size())
        self.byte = np.array([model.is_byte(i) for i in ids])
        self.other = np.array([model.is_unknown(i) or model.is_control(i) or model.is_unused(i) for i in ids])
        before = int(np.argmin(self.byte | self.other))
        skip = len(model.decode([before]))
        texts = [t[skip:].encode() for t in model.decode([[before, i] for i in ids], num_threads=1)]
        for i in np.flatnonzero(self.byte).tolist():
            texts[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
        self.high = self.byte & np.array([t[:1] >= b"\x80" for t in texts])
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.cumsum(self.sizes) - self.sizes

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        ids = lists.flatten().to_numpy()
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        sizes = self.sizes[ids]
        to = np.concatenate([[0], np.cumsum(sizes)])
        data = self.data[np.arange(to[-1]) + np.repeat(self.begin[ids] - to[:-1], sizes)]
        # The marker that the library adds before a text is not part of it.
        first = bounds[:-1][bounds[:-1] < bounds[1:]]
        first = to[first][(sizes[first] > 0) & ~self.byte[ids[first]]]
        first = first[data[first] == 0x20]
        ends = to[bounds] - np.searchsorted(first, to[bounds])
        data = np.delete(data, first)

        def holders(kind: np.ndarray) -> np.ndarray:
            return np.unique(np.searchsorted(bounds, np.flatnonzero(kind[ids]), side="right") - 1)

        left = np.zeros(len(lists), dtype=bool)
        left[holders(self.other)] = True
        for k in holders(self.high):
            try:
                data[ends[k] : ends[k + 1]].tobytes().decode()
            except UnicodeDecodeError:
                left[k] = True
        texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
        if not left.any():
            return texts
        whole = self.model.decode([ids[bounds[k] : bounds[k + 1]].tolist() for k in np.flatnonzero(left)], num_threads=1)
        return pc.replace_with_mask(texts, pa.array(left), pa.array(whole, pa.string()))


def decode_texts(model: sentencepiece.SentencePieceProcessor, lists: pa.Array) -> pa.Array:
    """The text of each list of ids, decoded one by one."""
    return pa.array(model.decode([ids or [] for ids in lists.to_pylist()], num_threads=1), pa.string())


@lru_cache(maxsize=1)
def _table(name: str) -> ChunkTable:
    return ChunkTable(sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name)))


@lru_cache(maxsize=2)
def _chunked(name: str) -> bool:
    return splits_at_markers(_table(name).model)


@lru_cache(maxsize=1)
def _piece_texts(name: str) -> PieceTexts:
    return PieceTexts(_table(name).model)


def _shared(spark: SparkSession, model_path: str) -> str:
    """Send the model file to every executor; its name there."""
    name = model_path.rstrip("/").rsplit("/", 1)[-1]
    spark.sparkContext.addFile(model_path)
    return name


def encode_pieces(spark: SparkSession, text: Column | str, model_path: str) -> Column:
    """Ids (``array<int>``) of a text column, as the library encodes it without
    begin and end ids.  ``model_path``: a ``.model`` file that Spark can read."""
    name = _shared(spark, model_path)

    @F.arrow_udf("array<int>")
    def encode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            for k in range(0, len(texts), _TEXTS):
                yield encode_texts(_table(name), texts.slice(k, _TEXTS), _chunked(name))

    return encode(text)


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """The text of each list of ids, as the library decodes it."""
    name = _shared(spark, model_path)

    @F.arrow_udf("string")
    def decode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in column:
            for some in _list_slices(lists):
                yield _piece_texts(name).decode(some) if _chunked(name) else decode_texts(_table(name).model, some)

    return decode(ids)
