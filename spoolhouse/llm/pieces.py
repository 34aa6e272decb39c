"""SentencePiece encoding and decoding of a corpus using the transducers in ``piece_transducer``.

Each function preserves all rows, including duplicates, and adds or overwrites its output columns
without a shuffle. Null and empty texts both encode to an empty list of ids.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm import arrays
from spoolhouse.llm.frames import sanitize_text, with_struct_fields
from spoolhouse.llm.piece_transducer import (
    SPACE_MARKER,
    Normaliser,
    PieceModel,
    PieceTransducer,
)

# Words are deduplicated and searched per _SEARCH_BYTES of text. Other steps use smaller chunks.
_SEARCH_BYTES, _PORTION_BYTES = 32 * 2**20, 2**20


def encode_pieces(
    documents_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids``, the encoding of the full text without BOS or EOS ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from Encoder(model).encode(batches)

    return documents_df.withColumn("piece_ids", encode(sanitize_text(text_column)))


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode ``ids_column`` into a ``decoded_text`` column.

    Null lists, null ids and control ids produce no text. Each invalid UTF-8 byte and each
    out-of-vocabulary id decodes to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    return encoded_df.withColumn("decoded_text", decode(column(ids_column)))


def encode_and_decode(
    documents_df: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids`` and the corresponding ``decoded_text`` in a single pass.

    The round trip loses whatever the normaliser drops, and the space marker U+2581 becomes a space.
    """

    @F.arrow_udf("piece_ids array<int>, decoded_text string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in Encoder(model).encode(batches):
            yield pa.StructArray.from_arrays([ids, decoder.decode(ids)], fields)

    fields = ["piece_ids", "decoded_text"]
    return with_struct_fields(
        documents_df, round_trip(sanitize_text(text_column)), fields
    )


class Encoder:
    """Encodes texts by concatenating per-word shortest paths, since pieces never span words."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._transducer = PieceTransducer(model)

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in arrays.iter_text_slices(batches, _SEARCH_BYTES):
            arrays.release_memory()
            distinct_words, chunks = self._number_words(texts)
            arrays.release_memory()
            ids, offsets = self._transducer.shortest_paths(
                _escape_spaces(distinct_words)
            )
            for word_indices, text_offsets in chunks:
                lengths = offsets[word_indices + 1] - offsets[word_indices]
                flat_ids = ids[arrays.ranges(offsets[word_indices], lengths)]
                yield arrays.list_array(
                    flat_ids, arrays.lengths_to_offsets(lengths)[text_offsets]
                )

    def _number_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, list[tuple[np.ndarray, ...]]]:
        """Return the sorted distinct words, plus each chunk's word indices and text offsets."""
        chunks = [
            self._words(text_slice)
            for text_slice in arrays.iter_text_slices([texts], _PORTION_BYTES)
        ]
        combined_words = pa.concat_arrays([words.dictionary for words, _ in chunks])
        word_indices = (
            pc.rank(combined_words, tiebreaker="dense").to_numpy().astype(np.int32) - 1
        )
        distinct_positions = np.empty(word_indices.max(initial=-1) + 1, np.int32)
        distinct_positions[word_indices] = np.arange(len(word_indices), dtype=np.int32)
        chunk_offsets = arrays.lengths_to_offsets(
            [len(words.dictionary) for words, _ in chunks]
        )
        return combined_words.take(distinct_positions), [
            (word_indices[start:][words.indices.to_numpy()], text_offsets)
            for start, (words, text_offsets) in zip(chunk_offsets, chunks)
        ]

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the normalised words, including their leading spaces, and the per-text offsets."""
        data, offsets = self._normaliser.apply(texts)
        previous_bytes = np.roll(data, 1)
        is_boundary = (
            (data == ord(" "))
            & (previous_bytes != ord(" "))
            & (previous_bytes != SPACE_MARKER.encode()[-1])
        )
        words, text_offsets = arrays.split_at_mask(data, offsets, is_boundary)
        return words.cast(pa.binary()).dictionary_encode(), text_offsets


def _escape_spaces(words: pa.Array) -> Iterator[str]:
    for chunk in arrays.iter_text_slices([words.cast(pa.large_string())], 2**18):
        yield from pc.replace_substring(chunk, " ", SPACE_MARKER).to_numpy(
            zero_copy_only=False
        )


class Decoder:
    """Decodes ids with the inverse cascade. Each id has one arc, so decoding is a direct lookup."""

    def __init__(self, model: PieceModel):
        surfaces = [*model.surfaces, "�".encode()]
        # Strip the leading space added by the normaliser from the first piece of each text.
        initial_surfaces = list(surfaces)
        if model.adds_space or model.squeezes_spaces:
            for piece_id in model.ids.values():
                initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        self._arcs = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._opens = np.array(
            [bool(s) for s in (initial_surfaces if model.squeezes_spaces else surfaces)]
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(encoded)
        num_surfaces = len(self._opens)
        offsets = arrays.list_offsets(encoded)
        if flat_ids.null_count:
            offsets = arrays.lengths_to_offsets(
                flat_ids.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        ids = flat_ids.drop_null().to_numpy()
        ids = np.where((ids >= 0) & (ids < num_surfaces), ids, num_surfaces - 1)

        nonempty_before = arrays.lengths_to_offsets(self._opens[ids])
        ids[
            nonempty_before[:-1]
            == np.repeat(nonempty_before[offsets[:-1]], np.diff(offsets))
        ] += num_surfaces
        data, byte_offsets = arrays.flatten_bytes(self._arcs.take(ids))
        texts = arrays.binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [_decode_utf8_lossy(text) for text in texts.to_pylist()], pa.string()
            )


def _decode_utf8_lossy(text: bytes) -> str:
    return re.sub(r"[\udc80-\udcff]", "�", text.decode(errors="surrogateescape"))
