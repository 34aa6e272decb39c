"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

    text  o  character map  o  space normaliser  o  lexicon with byte fallback  o  pair grammar

Each path through the composition segments the text into pieces, and the path with the lowest total
weight is selected. In a unigram model, a piece's weight is its negated score. BPE scores are merge
priorities instead, so optimising their sum does not give the BPE encoding. However, a sequence of
pieces is a text's BPE encoding if and only if every adjacent pair is the encoding of its own text,
because the first merge across their boundary would also occur for the pair in isolation. The
grammar, whose state is the previous piece, assigns weight 0 to such pairs and infinity to all
others, so the shortest path is the BPE encoding.
"""

from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from spoolhouse.llm.arrays import Memo, flatten_bytes, lengths_to_offsets
from spoolhouse.llm.character_map import CharacterMap

SPACE_MARKER = "▁"

_NO_PIECE = -1
_FALLBACK_PENALTY = 10.0
_ARC_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class PieceModel:
    """Tables parsed from a ``.model`` file. ``surfaces`` maps each id to its decoded UTF-8."""

    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    surfaces: list[bytes]
    is_bpe: bool
    adds_space: bool
    squeezes_spaces: bool
    character_map: bytes


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE or unigram model with byte fallback. Others raise ``ValueError``."""
    model = ModelProto.FromString(Path(path).read_bytes())
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    ids = {
        p.piece: piece_id
        for piece_id, p in enumerate(model.pieces)
        if p.type == piece_types.NORMAL
    }
    unsupported = {
        "its model type": trainer.model_type
        not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM),
        "the lack of byte fallback": not trainer.byte_fallback,
        "a character map for decoding": model.denormalizer_spec.precompiled_charsmap,
        "unescaped spaces": not normaliser.escape_whitespaces,
        "pieces that run past a word's end": any(
            SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in ids
        ),
        "pieces with characters that are no pieces": not set("".join(ids))
        <= ids.keys(),
        "user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"{path} can't be compiled because of {', '.join(reasons)}")

    def decode_piece(piece) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:-1])
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: trainer.unk_surface,
        }
        return special_surfaces.get(
            piece.type, piece.piece.replace(SPACE_MARKER, " ")
        ).encode()

    byte_to_id = {
        decode_piece(p)[0]: piece_id
        for piece_id, p in enumerate(model.pieces)
        if p.type == piece_types.BYTE
    }
    return PieceModel(
        ids=ids,
        scores=[piece.score for piece in model.pieces],
        byte_ids=[byte_to_id[value] for value in range(256)],
        surfaces=[decode_piece(piece) for piece in model.pieces],
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        adds_space=normaliser.add_dummy_prefix,
        squeezes_spaces=normaliser.remove_extra_whitespaces,
        character_map=normaliser.precompiled_charsmap,
    )


class Normaliser:
    """A transducer that adds a leading space and removes extra spaces, as configured by the model.

    The state tracks whether a byte starts the text, follows only spaces, follows a word byte, or
    follows a space after a word. Each arc emits zero or more spaces, then the byte unless it is a
    space. The model's character map, if any, is applied first.
    """

    _FIRST, _LEADING, _AFTER_WORD, _AFTER_SPACE = range(4)

    def __init__(self, model: PieceModel):
        prefix_len = int(model.adds_space)
        self._trims = model.squeezes_spaces
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._always_leads = model.adds_space and not model.squeezes_spaces
        # Number of spaces to emit in each state, as [on a word byte, on a space].
        if model.squeezes_spaces:
            self._spaces = np.array(
                [[prefix_len, 0], [prefix_len, 0], [0, 0], [1, 0]], np.int8
            )
        else:
            self._spaces = np.array(
                [[prefix_len, prefix_len + 1], [0, 1], [0, 1], [0, 1]], np.int8
            )

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated normalised bytes and the per-text offsets."""
        if self._map is None:
            return self._respace(texts)
        data, offsets = self._respace(self._map.apply(texts))
        # The leading space is still required when the character map removes an entire text.
        needs_prefix = (
            self._always_leads
            & (np.diff(offsets) == 0)
            & (np.diff(flatten_bytes(texts)[1]) > 0)
        )
        return np.insert(
            data, offsets[:-1][needs_prefix], ord(" ")
        ), offsets + lengths_to_offsets(needs_prefix)

    def _respace(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalise spaces in one vectorised pass, deriving states directly from the bytes."""
        data, offsets = flatten_bytes(
            pc.utf8_rtrim(texts, f" {SPACE_MARKER}") if self._trims else texts
        )
        in_word = data != ord(" ")
        lengths = np.diff(offsets)
        word_bytes_before = np.concatenate([[0], np.cumsum(in_word)])
        states = np.where(
            np.roll(in_word, 1), *np.int8([self._AFTER_WORD, self._AFTER_SPACE])
        )
        states[
            word_bytes_before[:-1]
            == np.repeat(word_bytes_before[offsets[:-1]], lengths)
        ] = self._LEADING
        states[offsets[:-1][lengths > 0]] = self._FIRST

        output_offsets = np.concatenate(
            [[0], np.cumsum(self._spaces.take(2 * states + ~in_word) + in_word)]
        )
        output = np.full(output_offsets[-1], ord(" "), np.uint8)
        output[output_offsets[1:][in_word] - 1] = data[in_word]
        return output, output_offsets[offsets]


class PairGrammar:
    """Assigns weight 0 to adjacent pieces that BPE would leave unchanged, otherwise infinity."""

    def __init__(self, model: PieceModel):
        self._pieces = {piece_id: piece for piece, piece_id in model.ids.items()}
        self._ranks = {
            piece: -model.scores[piece_id] for piece, piece_id in model.ids.items()
        }
        self._histories: dict[int, list[tuple[float, str, str]]] = {}

    def weight(self, arc: int) -> float:
        """Replay both pieces' merges and return infinity if a cross-boundary merge comes first.

        ``arc`` packs the left piece id into its upper bits and the right one into its lower 32.
        """
        left_id, right_id = divmod(arc, 2**32)
        right_history = self._history(right_id)
        if left_id == _NO_PIECE or not right_history:
            return 0.0 if right_history else inf
        left_history = self._history(left_id)
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, left_symbol), (right_rank, right_symbol, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return inf
            if left_rank == right_rank == inf:
                return 0.0
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return ``(next merge rank, first symbol, last symbol)`` for each merge stage of a piece.

        The list is empty if no sequence of BPE merges produces the piece.
        """
        if piece_id not in self._histories:
            symbols, stages = list(self._pieces[piece_id]), []
            while True:
                ranks = [self._ranks.get(a + b, inf) for a, b in pairwise(symbols)]
                stages.append(
                    (min_rank := min(ranks, default=inf), symbols[0], symbols[-1])
                )
                if min_rank == inf:
                    break
                index = ranks.index(min_rank)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece_id] = stages if len(symbols) == 1 else []
        return self._histories[piece_id]


class Lexicon:
    """The Kleene closure of all pieces, with a byte-fallback arc for out-of-vocabulary characters.

    A state is the longest suffix of the input that is a prefix of a piece. States and arcs are
    compiled lazily on first use.
    """

    START = ""

    def __init__(self, model: PieceModel):
        self._model = model
        self._states = {
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        }
        self._weights = [0.0 if model.is_bpe else -score for score in model.scores]
        self._fallback_weight = max(self._weights) + _FALLBACK_PENALTY

    def step(self, seen: str) -> tuple[str, list[tuple]]:
        """Return the next state and its incoming arcs for ``seen``, a state plus one character.

        Each arc is ``(characters consumed, piece id, weight, output ids in reverse order)``.
        """
        ids = self._model.ids
        suffixes = [
            suffix
            for start in range(len(seen) + 1)
            if (suffix := seen[start:]) in self._states
        ]
        matches = [(len(suffix), ids[suffix]) for suffix in suffixes if suffix in ids]
        arcs = [
            (length, piece_id, self._weights[piece_id], (piece_id,))
            for length, piece_id in matches
        ]
        if seen[-1] not in ids:
            output_ids = tuple(
                self._model.byte_ids[byte] for byte in reversed(seen[-1].encode())
            )
            arcs.append((1, _NO_PIECE, self._fallback_weight, output_ids))
        return suffixes[0], arcs


class PieceTransducer:
    """The lexicon composed with the grammar."""

    def __init__(self, model: PieceModel):
        self._steps = Memo(Lexicon(model).step, _ARC_CACHE_SIZE)
        self._grammar = (
            Memo(PairGrammar(model).weight, _ARC_CACHE_SIZE) if model.is_bpe else None
        )

    def shortest_paths(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on each normalised word's shortest path, and the per-word offsets.

        The composition is acyclic, so one left-to-right Viterbi pass finds all shortest distances.
        Only one arc per position is stored: without a grammar, later weights do not depend on it,
        and with a grammar, only one path has finite weight. Distances are reused for the prefix
        shared with the previous word, so sorted input is fastest. Ties resolve to the longer
        piece.
        """
        transitions, grammar = self._steps, self._grammar
        ids = array("i")
        offsets = array("q", [0])
        previous_word = ""
        # One entry per position: (distance, best arc's piece id, length, output ids, lexicon state).
        lattice = [(0.0, _NO_PIECE, 0, (), Lexicon.START)]
        for word in words:
            prefix_len = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                prefix_len += 1
            del lattice[prefix_len + 1 :]
            previous_word, state = word, lattice[-1][4]
            for character in word[prefix_len:]:
                state, arcs = transitions[state + character]
                min_distance = inf
                for length, piece_id, weight, output_ids in arcs:
                    source = lattice[-length]
                    if grammar is not None and piece_id != _NO_PIECE:
                        weight += grammar[source[1] << 32 | piece_id]
                    if source[0] + weight < min_distance:
                        min_distance = source[0] + weight
                        best_entry = (min_distance, piece_id, length, output_ids, state)
                lattice.append(best_entry)

            path, position = [], len(word)
            while position:
                _, _, length, output_ids, _ = lattice[position]
                path += output_ids
                position -= length
            path.reverse()
            ids.fromlist(path)
            offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)
