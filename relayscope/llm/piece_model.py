"""Array representation of a SentencePiece model: its pieces, their scores and, for BPE, which pieces can be adjacent."""

from collections import defaultdict
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\u2581"

# Protobuf field numbers and enum values in a serialised model.
_TRAINER_SPEC, _MODEL_TYPE, _USER_DEFINED_SYMBOLS = 2, 3, 31
_UNIGRAM, _BPE = 1, 2

_MEMO_SLOTS = 2_097_143


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields


class MergeOrder:
    """The sequence of BPE merges that builds each piece from its characters.

    The BPE encoding of a text is the unique piece sequence in which every adjacent pair re-encodes to the same two
    pieces. This holds unless a merge across their boundary outranks the pending merges within either piece.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        shape = (self._size, max(map(len, ids)))
        self._due = np.full(shape, -np.inf, np.float32)
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32), shape[1]
        ).reshape(shape)
        self._last = self._first.copy()
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        self.buildable = [
            piece for piece in ids if self._record_merges(piece, ids, piece_scores)
        ]
        merge_rules = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], piece_scores[piece])
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._seams, self._seam_scores = map(
            np.array, zip(*merge_rules, (self._size**2, -np.inf))
        )
        self._memo = np.full(_MEMO_SLOTS, -1, np.int64)

    def _record_merges(
        self, piece: str, ids: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Record each step's first and last symbols and merge score. Return False if BPE cannot produce the piece."""
        symbols, piece_id = list(piece), ids[piece]
        for step in range(len(piece) - 1):
            merge_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                return False
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            self._due[piece_id, step] = best_score
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return True

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of pairs with no BPE merge across their boundary. Results are kept in a fixed-size cache."""
        pair_keys = left.astype(np.int64) * self._size + right
        entries = self._memo[pair_keys % _MEMO_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            self._memo[new_keys % _MEMO_SLOTS] = new_entries = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_unmerged = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pair_indices):
            boundary_key = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            rule_index = np.searchsorted(self._seams, boundary_key)
            boundary_score = np.where(
                self._seams[rule_index] == boundary_key,
                self._seam_scores[rule_index],
                -np.inf,
            )
            left_score = self._due[left, left_step]
            right_score = self._due[right, right_step]
            # Break score ties by applying the leftmost merge first.
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            advance_left = left_score >= right_score
            is_unmerged[pair_indices[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_unmerged


class PieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries. ``SPACE_MARK`` is stored as a plain space."""

    def __init__(self, path: str):
        self._processor = processor = SentencePieceProcessor(model_file=path)
        vocab_ids = range(processor.get_piece_size())
        pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in vocab_ids
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            pieces[piece_id]: piece_id
            for piece_id in vocab_ids
            if not any(check(piece_id) for check in special_checks)
        }
        trainer_spec = _parse_protobuf_fields(
            b"".join(
                _parse_protobuf_fields(processor.serialized_model_proto())[
                    _TRAINER_SPEC
                ]
            )
        )
        model_type = [_UNIGRAM, *trainer_spec[_MODEL_TYPE]][-1]
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec[_USER_DEFINED_SYMBOLS]:
            raise ValueError(
                f"{path} must be a unigram or BPE model without user-defined symbols."
            )
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(f"{path} has pieces that reach across words.")

        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in vocab_ids], np.float32
        )
        self.merges = MergeOrder(ids, self.scores) if model_type == _BPE else None
        self.unknown_id = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        search_keys = sorted(
            piece.encode() for piece in (self.merges.buildable if self.merges else ids)
        )
        self.piece_ids = np.array(
            [ids[piece.decode()] for piece in search_keys], np.int32
        )
        self.piece_lengths = np.array([len(piece) for piece in search_keys], np.int32)
        self.key_bytes = (int(self.piece_lengths.max()) // 8 + 1) * 8
        self.lowest_keys = np.array(search_keys, f"S{self.key_bytes}")
        # 0xFF never occurs in UTF-8, so these keys sort after every suffix that starts with the piece.
        self.highest_keys = np.array(
            [piece + b"\xff" for piece in search_keys], f"S{self.key_bytes}"
        )

        self.surfaces = [
            self._surface(piece_id, pieces[piece_id]) for piece_id in vocab_ids
        ]
        adds_dummy_prefix = self.normalize("a") == " a"
        self.opens_with_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(" ") for piece in pieces]
        )

    def _surface(self, piece_id: int, piece: str) -> bytes:
        if self._processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._processor.is_control(piece_id) or self._processor.is_unknown(piece_id):
            return self._processor.decode([piece_id]).encode()
        return piece.encode()

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text).replace(SPACE_MARK, " ")


@lru_cache(maxsize=1)
def load_piece_model(path: str) -> PieceModel:
    return PieceModel(path)
